"""Main text of web pages, by markup and by differencing against the page with the nearest URL."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.llm.frames import carry, restore
from tallyflow.tables.layout import cut_lineage

#: Pages whose places in the order of URLs share all but this many bits are compared.
SLICE_BITS = 12
#: Elements whose text is never read, or read only as part of the page's frame.
SILENT = {"head", "script", "style", "noscript", "template", "iframe", "svg", "object", "canvas", "select", "button", "textarea"}
FRAME = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Inline elements leave a word whole; every other tag ends a block.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "alertdialog", "menu", "menubar"}
#: Class names and ids of the page's frame, alone or with more words after them, such as ``share-buttons``.
FRAME_NAME = re.compile(
    r"([a-z]+[_-])?(ads?|advert\w*|banner|breadcrumbs?|cookies?|consent|gdpr|foot(er)?|head(er)?|masthead|menu|nav(bar|igation)?|notices?|"
    r"newsletter|popup|modal|share|sharing|side(bar|nav)?|social|subscribe|widget)([_-].*)?",
    re.I,
)
MAIN = {"article", "main"}
#: The same for reader comments and teasers, which are often articles themselves.
COMMENT_NAME = re.compile(r"([a-z]+[_-])?(comments?|commentlist|respond|repl(y|ies)|disqus|related|teaser|promo\w*|advert\w*|sponsor\w*)([_-].*)?", re.I)
#: Names that say what a page or element has or how it looks, not what it is.
STATE_NAME = re.compile(r"(no|has|have|with|without|is|show|hide|sticky|fixed|js|layout)[_-].*", re.I)
CUT_TAG = re.compile(r"<[A-Za-z/!?].*\Z", re.S)
#: In a tag, quotes enclose a value only after an equals sign; elsewhere they are characters like any other.
TAG = re.compile(r"<!--.*?(?:-->|$)|<(/?)([A-Za-z][^\s/>]*)((?>=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>|<[!?][^>]*>", re.S)
ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")


#: How an element belongs to the page's frame: not at all, by a name that the article's wrapper may have too, or surely.
NONE, MAYBE, SURELY = range(3)


def _framed(name: str, attributes: str, in_main: bool) -> int:
    """Whether an element belongs to the page's frame: menus, notices, adverts, forms, comments."""
    if name in FRAME:
        return NONE if name == "header" and in_main else SURELY
    if not attributes or name in ("html", "body"):
        return NONE
    found = NONE
    for a in ATTRIBUTE.finditer(attributes):
        value = a[2] or a[3] or a[4] or ""
        kind = a[1].lower()
        if kind == "hidden" or kind == "role" and value.lower() in ROLES:
            return SURELY
        if kind in ("class", "id"):
            names = [n for n in value.split() if not STATE_NAME.fullmatch(n)]
            if any(map(COMMENT_NAME.fullmatch, names)):
                return SURELY
            if name not in MAIN and any(map(FRAME_NAME.fullmatch, names)):
                found = MAYBE
    return found


def blocks(page: str) -> Iterator[tuple[str, bool]]:
    """Text blocks outside the page's frame in page order, and whether each lies in an article or main element.

    Unclosed and wrongly nested tags are tolerated: an end tag closes the nearest open element of its name,
    and is ignored if there is none. An article or main element counts even if a class name puts its wrapper in the
    page's frame.
    """
    open_tags: list[tuple[str, int, bool]] = []  # name, framed, main
    framed, main = NONE, False
    parts: list[str] = []
    at = 0
    while at <= len(page):
        tag = TAG.search(page, at)
        text = page[at : tag.start()] if tag else CUT_TAG.sub("", page[at:])
        if text and not framed:
            parts.append(text)
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name not in INLINE and parts:
            block = " ".join(html.unescape("".join(parts)).split())
            parts = []
            if block:
                yield block, main
        if tag[1]:
            for depth in range(len(open_tags) - 1, -1, -1):
                if open_tags[depth][0] == name:
                    del open_tags[depth:]
                    _, framed, main = open_tags[-1] if open_tags else ("", NONE, False)
                    break
        elif name in SILENT and not tag[3].endswith("/"):
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page) if name in ("script", "style") else at
        elif name not in VOID and not tag[3].endswith("/"):
            if name in MAIN and framed == MAYBE:
                framed = NONE
            framed, main = max(framed, _framed(name, tag[3], main)), main or name in MAIN
            open_tags.append((name, framed, main))
    block = " ".join(html.unescape("".join(parts)).split())
    if block:
        yield block, main


#: Cells of an alignment table that are held at once.
CELLS = 4_000_000


def _next_row(row: np.ndarray, match: np.ndarray) -> np.ndarray:
    """The lengths of common subsequences with one more line in front; ``row`` has one place more than ``match``."""
    longer = np.append(np.where(match, row[1:] + 1, row[:-1]), 0)
    return np.maximum.accumulate(longer[::-1])[::-1]


def _aligned(a: np.ndarray, b: np.ndarray, at: int) -> list[int]:
    """Positions, from ``at`` on, of the lines of ``a`` on a longest common subsequence with ``b``.

    Long lists are halved where the lengths of both parts add up to the most, so memory grows with the lists only.
    """
    if not len(a) or not len(b):
        return []
    if len(a) == 1:
        return [at] if (b == a[0]).any() else []
    if len(a) * len(b) > CELLS:
        middle, ahead, behind = len(a) // 2, np.zeros(len(b) + 1, np.int32), np.zeros(len(b) + 1, np.int32)
        for line in a[middle:][::-1]:
            ahead = _next_row(ahead, b == line)
        for line in a[:middle]:
            behind = _next_row(behind, b[::-1] == line)
        cut = int((ahead + behind[::-1]).argmax())
        return _aligned(a[:middle], b[:cut], at) + _aligned(a[middle:], b[cut:], at + middle)
    lengths = np.zeros((len(a) + 1, len(b) + 1), np.int32)
    for i in range(len(a) - 1, -1, -1):
        lengths[i] = _next_row(lengths[i + 1], b == a[i])
    found, i, j = [], 0, 0
    while i < len(a) and j < len(b):
        if a[i] == b[j] and lengths[i, j] == lengths[i + 1, j + 1] + 1:
            found.append(at + i)
            i, j = i + 1, j + 1
        elif lengths[i + 1, j] == lengths[i, j]:
            i += 1
        else:
            j += 1
    return found


def shared_lines(lines: list, other: list) -> set[int]:
    """Positions in ``lines`` on a longest common subsequence with ``other``."""
    head = 0
    while head < min(len(lines), len(other)) and lines[head] == other[head]:
        head += 1
    codes = {line: n for n, line in enumerate(set(other[head:]))}
    mine = [i for i in range(head, len(lines)) if lines[i] in codes]
    known = set(lines[head:])
    theirs = np.array([codes[line] for line in other[head:] if line in known], np.int64)
    return set(range(head)) | {mine[i] for i in _aligned(np.array([codes[lines[i]] for i in mine], np.int64), theirs, 0)}


def _read(pages: pd.Series) -> pd.DataFrame:
    """The lines of each page outside its frame, and which of them lie in an article or main element."""
    rows = [list(zip(*blocks(page or ""))) or [(), ()] for page in pages]
    return pd.DataFrame([(list(lines), list(marked)) for lines, marked in rows], columns=["lines", "marked"], dtype=object)


def _difference(lines: pd.Series, other: pd.Series) -> pd.Series:
    """Positions of the lines that a page shares with another, both given as the lines' hashes."""
    return pd.Series([sorted(shared_lines(list(a), list(b))) if b is not None else [] for a, b in zip(lines, other)], dtype=object)


def _host_and_folder(url: Column) -> tuple[Column, Column]:
    bare = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z]+://|[?#].*$|/+$", "")
    return F.substring_index(bare, "/", 1), F.regexp_replace(bare, r"/[^/]*$", "")


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of each page: its article without menus, notices, adverts, forms and comments.

    Elements that by name, role or class belong to a page's frame are left out first. The lines of every page are then compared
    with those of the page at the nearest URL, aligned by longest common subsequence, and the lines that both share
    are deleted. Last, markup checks the result: if a page has text in article or main elements, exactly
    their lines are its text, also those that another page repeats.

    Pages of a host are neighbours in the order of their URLs. Pages with equal lines are copies and no use for this,
    so they count as one there. The order is that of a sort over all hosts, cut into slices of bounded size, so a
    host with a third of all pages is never sorted in one task. Of the pages before and after, one in the same folder
    is preferred. A page alone in its slice is compared with its host's first or last. Only hashes of lines are sorted and
    compared; the texts are read from the pages again.

    Returns the input's columns plus ``text``, ``n_chars`` and ``n_shared``, the number of lines that the page shares with the
    one it was compared with. A null or empty page has an empty text.
    """
    host, folder = _host_and_folder(F.col(url_col))
    rows = carry(pages, id=F.col(id_col), url=F.col(url_col), host=host, folder=folder, page=F.col(html_col))
    rows = rows.withColumn("_row", F.col("_row").dropFields(html_col))
    read = F.pandas_udf(_read, "lines array<string>, marked array<boolean>")
    rows = rows.select("_row", "id", "url", "host", "folder", read("page").alias("read")).select("*", "read.*").drop("read")
    rows = rows.withColumn("same", F.xxhash64("lines"))

    hashes = F.transform("lines", lambda line: F.xxhash64(line)).alias("open")
    places = cut_lineage(rows.select("id", "url", "host", "folder", "same", hashes))
    different = places.groupBy("host", "same").agg(F.min(F.struct("url", "id", "folder", "open")).alias("p")).select("host", "same", "p.*")
    place = ["host", "url", "id"]
    ordered = different.repartitionByRange(*place).sortWithinPartitions(*place).withColumn("at", F.monotonically_increasing_id())
    near = Window.partitionBy("host", F.shiftright("at", SLICE_BITS)).orderBy("at")
    page = F.struct("folder", "same", "open")
    sides = ordered.select("host", "same", "folder", "open", F.lag(page).over(near).alias("before"), F.lead(page).over(near).alias("after"))
    ends = different.groupBy("host").agg(F.min(F.struct("url", "same", "open")).alias("first"), F.max(F.struct("url", "same", "open")).alias("last"))
    beside = [F.when(F.col(f"{side}.folder") == F.col("folder"), F.col(f"{side}.open")) for side in ("before", "after")]
    end = [F.when(F.col(f"{side}.same") != F.col("same"), F.col(f"{side}.open")) for side in ("first", "last")]
    other = sides.join(ends, "host").select("host", "same", "open", F.coalesce(*beside, "before.open", "after.open", *end).alias("other"))
    compared = other.select("host", "same", F.pandas_udf(_difference, "array<int>")("open", "other").alias("shared"))

    own = F.filter("lines", lambda line, i: ~F.array_contains("shared", i))
    article = F.filter("lines", lambda line, i: F.get("marked", i))
    text = F.array_join(F.when(F.array_contains("marked", True), article).otherwise(own), " ")
    judged = rows.join(compared, ["host", "same"]).select("_row", text.alias("text"), F.size("shared").cast("long").alias("n_shared"))
    return restore(judged, text=F.col("text"), n_chars=F.char_length("text").cast("long"), n_shared=F.col("n_shared"))


def main_text_report(pages: DataFrame) -> DataFrame:
    """Per page: its URL, main text, the text's length in code points, and how many lines the page at the nearest URL shares."""
    return extract_main_text(pages.select("page_id", "url", "html")).select("page_id", "url", "text", "n_chars", "n_shared")
