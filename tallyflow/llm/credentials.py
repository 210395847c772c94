"""Search for credentials in text: fixed patterns, and runs of high character entropy."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.frames import carry, restore

KINDS = ("assign", "access", "hex", "entropy_hex", "entropy_mixed")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: A window of this many characters, and the bits per character that a random string of the class reaches.
WINDOW = 20
CLASSES = {"entropy_hex": (re.compile(r"[0-9a-fA-F]{20,}"), 3.0), "entropy_mixed": (re.compile(r"[A-Za-z0-9+/_-]{20,}"), 3.8)}
#: Strings that look random but are no secrets: UUIDs, numbers and dates, and plain words.
ALLOWED = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[\d+/_=-]+|[A-Za-z+/_=-]+")
#: Paths and names are no secrets either if each of their parts is a word, which may end in a short number.
SEPARATOR = re.compile(r"[+/_=-]+")
NAME_PART = re.compile(r"[A-Za-z]*|[A-Za-z]{3,}\d{1,4}")

TERMS = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the fixed patterns, leftmost and without overlap within a kind."""
    found = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return found


def dense_spans(run: str, bits: float) -> Iterator[tuple[int, int]]:
    """Merged windows of ``run`` whose Shannon entropy is at least ``bits`` per character.

    With n the window's length, entropy is log2(n) - sum(c * log2(c)) / n over the character counts c. Moving
    the window by one changes two counts, so the sum is kept up to date instead of being taken anew.
    """
    counts = Counter(run[:WINDOW])
    total = sum(TERMS[c] for c in counts.values())
    most = (math.log2(WINDOW) - bits) * WINDOW + 1e-9
    begun = end = -1
    for at in range(len(run) - WINDOW + 1):
        if at:
            for char, change in ((run[at - 1], -1), (run[at + WINDOW - 1], 1)):
                total += TERMS[counts[char] + change] - TERMS[counts[char]]
                counts[char] += change
        if total <= most:
            if begun < 0 or at > end:
                if begun >= 0:
                    yield begun, end
                begun = at
            end = at + WINDOW
    if begun >= 0:
        yield begun, end


def is_allowed(candidate: str) -> bool:
    return bool(ALLOWED.fullmatch(candidate)) or all(map(NAME_PART.fullmatch, SEPARATOR.split(candidate)))


def entropy_spans(text: str, known: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Spans of random-looking strings that no allow-listed form explains and no known span touches."""
    found, taken = [], bytearray(len(text))
    for _, start, end in known:
        taken[start:end] = b"\1" * (end - start)
    for candidate in CANDIDATE.finditer(text):
        if is_allowed(candidate[0]):
            continue
        for kind, (chars, bits) in CLASSES.items():
            for run in chars.finditer(text, *candidate.span()):
                if not any(c.isdigit() for c in run[0]):
                    continue
                for start, end in dense_spans(run[0], bits):
                    span = (run.start() + start, run.start() + end)
                    if taken.find(1, *span) < 0:
                        taken[span[0] : span[1]] = b"\1" * (end - start)
                        found.append((kind, *span))
    return found


def written(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2])))


def _scan(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        base = base_spans(text or "")
        more = entropy_spans(text or "", base)
        n = Counter(kind for kind, _, _ in base)
        digest = hashlib.sha256(written(base).encode()).hexdigest()
        rows.append((n["assign"], n["access"], n["hex"], len(more), digest, written(base + more)))
    return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "n_entropy", "base_sha256", "spans"])


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Find credentials in every text.

    Returns the input's columns plus counts by kind, ``spans`` (``kind:start:end`` by start, in code points,
    comma-joined) and ``base_sha256`` (a digest of the spans of fixed patterns). Assignments such as
    ``password=...``, access keys and long hexadecimal runs match fixed patterns. Other strings are found by
    sliding-window entropy, judged for each character class apart, less UUIDs, numbers, and names made of
    words. A null or empty text has no spans. Rows are independent: repeated rows get equal results.
    """
    fields = ("n_assign", "n_access", "n_hex", "n_entropy", "base_sha256", "spans")
    scan = F.pandas_udf(_scan, "n_assign long, n_access long, n_hex long, n_entropy long, base_sha256 string, spans string")
    rows = carry(docs, text=F.col(text_col)).select("_row", scan("text").alias("s"))
    return restore(rows, **{f: F.col(f"s.{f}") for f in fields})


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: number of fixed-pattern finds by kind, their digest, and all spans."""
    return find_secrets(docs.select("doc_id", "text")).drop("text", "n_entropy")
