"""Pages, documents and columns that text jobs must not lose."""

import random
import time

import numpy as np
import pytest

import corpus_pipeline
from tallyflow.llm import contamination, credentials, html_text

ARTICLE = "<article><p>The text.</p></article>"


@pytest.mark.parametrize("page", [
    "<article/class='x'><p>The text.</p></article>",
    f"<div class='site has-sidebar'>{ARTICLE}</div>",
    f"<div class='sticky-header'>{ARTICLE}</div>",
    f"<div class='no-comments'>{ARTICLE}</div>",
    f"<div class='header-wide'><ul><li>Menu</li></ul>{ARTICLE}</div>",
    f"<div title=it's>{ARTICLE}</div><footer>don't</footer>",
    f"<div it's>{ARTICLE}</div>",
    f"<nav>Menu</nav>{ARTICLE}<div id='comments'><article>Nice</article></div><div class='share-buttons'>Share</div>",
])
def test_articles_stay(spark, page):
    rows = spark.createDataFrame([(1, "http://a.b/x", page), (1, "http://a.b/x", page)], "page_id long, url string, html string")
    assert [r.text for r in html_text.main_text_report(rows).collect()] == ["The text."] * 2


def test_unmarked_pages_are_compared_with_their_neighbours(spark):
    # Made-up sites: each section has a menu of its own, which the host's first and last pages don't have.
    rows = [(10 * s + i, f"http://a.b/{s}/{i}", f"<p>Menu {s}</p><p>Text {s} {i}</p><p>Imprint</p>") for s in range(5) for i in range(4)]
    rows += [(100, "http://a.b/2/1b", rows[9][2]), (101, "http://lone.b/", "<p>Only</p>"), (102, None, None), (103, "http://a.b/3/9", "")]
    got = {r.page_id: r.text for r in html_text.main_text_report(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {10 * s + i: f"Text {s} {i}" for s in range(5) for i in range(4)} | {100: "Text 2 1", 101: "Only", 102: "", 103: ""}
    assert html_text.main_text_report(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_alignment_in_parts_is_as_long_as_in_one_table(monkeypatch):
    r = np.random.default_rng(4)
    for _ in range(50):
        a, b = (r.integers(0, 6, r.integers(0, 60)) for _ in range(2))
        monkeypatch.setattr(html_text, "CELLS", 10**9)
        whole = html_text._aligned(a, b, 0)
        monkeypatch.setattr(html_text, "CELLS", 20)
        parts = html_text._aligned(a, b, 0)
        rest = iter(b.tolist())
        assert len(parts) == len(whole) and all(a[i] in rest for i in parts)


def test_short_items_are_found_by_their_exact_words(spark):
    benchmark = spark.createDataFrame([(1, "What is a quark?"), (2, "..."), (3, None)], "item_id long, text string")
    docs = spark.createDataFrame([(1, "He asked: what is a quark? Then left."), (2, "What a quark is."), (3, None), (4, "a quark? What is")], "doc_id long, text string")
    assert [(r.doc_id, r.item_id) for r in contamination.leak_report(docs, benchmark).collect()] == [(1, 1)]


def test_secrets_take_time_in_proportion_to_the_text():
    r = random.Random(3)
    text = "".join(r.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=1_600_000))

    def seconds(n):
        began = time.process_time()
        assert credentials.entropy_spans(text[:n], [])
        return time.process_time() - began

    assert seconds(1_600_000) < 8 * seconds(400_000)


def test_pipeline_keeps_columns_of_the_user(spark, scratch):
    words = ["".join(random.Random(i).choices("abcdefghijkl", k=6)) for i in range(500)]
    r = random.Random(1)
    rows = [(i, " ".join(r.choices(words, k=60)), "a", 7, "mine", -1, "held", i) for i in range(40)]
    schema = "doc_id long, text string, source string, n_lines int, score string, size int, copy string, `odd.name` long"
    spark.createDataFrame(rows + [(99, None, None, 7, "mine", -1, "held", 99)], schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, rows[5][1])], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    mix = corpus_pipeline.run(spark, scratch)
    assert mix.columns == ["doc_id", "text", "source", "n_lines", "score", "size", "copy", "odd.name"]
    got = mix.collect()
    assert {tuple(r) for r in got} <= set(rows) and {r.doc_id for r in got} == set(range(40)) - {5}


def test_pages_that_mark_an_article_are_compared_too(spark):
    page = "<p>All offers</p><article><p>Text {0}.</p><p>Said by both.</p></article><p>Only here {0}</p>"
    rows = [(n, f"http://a.example/news/{n}", page.format(n)) for n in range(3)]
    got = html_text.main_text_report(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {(r.page_id, r.text, r.n_shared) for r in got} == {(n, f"Text {n}. Said by both.", 2) for n in range(3)}


def test_words_outside_the_benchmark_are_looked_at_once(monkeypatch):
    lookup = contamination._Lookup({"quark": 0})
    size = len(lookup)
    assert lookup.numbers("(Quark) other other").tolist() == [0, -1, -1] and lookup.get("(quark)") == 0 and lookup.get("other") == -1
    monkeypatch.setattr(contamination, "KNOWN_WORDS", size)
    assert lookup.numbers("more [quark]").tolist() == [-1, 0] and len(lookup) == size + 2


def test_only_passages_with_enough_of_an_items_words_are_compared_with_items():
    items = contamination._items([(1, "one two three four five six seven eight")])
    shares = np.full((8, 1), 0.125, np.float32)
    index = contamination.LeakIndex(items, shares, shares[:, 0])
    text = np.full(2000, -1)
    text[1000:1008] = range(8)
    assert index.search(text, 0.35, 0.7) == [(1, 1.0, 1.0)]
    text[1000:1008], text[::16], index.shares = -1, 3, None
    assert index.search(text, 0.35, 0.7) == []
