"""Text jobs against brute force and small tables with nulls, empty texts, copies and clashing column names."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyflow.llm import contamination, credentials, html_text, language, lines, mixing, near_duplicates, quality, revisits, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, size string, _row long"
RANDOM = random.Random(4)
VOCABULARY = ["".join(RANDOM.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(RANDOM.randint(2, 9))) for _ in range(800)]


def prose(n, seed):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


def changed(text, share, seed):
    r = random.Random(seed)
    return " ".join(w + "x" if r.random() < share else w for w in text.split(" "))


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: prose, copies, near copies, shared lines, and odd rows."""
    base = [prose(120, s) for s in range(12)]
    near = [changed(base[i % 3], share, 100 + i) for i, share in enumerate([0.01, 0.02, 0.03, 0.05] * 6)]
    line = "Shared Notice " + prose(8, 999)
    shared = [f"{prose(30, 200 + i)}\n {line.upper() if i % 2 else line}\t\n{line}" for i in range(6)]
    odd = [None, "", "  \n ", "one two", "One  TWO", "É" * 50, "x" * 30_000, prose(30, 1) + " " + prose(30, 1)]
    return base + base[:3] + near + shared + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "en", "fr"][i % 3], [None, "a", "b", "a"][i % 4], "clash", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def shingle_set(text):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = [shingle_set(t) for t in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def test_shared_lines_equal_plain_loop(docs, texts):
    key = lambda l: re.sub("[A-Z]", lambda m: m[0].lower(), l.strip(" \t\n\x0b\f\r"))
    holders = defaultdict(set)
    for i, t in enumerate(texts):
        for l in (t or "").split("\n"):
            holders[key(l)].add(i)
    gone = {k: max(v) for k, v in holders.items() if len(k) >= 40 and len(v) >= 5}
    assert gone
    for r in lines.shared_line_report(docs).collect():
        whole = (texts[r.doc_id] or "").split("\n")
        kept = [l for l in whole if gone.get(key(l), r.doc_id) == r.doc_id]
        digest = hashlib.sha256("\n".join(kept).encode()).hexdigest()
        assert (r.n_lines, r.n_dropped, r.kept_sha256) == (len(whole), len(whole) - len(kept), digest)


def test_long_texts_and_repeated_ids_lose_their_own_shared_lines(spark):
    shared = [f"a line that all of these documents hold, number {i}" for i in range(20_000)]
    whole = ["first", *[part for i, line in enumerate(shared) for part in (line, f"own {i}")]]
    rows = [(i, "\n".join(whole)) for i in range(5)] + [(2, f"own\n{shared[7]}"), (2, f"own\n{shared[7]}"), (None, shared[7])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or -1, r.n_lines, r.n_dropped, r.text) for r in lines.drop_shared_lines(table).collect() if r.doc_id != 0)
    own = "\n".join(["first", *[f"own {i}" for i in range(20_000)]])
    assert got == sorted([
        (-1, 1, 0, shared[7]), (1, 40_001, 20_000, own), (2, 40_001, 20_000, own), (3, 40_001, 20_000, own), (4, 40_001, 0, "\n".join(whole)),
        (2, 2, 1, "own"), (2, 2, 1, "own"),
    ])


def test_mix_comes_near_targets(docs):
    rows = mixing.source_mix_report(docs).collect()
    assert sorted(rows) == sorted(mixing.source_mix_report(docs.repartition(5)).collect())
    taken, target, largest = Counter(), {}, Counter()
    for r in rows:
        source = (r.source_size, r.target)
        taken[source] += r.taken
        target[source] = r.target
        largest[source] = max(largest[source], r.size)
        assert 0 <= r.taken <= 2 * r.size
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in rows))


def test_targets_stop_at_twice_the_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 100)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes, (5, 2, 1), 1.5, 2).collect()}
    # 465 words in all; "a" stops at 20, and of the weights 2, 1, 5 the last stops at 200.
    assert got == pytest.approx({"a": 20, "b": (465 - 220) * 2 / 3, "c": (465 - 220) / 3, None: 200})


def test_longer_documents_are_likelier_and_keep_the_target(spark):
    """Shares taken against rates found by bisection: min(2, level * length class ** power) copies that give the target."""
    sizes = {i: [3, 40, 700][i % 3] for i in range(6_000)}
    table = spark.createDataFrame([(i, "w " * n, "a") for i, n in sizes.items()], "doc_id long, text string, source string")
    rows = mixing.mix_sources(table, share=0.9).select("doc_id", "copies", "target").collect()
    assert sum(r.copies * sizes[r.doc_id] for r in rows) == pytest.approx(rows[0].target, abs=700)
    words = Counter()
    for n in sizes.values():
        words[n] += n
    likelier = {n: 2 ** (mixing.LENGTH_POWER * int(math.log2(n))) for n in words}
    low, high = 0.0, 10.0
    for _ in range(60):
        level = (low + high) / 2
        low, high = (level, high) if sum(w * min(2, level * likelier[n]) for n, w in words.items()) < rows[0].target else (low, level)
    for n in words:
        copies = [r.copies for r in rows if sizes[r.doc_id] == n]
        assert sum(copies) / len(copies) == pytest.approx(min(2, level * likelier[n]), abs=0.04)


def test_quality_counts_equal_plain_loop(spark, docs, texts):
    labels = spark.createDataFrame([(0, 1), (0, 0), (1, None), (None, 1)], "doc_id long, quality int")
    for r in quality.quality_report(docs, labels).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^ \t-\r]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        full = [l for l in text.split("\n") if l.strip(" \t\n\x0b\f\r")]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert r.kept != r.base_failed  # four labels certify no cutoff


def test_binomial_tail(spark):
    cases = [(100, 0), (100, 3), (2000, 5), (2000, 19), (2000, 20)]
    df = spark.createDataFrame(cases, "n long, k long")
    for r in df.select("n", "k", quality.binomial_tail(F.col("n"), F.col("k"), 0.01).alias("p")).collect():
        exact = sum(math.comb(r.n, j) * 0.01**j * 0.99 ** (r.n - j) for j in range(r.k + 1))
        assert r.p == pytest.approx(exact if r.k < r.n * 0.01 else 1)


def test_secrets(spark):
    # Credentials made up for this test.
    rows = [
        (1, 'x password = "abc123def" y'), (2, "AKIA" + "B7" * 8), (3, "é" + "0a" * 12), (4, None), (5, "token=abc secret=token: abcdefg"),
        (6, "id 123e4567-e89b-12d3-a456-426614174000"), (7, "key Zk8qW3xT9vLp2RmY6nBc4HsD end"),
    ]
    got = {r.doc_id: r.spans for r in credentials.secret_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: "assign:2:23", 2: "access:0:20", 3: "hex:1:25", 4: "", 5: "", 6: "", 7: "entropy_mixed:4:28"}


def test_only_names_made_of_words_are_allowed():
    # Keys made up for this test.
    for key in ("kQzWdT4mRbXs7HnLpYvC2gJe", "pRtKwq81ZnbVxd3LmhGyc92TfsJ"):
        assert [kind for kind, _, _ in credentials.entropy_spans(f"key {key} end", [])] == ["entropy_mixed"]
    assert credentials.entropy_spans("see docs/chapter12/figure_of-section4 or some/long_path-to/words2024", []) == []
    # Long runs of one character take no longer than other text.
    assert credentials.entropy_spans("A" * 5_000 + "1a " + "-" * 5_000 + "1a", []) == []


def test_window_entropy_equals_direct_sum():
    run = "aaaaaaaaaaaaaaaaaaaaZk8qW3xT9vLp2RmY6nBc4HsDaaaaaaaaaaaaaaaaaaaaaaa"
    entropy = lambda w: -sum(c / 20 * math.log2(c / 20) for c in Counter(w).values())
    dense = {i + k for i in range(len(run) - 19) if entropy(run[i : i + 20]) >= 3.8 for k in range(20)}
    assert {i for a, b in credentials.dense_spans(run, 3.8) for i in range(a, b)} == dense


def test_main_text(spark):
    page = (
        "<html><head><title>T</title></head><body><nav>Menu</nav><div class='cookie-notice'>Ok?</div><article><h1>Head &amp; line</h1>"
        "<p>One <b>t</b>wo\n three<br>four<script>x('</p>')</script><aside>no</aside><div id=comments>hm</div></article><footer>f</footer>"
    )
    plain = "<body><div>Site name</div><p>{}</p><div>All rights</div></body>"
    rows = [(1, "http://a.b/x/1", page), (2, "http://c.d/x/1", plain.format("first")), (3, "http://c.d/x/2", plain.format("second")), (4, None, None)]
    got = {r.page_id: r.text for r in html_text.main_text_report(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "Head & line One two three four", 2: "first", 3: "second", 4: ""}


def test_article_tags_around_comments_mark_no_article(spark):
    page = "<!-- <main> --><div>Site name</div><div>{}</div><article class='comment-body'>Nice</article>"
    rows = [(i, f"http://a.b/x/{i}", page.format(text)) for i, text in enumerate(["first", "second"])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in html_text.main_text_report(pages).collect()} == {0: "first", 1: "second"}


def test_only_the_hidden_attribute_hides():
    page = "<div style='overflow:hidden'><article aria-hidden=\"false\" data-id='menu' title='a hidden id=nav'>Text</article></div><p hidden>no</p><p class=menu>no</p>"
    assert list(html_text.blocks(page)) == [("Text", True)]


def test_leaks(spark):
    items = [(i, prose(30, 500 + i) + ". " + prose(6, 600 + i) + ".") for i in range(20)] + [(99, None), (98, "too short")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = [(i, f"{prose(90, i)} {changed(items[i][1], 0.1, i)} {prose(50, i + 50)}") for i in range(10)] + [(i, prose(150, 900 + i)) for i in range(10, 30)]
    docs = spark.createDataFrame(rows + [(30, None), (31, "")], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contamination.leak_report(docs, benchmark).collect()} == {(i, i) for i in range(10)}


def test_exact_copies_are_found_in_a_large_benchmark(spark):
    r = random.Random(6)
    items = [(i, " ".join(f"word{r.randrange(20_000)}" for _ in range(30))) for i in range(5_000)]
    benchmark, docs = spark.createDataFrame(items, "item_id long, text string"), spark.createDataFrame(items[::25], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contamination.leak_report(docs, benchmark).collect()} == {(i, i) for i, _ in items[::25]}


def test_short_item_of_common_words_is_found_among_words_no_item_has(spark):
    item = "which of these rivers is the longest one"
    others = [(i, " ".join(sorted(item.split(), reverse=True)) + " " + prose(40, i)) for i in range(1, 60)]
    docs = spark.createDataFrame([(0, f"{prose(40, 700)} {item} {prose(40, 701)}"), *others], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, item)], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in contamination.leak_report(docs, benchmark).collect()] == [(0, 5)]


def test_revisits_equal_plain_search(spark):
    r = random.Random(8)
    rows = []
    for i in range(300):
        kind = r.choice(["response", "revisit"])
        url = r.choice(["http://www.a.org/x/", "https://a.org/x#top", "http://a.org/y?utm_source=z"])
        rows.append((i, url, r.randrange(100), kind, {"etag": r.choice("ab"), "date": str(i)}, None, f"body {i}"))
    rows.append((900, None, None, "revisit", None, None, None))
    records = spark.createDataFrame(rows, "record_id long, url string, at long, kind string, headers map<string,string>, digest string, body string")
    got = {x.record_id: x for x in revisits.resolve_revisits(records.withColumn("crawled_at", F.timestamp_seconds("at"))).collect()}
    page = lambda u: "y" if "y" in u else "x"
    for i, url, at, kind, headers, _, _ in rows[:-1]:
        if kind == "revisit":
            earlier = [(t, j, h) for j, u, t, k, h, _, _ in rows[:-1] if k == "response" and page(u) == page(url) and t < at]
            best = max(earlier, key=lambda e: e[:2], default=None)
            status = "missing" if not best else "resolved" if best[2]["etag"] == headers["etag"] else "mismatch"
            assert (got[i].response_id, got[i].status) == (best and best[1], status)
            assert got[i].body == (f"body {best[1]}" if status == "resolved" else None)
            assert status != "resolved" or got[i].headers["date"] == headers["date"]
    assert got[900].status == "missing"


def test_classifiers_on_held_out_documents(spark):
    folder = os.environ["TEST_DATA_DIR"] + "/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    named = language.language_report(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    assert named.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    judged = toxicity.toxicity_report(docs, labels).join(labels, "doc_id").where("held_out").groupBy("toxic", "predicted").count()
    n = Counter({(r.toxic, r.predicted): r["count"] for r in judged.collect()})
    # About 300 toxic texts to learn from find over half of the others; 1,400 find 95 %.
    assert n[1, 1] > 0.5 * (n[1, 1] + n[1, 0]) and n[0, 1] < 0.01 * (n[0, 1] + n[0, 0])


def test_empty_tables_and_odd_rows(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for table, n in ((docs.limit(0), 0), (docs, docs.count())):
        assert len(near_duplicates.near_duplicate_groups(table).collect()) == n
        assert len(lines.drop_shared_lines(table).collect()) == n
        assert len(mixing.mix_sources(table).collect()) == n
        assert len(quality.apply_quality_rules(table, labels).collect()) == n
        assert len(credentials.find_secrets(table).collect()) == n
        assert len(contamination.find_leaks(table, benchmark).collect()) == n
        assert {r.score for r in toxicity.score_toxicity(table, toxicity.fit_toxicity(table, labels)).collect()} <= {0.0}
        assert len(language.identify_languages(table, language.fit_languages(table)).collect()) == n
