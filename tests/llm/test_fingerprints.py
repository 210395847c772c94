"""SimHash fingerprints and their groups against plain loops."""

import random
import re

import numpy as np
import pytest
import xxhash

from tallyflow.llm import fingerprints


def plain(text):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "a", "A  b", "É x\ty  Zz\nq w É x Y", "x" * 50_000, "one two three " * 30_000])
def test_fingerprint_equals_plain_loop(text):
    assert fingerprints.fingerprint(text) == plain(text)


@pytest.mark.parametrize("groups", [3, 4, 6])
def test_fingerprints_three_bits_apart_share_a_cell(groups):
    r = random.Random(groups)
    for _ in range(2000):
        one = r.choice([0, 2**64 - 1, r.getrandbits(64), r.getrandbits(64)])
        other = one
        for bit in r.sample(range(64), r.randint(0, 3)):
            other ^= 1 << bit
        a, b = fingerprints.grid_cells(np.array([one, other], np.uint64), groups)
        assert set(a[a != 0]) & set(b[b != 0])


def test_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK", 8)  # so that cells are split
    r = random.Random(5)
    words = ["".join(r.choices("abcdefghij", k=5)) for _ in range(300)]
    texts = [" ".join(r.choices(words, k=40)) for _ in range(20)] + [None, "", "one", "One", " one\n"]
    long = r.choices(words, k=3000)
    for _ in range(60):  # near copies, most of them a few bits apart
        copy = list(long)
        for at in r.sample(range(3000), 4):
            copy[at] = r.choice(words)
        texts.append(" ".join(copy))
    prints = [plain(t) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert max(map(group.count, group)) > 20
    docs = spark.createDataFrame([(i, t, 7, "clash") for i, t in enumerate(texts)], "doc_id long, text string, print long, cell string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in fingerprints.fingerprint_groups(docs).collect()}
    assert got == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (None, "lone text")], "doc_id long, text string")
    got = sorted((r.component_id or 0, r.doc_id or 0) for r in fingerprints.fingerprint_groups(docs).collect())
    assert got == [(0, 0), (4, 0), (4, 4), (4, 4)]
    assert fingerprints.fingerprint_groups(docs.limit(0)).collect() == []
