"""Similarity groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.bitmaps import rows_in, rows_likely_in
from ledgerflow.llm.jaccard_join import often_listed, part_keys, similar_sets, similar_texts
from ledgerflow.llm.shingles import WordCodes, shingle_set
from ledgerflow.sources.tables import read_table


def runs(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def expected(rows: list[tuple], width: int, percent: int) -> list[tuple]:
    sets = [runs(text, width) for _, text in rows]
    parent = list(range(len(rows)))

    def top(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for a in range(len(rows)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                parent[top(a)] = top(b)
    ids: dict[int, list] = {}
    for i, (doc_id, _) in enumerate(rows):
        ids.setdefault(top(i), []).append(doc_id)
    smallest = {root: min((i for i in group if i is not None), default=None) for root, group in ids.items()}
    return sorted(((doc_id, len(sets[i]), smallest[top(i)]) for i, (doc_id, _) in enumerate(rows)), key=str)


def edited(words: list[str], changes: int, rng: random.Random) -> str:
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts of all sizes with chains of edited copies, a passage that
    many share, and odd rows."""
    rng = random.Random(5)
    texts = [None, "", " \n", "one", "ONE", "one two", "one  two", "a b c", "A b\tc", "a b c d"]
    passage = [f"p{i}" for i in range(60)]
    for size in (4, 7, 12, 20, 35, 60, 90, 150, 400, 1500):
        for _ in range(4):
            words = [f"w{rng.randrange(5000)}" for _ in range(size)]
            texts.append(" ".join(words + passage * (rng.random() < 0.5)))
            for _ in range(6):
                words = edited(words, rng.randrange(1 + size // 40), rng).split(" ")
                texts += [" ".join(words)] * rng.choice((1, 1, 3))
    ids = rng.sample(range(10_000), len(texts))
    return list(zip(ids, texts)) + [(None, "null id"), (None, "one two"), (ids[3], texts[3]), (ids[4], texts[30])]


@pytest.mark.parametrize("width, percent, block", [(3, 90, 800), (1, 80, 1_000_000)])
def test_groups_equal_those_of_all_pairs(spark, rows, width, percent, block):
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS set_id")
    found = similar_texts(docs, width, percent, block)
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows, width, percent)


def test_groups_of_the_small_table(spark, sf_small):
    docs = read_table(spark, sf_small, "documents").select("doc_id", "text")
    rows = [tuple(row) for row in docs.collect()]
    for width, percent in ((3, 90), (5, 80)):
        assert sorted(map(tuple, similar_texts(docs, width, percent).collect()), key=str) == expected(rows, width, percent)


def test_empty_table(spark):
    assert similar_texts(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("percent", [80, 90, 97])
def test_similar_sets_share_a_key(percent):
    rng, codes = random.Random(1), WordCodes()
    for size in list(range(3, 60)) * 3 + [100, 300, 1000, 5000]:
        words = [f"w{i}" for i in range(size)]
        other = words[(100 - percent) * size // 100:]
        rng.shuffle(words)
        a, b = (shingle_set(" ".join(w), 1, codes) for w in (words, other))
        assert set(part_keys(a, percent)) & set(part_keys(b, percent)) or len(a) == len(b)


def test_sets_half_alike_rarely_share_a_key():
    """Otherwise most of a large table is one family, whose texts are copied to many blocks."""
    rng, shared = np.random.default_rng(2), 0
    for _ in range(100):
        hashes = rng.integers(1 << 63, size=500, dtype=np.uint64)
        a, b = (part_keys(np.sort(own), 80) for own in (hashes[:350], hashes[150:]))  # 200 of 500 in common
        assert len(a) < 60
        shared += bool(set(a) & set(b))
    assert 0 < shared < 90


def test_rows_by_bitmap(spark):
    numbers = [-70_000, -1, 0, 1, 7, 8, 32_768, 32_769, 5 << 33, (5 << 33) + 9]
    rows = spark.createDataFrame([(n + d,) for n in numbers for d in (0, 2)] + [(None,)], "n long")
    wanted = spark.createDataFrame([(n,) for n in numbers + [7, None]], "n long")
    expected = sorted(n + d for n in numbers for d in (0, 2) if n + d in numbers)
    assert sorted(row.n for row in rows_in(rows, F.col("n"), wanted).collect()) == expected
    likely = [row.n for row in rows_likely_in(rows, "n", wanted).collect()]
    assert {None, *numbers} <= set(likely)


def test_search_of_lists_finds_the_first_number_that_occurs_often_enough():
    """Lists of very different lengths, so that some are merged and others probed."""
    rng = random.Random(7)
    for _ in range(300):
        filed = [rng.randrange(3) for _ in range(40)]
        postings = []
        for _ in range(rng.randrange(1, 25)):
            numbers = [n for n in range(40) if rng.random() < rng.choice((0.1, 0.6, 0.95))] or [0]
            postings.append({group: own for group in range(3) if (own := [n for n in numbers if filed[n] == group])})
        needs = [rng.randrange(len(postings) // 2 + 1, len(postings) + 2) for _ in filed]
        counts = [sum(n in own for posting in postings for own in posting.values()) for n in range(40)]
        often = [n for n in range(40) if counts[n] >= needs[n]]
        assert often_listed(postings, min(needs), needs.__getitem__, filed) == (often[0] if often else None)


def test_block_search_links_sets_across_sides():
    sets = [shingle_set(text, 1, WordCodes()) for text in ("a b c d e", "a b c d e f", "x y z")]
    for sides in ([0, 0, 0], [1, 2, 2]):
        assert similar_sets(sets, sides, 80) == [(1, 0)]


def test_block_search_connects_what_all_pairs_connect():
    """Variants of a few sets, many of them close to the limit on either side."""
    random = np.random.default_rng(4)
    bases = random.choice(1 << 40, (3, 60), replace=False).astype(np.uint64)
    sets = []
    for _ in range(250):
        own = bases[random.integers(3)].copy()
        changed = random.integers(0, 12)
        own[random.permutation(60)[:changed]] = random.integers(1 << 40, 1 << 41, changed) // 7 * 7
        sets.append(np.unique(own[:random.integers(50, 61)]))

    def components(links):
        group = list(range(len(sets)))
        for a, b in links:
            group = [group[a] if g == group[b] else g for g in group]
        return {frozenset(i for i, g in enumerate(group) if g == name) for name in group}

    for percent in (80, 90):
        pairs = [(a, b) for a in range(len(sets)) for b in range(a)
                 if 100 * len(np.intersect1d(sets[a], sets[b])) >= percent * len(np.union1d(sets[a], sets[b]))]
        assert components(similar_sets(sets, [0] * len(sets), percent)) == components(pairs)
