"""Hard negatives against a plain comparison of all vectors."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ledgerflow.llm import hard_negatives as module
from ledgerflow.llm.hard_negatives import hard_negatives, hilbert_distance, score_bounds, whole_numbers

SCHEMA = "vec_id long, label int, vector array<long>, is_anchor boolean, block string"


def plain_hard_negatives(rows: list[tuple]) -> Counter:
    rows, found = [row for row in rows if None not in row[:4] and row[2] and None not in row[2]], Counter()

    def score(a, b):
        return sum(x * y for x, y in zip(a, b))

    for anchor_id, label, vector, is_anchor, _ in rows:
        if not is_anchor:
            continue
        others = sorted((-score(vector, v), i, of) for i, of, v, *_ in rows if i != anchor_id and len(v) == len(vector))
        for best, positive_id, _ in [other for other in others if other[2] == label][:5]:
            near = [(-s, i) for s, i, of in others if of != label and 30 * -best <= 100 * -s <= 90 * -best][:10]
            found.update((anchor_id, positive_id, rank, i, -best, s) for rank, (s, i) in enumerate(near, 1))
    return found


def test_every_block_that_matters_is_read(spark, monkeypatch):
    for name, value in {"BLOCK": 16, "READ": 2, "GROUP": 3, "BOUNDS": 5}.items():
        monkeypatch.setattr(module, name, value)
    random = np.random.default_rng(1)
    centres = random.normal(size=(4, 6)) * 60
    rows = [(i, i % 4, (centres[(i + (i % 7 == 0)) % 4] + random.normal(size=6) * 25).astype(int).tolist(), i % 20 == 0, "clash")
            for i in range(400)]
    rows += [(1000 + i, i % 2, rows[20][2], i == 0, None) for i in range(60)]  # one vector many times
    rows += [rows[40], rows[41], (2000, 1, [5, 5], True, ""), (2001, 1, [6, 5], False, ""), (2002, 2, [3, 3], False, "")]
    rows += [(None, 1, [1] * 6, True, ""), (3000, None, [1] * 6, True, ""), (3001, 1, None, True, ""), (3002, 1, [], True, ""),
             (3003, 1, [1, None, 1, 1, 1, 1], True, ""), (3004, 1, [0] * 6, True, ""), (3005, 1, [1] * 6, None, "")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = Counter(map(tuple, hard_negatives(table).collect()))
    assert found == plain_hard_negatives(rows) and len(found) > 500
    assert hard_negatives(table.limit(0)).collect() == []


def test_the_curve_visits_neighbours():
    cube = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    distance = hilbert_distance(cube, 3)
    assert sorted(distance) == list(range(512))
    assert set(np.abs(np.diff(cube[np.argsort(distance)], axis=0)).sum(axis=1)) == {1}


def test_bounds_hold_for_every_vector_between():
    random = np.random.default_rng(2)
    a, b = random.integers(-9, 9, (2, 50, 7))
    least, most = score_bounds(a.min(axis=0), a.max(axis=0), b.min(axis=0)[None], b.max(axis=0)[None])
    assert least[0] <= (a @ b.T).min() and (a @ b.T).max() <= most[0]


def test_rounding_down(spark):
    row = spark.createDataFrame([([0.5, -0.001, float("nan"), float("inf"), None],)], "v array<float>")
    assert row.select(whole_numbers(F.col("v"), 256)).first()[0] == [128, -1, None, None, None]
