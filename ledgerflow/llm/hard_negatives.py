"""Hard negatives: vectors of another label that score close to an anchor's
own best matches, but safely below them.

Vectors lie in blocks along a Hilbert curve, each with the least and greatest
value of every dimension.  Interval arithmetic on these bounds tells which
scores a block can hold for an anchor, so only blocks that can matter are read.
The bounds never exclude a match; every result is exact."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored

#: Vectors in a block, blocks read at once, anchors that share their reads, and
#: blocks whose bounds are compared at once.
BLOCK, READ, GROUP, BOUNDS = 2048, 16, 1024, 4096
#: The curve runs through the dimensions that vary most, with so many bits each;
#: they are chosen on so many vectors.  Results don't depend on the choice.
CURVE_DIMENSIONS, CURVE_BITS, FITTED_ON = 8, 7, 2000
NO_LIMIT = 1 << 62
BLOCKS = ("block long, length int, low array<long>, high array<long>, "
          "ids binary, labels binary, anchors binary, vectors binary")
ASKED = "anchor long, length int, anchor_id long, label long, vector binary, lows array<long>, highs array<long>"


def hilbert_distance(points: np.ndarray, bits: int) -> np.ndarray:
    """Distance along a Hilbert curve of points (one per row) whose coordinates
    have ``bits`` bits."""
    axes = [points[:, i].astype(np.int64) for i in range(points.shape[1])]
    for bit in range(bits - 1, 0, -1):  # undo the turns of the curve, largest cubes first
        below = (1 << bit) - 1
        for i, axis in enumerate(axes):
            upper = (axis >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] = axes[0] ^ np.where(upper, below, swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flips = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, 0, -1) if axes else ():
        flips ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    distance = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            distance = distance << 1 | ((axis ^ flips) >> bit & 1)
    return distance


def curve_place(vector: Column, sample: list[list[int]]) -> Column:
    """Where vectors lie on a curve fitted to a sample of them."""
    longest = max(map(len, sample), default=0)
    known = np.array([vector for vector in sample if len(vector) == longest], float)
    chosen = np.argsort(-known.std(axis=0), kind="stable")[:CURVE_DIMENSIONS] if longest else []
    edges = [np.quantile(known[:, i], np.arange(1, 1 << CURVE_BITS) / (1 << CURVE_BITS)) for i in chosen]

    @F.pandas_udf("long")
    def place(vectors: pd.Series) -> pd.Series:
        points = np.zeros((len(vectors), len(chosen)), np.int64)
        same = np.flatnonzero(vectors.map(len) == longest)
        if longest and len(same):
            values = np.stack(vectors.iloc[same])
            for i, (dimension, edge) in enumerate(zip(chosen, edges)):
                points[same, i] = np.searchsorted(edge, values[:, dimension])
        return pd.Series(hilbert_distance(points, CURVE_BITS))

    return place(vector)


def whole_numbers(vector: Column, scale: int) -> Column:
    """A vector's components times ``scale``, rounded down; null where one isn't
    finite."""

    def rounded(x: Column) -> Column:
        return F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * scale))

    return F.transform(vector, rounded)


def inner(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two matrices of whole numbers."""
    largest = np.abs(a).max(initial=0).astype(float) * np.abs(b).max(initial=0) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < 2 ** 53 else a @ b.T


def score_bounds(a_low: np.ndarray, a_high: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of any vector between ``a_low`` and
    ``a_high`` with any between ``low`` and ``high`` (one pair per row)."""
    corners = np.stack([a_low * low, a_low * high, a_high * low, a_high * high])
    return corners.min(axis=0).sum(axis=-1), corners.max(axis=0).sum(axis=-1)


def _numbers(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(data, kind)


def _matrix(rows: pd.Series, length: int) -> np.ndarray:
    return _numbers(b"".join(rows)).reshape(-1, length)


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        rows = []
        for length, part in batch.groupby(batch["vector"].map(len)):
            for start in range(0, len(part), BLOCK):
                block = part.iloc[start:start + BLOCK]
                vectors = np.stack(block["vector"]).astype(np.int64)
                rows.append((number, length, vectors.min(axis=0), vectors.max(axis=0), *(
                    values.tobytes() for values in (block["vec_id"].to_numpy(np.int64), block["label"].to_numpy(np.int64),
                                                    block["is_anchor"].to_numpy(bool), vectors))))
                number += 1
        yield pd.DataFrame(rows, columns=[field.split()[0] for field in BLOCKS.split(", ")])


def _anchors(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """The anchors of each block, with a first limit for their matches: the score
    of the k-th best in their own block."""
    for batch in batches:
        rows = []
        for block in batch.itertuples():
            ids, labels = _numbers(block.ids), _numbers(block.labels)
            vectors = _numbers(block.vectors).reshape(-1, block.length)
            for i in np.flatnonzero(_numbers(block.anchors, bool)):
                own = np.flatnonzero((labels == labels[i]) & (ids != ids[i]))
                scores = np.sort(inner(vectors[own], vectors[i:i + 1])[:, 0])
                limit = scores[-k] if len(scores) >= k else -NO_LIMIT
                rows.append((block.block * BLOCK + i, block.length, ids[i], labels[i], vectors[i].tobytes(), [limit], [NO_LIMIT]))
        yield pd.DataFrame(rows, columns=[field.split()[0] for field in ASKED.split(", ")])


def _box(group: pd.DataFrame) -> pd.DataFrame:
    """What a group of anchors has in common: bounds of vectors and scores."""
    length = int(group["length"].iloc[0])
    vectors = _matrix(group["vector"], length)
    return pd.DataFrame([(group["group"].iloc[0], length, vectors.min(axis=0), vectors.max(axis=0),
                          min(map(min, group["lows"])), max(map(max, group["highs"])))],
                        columns=["group", "length", "low", "high", "least", "most"])


def _needed(boxes: pd.DataFrame, zones: pd.DataFrame) -> pd.DataFrame:
    """The blocks that can hold a score some anchor of the group asks for."""
    pairs = [pd.DataFrame({"group": [], "block": []}, dtype="int64")]
    for length, mine in zones.groupby("length"):
        low, high = np.stack(mine["low"]), np.stack(mine["high"])
        for box in boxes[boxes["length"] == length].itertuples():
            least, most = score_bounds(box.low, box.high, low, high)
            pairs.append(pd.DataFrame({"group": box.group, "block": mine["block"][(most >= box.least) & (least <= box.most)]}))
    return pd.concat(pairs)


def _search(asked: pd.DataFrame, blocks: pd.DataFrame, same_label: bool, k: int) -> pd.DataFrame:
    """The k best rows of some blocks in each window of each anchor."""
    found: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
    if len(asked) and len(blocks):
        length = int(asked["length"].iloc[0])
        anchors, lows, highs = _matrix(asked["vector"], length), [list(x) for x in asked["lows"]], asked["highs"].tolist()
        labels, own = asked["label"].to_numpy(), asked["anchor_id"].to_numpy()
        for block in blocks.itertuples():
            ids, of_label = _numbers(block.ids), _numbers(block.labels)
            vectors = _numbers(block.vectors).reshape(-1, length)
            least, most = score_bounds(anchors, anchors, block.low, block.high)
            near = [i for i in range(len(asked)) if any(most[i] >= a and least[i] <= b for a, b in zip(lows[i], highs[i]))]
            for i, scores in zip(near, inner(anchors[near], vectors)):
                fits = ((of_label == labels[i]) == same_label) & (ids != own[i])
                for w, (low, high) in enumerate(zip(lows[i], highs[i])):
                    rows = np.flatnonzero(fits & (scores >= low) & (scores <= high))
                    if len(rows):
                        best_ids, best = found.get((i, w), (ids[:0], scores[:0]))
                        best_ids, best = np.append(best_ids, ids[rows]), np.append(best, scores[rows])
                        order = np.lexsort((best_ids, -best))[:k]
                        found[i, w] = best_ids[order], best[order]
                        if len(order) == k:
                            lows[i][w] = best[order[-1]]
    anchor = asked["anchor"].to_numpy()
    return pd.DataFrame([(anchor[i], w, vec_id, score) for (i, w), best in found.items() for vec_id, score in zip(*best)],
                        columns=["anchor", "window", "vec_id", "score"])


def best_in_windows(asked: DataFrame, blocks: DataFrame, same_label: bool, k: int) -> DataFrame:
    """Rows (``anchor``, ``window``, ``rank``, ``vec_id``, ``score``): of the
    vectors with the anchor's label, or with another, the ``k`` best whose score
    is between each pair of its ``lows`` and ``highs``; ties to the smaller id.

    Anchors close on the curve form groups, which read a block together."""
    n_blocks, groups = blocks.count(), ceil(asked.count() / GROUP)
    group = F.lit(0)
    if groups > 1:
        edges = asked.select(F.percentile_approx("anchor", [i / groups for i in range(1, groups)])).first()[0]
        group = F.size(F.filter(F.lit(edges), lambda edge: edge < F.col("anchor")))
    asked = asked.withColumn("group", group.cast("long"))

    def dealt(column: str, parts: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(parts)).alias("part")

    def to_all(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part")

    slices, reads = max(1, ceil(n_blocks / BOUNDS)), max(1, ceil(n_blocks / READ))
    boxes = asked.groupBy("group", "length").applyInPandas(
        _box, "group long, length int, low array<long>, high array<long>, least long, most long")
    zones = blocks.select("block", "length", "low", "high", dealt("block", slices))
    needed = boxes.select("*", to_all(slices)).groupBy("part").cogroup(zones.groupBy("part")).applyInPandas(
        _needed, "group long, block long")
    read = needed.join(blocks.drop("anchors"), "block").select("*", dealt("block", reads))
    keys = ["group", "length", "part"]
    found = asked.select("*", to_all(reads)).groupBy(*keys).cogroup(read.groupBy(*keys)).applyInPandas(
        partial(_search, same_label=same_label, k=k), "anchor long, window int, vec_id long, score long")
    best = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and each of its ``positives`` best matches of the same
    label, the ``negatives`` best rows of other labels that score between ``low``
    and ``high`` percent of the match.

    ``vectors`` has ``vec_id``, ``label`` and ``vector`` (whole numbers) and
    ``is_anchor``.  The score is the inner product; higher comes first, ties go to
    the smaller id.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id`` and both scores; a match without such rows has none.

    Rows with a null in any of the four, or inside the vector, take no part.
    Rows that share an id never match each other, and each anchor among them gets
    rows of its own.  Vectors meet only those of their own length.  Scores must
    stay below 2 ** 62."""
    columns = [F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>"), "is_anchor"]
    whole = F.forall("vector", lambda x: x.isNotNull()) & (F.size("vector") > 0)
    rows = vectors.select(*columns).dropna().where(whole)
    place = curve_place(F.col("vector"), [row.vector for row in rows.select("vector").limit(FITTED_ON).collect()])
    # The id spreads a vector that very many rows share over several ranges.
    order = [F.size("vector"), "_place", F.xxhash64("vec_id")]
    laid = rows.withColumn("_place", place).repartitionByRange(*order).sortWithinPartitions(*order).drop("_place")
    blocks = stored(laid.mapInPandas(_blocks, BLOCKS), "vector_blocks")
    asked = stored(blocks.mapInPandas(partial(_anchors, k=positives), ASKED), "anchors")

    matches = stored(best_in_windows(asked, blocks, True, positives), "positives")
    limits = F.sort_array(F.collect_list(F.struct("rank", F.ceil(F.col("score") * low / 100).alias("low"),
                                                  F.floor(F.col("score") * high / 100).alias("high"))))
    windows = matches.groupBy("anchor").agg(limits.alias("limits")).select(
        "anchor", F.col("limits.low").alias("lows"), F.col("limits.high").alias("highs"))
    asked = stored(asked.drop("lows", "highs").join(windows, "anchor"), "anchors")
    found = best_in_windows(asked, blocks, False, negatives)
    matches = matches.select("anchor", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"),
                             F.col("score").alias("positive_score"))
    return found.join(matches, ["anchor", "window"]).join(asked.select("anchor", "anchor_id"), "anchor").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
