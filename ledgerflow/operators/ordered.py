"""Neighbours in key order without gathering a hot key into one task.

``lead``/``lag`` over ``Window.partitionBy(key)`` sends every row of a key
to one task.  Here the rows of hot keys (see :func:`hot_keys`) are split
into ordered chunks at approximate quantiles of the order column, so a key
holding a third of all rows is spread over many tasks.  Each chunk
computes its neighbours locally; one small row per chunk (its first or
last row, or its minimum) stitches the chunk boundaries together.  Keys
that are not hot form a single chunk and need no stitching.

The rows are stored once first: finding hot keys, their quantiles and the
chunk edges all read that table, not the plan behind it.

Rows with a null order sort last, as in ``asc_nulls_last``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.skew import hot_keys, join_hint
from ledgerflow.session import store_table

CHUNK = "_chunk"
# Rows of a key from which it is split, and quantile chunks per split key.
HOT_MIN_ROWS = 100_000
CHUNKS = 64


def chunk_hot_keys(df: DataFrame, key: str, order: str, hot: DataFrame,
                   chunks: int = CHUNKS, hint: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Add ``_chunk`` (0 for keys that are not hot; for hot keys, how many of
    the key's quantile boundaries lie at or below the row's order, so
    chunks follow the order; ``chunks`` for a null order) and ``_hot``."""
    hint = hint or join_hint(hot)
    probs = [i / chunks for i in range(1, chunks)]
    bounds = (
        df.join(hint(hot.select(key)), key, "left_semi")
        .where(F.col(order).isNotNull())
        .groupBy(key)
        .agg(F.percentile_approx(order, probs, 10_000).alias("_bounds"))
    )
    joined = df.join(hint(bounds), key, "left")
    is_hot = F.col("_bounds").isNotNull()
    chunk = (
        F.when(~is_hot, F.lit(0))
        .when(F.col(order).isNull(), F.lit(chunks))
        .otherwise(F.size(F.filter("_bounds", lambda b: b <= F.col(order))))
    )
    return joined.withColumn(CHUNK, chunk.cast("int")).withColumn("_hot", is_hot).drop("_bounds")


def _ordering(order: str):
    """A struct that sorts like ``order`` ascending with nulls last."""
    return F.struct(F.col(order).isNull().alias("n"), F.col(order).alias("v"))


def neighbour_values(df: DataFrame, key: str, order: str, values: Sequence[str], direction: str = "next",
                     prefix: str | None = None, hot: DataFrame | None = None,
                     min_rows: int = HOT_MIN_ROWS, chunks: int = CHUNKS) -> DataFrame:
    """Add ``<prefix><value>`` for each of ``values``: the value in the next
    (``direction='next'``, like ``lead``) or previous (``'prev'``, like
    ``lag``) row of the same key in ``order``.  ``order`` should be unique
    within a key."""
    if direction not in ("next", "prev"):
        raise ValueError("direction is 'next' or 'prev'")
    prefix = f"{direction}_" if prefix is None else prefix
    df = store_table(df.sparkSession, df, "ordered_rows")
    hot = hot_keys(df, key, min_rows) if hot is None else hot
    hint = join_hint(hot)
    chunked = chunk_hot_keys(df, key, order, hot, chunks, hint)
    w = Window.partitionBy(key, CHUNK).orderBy(F.col(order).asc_nulls_last())
    step = F.lead if direction == "next" else F.lag
    local = chunked.select(
        "*",
        *[step(v).over(w).alias(f"{prefix}{v}") for v in values],
        F.row_number().over(w).alias("_pos"),
        F.count(F.lit(1)).over(Window.partitionBy(key, CHUNK)).alias("_n"),
    )
    # Per chunk of a hot key, the row that borders the neighbouring chunk.
    edge = F.min_by if direction == "next" else F.max_by
    edges = chunked.where("_hot").groupBy(key, CHUNK).agg(
        edge(F.struct(*[F.col(v).alias(v) for v in values]), _ordering(order)).alias("_edge"))
    ew = Window.partitionBy(key).orderBy(CHUNK)
    near = edges.select(
        F.col(key).alias("_near_key"), F.col(CHUNK).alias("_near_chunk"),
        (F.lead if direction == "next" else F.lag)("_edge").over(ew).alias("_near"))
    out = local.join(
        hint(near),
        (F.col(key) == F.col("_near_key")) & (F.col(CHUNK) == F.col("_near_chunk")),
        "left",
    )
    at_edge = (F.col("_pos") == F.col("_n")) if direction == "next" else (F.col("_pos") == 1)
    fixed = [
        F.when(at_edge & F.col("_near_key").isNotNull(), F.col(f"_near.{v}"))
        .otherwise(F.col(f"{prefix}{v}")).alias(f"{prefix}{v}")
        for v in values
    ]
    return out.select(*[F.col(c) for c in df.columns], *fixed)


def later_minimum(df: DataFrame, key: str, order: str, value: str, out: str,
                  hot: DataFrame | None = None, min_rows: int = HOT_MIN_ROWS,
                  chunks: int = CHUNKS) -> DataFrame:
    """Add ``out``: the least ``value`` among rows of the same key with a
    greater non-null ``order`` (null for a row with a null order)."""
    df = store_table(df.sparkSession, df, "ordered_rows")
    hot = hot_keys(df, key, min_rows) if hot is None else hot
    hint = join_hint(hot)
    chunked = chunk_hot_keys(df, key, order, hot, chunks, hint)
    after = (Window.partitionBy(key, CHUNK).orderBy(F.col(order).asc_nulls_last())
             .rowsBetween(1, Window.unboundedFollowing))
    # Within a chunk: rows after this one that have a non-null order.
    local = chunked.withColumn(
        "_local", F.min(F.when(F.col(order).isNotNull(), F.col(value))).over(after))
    per_chunk = chunked.where(F.col("_hot") & F.col(order).isNotNull()).groupBy(key, CHUNK).agg(
        F.min(value).alias("_chunk_min"))
    later = per_chunk.select(
        F.col(key).alias("_later_key"), F.col(CHUNK).alias("_later_chunk"),
        F.min("_chunk_min").over(Window.partitionBy(key).orderBy(CHUNK)
                                 .rowsBetween(1, Window.unboundedFollowing)).alias("_later"))
    joined = local.join(
        hint(later),
        (F.col(key) == F.col("_later_key")) & (F.col(CHUNK) == F.col("_later_chunk")),
        "left",
    )
    best = F.when(F.col(order).isNotNull(), F.least("_local", "_later"))
    return joined.select(*[F.col(c) for c in df.columns], best.alias(out))
