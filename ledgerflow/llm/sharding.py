"""Contiguous shards of near-equal byte size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.running_totals import running_totals


def balanced_shards(rows: DataFrame, size: str, order: list[str], n_shards: int) -> DataFrame:
    """Cut ``rows``, sorted by ``order``, into ``n_shards`` runs of equal size.

    Adds ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (0, 1, ... within the
    shard).  Rows equal in the first column of ``order`` form a group and share a
    shard: the one that holds the group's middle byte, so a shard misses its
    target by at most half a group at each end.  A group larger than a target
    leaves neighbouring shards empty; sizes that are all zero put every row into
    shard 0.  ``size`` must not be null; columns named ``shard`` or ``slot`` are
    replaced, all others come through.
    """
    kept = [column for column in rows.columns if column not in ("shard", "slot")]
    names = [f"order_{i}" for i in range(len(order))]
    keys = [F.col(column).alias(name) for column, name in zip(order, names)]
    placed = running_totals(rows.select(F.struct(*kept).alias("row"), F.col(size).alias("size"), *keys), "size", names)

    def shard_of(first: Column, end: Column) -> Column:
        place = F.least(F.lit(n_shards - 1), F.floor((first + end) / (2 * F.col("total")) * n_shards))
        return F.when(F.col("total") > 0, place).otherwise(0).cast("int")

    group, end = F.col("order_0"), F.col("before") + F.col("size")
    placed = placed.withColumn("shard", shard_of(F.col("before"), end))
    # Only groups at an edge of a shard can lie in two: two for each shard at most.
    edges = placed.groupBy("shard").agg(F.array(F.min("order_0"), F.max("order_0")).alias("edges"))
    edges = edges.select(F.explode("edges").alias("edge")).distinct()
    at_edge = placed.join(F.broadcast(edges), group.eqNullSafe(F.col("edge")))
    moved = at_edge.groupBy("edge").agg(F.min("before").alias("first"), F.max(end).alias("end"), F.max("total").alias("total"))
    moved = moved.select("edge", shard_of(F.col("first"), F.col("end")).alias("whole"))
    placed = placed.join(F.broadcast(moved), group.eqNullSafe(F.col("edge")), "left")
    placed = placed.withColumn("shard", F.coalesce("whole", "shard"))
    firsts = placed.groupBy("shard").agg(F.min("position").alias("first"))
    placed = placed.join(F.broadcast(firsts), "shard")  # at most n_shards rows
    return placed.select("row.*", "shard", (F.col("position") - F.col("first")).alias("slot"))
