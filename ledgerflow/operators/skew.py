"""Hot keys: find them and spread their rows over several tasks.

A join on a key that holds a large share of the rows (a marketplace
account owning a tenth of all transactions) sends all of them to one task.
``salt_join_sides`` splits such keys on the large side into ``buckets``
sub-keys by a hash of a row id, and copies the matching rows of the small
side into every bucket, so the join stays an equi-join that Spark can
spread evenly.  Only the hottest keys are salted; the rest join unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
# Hot keys up to which their list, and a few rows for each, are broadcast.
BROADCAST_KEYS = 10_000


def hot_keys(df: DataFrame, key: str, min_rows: int) -> DataFrame:
    """Keys with at least ``min_rows`` rows: more than one task should get.

    ``df`` is read once to count; pass a stored table, not a long plan."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.where(F.col("_rows") >= min_rows).select(key, F.lit(True).alias("_hot"))


def join_hint(hot: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """How to join tables with a few rows for each hot key: by broadcast while
    there are at most ``BROADCAST_KEYS`` of them, else as Spark plans it, which
    splits skewed partitions."""
    few = hot.limit(BROADCAST_KEYS + 1).count() <= BROADCAST_KEYS
    return F.broadcast if few else lambda df: df


def salt_join_sides(
    large: DataFrame,
    small: DataFrame,
    key: str,
    row_id: str,
    hot: DataFrame,
    buckets: int,
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides: rows of hot keys on the large side get
    a bucket from a hash of ``row_id``; rows of hot keys on the small side
    are copied into every bucket.  Rows without a key match nothing and are
    dealt to all buckets too.  Join on ``[key, "_salt"]``."""
    hot_b = join_hint(hot)(hot)
    big = large.join(hot_b, key, "left").select(
        *large.columns,
        F.when(F.col("_hot") | F.col(key).isNull(), F.pmod(F.xxhash64(F.col(row_id)), F.lit(buckets)))
        .otherwise(F.lit(0)).cast("int").alias(SALT),
    )
    fan = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    sml = small.join(hot_b, key, "left").select(*small.columns, F.explode(fan).alias(SALT))
    return big, sml
