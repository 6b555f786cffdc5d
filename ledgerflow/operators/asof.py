"""As-of join: each event with the version of its key in force at its time.

Spark has no native as-of join, so this one is an equi-join on the key
(salted for hot keys, see :mod:`ledgerflow.operators.skew`) with the
validity interval as a join condition, followed by a top-1 per event.  The
top-1 window partitions by the join key and the event id, which the join's
hash partitioning already satisfies, so it adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.skew import SALT, hot_keys, salt_join_sides


def asof_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    event_id: str,
    event_ts: str,
    version_columns: Sequence[str],
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    sequence: str = "cdc_lsn",
    salt_min_rows: int = 100_000,
    salt_buckets: int = 32,
) -> DataFrame:
    """Left as-of join: every event keeps one row; ``version_columns`` come
    from the version with ``valid_from <= event_ts < valid_to`` (open
    ``valid_to`` is unbounded) and the highest ``sequence`` among those,
    or are null when none is in force."""
    vcols = list(version_columns)
    v = versions.select(
        F.col(key).alias("_v_key"),
        F.col(valid_from).alias("_v_from"),
        F.col(valid_to).alias("_v_to"),
        F.col(sequence).alias("_v_seq"),
        *[F.col(c).alias(f"_v_{c}") for c in vcols],
    ).where(
        # An empty or reversed interval can never hold an event.
        F.col("_v_to").isNull() | (F.col("_v_from") < F.col("_v_to"))
    ).withColumnRenamed("_v_key", key)
    hot = hot_keys(events, key, salt_min_rows)
    big, small = salt_join_sides(events, v, key, event_id, hot, salt_buckets)
    cond = (
        (big[key] == small[key])
        & (big[SALT] == small[SALT])
        & (small["_v_from"] <= big[event_ts])
        & (small["_v_to"].isNull() | (big[event_ts] < small["_v_to"]))
    )
    joined = big.join(small, cond, "left").drop(small[key]).drop(small[SALT])
    w = Window.partitionBy(key, SALT, event_id).orderBy(F.col("_v_seq").desc_nulls_last())
    best = joined.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    return best.select(*events.columns, *[F.col(f"_v_{c}").alias(c) for c in vcols])
