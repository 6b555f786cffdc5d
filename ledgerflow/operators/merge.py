"""Idempotent keyed merge of change winners into a stored current-state
table, for storage without a MERGE statement (plain Parquet).

``merge_changes`` returns the merged table as a DataFrame; the caller
writes it to a new location, never over the table being read.  Re-running
the same merge over its own output changes nothing: a stored row is only
replaced by a change with a strictly greater sequence number.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookback_changes(changes: DataFrame, target: DataFrame, lookback: dt.timedelta,
                     loaded_at: str = "loaded_at", target_loaded_at: str = "_loaded_at") -> DataFrame:
    """Changes loaded strictly after the target's newest load time minus
    ``lookback``.  An empty target has no mark, and every change is read.

    The mark is read first, so that the bound is a literal, which reaches the
    scan and skips files and row groups loaded earlier."""
    mark = target.select((F.unix_micros(F.max(target_loaded_at)))).first()[0]
    if mark is None:
        return changes
    return changes.where(F.col(loaded_at) > F.timestamp_micros(F.lit(mark - lookback // dt.timedelta(microseconds=1))))


def upsert_newer(target: DataFrame, winners: DataFrame, key: str, sequence: str,
                 outcome: str | None = None) -> DataFrame:
    """Keyed upsert in one full outer join: per key the winner replaces the
    stored row when the key is new or its sequence is strictly greater (a
    null stored sequence loses to any value; a null incoming one never
    wins).  The stored table is shuffled once.  Columns the target
    lacks are appended, null in rows the merge leaves alone.  ``outcome`` names
    a column that tells what became of a key's winner: ``inserted``,
    ``replaced`` or ``ignored``, null for keys without one."""
    t = target.select(*[F.col(c).alias(f"_t_{c}") for c in target.columns], F.lit(True).alias("_t_here"))
    w = winners.select(*[F.col(c).alias(f"_w_{c}") for c in winners.columns], F.lit(True).alias("_w_here"))
    j = t.join(w, F.col(f"_t_{key}").eqNullSafe(F.col(f"_w_{key}")), "full_outer")
    t_seq, w_seq = F.col(f"_t_{sequence}"), F.col(f"_w_{sequence}")
    take = F.col("_w_here").isNotNull() & (
        F.col("_t_here").isNull()
        | (w_seq.isNotNull() & (t_seq.isNull() | (w_seq > t_seq)))
    )
    j = j.withColumn("_take", take)
    kept = [
        F.when(F.col("_take"), F.col(f"_w_{f.name}").cast(f.dataType)).otherwise(F.col(f"_t_{f.name}")).alias(f.name)
        if f.name in winners.columns else
        F.when(~F.col("_take"), F.col(f"_t_{f.name}")).alias(f.name)
        for f in target.schema.fields
    ]
    added = [F.when(F.col("_take"), F.col(f"_w_{c}")).alias(c) for c in winners.columns if c not in target.columns]
    if outcome:
        added.append(F.when(F.col("_t_here").isNull(), "inserted").when(F.col("_take"), "replaced")
                     .when(F.col("_w_here"), "ignored").alias(outcome))
    return j.select(*kept, *added)


def merge_into_table(table: str, winners: DataFrame, key: str, sequence: str) -> None:
    """The same upsert as one ``MERGE`` into a catalog table whose format has
    it, such as Delta Lake or Iceberg; other tables raise an error."""
    stored, new = F.col(f"{table}.{sequence}"), F.col(f"winners.{sequence}")
    merge = winners.alias("winners").mergeInto(table, F.col(f"{table}.{key}").eqNullSafe(F.col(f"winners.{key}")))
    (merge.whenMatched(new.isNotNull() & (stored.isNull() | (new > stored))).updateAll()
     .whenNotMatched().insertAll().merge())


def merge_changes(
    target: DataFrame | None,
    changes: DataFrame,
    winners_of: Callable[[DataFrame], DataFrame],
    key: str,
    sequence: str,
    lookback: dt.timedelta | None = dt.timedelta(hours=1),
) -> DataFrame:
    """Merge ``changes`` into ``target``: read back ``lookback`` of load
    time (None reads everything), pick one winner per key with
    ``winners_of``, keep those newer than the stored row, and upsert them.
    No target means a full build."""
    if target is None:
        return winners_of(changes)
    recent = changes if lookback is None else lookback_changes(changes, target, lookback)
    return upsert_newer(target, winners_of(recent), key, sequence)
