"""Incremental maintenance of the current-transactions table.

The daily job merges newly loaded changes into the stored table instead of
rebuilding it: it reads back one hour of load time before the stored
table's newest load, picks one winner per transaction, and replaces a
stored row only with a strictly newer change.  Each run writes a new table
version; a run whose version is complete is never applied twice.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import utc_date, utc_instant, utc_wallclock
from ledgerflow.operators.merge import merge_changes, upsert_newer
from ledgerflow.plans.staging import sql_with, stage_transaction_changes
from ledgerflow.plans.state import CURRENT_TRANSACTIONS_CTES, current_transactions, live_transactions
from ledgerflow.session import store_table
from ledgerflow.schemas import TRANSACTION_FIELDS
from ledgerflow.session import new_work_dir
from ledgerflow.sources.bucketed_table import BucketedTable
from ledgerflow.sources.tables import read_cdc_events

LOOKBACK = dt.timedelta(hours=1)
# Load-time cutoffs of the stored targets the merges start from.
INCREMENTAL_TARGET_CUTOFF = dt.datetime(2026, 2, 8, 0, 0)
NEW_COLUMN_TARGET_CUTOFF = dt.datetime(2026, 2, 9, 0, 0)
# Daily merge runs: 06:00 UTC every day from this one on.
FIRST_DAILY_RUN = dt.datetime(2026, 2, 1, 6, 0)
# Snapshot of existing rows used to seed a change log.
SNAPSHOT_LSN = 0
SNAPSHOT_TIME = dt.datetime(2026, 2, 15, 12, 0)


def merge_transactions(target: DataFrame | None, changes: DataFrame,
                       lookback: dt.timedelta | None = LOOKBACK,
                       extra_columns: list[str] | None = None) -> DataFrame:
    """Merge staged transaction changes into a current-transactions table."""
    return merge_changes(
        target, changes, lambda c: current_transactions(c, extra_columns),
        "transaction_id", "cdc_lsn", lookback,
    )


def stage_by_load_date(spark: SparkSession, raw: DataFrame, job: str, extra_fields=None) -> DataFrame:
    """Stage transaction changes once and store them partitioned by UTC
    load date.  The upper bound of :func:`loaded_before` prunes whole partitions;
    a lower bound on the load time skips row groups."""
    path = new_work_dir(spark, job) + "/staged"
    (stage_transaction_changes(raw, extra_fields)
     .withColumn("load_date", utc_date("loaded_at"))
     .write.partitionBy("load_date").parquet(path))
    return spark.read.parquet(path)


def loaded_before(changes: DataFrame, instant: dt.datetime) -> DataFrame:
    """Changes loaded strictly before ``instant`` (UTC)."""
    pruned = changes.where(F.col("load_date") <= F.lit(instant.date())) if "load_date" in changes.columns else changes
    return pruned.where(F.col("loaded_at") < utc_instant(instant))


def _completed_attempt(spark: SparkSession, run_dir: str) -> str | None:
    """A finished attempt folder of one run (it holds ``_SUCCESS``), if any."""
    jvm = spark._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    pattern = jvm.org.apache.hadoop.fs.Path(f"{run_dir}/*/_SUCCESS")
    found = pattern.getFileSystem(conf).globStatus(pattern)
    if not found:
        return None
    return str(sorted(str(f.getPath().getParent().toString()) for f in found)[0])


def daily_merge_runs(spark: SparkSession, changes: DataFrame, first_run: dt.datetime,
                     state_dir: str, every: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Replay the daily merge until a run has seen every change.

    Run ``k`` sees changes loaded before its run time and writes its table
    version to a new attempt folder below ``state_dir/run=k``.  On a
    restart, a run with a finished attempt is not applied again; its stored
    version is the next run's target.  Nothing is ever overwritten.
    """
    newest_us = changes.agg(F.max(F.unix_micros("loaded_at"))).first()[0]
    target = None
    run, k = first_run, 0
    while True:
        run_dir = f"{state_dir}/run={k}"
        done = _completed_attempt(spark, run_dir)
        if done is None:
            done = f"{run_dir}/{uuid.uuid4().hex}"
            merge_transactions(target, loaded_before(changes, run)).write.parquet(done)
        target = spark.read.parquet(done)
        run_us = int(run.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
        if newest_us is None or run_us > newest_us:
            return target
        run += every
        k += 1


# What a run does to transactions, as aggregates over the merged rows.
OUTCOMES = {
    "inserted": "count_if(_count_outcome = 'inserted')",
    "replaced": "count_if(_count_outcome = 'replaced')",
    "deleted": "count_if(_count_outcome IN ('inserted', 'replaced') AND is_deleted)",
    "ignored": "count_if(_count_outcome = 'ignored')",
}


def merge_in_place(table: BucketedTable, winners: DataFrame, run: str) -> dict[str, int]:
    """Merge one change per transaction into ``table`` and return how many
    transactions were inserted, replaced, deleted (of those two) and ignored.

    Only buckets that hold a changed transaction are rewritten; a run that the
    table already knows changes nothing and returns the counts it had."""
    def updated(stored: DataFrame | None, winners: DataFrame) -> DataFrame:
        if stored is None:
            stored = winners.limit(0)
        return upsert_newer(stored, winners, table.key, "cdc_lsn", outcome="_count_outcome")

    found = table.update(run, winners, updated, {name: F.expr(count) for name, count in OUTCOMES.items()})
    return {name: found.get(name, 0) for name in OUTCOMES}


def merge_runs_in_place(table: BucketedTable, changes: DataFrame, first_run: dt.datetime,
                        every: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Merge the changes of each run into ``table`` until a run has seen all.

    A run takes the changes loaded since the run before it; the first builds the
    table.  One row per run: ``run_at``, its counts and the rows stored after it."""
    newest_us = changes.agg(F.max(F.unix_micros("loaded_at"))).first()[0]
    rows, run, before = [], first_run, None
    while True:
        seen = loaded_before(changes, run)
        if before is not None:
            seen = seen.where(F.col("loaded_at") >= utc_instant(before))
            if "load_date" in seen.columns:
                seen = seen.where(F.col("load_date") >= F.lit(before.date()))
        counts = merge_in_place(table, current_transactions(seen), run.isoformat())
        rows.append((run.replace(tzinfo=dt.timezone.utc), *counts.values(), counts["inserted"] + (rows[-1][-1] if rows else 0)))
        if newest_us is None or int(run.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000 > newest_us:
            break
        before, run = run, run + every
    columns = ", ".join(f"{name} BIGINT" for name in [*OUTCOMES, "stored_rows"])
    return changes.sparkSession.createDataFrame(rows, f"run_at TIMESTAMP, {columns}")


def snapshot_to_changes(rows: DataFrame, lsn: int, at: dt.datetime,
                        fields: list[str] | None = None) -> DataFrame:
    """Existing rows of a captured table as snapshot ('r') change rows at
    log position ``lsn`` and source time ``at``, in the staged change
    shape, so a table captured without history can seed the change log.
    ``fields`` are the table's columns (transactions by default)."""
    return rows.select(
        *(fields or TRANSACTION_FIELDS),
        F.lit("r").alias("cdc_op"),
        F.lit(lsn).cast("bigint").alias("cdc_lsn"),
        utc_wallclock(at).alias("cdc_source_ts"),
        F.lit(False).alias("is_deleted"),
    )


# Job functions --------------------------------------------------------------

def merge_transactions_incremental_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every staged change into a stored table built from changes
    loaded before 2026-02-08, writing the result to a new table."""
    staged = stage_transaction_changes(read_cdc_events(spark, data_dir))
    target = store_table(spark, current_transactions(loaded_before(staged, INCREMENTAL_TARGET_CUTOFF)),
                         "merge_target")
    return store_table(spark, merge_transactions(target, staged), "merge_transactions_incremental")


def merge_transactions_daily_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily 06:00 merges from 2026-02-01 until every change is seen."""
    staged = stage_by_load_date(spark, read_cdc_events(spark, data_dir), "merge_transactions_daily_runs")
    state_dir = new_work_dir(spark, "merge_transactions_daily_runs") + "/versions"
    return daily_merge_runs(spark, staged, FIRST_DAILY_RUN, state_dir)


def merge_transactions_in_place_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each daily run from 2026-02-01 on changes in the stored ledger."""
    staged = stage_by_load_date(spark, read_cdc_events(spark, data_dir), "merge_transactions_in_place")
    table = BucketedTable(spark, new_work_dir(spark, "merge_transactions_in_place") + "/ledger", "transaction_id")
    return merge_runs_in_place(table, staged, FIRST_DAILY_RUN)


def merge_with_new_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge into a stored table after the model gains ``channel``."""
    raw = read_cdc_events(spark, data_dir)
    old = stage_transaction_changes(raw)
    target = store_table(spark, current_transactions(loaded_before(old, NEW_COLUMN_TARGET_CUTOFF)),
                         "merge_target")
    wide = stage_transaction_changes(raw, {"channel": "string"})
    merged = merge_transactions(target, wide, extra_columns=["channel"])
    return store_table(spark, merged, "merge_with_new_columns")


def snapshot_to_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live current transactions as snapshot change rows at LSN 0."""
    rows = live_transactions(current_transactions(stage_transaction_changes(read_cdc_events(spark, data_dir))))
    return snapshot_to_changes(rows, SNAPSHOT_LSN, SNAPSHOT_TIME)


# Reference SQL (DuckDB) ----------------------------------------------------

SNAPSHOT_TO_CHANGES_SQL = sql_with(CURRENT_TRANSACTIONS_CTES, """
SELECT transaction_id, account_id, amount, currency, status, merchant_category, created_at, updated_at,
       'r' AS cdc_op, 0::BIGINT AS cdc_lsn, TIMESTAMP '2026-02-15 12:00:00' AS cdc_source_ts,
       false AS is_deleted
FROM current_transactions WHERE NOT is_deleted""")
