"""Current state and history kept right by streaming change rows.

Each micro-batch of raw change rows is staged, reduced to one winner per
key and merged into the buckets of the state table that hold those keys
(:class:`BucketedTable`); the table knows its batches, so a replayed or
restarted batch is never applied twice.  No watermark is
used: a late change with the highest LSN must still win, and delete
markers stay in state so an older change arriving after a delete cannot
revive the key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import version_key
from ledgerflow.operators.latest import latest_by_key
from ledgerflow.operators.ordered import neighbour_values
from ledgerflow.plans.history import ACCOUNT_VERSION_COLUMNS
from ledgerflow.plans.merging import merge_in_place
from ledgerflow.plans.staging import stage_account_changes, stage_transaction_changes
from ledgerflow.plans.state import LOG_ORDER, current_transactions
from ledgerflow.schemas import CURRENT_ACCOUNT_COLUMNS
from ledgerflow.sources.bucketed_table import BucketedTable


def table_stream(spark: SparkSession, path: str) -> DataFrame:
    """A stored Parquet table (a folder, or one file) read as a stream."""
    schema = spark.read.parquet(path).schema
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(p).isFile():
        return (spark.readStream.schema(schema).option("pathGlobFilter", p.getName())
                .parquet(str(p.getParent().toString())))
    return spark.readStream.schema(schema).parquet(path)


def _run(stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str,
         available_now: bool = True) -> None:
    w = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    q = (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="60 seconds")).start()
    if available_now:
        q.awaitTermination()


def stream_current_transactions(spark: SparkSession, raw_changes: DataFrame, state_root: str,
                                checkpoint: str, available_now: bool = True,
                                initial: DataFrame | None = None) -> BucketedTable:
    """Keep current transactions from a stream of raw change rows,
    starting from ``initial`` (a current-transactions table) if given."""
    state = BucketedTable(spark, state_root, "transaction_id")
    if initial is not None:
        merge_in_place(state, initial, "initial")

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_in_place(state, current_transactions(stage_transaction_changes(batch)), f"batch {batch_id}")

    _run(raw_changes, apply, checkpoint, available_now)
    return state


def account_winners(changes: DataFrame) -> DataFrame:
    """One change per account in log order, delete markers kept."""
    return latest_by_key(changes, ["account_id"], LOG_ORDER, ["loaded_at"]).select(
        *CURRENT_ACCOUNT_COLUMNS, "is_deleted")


def stream_current_accounts(spark: SparkSession, raw_changes: DataFrame, state_root: str,
                            checkpoint: str, available_now: bool = True) -> BucketedTable:
    """Keep account state, delete markers included, from a stream."""
    state = BucketedTable(spark, state_root, "account_id")

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_in_place(state, account_winners(stage_account_changes(batch)), f"batch {batch_id}")

    _run(raw_changes, apply, checkpoint, available_now)
    return state


def served_accounts(state: DataFrame) -> DataFrame:
    """The served view: live accounts, delete markers hidden."""
    return state.where(~F.col("is_deleted")).select(*CURRENT_ACCOUNT_COLUMNS)


_VERSION_LOG_COLUMNS = [*ACCOUNT_VERSION_COLUMNS, "cdc_lsn", "cdc_source_ts", "is_deleted",
                        "file_name", "file_row_number"]


def stream_account_history(spark: SparkSession, raw_changes: DataFrame, state_root: str,
                           checkpoint: str, available_now: bool = True) -> BucketedTable:
    """Maintain the log-based account history from a stream.

    State: one row per account and log position, deletes included, with the
    time of the account's next change; :func:`served_history` shows it as
    history.  A batch works on the buckets of the accounts it touches, so a late
    change splits an interval and a late delete closes the version before it."""
    state = BucketedTable(spark, state_root, "account_id")

    def updated(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
        log = incoming if stored is None else stored.select(*_VERSION_LOG_COLUMNS).unionByName(incoming)
        log = latest_by_key(log, ["account_id", "cdc_lsn"], ["file_name", "file_row_number"])
        return neighbour_values(log, "account_id", "cdc_lsn", ["cdc_source_ts"], "next")

    def apply(batch: DataFrame, batch_id: int) -> None:
        state.update(f"batch {batch_id}", stage_account_changes(batch).select(*_VERSION_LOG_COLUMNS), updated)

    _run(raw_changes, apply, checkpoint, available_now)
    return state


def served_history(state: DataFrame) -> DataFrame:
    """The account history in streamed state: every version with its bounds."""
    return state.where(~F.col("is_deleted")).select(
        version_key("account_id", "cdc_lsn").alias("account_version_key"), *ACCOUNT_VERSION_COLUMNS,
        F.col("cdc_source_ts").alias("valid_from"), F.col("next_cdc_source_ts").alias("valid_to"),
        F.col("next_cdc_source_ts").isNull().alias("is_current"), "cdc_lsn")


def hourly_change_counts(spark: SparkSession, raw_changes: DataFrame, state_root: str,
                         checkpoint: str, available_now: bool = True) -> BucketedTable:
    """Per topic, operation and load hour: rows and distinct LSNs.

    State holds one row per (topic, op, hour, LSN) with its row count, so a
    late row updates its own window and distinct changes stay exact; a batch
    rewrites the buckets of its hours only."""
    state = BucketedTable(spark, state_root, "window_start")
    keys = ["topic", "op", "window_start", "lsn"]

    def updated(stored: DataFrame | None, partial: DataFrame) -> DataFrame:
        rows = partial if stored is None else stored.unionByName(partial)
        return rows.groupBy(*keys).agg(F.sum("rows").alias("rows"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        partial = batch.select(
            F.substring_index("file_name", "/", 1).alias("topic"),
            F.get_json_object("record", "$.__op").alias("op"),
            F.window("loaded_at", "1 hour").start.alias("window_start"),
            F.get_json_object("record", "$.__lsn").try_cast("bigint").alias("lsn"),
        ).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
        state.update(f"batch {batch_id}", partial, updated)

    _run(raw_changes, apply, checkpoint, available_now)
    return state


def counts_view(state: DataFrame) -> DataFrame:
    """Served hourly counts from the per-LSN state."""
    return state.groupBy("topic", "op", "window_start").agg(
        F.sum("rows").cast("bigint").alias("change_rows"),
        F.count("lsn").alias("distinct_changes"),
    ).select("topic", "op", "window_start",
             (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
             "change_rows", "distinct_changes")


# Reference SQL (DuckDB) for the final state of the hourly counts.
HOURLY_CHANGE_COUNTS_SQL = """
SELECT topic, op, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*)::BIGINT AS change_rows, count(DISTINCT lsn)::BIGINT AS distinct_changes
FROM (SELECT split_part(file_name, '/', 1) AS topic, record->>'__op' AS op,
             to_timestamp(floor(epoch(loaded_at) / 3600) * 3600) AS window_start,
             try_cast(record->>'__lsn' AS BIGINT) AS lsn
      FROM cdc_events)
GROUP BY topic, op, window_start"""
