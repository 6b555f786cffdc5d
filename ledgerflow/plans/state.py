"""Current state per key, rebuilt from the change log in log order.

The winner per key is the change with the highest log position (LSN), then
the last file and row.  Transactions keep deletes as flagged rows (the
ledger must know a settled transaction was deleted); accounts drop a key
whose winning change is a delete.  Deletes are judged after ranking, so an
older change arriving late never revives a deleted key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.latest import latest_by_key
from ledgerflow.plans.staging import (
    STAGED_TRANSACTIONS_SQL,
    sql_with,
    stage_account_changes,
    stage_transaction_changes,
)
from ledgerflow.schemas import CURRENT_ACCOUNT_COLUMNS, CURRENT_TRANSACTION_COLUMNS
from ledgerflow.session import store_table
from ledgerflow.sources.tables import read_cdc_events

# Winner per key: highest LSN, then last file and row.  Copies of one file
# row loaded twice tie on all three; the earliest load wins, so reruns agree.
LOG_ORDER = ["cdc_lsn", "file_name", "file_row_number"]


def current_transactions(changes: DataFrame, extra_columns: list[str] | None = None,
                         order: Sequence[str] = LOG_ORDER) -> DataFrame:
    """One row per transaction_id from staged transaction changes; deletes
    kept with ``is_deleted`` true.  Adds ``transaction_date`` (UTC date of
    ``created_at``) and ``_loaded_at`` (load time of the winning row)."""
    return ledger_rows(latest_by_key(changes, ["transaction_id"], order, ["loaded_at"]), extra_columns)


def ledger_rows(latest: DataFrame, extra_columns: list[str] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Winning changes as rows of the current-transactions table."""
    return latest.select(
        *by,
        *CURRENT_TRANSACTION_COLUMNS[:7],
        F.to_date("created_at").alias("transaction_date"),
        "updated_at",
        "is_deleted",
        "cdc_lsn",
        F.col("loaded_at").alias("_loaded_at"),
        *(extra_columns or []),
    )


def current_accounts(changes: DataFrame) -> DataFrame:
    """One row per live account from staged account changes."""
    latest = latest_by_key(changes, ["account_id"], LOG_ORDER, ["loaded_at"])
    return latest.where(~F.col("is_deleted")).select(*CURRENT_ACCOUNT_COLUMNS)


def live_transactions(current: DataFrame) -> DataFrame:
    """Current transactions that are not deleted."""
    return current.where(~F.col("is_deleted"))


# Job functions --------------------------------------------------------------

def current_transactions_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """current_transactions over the raw change table, as a lazy plan."""
    return current_transactions(stage_transaction_changes(read_cdc_events(spark, data_dir)))


def current_accounts_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """current_accounts over the raw change table, as a lazy plan."""
    return current_accounts(stage_account_changes(read_cdc_events(spark, data_dir)))


def current_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the current-transactions table and store it."""
    return store_table(spark, current_transactions_from(spark, data_dir), "current_transactions")


def current_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every live account."""
    return current_accounts_from(spark, data_dir)


# Reference SQL (DuckDB) ----------------------------------------------------

def sql_latest(source: str, key: str, columns: str) -> str:
    """Top-1 per key in log order, as a CTE body over ``source``."""
    return f"""
SELECT {columns} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY {key}
    ORDER BY cdc_lsn DESC NULLS LAST, file_name DESC NULLS LAST,
             file_row_number DESC NULLS LAST, loaded_at ASC NULLS LAST) AS rn
  FROM {source}) WHERE rn = 1"""


CURRENT_TRANSACTIONS_CTES = [
    ("staged_transactions", STAGED_TRANSACTIONS_SQL),
    ("current_transactions", sql_latest(
        "staged_transactions", "transaction_id",
        "transaction_id, account_id, amount, currency, status, merchant_category, created_at, "
        "created_at::DATE AS transaction_date, updated_at, is_deleted, cdc_lsn, loaded_at AS _loaded_at")),
]

CURRENT_TRANSACTIONS_SQL = sql_with(CURRENT_TRANSACTIONS_CTES, "SELECT * FROM current_transactions")
