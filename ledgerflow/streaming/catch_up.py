"""Taking in everything that has arrived, then reconciling the whole ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.plans.reconciliation import reconcile
from ledgerflow.plans.staging import stage_settlements, stage_transaction_changes
from ledgerflow.plans.state import LOG_ORDER, current_transactions
from ledgerflow.schemas import LOADED_SETTLEMENT_SCHEMA
from ledgerflow.session import path_exists, store_table
from ledgerflow.streaming.ingest import ingest_change_files, ingest_settlement_files, read_committed
from ledgerflow.streaming.landing import land_change_topics

REJECTED_FILES = "file_name STRING, bad_lines BIGINT, reason STRING, loaded_at TIMESTAMP"


class Intake:
    """Late broker records and settlement files, loaded into raw tables below
    ``root``.  Each record and file is taken in once, however often the job runs
    and in whatever order they arrive."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def take_in(self, records: DataFrame, settlement_files: str) -> None:
        """Land and load ``records`` (a stream of broker records), and load the
        settlement files below ``settlement_files``; a faulty file loads nothing."""
        land_change_topics(self.spark, records, f"{self.root}/landing", f"{self.root}/checkpoints/land", with_offset=True)
        if path_exists(self.spark, f"{self.root}/landing"):
            ingest_change_files(self.spark, f"{self.root}/landing", f"{self.root}/changes", f"{self.root}/checkpoints/changes")
        ingest_settlement_files(self.spark, settlement_files, f"{self.root}/settlements", f"{self.root}/checkpoints/settlements")

    def changes(self, loaded: DataFrame) -> DataFrame:
        """``loaded`` raw change rows and those taken in here."""
        if not path_exists(self.spark, f"{self.root}/changes"):
            return loaded
        return loaded.unionByName(self.spark.read.schema(loaded.schema).parquet(f"{self.root}/changes"))

    def settlements(self, loaded: DataFrame) -> DataFrame:
        """``loaded`` raw settlement rows and those taken in here."""
        return loaded.unionByName(read_committed(self.spark, f"{self.root}/settlements/loaded", LOADED_SETTLEMENT_SCHEMA))

    def rejected_files(self) -> DataFrame:
        """Settlement files that were refused, with the reason."""
        return read_committed(self.spark, f"{self.root}/settlements/rejected", REJECTED_FILES)


def reconcile_all(intake: Intake, raw_changes: DataFrame, raw_settlements: DataFrame, as_of: dt.date) -> DataFrame:
    """Reconcile loaded rows and those of ``intake`` together, and store the
    result.  Of changes with one log position, a record from the broker wins over
    a loaded row, and the one with the higher offset among records."""
    changes = stage_transaction_changes(intake.changes(raw_changes), {"__offset": "bigint"})
    ledger = current_transactions(changes, order=[LOG_ORDER[0], "__offset", *LOG_ORDER[1:]])
    recon = reconcile(ledger, stage_settlements(intake.settlements(raw_settlements)), as_of)
    return store_table(intake.spark, recon, "reconcile_all")
