"""Pairs of an orphan settlement and a missing one that may be one and the same."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.plans.reconciliation import RUN_DATE, reconcile
from ledgerflow.plans.staging import stage_settlements
from ledgerflow.plans.state import current_transactions_from
from ledgerflow.schemas import MISSING_SETTLEMENT
from ledgerflow.session import store_table
from ledgerflow.sources.tables import read_settlements


def suggest_matches(settlements: DataFrame, transactions: DataFrame, recon: DataFrame) -> DataFrame:
    """Every settlement without a known transaction beside every unsettled
    transaction of the same amount, currency and day; a null fits nothing.

    ``candidates`` counts the transactions that fit the settlement, ``rivals`` the
    settlements that fit the transaction.  Copies of a settlement are one.  The
    pairs are suggestions: the reconciliation stays as it is."""
    terms = ["amount", "currency", "batch_date"]
    unknown = settlements.join(transactions.select("transaction_id"), "transaction_id", "left_anti")
    loose = unknown.select("settlement_id", F.col("transaction_id").alias("settled_id"), *terms).distinct()
    unsettled = recon.where(F.col("break_type") == MISSING_SETTLEMENT).select(
        "transaction_id", F.col("ledger_amount").alias("amount"), "currency", F.col("transaction_date").alias("batch_date"))
    # Both counts hold for all pairs of one amount, currency and day.
    loose = loose.join(unsettled.groupBy(*terms).agg(F.count(F.lit(1)).alias("candidates")), terms)
    rivals = F.count(F.lit(1)).over(Window.partitionBy("transaction_id"))
    return loose.join(unsettled, terms).withColumn("rivals", rivals).select(
        "settlement_id", "settled_id", "transaction_id", *terms, "candidates", "rivals",
        ((F.col("candidates") == 1) & (F.col("rivals") == 1)).alias("is_unique"))


# Job functions --------------------------------------------------------------

def suggest_orphan_matches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested matches of the reconciliation as of 2026-02-13."""
    transactions = store_table(spark, current_transactions_from(spark, data_dir), "current_transactions")
    settlements = stage_settlements(read_settlements(spark, data_dir))
    return suggest_matches(settlements, transactions, reconcile(transactions, settlements, RUN_DATE))
