"""Refunds in the ledger against the processor's refund records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.plans.state import live_transactions

REFUNDED = "refunded"


def ledger_refunds(transactions: DataFrame, changes: DataFrame) -> DataFrame:
    """Refunded live transactions with ``refund_date``, the UTC date of their
    earliest change to that status."""
    dates = changes.where(F.col("status") == REFUNDED).groupBy(F.col("transaction_id").alias("changed_id")).agg(
        F.to_date(F.min("cdc_source_ts")).alias("refund_date"))
    refunds = live_transactions(transactions).where(F.col("status") == REFUNDED)
    return refunds.join(dates, F.col("transaction_id").eqNullSafe(F.col("changed_id")), "left").select(
        "transaction_id", "refund_date", "amount")


def reconcile_refunds(refunds: DataFrame, records: DataFrame, recorded_until: dt.date) -> DataFrame:
    """One row per transaction with a refund (``transaction_id``,
    ``refund_date``, ``amount``) or a processor record (``transaction_id``,
    ``amount``), and its outcome.

    A refund after ``recorded_until`` may still get its record.  Null ids form one
    transaction; a null amount never differs."""
    totals = records.groupBy(F.col("transaction_id").alias("recorded_id")).agg(
        F.count(F.lit(1)).alias("record_count"), F.sum("amount").cast("decimal(22,2)").alias("refunded_amount"))
    ledger = refunds.select("transaction_id", "refund_date", F.col("amount").alias("ledger_amount"), F.lit(True).alias("refunded"))
    both = ledger.join(totals, F.col("transaction_id").eqNullSafe(F.col("recorded_id")), "full_outer")
    outcome = (
        F.when(F.col("refunded").isNull(), "ORPHAN_REFUND")
        .when(F.col("record_count").isNull() & (F.col("refund_date") > F.lit(recorded_until)), "AWAITING_REFUND")
        .when(F.col("record_count").isNull(), "MISSING_REFUND")
        .when(F.col("record_count") > 1, "DUPLICATE_REFUND")
        .when(F.col("refunded_amount") != F.col("ledger_amount"), "AMOUNT_MISMATCH")
        .otherwise("MATCHED")
    )
    return both.select(
        F.coalesce("transaction_id", "recorded_id").alias("transaction_id"), "refund_date", "ledger_amount",
        F.coalesce("record_count", F.lit(0)).cast("bigint").alias("record_count"), "refunded_amount", outcome.alias("outcome"))
