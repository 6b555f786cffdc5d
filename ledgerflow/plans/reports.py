"""Reports over current state, settlements and the reconciliation.

Aggregates pre-reduce each side to one row per key before any join, so a
hot account or transaction id is combined map-side instead of shuffled
row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.plans.quality import Models
from ledgerflow.plans.staging import STAGED_SETTLEMENTS_SQL, STAGED_TRANSACTIONS_SQL, sql_with
from ledgerflow.plans.state import CURRENT_TRANSACTIONS_CTES, current_transactions, live_transactions
from ledgerflow.schemas import ORPHAN_SETTLEMENT

# Percentile sketches: relative rank error 1/accuracy, well inside 1%.
PERCENTILE_ACCURACY = 10_000
# HyperLogLog++ relative standard deviation for distinct counts.
DISTINCT_RSD = 0.005


def wide_sum(c: str):
    return F.sum(c).cast("decimal(22,2)")


def daily_transaction_summary(transactions: DataFrame) -> DataFrame:
    """Live ledger volume per transaction date, status and currency."""
    return live_transactions(transactions).groupBy("transaction_date", "status", "currency").agg(
        F.count(F.lit(1)).alias("transactions"),
        wide_sum("amount").alias("amount"),
        F.countDistinct("account_id").alias("accounts"),
    )


def account_transaction_summary(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per account seen in current accounts or live transactions: tier,
    status, transaction count, captured and refunded amounts, first and
    last creation time."""
    per_account = live_transactions(transactions).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.when(F.col("status") == "succeeded", F.col("amount"))).alias("succeeded_amount"),
        F.sum(F.when(F.col("status") == "refunded", F.col("amount"))).alias("refunded_amount"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    )
    acc = accounts.select("account_id", "tier", "status")
    joined = acc.join(per_account, "account_id", "full_outer")
    zero = F.lit(0).cast("decimal(22,2)")
    return joined.select(
        "account_id", "tier", "status",
        F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
        F.coalesce(F.col("succeeded_amount").cast("decimal(22,2)"), zero).alias("succeeded_amount"),
        F.coalesce(F.col("refunded_amount").cast("decimal(22,2)"), zero).alias("refunded_amount"),
        "first_created_at", "last_created_at",
    )


def orphan_settlement_causes(recon: DataFrame, transactions: DataFrame) -> DataFrame:
    """Why each orphan settlement found no settleable ledger row."""
    orphans = recon.where(F.col("break_type") == ORPHAN_SETTLEMENT).select(
        "transaction_id", "settlement_count", "settled_amount", "batch_date")
    ledger = transactions.select(
        "transaction_id", F.col("is_deleted").alias("_deleted"), F.col("status").alias("_status"),
        F.lit(True).alias("_known"))
    j = orphans.join(ledger, "transaction_id", "left")
    cause = (
        F.when(F.col("transaction_id").isNull(), "null_id")
        .when(F.col("_known").isNull(), "unknown_id")
        .when(F.col("_deleted"), "deleted_in_ledger")
        .when(F.col("_status") == "pending", "pending_in_ledger")
        .when(F.col("_status").isNull(), "no_status_in_ledger")
    )
    return j.select("transaction_id", "settlement_count", "settled_amount", "batch_date", cause.alias("cause"))


def hard_deleted_transactions(transactions: DataFrame, settlements: DataFrame) -> DataFrame:
    """Transactions whose winning change is a delete, with what the
    processor settled for them.  ``transactions`` must carry the winning
    change's ``cdc_source_ts``."""
    deleted = transactions.where(F.col("is_deleted")).select(
        "transaction_id", "account_id", "status", "amount", "created_at",
        F.col("cdc_source_ts").alias("deleted_at"))
    settled = settlements.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("settlement_rows"), wide_sum("amount").alias("settled_amount"))
    return deleted.join(settled, "transaction_id", "left").select(
        "transaction_id", "account_id", "status", "amount", "created_at", "deleted_at",
        F.coalesce("settlement_rows", F.lit(0)).cast("bigint").alias("settlement_rows"),
        "settled_amount",
    )


def settlement_file_inventory(raw_settlements: DataFrame) -> DataFrame:
    """One line per loaded settlement file: rows, loads, dates, null
    amounts and minutes late against 06:00 UTC the day after its batch."""
    inv = raw_settlements.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("settlement_id").alias("distinct_settlements"),
        F.countDistinct("loaded_at").alias("loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min("batch_date").alias("min_batch_date"),
        F.max("batch_date").alias("max_batch_date"),
        F.count_if(F.col("amount").isNull()).cast("bigint").alias("null_amount_rows"),
    )
    due_us = (F.unix_date(F.col("min_batch_date")).cast("bigint") + 1) * 86_400_000_000 + 6 * 3_600_000_000
    late_us = F.unix_micros("first_loaded_at") - due_us
    late = F.when(due_us.isNull(), F.lit(None)).when(late_us > 0, F.floor(late_us / F.lit(60_000_000))).otherwise(0)
    return inv.withColumn("late_minutes", late.cast("bigint"))


def daily_settlement_totals(settlements: DataFrame) -> DataFrame:
    """Processor totals per batch date and currency, every row counted."""
    return settlements.groupBy("batch_date", "currency").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("transaction_id").alias("transactions"),
        wide_sum("amount").alias("gross_amount"),
        wide_sum("fee").alias("fees"),
    ).withColumn("net_amount", (F.col("gross_amount") - F.col("fees")).cast("decimal(23,2)"))


def currency_mismatch_report(transactions: DataFrame, settlements: DataFrame) -> DataFrame:
    """Ledger transactions with a settlement in another currency."""
    ledger = transactions.where(~F.col("is_deleted") & (F.col("status") != "pending")).select(
        "transaction_id", F.col("currency").alias("ledger_currency"), F.col("amount").alias("ledger_amount"))
    per_txn = settlements.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.array_sort(F.collect_set("currency")).alias("_currencies"),
        wide_sum("amount").alias("settled_amount"),
    )
    j = ledger.join(per_txn, "transaction_id")
    other = F.exists("_currencies", lambda c: c != F.col("ledger_currency"))
    return j.where(F.coalesce(other, F.lit(False))).select(
        "transaction_id", "ledger_currency",
        F.array_join("_currencies", ",").alias("settled_currencies"),
        "ledger_amount", "settled_amount",
    )


def top_accounts_at_risk(recon: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` accounts by total amount at risk over breaks; ties go to
    the smaller account id.  Spark plans the ordered limit as a per-task
    top-k followed by one small merge."""
    per_account = recon.where(F.col("is_break") & F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("breaks"), wide_sum("amount_at_risk").alias("amount_at_risk"))
    leaders = per_account.orderBy(F.col("amount_at_risk").desc(), F.col("account_id").asc()).limit(top)
    w = Window.orderBy(F.col("amount_at_risk").desc(), F.col("account_id").asc())
    return leaders.select(F.row_number().over(w).cast("int").alias("rank"), "account_id", "breaks", "amount_at_risk")


def breaks_by_merchant_category(recon: DataFrame, transactions: DataFrame) -> DataFrame:
    """Outcomes per business date and merchant category; orphan
    settlements have no category."""
    cats = transactions.select("transaction_id", "merchant_category")
    j = recon.join(cats, "transaction_id", "left").withColumn(
        "merchant_category",
        F.when(F.col("break_type") != ORPHAN_SETTLEMENT, F.col("merchant_category")))
    return j.groupBy("business_date", "merchant_category").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("is_break")).cast("bigint").alias("breaks"),
        wide_sum("amount_at_risk").alias("amount_at_risk"),
    )


def daily_exposure_by_currency(recon: DataFrame) -> DataFrame:
    """Amount at risk of breaks per business date and currency, never
    adding currencies together."""
    return recon.groupBy("business_date", "currency").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_break")).cast("bigint").alias("breaks"),
        F.coalesce(F.sum(F.when(F.col("is_break"), F.col("amount_at_risk"))), F.lit(0))
        .cast("decimal(22,2)").alias("amount_at_risk"),
    )


def amount_quantiles_by_category(transactions: DataFrame) -> DataFrame:
    """Approximate amount percentiles of live transactions per category
    and currency (mergeable sketches, one pass, partial aggregation)."""
    q = F.percentile_approx("amount", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    agg = live_transactions(transactions).groupBy("merchant_category", "currency").agg(
        F.count(F.lit(1)).alias("transactions"), q.alias("_q"))
    return agg.select(
        "merchant_category", "currency", "transactions",
        *[F.col("_q")[i].cast("decimal(12,2)").alias(n)
          for i, n in enumerate(["p50_amount", "p95_amount", "p99_amount"])],
    )


def approx_daily_active_accounts(transaction_changes: DataFrame) -> DataFrame:
    """Approximate distinct transacting accounts per UTC day of creation."""
    return transaction_changes.groupBy(F.to_date("created_at").alias("activity_date")).agg(
        F.approx_count_distinct("account_id", DISTINCT_RSD).alias("active_accounts"))


# Job functions --------------------------------------------------------------

def daily_transaction_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily ledger volume by status and currency."""
    return daily_transaction_summary(Models.from_dir(spark, data_dir).current_transactions)


def account_transaction_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account tier, status and transaction totals."""
    m = Models.from_dir(spark, data_dir)
    return account_transaction_summary(m.current_accounts, m.current_transactions)


def orphan_settlement_causes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Causes of orphan settlements in the reconciliation as of 2026-02-13."""
    m = Models.from_dir(spark, data_dir)
    return orphan_settlement_causes(m.reconcile_transactions, m.current_transactions)


def hard_deleted_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions deleted at the source and what was settled for them."""
    m = Models.from_dir(spark, data_dir)
    txns = current_transactions(m.stage_transaction_changes, extra_columns=["cdc_source_ts"])
    return hard_deleted_transactions(txns, m.stage_settlements)


def settlement_file_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per loaded settlement file."""
    return settlement_file_inventory(Models.from_dir(spark, data_dir).raw_settlements)


def daily_settlement_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processor totals per batch date and currency."""
    return daily_settlement_totals(Models.from_dir(spark, data_dir).stage_settlements)


def currency_mismatch_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions settled in a currency other than the ledger's."""
    m = Models.from_dir(spark, data_dir)
    return currency_mismatch_report(m.current_transactions, m.stage_settlements)


def top_accounts_at_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty accounts with the most amount at risk."""
    return top_accounts_at_risk(Models.from_dir(spark, data_dir).reconcile_transactions)


def breaks_by_merchant_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciliation outcomes per business date and merchant category."""
    m = Models.from_dir(spark, data_dir)
    return breaks_by_merchant_category(m.reconcile_transactions, m.current_transactions)


def daily_exposure_by_currency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount at risk per business date and currency."""
    return daily_exposure_by_currency(Models.from_dir(spark, data_dir).reconcile_transactions)


def amount_quantiles_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate amount percentiles per category and currency."""
    return amount_quantiles_by_category(Models.from_dir(spark, data_dir).current_transactions)


def approx_daily_active_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct transacting accounts per day."""
    return approx_daily_active_accounts(Models.from_dir(spark, data_dir).stage_transaction_changes)


# Reference SQL (DuckDB) ----------------------------------------------------

DAILY_TRANSACTION_SUMMARY_SQL = sql_with(CURRENT_TRANSACTIONS_CTES, """
SELECT transaction_date, status, currency, count(*)::BIGINT AS transactions,
       sum(amount)::DECIMAL(22,2) AS amount, count(DISTINCT account_id)::BIGINT AS accounts
FROM current_transactions WHERE NOT is_deleted
GROUP BY transaction_date, status, currency""")

HARD_DELETED_TRANSACTIONS_SQL = sql_with([
    ("staged_transactions", STAGED_TRANSACTIONS_SQL),
    ("staged_settlements", STAGED_SETTLEMENTS_SQL),
    ("latest", """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY cdc_lsn DESC NULLS LAST,
  file_name DESC NULLS LAST, file_row_number DESC NULLS LAST, loaded_at ASC NULLS LAST) AS rn
  FROM staged_transactions) WHERE rn = 1"""),
    ("settled", """
SELECT transaction_id, count(*) AS n, sum(amount)::DECIMAL(22,2) AS s
FROM staged_settlements WHERE transaction_id IS NOT NULL GROUP BY transaction_id"""),
], """
SELECT l.transaction_id, l.account_id, l.status, l.amount, l.created_at, l.cdc_source_ts AS deleted_at,
       coalesce(s.n, 0)::BIGINT AS settlement_rows, s.s AS settled_amount
FROM latest l LEFT JOIN settled s ON l.transaction_id = s.transaction_id
WHERE l.is_deleted""")

SETTLEMENT_FILE_INVENTORY_SQL = """
SELECT *, CASE WHEN min_batch_date IS NULL THEN NULL
               WHEN first_loaded_at > timezone('UTC', (min_batch_date + 1) + INTERVAL 6 HOUR)
               THEN floor(epoch_us(first_loaded_at - timezone('UTC', (min_batch_date + 1) + INTERVAL 6 HOUR)) / 60000000)
               ELSE 0 END::BIGINT AS late_minutes
FROM (
  SELECT file_name, count(*)::BIGINT AS rows, count(DISTINCT settlement_id)::BIGINT AS distinct_settlements,
         count(DISTINCT loaded_at)::BIGINT AS loads, min(loaded_at) AS first_loaded_at,
         max(loaded_at) AS last_loaded_at, min(batch_date) AS min_batch_date,
         max(batch_date) AS max_batch_date,
         (count(*) FILTER (WHERE amount IS NULL))::BIGINT AS null_amount_rows
  FROM settlements GROUP BY file_name)"""

DAILY_SETTLEMENT_TOTALS_SQL = sql_with([("staged_settlements", STAGED_SETTLEMENTS_SQL)], """
SELECT batch_date, currency, count(*)::BIGINT AS rows, count(DISTINCT transaction_id)::BIGINT AS transactions,
       sum(amount)::DECIMAL(22,2) AS gross_amount, sum(fee)::DECIMAL(22,2) AS fees,
       (sum(amount)::DECIMAL(22,2) - sum(fee)::DECIMAL(22,2))::DECIMAL(23,2) AS net_amount
FROM staged_settlements GROUP BY batch_date, currency""")

CURRENCY_MISMATCH_REPORT_SQL = sql_with(CURRENT_TRANSACTIONS_CTES + [
    ("staged_settlements", STAGED_SETTLEMENTS_SQL),
], """
SELECT l.transaction_id, l.currency AS ledger_currency,
       string_agg(DISTINCT s.currency, ',' ORDER BY s.currency) AS settled_currencies,
       l.amount AS ledger_amount, sum(s.amount)::DECIMAL(22,2) AS settled_amount
FROM current_transactions l JOIN staged_settlements s ON s.transaction_id = l.transaction_id
WHERE NOT l.is_deleted AND l.status <> 'pending'
GROUP BY l.transaction_id, l.currency, l.amount
HAVING count(*) FILTER (WHERE s.currency IS NOT NULL AND s.currency <> l.currency) > 0""")
