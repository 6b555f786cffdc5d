"""Declared data tests and invariants over the staged, current-state,
history and reconciliation models.

Each check returns the offending rows or a per-test report; an empty
result (or every ``passed`` true) means the data passed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import processor_fee
from ledgerflow.operators.checks import (
    broken_rules,
    type_name,
    contract_report,
    duplicate_values,
    missing_parents,
    null_counts,
    rejected_values,
)
from ledgerflow.plans.history import account_history_from_log
from ledgerflow.plans.reconciliation import RUN_DATE, DEFAULT_LAG_DAYS, daily_scorecard, reconcile
from ledgerflow.plans.staging import (
    STAGED_SETTLEMENTS_SQL,
    stage_account_changes,
    stage_settlements,
    stage_transaction_changes,
    sql_with,
)
from ledgerflow.plans.state import current_accounts, current_transactions, live_transactions
from ledgerflow.schemas import (
    ACCOUNT_STATUSES,
    ACCOUNT_TIERS,
    BREAK_TYPES,
    CHANGE_OPS,
    RECONCILIATION_CONTRACT,
    RECONCILIATION_NOT_NULL,
    TRANSACTION_STATUSES,
)
from ledgerflow.session import store_table
from ledgerflow.sources.tables import read_cdc_events, read_settlements


class Models:
    """The models of one build over the raw tables, as lazy plans.

    Each property is built once per instance, so checks that share a
    model share its plan."""

    def __init__(self, raw_changes: DataFrame, raw_settlements: DataFrame,
                 as_of: dt.date = RUN_DATE, lag_days: int = DEFAULT_LAG_DAYS):
        self.raw_changes = raw_changes
        self.raw_settlements = raw_settlements
        self.as_of = as_of
        self.lag_days = lag_days
        self._cache: dict[str, DataFrame] = {}
        self.null_counts: dict[str, Observation] = {}

    def _get(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, **kw) -> "Models":
        return cls(read_cdc_events(spark, data_dir), read_settlements(spark, data_dir), **kw)

    @property
    def stage_account_changes(self) -> DataFrame:
        return self._get("stage_account_changes", lambda: stage_account_changes(self.raw_changes))

    @property
    def stage_transaction_changes(self) -> DataFrame:
        return self._get("stage_transaction_changes", lambda: stage_transaction_changes(self.raw_changes))

    @property
    def stage_settlements(self) -> DataFrame:
        return self._get("stage_settlements", lambda: stage_settlements(self.raw_settlements))

    @property
    def current_transactions(self) -> DataFrame:
        return self._get("current_transactions", lambda: current_transactions(self.stage_transaction_changes))

    @property
    def current_accounts(self) -> DataFrame:
        return self._get("current_accounts", lambda: current_accounts(self.stage_account_changes))

    @property
    def account_history_from_log(self) -> DataFrame:
        return self._get("account_history_from_log", lambda: account_history_from_log(self.stage_account_changes))

    @property
    def reconcile_transactions(self) -> DataFrame:
        return self._get("reconcile_transactions", lambda: reconcile(
            self.current_transactions, self.stage_settlements, self.as_of, self.lag_days))

    @property
    def daily_reconciliation_scorecard(self) -> DataFrame:
        return self._get("daily_reconciliation_scorecard", lambda: daily_scorecard(self.reconcile_transactions))

    def replace(self, name: str, df: DataFrame) -> None:
        """Use a stored table in place of the lazy plan of model ``name``."""
        self._cache[name] = df

    def observed(self, name: str) -> DataFrame:
        """Model ``name``, whose declared not-null columns are counted while the
        caller stores it, at no extra read."""
        columns = [column for model, column in NOT_NULL_TESTS if model == name]
        if not columns:
            return getattr(self, name)
        self.null_counts[name] = Observation()
        return getattr(self, name).observe(
            self.null_counts[name], *[F.count_if(F.col(column).isNull()).alias(column) for column in columns])

    def stored(self) -> Models:
        """Store every model once; later ones read the stored earlier ones."""
        for name in STORED_MODELS:
            self.replace(name, store_table(self.raw_changes.sparkSession, self.observed(name), name))
        return self


# Models that declared tests read, in the order in which they build on each other.
STORED_MODELS = ["stage_account_changes", "stage_transaction_changes", "stage_settlements", "current_transactions",
                 "account_history_from_log", "reconcile_transactions", "daily_reconciliation_scorecard"]


# Declared tests: (model, column).
NOT_NULL_TESTS = [
    ("stage_account_changes", "account_id"),
    ("stage_account_changes", "cdc_lsn"),
    ("stage_transaction_changes", "transaction_id"),
    ("stage_transaction_changes", "cdc_lsn"),
    ("stage_settlements", "settlement_id"),
    ("stage_settlements", "transaction_id"),
    ("stage_settlements", "amount"),
    ("account_history_from_log", "account_version_key"),
    ("account_history_from_log", "account_id"),
    ("current_transactions", "transaction_id"),
    ("current_transactions", "account_id"),
    ("daily_reconciliation_scorecard", "business_date"),
]
UNIQUE_TESTS = [
    ("stage_settlements", "settlement_id"),
    ("account_history_from_log", "account_version_key"),
    ("current_transactions", "transaction_id"),
    ("reconcile_transactions", "transaction_id"),
    ("daily_reconciliation_scorecard", "business_date"),
]
ACCEPTED_VALUE_TESTS = [
    ("stage_account_changes", "cdc_op", CHANGE_OPS),
    ("stage_transaction_changes", "status", TRANSACTION_STATUSES),
    ("reconcile_transactions", "break_type", BREAK_TYPES),
]


def not_null_violations(models: Models) -> DataFrame:
    """Null count of every declared not-null test: as counted when the model was
    stored, else by one aggregate per model."""
    by_model: dict[str, list[str]] = {}
    for model, column in NOT_NULL_TESTS:
        by_model.setdefault(model, []).append(column)
    counted = [(model, column, n) for model, seen in models.null_counts.items() for column, n in seen.get.items()]
    parts = [models.raw_changes.sparkSession.createDataFrame(counted, "model STRING, column_name STRING, null_rows BIGINT")]
    parts += [
        null_counts(getattr(models, model), cols).select(
            F.lit(model).alias("model"), "column_name", "null_rows")
        for model, cols in by_model.items() if model not in models.null_counts
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("null_rows") == 0)


def unique_key_violations(models: Models) -> DataFrame:
    """Every non-null value occurring more than once in a unique column."""
    parts = [
        duplicate_values(getattr(models, model), column).select(
            F.lit(model).alias("model"), F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("value"), F.col("occurrences").cast("bigint"))
        for model, column in UNIQUE_TESTS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def accepted_value_violations(models: Models) -> DataFrame:
    """Every non-null value outside its accepted list, with its count."""
    parts = [
        rejected_values(getattr(models, model), column, allowed).select(
            F.lit(model).alias("model"), F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("value"), F.col("occurrences").cast("bigint"))
        for model, column, allowed in ACCEPTED_VALUE_TESTS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unknown_account_references(models: Models) -> DataFrame:
    """Transactions (deleted ones included) whose account never appears in
    the account history."""
    return missing_parents(
        models.current_transactions.select("transaction_id", "account_id"),
        "account_id", models.account_history_from_log, "account_id",
    ).select("transaction_id", "account_id")


def multiple_current_versions(models: Models) -> DataFrame:
    """Accounts with more than one current version."""
    return (
        models.account_history_from_log.where(F.col("is_current"))
        .groupBy("account_id").agg(F.count(F.lit(1)).alias("current_versions"))
        .where(F.col("current_versions") > 1)
    )


def ledger_value_conservation(models: Models) -> DataFrame:
    """One row with both totals when the settleable ledger value differs
    from the ledger value carried into the reconciliation.  Both totals
    come from one aggregate over the two tagged inputs."""
    captured = ["succeeded", "refunded"]
    ledger = live_transactions(models.current_transactions).where(F.col("status").isin(*captured)).select(
        F.col("amount").alias("_ledger"), F.lit(None).cast("decimal(12,2)").alias("_recon"))
    recon = models.reconcile_transactions.where(F.col("ledger_status").isin(*captured)).select(
        F.lit(None).cast("decimal(12,2)").alias("_ledger"), F.col("ledger_amount").alias("_recon"))
    totals = ledger.unionByName(recon).agg(
        F.coalesce(F.sum("_ledger"), F.lit(0)).cast("decimal(22,2)").alias("ledger_total"),
        F.coalesce(F.sum("_recon"), F.lit(0)).cast("decimal(22,2)").alias("recon_total"))
    return totals.where(F.col("ledger_total") != F.col("recon_total"))


def source_constraint_violations(models: Models) -> DataFrame:
    """The source database's row rules on current state rebuilt from the log."""
    acc = models.current_accounts
    acc_rules = {f"not_null:{c}": F.col(c).isNull() for c in
                 ["account_id", "customer_name", "email", "country", "tier", "status", "created_at", "updated_at"]}
    acc_rules["accepted:tier"] = ~F.col("tier").isin(*ACCOUNT_TIERS)
    acc_rules["accepted:status"] = ~F.col("status").isin(*ACCOUNT_STATUSES)
    accounts = broken_rules(acc, F.col("account_id"), acc_rules).select(
        F.lit("accounts").alias("table_name"), "rule", "key_value")

    known = acc.select(F.col("account_id").alias("_known")).where(F.col("_known").isNotNull()).distinct()
    txn = live_transactions(models.current_transactions).join(
        known, F.col("account_id") == F.col("_known"), "left")
    txn_rules = {f"not_null:{c}": F.col(c).isNull() for c in
                 ["transaction_id", "account_id", "amount", "currency", "status",
                  "merchant_category", "created_at", "updated_at"]}
    txn_rules["accepted:status"] = ~F.col("status").isin(*TRANSACTION_STATUSES)
    txn_rules["positive:amount"] = F.col("amount") <= 0
    txn_rules["exists:account_id"] = F.col("account_id").isNotNull() & F.col("_known").isNull()
    transactions = broken_rules(txn, F.col("transaction_id"), txn_rules).select(
        F.lit("transactions").alias("table_name"), "rule", "key_value")
    return accounts.unionByName(transactions)


def reconciliation_contract_check(models: Models) -> DataFrame:
    """The reconciliation's columns, order, types and not-null columns
    against its published contract."""
    return contract_report(models.reconcile_transactions, RECONCILIATION_CONTRACT, RECONCILIATION_NOT_NULL)


def fee_audit(settlements: DataFrame) -> DataFrame:
    """Settlement rows whose fee differs from the fee schedule."""
    expected = processor_fee("amount")
    return settlements.where(F.col("amount").isNotNull() & F.col("fee").isNotNull()).select(
        "settlement_id", "transaction_id", "file_name", "loaded_at", "amount", "fee",
        expected.alias("expected_fee"),
    ).where(F.col("fee") != F.col("expected_fee")).withColumn(
        "difference", (F.col("fee") - F.col("expected_fee")).cast("decimal(13,2)"))


# Job functions --------------------------------------------------------------

def not_null_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of the twelve declared not-null tests."""
    return not_null_violations(Models.from_dir(spark, data_dir).stored())


def unique_key_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values repeated in the five declared unique columns."""
    return unique_key_violations(Models.from_dir(spark, data_dir).stored())


def accepted_value_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the three declared accepted-value lists."""
    return accepted_value_violations(Models.from_dir(spark, data_dir).stored())


def unknown_account_references_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions pointing at an account missing from the history."""
    return unknown_account_references(Models.from_dir(spark, data_dir))


def multiple_current_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with more than one current version."""
    return multiple_current_versions(Models.from_dir(spark, data_dir))


def ledger_value_conservation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger value against the value carried into the reconciliation."""
    return ledger_value_conservation(Models.from_dir(spark, data_dir))


def source_constraint_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source row rules checked on rebuilt current state."""
    return source_constraint_violations(Models.from_dir(spark, data_dir))


def reconciliation_contract_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reconciliation table against its published contract."""
    return reconciliation_contract_check(Models.from_dir(spark, data_dir))


def processor_fee_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settlement rows with an unexpected processor fee."""
    return fee_audit(stage_settlements(read_settlements(spark, data_dir)))


# Reference SQL (DuckDB) ----------------------------------------------------


PROCESSOR_FEE_AUDIT_SQL = sql_with([("staged_settlements", STAGED_SETTLEMENTS_SQL)], """
SELECT * , (fee - expected_fee)::DECIMAL(13,2) AS difference FROM (
  SELECT settlement_id, transaction_id, file_name, loaded_at, amount, fee,
         round_even(amount * 0.029 + 0.30, 2)::DECIMAL(12,2) AS expected_fee
  FROM staged_settlements WHERE amount IS NOT NULL AND fee IS NOT NULL)
WHERE fee <> expected_fee""")

_CONTRACT_VALUES = ", ".join(
    f"({i + 1}, '{f.name}', '{type_name(f.dataType)}')"
    for i, f in enumerate(RECONCILIATION_CONTRACT.fields)
)
