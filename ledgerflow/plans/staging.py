"""Staging: typed change logs from the raw change table, and typed
settlements.

The raw change table holds one JSON document per delivered change for all
topics together; the topic is the first folder of the landed file path.
Staging keeps every delivered row (duplicates included) so that the
downstream models, not staging, decide which copy wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import (
    epoch_ms_to_utc,
    field,
    flag,
    instant_to_utc,
    parse_document,
    text_to_utc,
)
from ledgerflow.schemas import ACCOUNTS_TOPIC, TRANSACTIONS_TOPIC
from ledgerflow.sources.tables import read_cdc_events, read_settlements


def route_topic(raw: DataFrame, topic: str) -> DataFrame:
    """Rows of the raw change table landed under ``<topic>/``."""
    return raw.where(F.col("file_name").contains(topic + "/"))


def _parsed(raw: DataFrame, topic: str) -> DataFrame:
    """Rows of one topic with the document parsed once into ``_doc``; the
    typed fields are projected from it in a separate step, so the JSON
    text is parsed once per row, not once per field."""
    return route_topic(raw, topic).select(
        parse_document("record").alias("_doc"), "file_name", "file_row_number", "loaded_at")


def _change_columns(doc):
    return [
        field(doc, "__op").alias("cdc_op"),
        field(doc, "__lsn", "bigint").alias("cdc_lsn"),
        epoch_ms_to_utc(field(doc, "__source_ts_ms", "bigint")).alias("cdc_source_ts"),
        flag(doc, "__deleted").alias("is_deleted"),
        F.col("file_name"),
        F.col("file_row_number"),
        F.col("loaded_at"),
    ]


def stage_account_changes(raw: DataFrame) -> DataFrame:
    """Typed account changes: one row per delivered change."""
    doc = F.col("_doc")
    return _parsed(raw, ACCOUNTS_TOPIC).select(
        field(doc, "account_id", "bigint").alias("account_id"),
        field(doc, "customer_name").alias("customer_name"),
        field(doc, "email").alias("email"),
        field(doc, "country").alias("country"),
        field(doc, "tier").alias("tier"),
        field(doc, "status").alias("status"),
        text_to_utc(field(doc, "created_at")).alias("created_at"),
        text_to_utc(field(doc, "updated_at")).alias("updated_at"),
        *_change_columns(doc),
    )


def stage_transaction_changes(raw: DataFrame, extra_fields: dict[str, str] | None = None) -> DataFrame:
    """Typed transaction changes: amounts as ``decimal(12,2)``, currency
    upper-cased.  ``extra_fields`` maps further document keys to types, for
    models that gain columns (for example ``{"channel": "string"}``)."""
    doc = F.col("_doc")
    extras = [field(doc, k, t).alias(k) for k, t in (extra_fields or {}).items()]
    return _parsed(raw, TRANSACTIONS_TOPIC).select(
        field(doc, "transaction_id").alias("transaction_id"),
        field(doc, "account_id", "bigint").alias("account_id"),
        field(doc, "amount", "decimal(12,2)").alias("amount"),
        F.upper(field(doc, "currency")).alias("currency"),
        field(doc, "status").alias("status"),
        field(doc, "merchant_category").alias("merchant_category"),
        text_to_utc(field(doc, "created_at")).alias("created_at"),
        text_to_utc(field(doc, "updated_at")).alias("updated_at"),
        *_change_columns(doc),
        *extras,
    )


def stage_settlements(raw: DataFrame) -> DataFrame:
    """Settlements with upper-case currency and UTC wall-clock settlement
    time.  Nothing is deduplicated: a file loaded twice stays twice, which
    the uniqueness check on ``settlement_id`` reports."""
    return raw.select(
        "settlement_id",
        "transaction_id",
        "amount",
        F.upper("currency").alias("currency"),
        "fee",
        instant_to_utc("settled_at").alias("settled_at"),
        "batch_date",
        "file_name",
        "loaded_at",
    )


# Job functions --------------------------------------------------------------

def stage_account_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed account changes from the raw change table."""
    return stage_account_changes(read_cdc_events(spark, data_dir))


def stage_transaction_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transaction changes from the raw change table."""
    return stage_transaction_changes(read_cdc_events(spark, data_dir))


def stage_settlements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged processor settlements."""
    return stage_settlements(read_settlements(spark, data_dir))


# Reference SQL (DuckDB) ----------------------------------------------------
# Independent statements of what staging returns, over the raw tables
# registered as views under their own names.  Tests compare the Spark jobs
# with them.  Each fragment is a CTE body; ``sql_with`` assembles a query.

def sql_with(ctes: list[tuple[str, str]], final: str) -> str:
    """Assemble ``WITH name AS (body), ... final``; a CTE listed twice is
    kept once, at its first position."""
    seen: dict[str, str] = {}
    for name, body in ctes:
        seen.setdefault(name, body)
    parts = ",\n".join(f"{name} AS (\n{body}\n)" for name, body in seen.items())
    return f"WITH {parts}\n{final}"


_SQL_CHANGE_COLUMNS = """
  record->>'__op' AS cdc_op,
  (record->>'__lsn')::BIGINT AS cdc_lsn,
  make_timestamp((record->>'__source_ts_ms')::BIGINT * 1000) AS cdc_source_ts,
  coalesce((record->>'__deleted')::BOOLEAN, false) AS is_deleted,
  file_name, file_row_number, loaded_at"""

STAGED_ACCOUNTS_SQL = f"""
SELECT
  (record->>'account_id')::BIGINT AS account_id,
  record->>'customer_name' AS customer_name,
  record->>'email' AS email,
  record->>'country' AS country,
  record->>'tier' AS tier,
  record->>'status' AS status,
  timezone('UTC', (record->>'created_at')::TIMESTAMPTZ) AS created_at,
  timezone('UTC', (record->>'updated_at')::TIMESTAMPTZ) AS updated_at,{_SQL_CHANGE_COLUMNS}
FROM cdc_events
WHERE contains(file_name, 'payments.public.accounts/')"""

STAGED_TRANSACTIONS_SQL = f"""
SELECT
  record->>'transaction_id' AS transaction_id,
  (record->>'account_id')::BIGINT AS account_id,
  (record->>'amount')::DECIMAL(12,2) AS amount,
  upper(record->>'currency') AS currency,
  record->>'status' AS status,
  record->>'merchant_category' AS merchant_category,
  timezone('UTC', (record->>'created_at')::TIMESTAMPTZ) AS created_at,
  timezone('UTC', (record->>'updated_at')::TIMESTAMPTZ) AS updated_at,{_SQL_CHANGE_COLUMNS}
FROM cdc_events
WHERE contains(file_name, 'payments.public.transactions/')"""

STAGED_SETTLEMENTS_SQL = """
SELECT settlement_id, transaction_id, amount, upper(currency) AS currency, fee,
       timezone('UTC', settled_at) AS settled_at, batch_date, file_name, loaded_at
FROM settlements"""

STAGE_ACCOUNT_CHANGES_SQL = STAGED_ACCOUNTS_SQL
STAGE_TRANSACTION_CHANGES_SQL = STAGED_TRANSACTIONS_SQL
STAGE_SETTLEMENTS_SQL = STAGED_SETTLEMENTS_SQL
