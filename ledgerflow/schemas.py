"""Names, value lists and schemas of the payments data model."""

from __future__ import annotations

from pyspark.sql import types as T

# Topics of the change feed, as they appear in landed file paths.
ACCOUNTS_TOPIC = "payments.public.accounts"
TRANSACTIONS_TOPIC = "payments.public.transactions"
# Regular expression for the change topics that are landed from the broker.
CHANGE_TOPIC_PATTERN = r"payments\.public\..*"

# Allowed values of the source tables and of the change feed.
CHANGE_OPS = ["r", "c", "u", "d"]
ACCOUNT_TIERS = ["standard", "plus", "business"]
ACCOUNT_STATUSES = ["active", "frozen", "closed"]
TRANSACTION_STATUSES = ["pending", "succeeded", "failed", "refunded"]

# Reconciliation outcomes.
MATCHED = "MATCHED"
AWAITING_SETTLEMENT = "AWAITING_SETTLEMENT"
MISSING_SETTLEMENT = "MISSING_SETTLEMENT"
AMOUNT_MISMATCH = "AMOUNT_MISMATCH"
DUPLICATE_SETTLEMENT = "DUPLICATE_SETTLEMENT"
ORPHAN_SETTLEMENT = "ORPHAN_SETTLEMENT"
STATUS_MISMATCH = "STATUS_MISMATCH"
NOT_SETTLEABLE = "NOT_SETTLEABLE"
BREAK_TYPES = [
    MATCHED,
    AWAITING_SETTLEMENT,
    MISSING_SETTLEMENT,
    AMOUNT_MISMATCH,
    DUPLICATE_SETTLEMENT,
    ORPHAN_SETTLEMENT,
    STATUS_MISMATCH,
]

ACCOUNT_FIELDS = [
    "account_id", "customer_name", "email", "country", "tier", "status",
    "created_at", "updated_at",
]
TRANSACTION_FIELDS = [
    "transaction_id", "account_id", "amount", "currency", "status",
    "merchant_category", "created_at", "updated_at",
]
CHANGE_FIELDS = ["cdc_op", "cdc_lsn", "cdc_source_ts", "is_deleted"]
LINEAGE_FIELDS = ["file_name", "file_row_number", "loaded_at"]

CURRENT_TRANSACTION_COLUMNS = [
    "transaction_id", "account_id", "amount", "currency", "status",
    "merchant_category", "created_at", "transaction_date", "updated_at",
    "is_deleted", "cdc_lsn", "_loaded_at",
]
CURRENT_ACCOUNT_COLUMNS = ACCOUNT_FIELDS + ["cdc_lsn"]
ACCOUNT_HISTORY_COLUMNS = [
    "account_version_key", "account_id", "customer_name", "email", "country",
    "tier", "status", "created_at", "valid_from", "valid_to", "is_current",
    "cdc_lsn",
]

# Published contract of the reconciliation table: names, order and types.
RECONCILIATION_CONTRACT = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("ledger_status", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("ledger_amount", T.DecimalType(12, 2)),
    T.StructField("settled_amount", T.DecimalType(12, 2)),
    T.StructField("settlement_count", T.LongType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("batch_date", T.DateType()),
    T.StructField("business_date", T.DateType()),
    T.StructField("break_type", T.StringType()),
    T.StructField("is_break", T.BooleanType()),
    T.StructField("amount_at_risk", T.DecimalType(12, 2)),
])
RECONCILIATION_NOT_NULL = ["transaction_id", "business_date", "break_type"]

# Positional columns of a settlement CSV file.
SETTLEMENT_CSV_SCHEMA = T.StructType([
    T.StructField("settlement_id", T.StringType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("amount", T.DecimalType(12, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("fee", T.DecimalType(12, 2)),
    T.StructField("settled_at", T.TimestampType()),
    T.StructField("batch_date", T.DateType()),
])
# Loaded settlement rows: the file columns, the file name and the load time.
LOADED_SETTLEMENT_SCHEMA = T.StructType([
    *SETTLEMENT_CSV_SCHEMA.fields,
    T.StructField("file_name", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])
