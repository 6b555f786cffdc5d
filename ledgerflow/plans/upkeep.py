"""Upkeep of the raw change table: fewer rows and files, no data of deleted
accounts, and no records that can't be typed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.latest import latest_by_key
from ledgerflow.plans.staging import route_topic, stage_account_changes
from ledgerflow.plans.state import LOG_ORDER
from ledgerflow.schemas import ACCOUNTS_TOPIC, TRANSACTIONS_TOPIC
from ledgerflow.session import new_work_dir, store_table
from ledgerflow.sources.tables import read_cdc_events

KEYS = {ACCOUNTS_TOPIC: "account_id", TRANSACTIONS_TOPIC: "transaction_id"}
# Fields that name a person.
PERSONAL_FIELDS = ["customer_name", "email"]
_JSON_TEXT = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})$"


def _text(name: str) -> Column:
    """A field of ``_doc`` as text, null if missing."""
    return F.variant_get("_doc", f"$.{name}", "string")


# Compaction -------------------------------------------------------------------

def compact_changes(raw: DataFrame) -> DataFrame:
    """Every change once, with its whole record: ``topic``, ``key`` and ``cdc_lsn``
    and the columns of the raw table.

    Of copies, the one in the last file and row is kept, and its earliest load:
    the copy that every model would pick, so models built from either table are
    equal.  Null keys and log positions are equal."""
    parts = []
    for topic, key in KEYS.items():
        doc = route_topic(raw, topic).withColumn("_doc", F.parse_json("record"))
        parts.append(doc.select(F.lit(topic.split(".")[-1]).alias("topic"), _text(key).alias("key"),
                                F.variant_get("_doc", "$.__lsn", "bigint").alias("cdc_lsn"), *raw.columns))
    changes = parts[0].unionByName(parts[1])
    return latest_by_key(changes, ["topic", "key", "cdc_lsn"], LOG_ORDER[1:], ["loaded_at"])


def write_compacted(raw: DataFrame, path: str) -> DataFrame:
    """Store compacted changes at ``path`` in files of Spark's usual size, by topic
    and load time, and return them."""
    compacted = compact_changes(raw)
    compacted.repartitionByRange("topic", "loaded_at").sortWithinPartitions("topic", "loaded_at").write.parquet(path)
    return raw.sparkSession.read.schema(compacted.schema).parquet(path)


# Erasure ------------------------------------------------------------------------

def erase_deleted_accounts(raw: DataFrame) -> DataFrame:
    """The raw table without names and addresses of deleted accounts.

    An account is deleted when its last change in log order is a delete.  Both
    fields become null in all its change rows; nothing else changes, and running
    it again changes nothing."""
    changes = stage_account_changes(raw)
    last = latest_by_key(changes, ["account_id"], LOG_ORDER, ["loaded_at"])
    deleted = last.where(F.col("is_deleted") & F.col("account_id").isNotNull()).select(F.col("account_id").alias("_erased"))
    is_account = F.col("file_name").contains(ACCOUNTS_TOPIC + "/")
    account = F.when(is_account, F.variant_get(F.parse_json("record"), "$.account_id", "bigint"))
    blanked = F.col("record")
    for name in PERSONAL_FIELDS:
        # Quotes inside a JSON text are escaped, so the quoted name is always the key.
        blanked = F.regexp_replace(blanked, rf'("{name}"\s*:\s*){_JSON_TEXT}', "$1null")
    columns = [F.col("record"), *[F.col(column) for column in raw.columns if column != "record"]]
    marked = raw.withColumn("_account", account)
    named = marked.where("_account IS NOT NULL").join(deleted, F.col("_account") == F.col("_erased"), "left").select(
        F.when(F.col("_erased").isNotNull(), blanked).otherwise(F.col("record")).alias("record"), *columns[1:])
    # Rows without an account stay out of the join, which would send them all to one task.
    return named.union(marked.where("_account IS NULL").select(*columns))


# Quarantine ---------------------------------------------------------------------

def change_fault(topic: str) -> Column:
    """Why ``record`` can't be staged for its topic, or null: ``json``,
    ``missing``, ``integer``, ``amount``, ``time`` or ``flag``, the first that
    applies.  Needs the parsed record as ``_doc`` (null if it isn't JSON)."""
    def spoiled(name: str, form: str, type_: str) -> Column:
        text = _text(name)
        return text.isNotNull() & (~text.rlike(form) | text.try_cast(type_).isNull())

    def any_of(*conditions: Column) -> Column:
        return F.exists(F.array(*conditions), lambda x: x)

    whole = [spoiled(name, r"^[+-]?[0-9]+$", "bigint") for name in ("account_id", "__lsn", "__source_ts_ms")]
    faults = [
        F.when(F.col("_doc").isNull() | ~F.schema_of_variant("_doc").startswith("OBJECT"), "json"),
        F.when(_text("__lsn").isNull() | _text(KEYS[topic]).isNull(), "missing"),
        F.when(any_of(*whole), "integer"),
        F.when(any_of(*[spoiled(name, _TIME, "timestamp") for name in ("created_at", "updated_at")]), "time"),
        F.when(spoiled("__deleted", "(?i)^(true|false)$", "boolean"), "flag"),
    ]
    if topic == TRANSACTIONS_TOPIC:
        faults.insert(3, F.when(spoiled("amount", r"^[+-]?[0-9]{1,10}([.][0-9]*)?$", "decimal(12,2)"), "amount"))
    return F.coalesce(*faults)


def quarantine_changes(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the change rows of both topics into those that can be staged and bad
    ones, which keep their record and get a ``reason``.  No row is lost."""
    parts = [route_topic(raw, topic).withColumn("_doc", F.try_parse_json("record")).withColumn("reason", change_fault(topic))
             for topic in KEYS]
    checked = store_table(raw.sparkSession, parts[0].unionByName(parts[1]).drop("_doc"), "checked_changes")
    return checked.where("reason IS NULL").drop("reason"), checked.where("reason IS NOT NULL")


# Job functions --------------------------------------------------------------

def compact_change_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compacted change table, without the records."""
    stored = write_compacted(read_cdc_events(spark, data_dir), new_work_dir(spark, "compact_change_log"))
    return stored.drop("record").select("topic", "key", "cdc_lsn", "file_name", "file_row_number", "loaded_at")


def erase_deleted_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged account changes over the stored table without erased data."""
    return stage_account_changes(store_table(spark, erase_deleted_accounts(read_cdc_events(spark, data_dir)), "erased_changes"))
