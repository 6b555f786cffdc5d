"""Broker change records: topic selection and envelope flattening.

Records carry a JSON envelope with ``before`` and ``after`` row images,
``op``, ``ts_ms`` and ``source`` metadata.  Flattening keeps the row image
exactly as sent (amounts stay strings, unknown fields pass through) and
appends the change fields, producing the same flat documents the raw
change table holds.  The input may be a batch table or a stream with the
broker's columns (``topic``, ``kafka_partition``, ``kafka_offset``,
``record_value``, ``record_ts``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import instant_to_utc
from ledgerflow.schemas import CHANGE_TOPIC_PATTERN


def decode_change_topics(records: DataFrame, pattern: str = CHANGE_TOPIC_PATTERN) -> DataFrame:
    """Records whose topic fully matches ``pattern`` and whose value is not
    null (tombstones and other topics, such as heartbeats, are skipped)."""
    return records.where(F.col("topic").rlike(f"^(?:{pattern})$") & F.col("record_value").isNotNull())


def unwrap_envelope(records: DataFrame, with_offset: bool = False) -> DataFrame:
    """One flat document per change: the after image (the before image for
    a delete) plus ``__op``, ``__table``, ``__lsn``, ``__source_ts_ms`` and
    ``__deleted`` ('true' for a delete, else 'false').  Adds ``dt`` and
    ``hr``, the UTC date and hour of the record time.  ``with_offset`` adds
    ``__offset``, the broker's offset."""
    v = F.col("record_value")
    op = F.get_json_object(v, "$.op")
    image = F.when(op == "d", F.get_json_object(v, "$.before")).otherwise(F.get_json_object(v, "$.after"))
    meta = F.to_json(F.struct(
        op.alias("__op"),
        F.get_json_object(v, "$.source.table").alias("__table"),
        F.get_json_object(v, "$.source.lsn").cast("bigint").alias("__lsn"),
        F.get_json_object(v, "$.source.ts_ms").cast("bigint").alias("__source_ts_ms"),
        F.when(op == "d", F.lit("true")).otherwise(F.lit("false")).alias("__deleted"),
        *([F.col("kafka_offset").alias("__offset")] if with_offset else []),
    ))
    # Splice the change fields into the image object: drop its closing
    # brace and the opening brace of the metadata object.
    body = F.regexp_replace(image, r"\}\s*$", "")
    sep = F.when(F.regexp_replace(body, r"^\{\s*", "") == "", F.lit("")).otherwise(F.lit(","))
    document = F.when(image.startswith("{"), F.concat(body, sep, F.expr("substring(_meta, 2)")))
    ts = instant_to_utc("record_ts")
    return records.withColumn("_meta", meta).select(
        "topic", "kafka_partition", "kafka_offset",
        F.date_format(ts, "yyyy-MM-dd").alias("dt"),
        F.date_format(ts, "HH").alias("hr"),
        document.alias("document"),
    )


def change_documents(records: DataFrame, pattern: str = CHANGE_TOPIC_PATTERN, with_offset: bool = False) -> DataFrame:
    """Selected topics flattened to landed documents."""
    return unwrap_envelope(decode_change_topics(records, pattern), with_offset)
