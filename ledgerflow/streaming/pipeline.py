"""The whole capture path as chained, checkpointed streams.

broker records --land--> JSON-lines files --ingest--> raw change table
--stage and merge--> current transactions.

Each stage is its own streaming query with its own checkpoint, reading
the previous stage's committed output, so any stage can stop and restart
without loss or double application.  The raw change table is written by
the exactly-once file sink, and the state stream reads it through the
sink's metadata log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.streaming.ingest import ingest_change_files
from ledgerflow.streaming.landing import land_change_topics
from ledgerflow.streaming.state import stream_current_transactions


def topics_to_current_state(spark: SparkSession, records: DataFrame, initial: DataFrame | None,
                            root: str) -> DataFrame:
    """Run landing, loading and merging until every available record is
    in, starting from the ``initial`` current-transactions table; returns
    the final state."""
    land_change_topics(spark, records, f"{root}/landing", f"{root}/checkpoints/land")
    ingest_change_files(spark, f"{root}/landing", f"{root}/raw_changes", f"{root}/checkpoints/ingest")
    raw_path = f"{root}/raw_changes"
    schema = spark.read.parquet(raw_path).schema
    raw = spark.readStream.schema(schema).parquet(raw_path)
    return stream_current_transactions(
        spark, raw, f"{root}/state", f"{root}/checkpoints/state", initial=initial).read()
