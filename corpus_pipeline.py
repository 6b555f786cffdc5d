"""From raw documents to token ids, in stages that each store their result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm import queries
from ledgerflow.llm.storage import stored
from ledgerflow.sources.tables import read_table

STAGES = [
    ("language", queries.keep_known_languages),
    ("near duplicates", queries.drop_near_duplicates),
    ("personal data", queries.redact_personal_data),
    ("source mix", queries.repeat_by_source_weight),
    ("token ids", queries.encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
