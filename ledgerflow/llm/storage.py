"""Tables that cut a plan's lineage, kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.session import new_work_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a new shared folder and return it reread.

    Later steps, and retries after a lost executor, start from these files."""
    spark = df.sparkSession
    path = new_work_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Bytes of rows that Spark hands to Python at once.
BATCH_BYTES = 8 << 20


def limit_batches(spark: SparkSession) -> None:
    """Hand rows to Python by their size, not only by their number.

    Ten thousand whole texts can take much of an executor's memory.  The setting
    is the session's and stays."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
