"""Landing broker change records as hourly JSON-lines files per topic.

Each micro-batch is written once, with Spark's file commit protocol, to a
hidden staging folder partitioned by topic, date and hour, at most 1,000
records per file and in offset order inside a file (each task sorts its
own rows; an hour is never gathered into one task).  Its hour folders are
then moved to ``<root>/<topic>/dt=<dt>/hr=<hr>/b<batch>/``: the move is a
rename to a name fixed by the batch id, so a batch replayed after a
failure finishes its own moves and lands nothing twice.  Readers ignore
the hidden ``_staging`` and ``_log`` folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.schemas import CHANGE_TOPIC_PATTERN
from ledgerflow.sources.change_files import read_change_files
from ledgerflow.sources.topics import change_documents

MAX_RECORDS_PER_FILE = 1000


class Files:
    """Files and folders on whatever store a path names."""

    def __init__(self, spark: SparkSession, root: str):
        self.Path = spark._jvm.org.apache.hadoop.fs.Path
        self.fs = self.Path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, p: str) -> bool:
        return self.fs.exists(self.Path(p))

    def glob(self, pattern: str) -> list[str]:
        found = self.fs.globStatus(self.Path(pattern))
        return sorted(str(f.getPath().toString()) for f in (found or []))

    def move(self, src: str, dst: str) -> None:
        parent = self.Path(dst).getParent()
        self.fs.mkdirs(parent)
        if not self.fs.rename(self.Path(src), self.Path(dst)):
            raise IOError(f"could not move {src} to {dst}")

    def touch(self, p: str) -> None:
        self.fs.createNewFile(self.Path(p))


def land_batch(spark: SparkSession, docs: DataFrame, batch_id: int, root: str) -> None:
    """Land one batch of flattened documents below ``root`` exactly once."""
    fs = Files(spark, root)
    tag = f"{batch_id:012d}"
    if fs.exists(f"{root}/_log/{tag}"):
        return
    staged = fs.glob(f"{root}/_staging/{tag}-*/_SUCCESS")
    if staged:
        staging = staged[0].rsplit("/", 1)[0]
    else:
        staging = f"{root}/_staging/{tag}-{uuid.uuid4().hex}"
        # Each task writes its own files, sorted by broker partition and
        # offset; an hour's records are not gathered into one task.
        (docs.sortWithinPartitions("topic", "dt", "hr", "kafka_partition", "kafka_offset")
         .select("topic", "dt", "hr", "document")
         .write.partitionBy("topic", "dt", "hr")
         .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
         .text(staging))
    for leaf in fs.glob(f"{staging}/topic=*/dt=*/hr=*"):
        parts = leaf.rstrip("/").split("/")
        topic, dt_, hr = (p.split("=", 1)[1] for p in parts[-3:])
        fs.move(leaf, f"{root}/{topic}/dt={dt_}/hr={hr}/b{tag}")
    fs.touch(f"{root}/_log/{tag}")


def land_change_topics(spark: SparkSession, records: DataFrame, root: str, checkpoint: str,
                       pattern: str = CHANGE_TOPIC_PATTERN, available_now: bool = True, with_offset: bool = False) -> None:
    """Stream broker records (a streaming DataFrame with the broker's
    columns) into landed JSON-lines files below ``root``.  ``with_offset`` keeps
    the broker's offset in each document, as ``__offset``."""
    docs = change_documents(records, pattern, with_offset)
    writer = (docs.writeStream.foreachBatch(lambda df, bid: land_batch(spark, df, bid, root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()


def landed_records(spark: SparkSession, records: DataFrame, root: str,
                   pattern: str = CHANGE_TOPIC_PATTERN) -> DataFrame:
    """The documents in the files below ``root``, each with the coordinates of
    the broker record in ``records`` that it came from.

    A record that was not landed has no row.  Equal documents of one hour are
    paired with their records one to one."""
    place = ["topic", "dt", "hr", "document"]
    folders = F.split("file_name", "/")
    files = read_change_files(spark, root).select(
        folders[0].alias("topic"), F.substring(folders[1], 4, 10).alias("dt"), F.substring(folders[2], 4, 2).alias("hr"),
        F.col("record").alias("document"), "file_name", "file_row_number")
    same = Window.partitionBy(*place)
    landed = files.select(*place, F.row_number().over(same.orderBy("file_name", "file_row_number")).alias("_copy"))
    sent = change_documents(records, pattern)
    numbered = sent.withColumn("_copy", F.row_number().over(same.orderBy("kafka_partition", "kafka_offset")))
    return landed.join(numbered, [*place, "_copy"]).select(*sent.columns)
