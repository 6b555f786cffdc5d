"""A keyed Parquet table that is updated in place, bucket by bucket.

Rows lie in buckets by a hash of their key.  An update reads and writes only
the buckets that hold a changed key, then records a new version: a small file
that names the live folder of every bucket.  Readers see the last version
whole, and buckets that an update leaves alone keep their files.  Nothing is
overwritten or deleted; folders of earlier versions stay for their readers.

One writer at a time.  Every update has a run label, and a label that is
already in the table's log isn't applied again, so a failed run can be repeated.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "_bucket"
#: Runs that a version remembers, so that they aren't applied again.
KEPT_RUNS = 1000


class BucketedTable:
    """The table below ``root``; ``buckets`` holds for a new table only."""

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int = 16):
        self.spark, self.root, self.key, self._new_buckets = spark, root.rstrip("/"), key, buckets
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # Versions -----------------------------------------------------------------

    def version(self) -> dict | None:
        """The last version: ``number``, ``schema``, ``buckets`` (their number),
        ``folders`` by bucket, and ``runs``, the counts of the last runs."""
        found = self._files.globStatus(self._path(f"{self.root}/versions/*.json"))
        if not found:
            return None
        stream = self._files.open(max((status.getPath() for status in found), key=lambda path: path.getName()))
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _record(self, version: dict) -> None:
        name = self._path(f"{self.root}/versions/{version['number']:012d}.json")
        draft = self._path(f"{self.root}/drafts/{uuid.uuid4().hex}")
        stream = self._files.create(draft, False)
        stream.write(bytearray(json.dumps(version), "utf-8"))
        stream.close()
        self._files.mkdirs(name.getParent())
        # Moved once whole, so that readers never see half a version.
        if self._files.exists(name) or not self._files.rename(draft, name):
            raise RuntimeError(f"{name} could not be written; another run may have written it")

    def runs(self) -> dict[str, dict[str, int]]:
        """Counts of the runs applied so far, by label, oldest first."""
        version = self.version()
        return version["runs"] if version else {}

    # Rows ---------------------------------------------------------------------

    def read(self, version: dict | None = None, buckets: list[int] | None = None) -> DataFrame | None:
        """Rows of the last version, or of the given one; None before the first.
        Columns that the table gained later are null in older files."""
        version = version or self.version()
        if version is None:
            return None
        folders = [folder for bucket, folder in version["folders"].items() if buckets is None or int(bucket) in buckets]
        schema = T.StructType.fromJson(version["schema"])
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{folder}" for folder in folders])

    def update(self, run: str, changes: DataFrame, updated: Callable[[DataFrame | None, DataFrame], DataFrame],
               counts: dict[str, Column] | None = None) -> dict[str, int]:
        """Apply ``changes`` as ``run`` and return its counts.

        ``updated`` gets the stored rows (None in a new table) of the buckets that
        hold a key of ``changes``, and the changes, and returns all rows those
        buckets shall have.  ``counts`` are aggregates over its result, taken
        while it is written; columns whose name starts with ``_count`` serve them
        only and aren't stored.  Without changes, nothing is written and there are
        no counts."""
        version = self.version()
        if version and run in version["runs"]:
            return version["runs"][run]
        buckets = version["buckets"] if version else self._new_buckets
        bucket = F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int").alias(BUCKET)
        attempt = f"data/{uuid.uuid4().hex}"
        # Stored once: the changes are read to find their buckets and to apply them.
        changes.write.parquet(f"{self.root}/{attempt}/changes")
        changes = self.spark.read.schema(changes.schema).parquet(f"{self.root}/{attempt}/changes")
        touched = sorted(row[0] for row in changes.select(bucket).distinct().collect())
        if not touched:
            return {}
        rows = updated(self.read(version, touched) if version else None, changes)
        stored = [column for column in rows.columns if not column.startswith("_count")]
        seen = Observation()
        # One task writes a bucket, so each has one file; its size is set by the number of buckets.
        rows = rows.withColumn(BUCKET, bucket).repartition(len(touched), BUCKET).observe(
            seen, F.count(F.lit(1)).alias("rows_written"), *[count.alias(name) for name, count in (counts or {}).items()])
        rows.select(*stored, BUCKET).write.partitionBy(BUCKET).parquet(f"{self.root}/{attempt}/rows")
        # A bucket that lost all its rows has no folder.
        written = {status.getPath().getName() for status in self._files.listStatus(self._path(f"{self.root}/{attempt}/rows"))}
        kept = {b: folder for b, folder in (version["folders"] if version else {}).items() if int(b) not in touched}
        new = {str(b): f"{attempt}/rows/{BUCKET}={b}" for b in touched if f"{BUCKET}={b}" in written}
        runs = {**(version["runs"] if version else {}), run: seen.get}
        self._record({
            "number": version["number"] + 1 if version else 0,
            "schema": rows.select(*stored).schema.jsonValue(),
            "buckets": buckets,
            "folders": kept | new,
            "runs": dict(list(runs.items())[-KEPT_RUNS:]),
        })
        return runs[run]
