"""Session-level helpers: where jobs keep their stored tables and state.

Jobs that must store a table (a merge target, a streaming state table, a
checkpoint) write below the shared folder the cluster names in
``spark.checkpoint.dir``.  Every run takes a new sub-folder, so a job never
overwrites or deletes anything it did not create in the same run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def storage_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    On a cluster the folder must be configured (``spark.checkpoint.dir``).
    Only a local-mode session without one gets a private folder, so that
    tests and single-machine runs work out of the box.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example on HDFS or an object store) before running jobs"
            )
        root = tempfile.mkdtemp(prefix="ledgerflow-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``, below the shared storage root."""
    return f"{storage_root(spark)}/ledgerflow/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def store_table(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh folder and read it back."""
    path = new_work_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
