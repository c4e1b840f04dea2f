"""Where jobs put the tables they write when the caller names no folder.

A cluster names a shared folder in ``spark.checkpoint.dir``; every executor can
read and write it, unlike a machine-local temporary folder. Each job run gets
its own new sub-folder there, so runs never overwrite one another.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when the session names none."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job output")
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared folder for one job run."""
    return f"{shared_folder(spark)}/revlens/{purpose}/{uuid.uuid4().hex}"


_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffle_files_dropped(spark: SparkSession) -> Iterator[None]:
    """Queries run inside delete their shuffle files as they end, not when memory is next collected."""
    before = spark.conf.get(_SHUFFLE_CLEANUP, "false")
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet below the shared folder and read it back.

    This cuts the lineage like a checkpoint, in a single job (an RDD checkpoint
    computes its input a second time to write it), and the stored table is
    columnar, so later steps read only the columns they use. The folder is new and
    is deleted when the application ends.
    """
    spark = df.sparkSession
    target = scratch_folder(spark, purpose)
    with shuffle_files_dropped(spark):
        df.write.parquet(target)
    path = spark._jvm.org.apache.hadoop.fs.Path(target)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.parquet(target)
