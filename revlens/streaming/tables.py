"""Stream sources over table folders, and a versioned table that streams update.

:class:`VersionedTable` is the sink the streams write through
``foreachBatch``: every micro-batch writes a complete new version in its own
folder ``v=<batch id>``. Spark's commit protocol moves a version's files into
place only when its job commits, so readers always see a whole table, and a micro-batch
replayed after a failure rewrites exactly its own version, which is what makes
the streams exactly-once without a transactional table format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``<folder>/<name>.parquet`` (a file or a folder of files) as a stream.

    New Parquet files landing there are picked up by later micro-batches; the
    schema is taken from the files present when the stream is defined.
    """
    base = folder.rstrip("/")
    pattern = f"{base}/{name}.parque[t]"
    schema = spark.read.parquet(f"{base}/{name}.parquet").schema
    reader = spark.readStream.schema(schema).option("basePath", base)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)


class VersionedTable:
    """A table kept as committed versions ``<path>/v=<n>``; the largest is current."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def versions(self, spark: SparkSession) -> list[int]:
        """Committed version numbers, ascending.

        Lists the Parquet part files of every version folder (contents are not
        read). Uncommitted output sits in Spark's hidden temporary folder and is
        not listed, so only committed versions count.
        """
        try:
            parts = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet") \
                .option("recursiveFileLookup", "true").load(self.path).select("path")
        except AnalysisException:
            return []
        found = parts.select(F.regexp_extract("path", r"/v=(\d+)/[^/]+$", 1).alias("v")).distinct().collect()
        return sorted(int(r["v"]) for r in found if r["v"])

    def _has_version(self, spark: SparkSession, version: int) -> bool:
        try:
            parts = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet") \
                .load(f"{self.path}/v={version}").select("path").limit(1)
            return parts.count() > 0
        except AnalysisException:
            return False

    def latest(self, spark: SparkSession, below: int | None = None) -> int | None:
        """The largest committed version (below ``below`` when given).

        A stream's previous batch is usually the version just below, which is
        checked on its own before listing every version.
        """
        if below is not None and below > 0 and self._has_version(spark, below - 1):
            return below - 1
        vs = [v for v in self.versions(spark) if below is None or v < below]
        return vs[-1] if vs else None

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame | None:
        """The current (or the given) version, or None before the first commit."""
        v = self.latest(spark) if version is None else version
        if v is None:
            return None
        return spark.read.parquet(f"{self.path}/v={v}")

    def replace(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as the whole table of ``version`` (idempotent for that version)."""
        df.write.mode("overwrite").parquet(f"{self.path}/v={version}")

    def merge(self, updates: DataFrame, keys: list[str], version: int) -> None:
        """Write the previous version with ``updates`` replacing rows of equal ``keys``."""
        spark = updates.sparkSession
        base_v = self.latest(spark, below=version)
        merged = updates
        if base_v is not None:
            base = spark.read.parquet(f"{self.path}/v={base_v}")
            merged = base.join(updates.select(*keys), keys, "left_anti").unionByName(updates)
        self.replace(merged, version)
