"""Loading CSV uploads into the typed revenue table as their listings land.

The stream watches ``source_files``; each micro-batch loads the newly listed
CSV uploads (their stored lines are read as a table) with the same record,
header and typing steps as the batch load, and writes the rows under
``<table>/batch=<id>``. A replayed micro-batch rewrites only its own folder, so
the table holds every upload exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revlens.sources import csv_tables
from revlens.streaming.revenue import StreamTarget


def run_csv_ingest(spark: SparkSession, folder: str, uploads: DataFrame, target: StreamTarget,
                   once: bool = True) -> StreamingQuery:
    """Start loading each micro-batch of newly listed uploads into the typed table."""
    from revlens.plans.ingest import Uploads

    def load(batch: DataFrame, batch_id: int) -> None:
        u = Uploads(spark, folder, files=batch)
        rows = csv_tables.revenue_table(u.data, u.loaded_names)
        landed = batch.select("file_id", "uploaded_at")
        rows.join(landed, "file_id").write.mode("overwrite").parquet(f"{target.table}/batch={batch_id}")

    writer = uploads.writeStream.option("checkpointLocation", target.checkpoint).foreachBatch(load)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_csv_ingest(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Every typed row loaded so far, in upload order of their files."""
    rows = spark.read.parquet(target.table).drop("batch")
    return rows.orderBy(F.col("uploaded_at"), F.col("file_id"), F.col("record_no"))
