"""Landed clickstream files ingested exactly once into bronze.

Event files are JSON lines. Each micro-batch decodes its lines, lands the
accepted events in bronze partitioned by the UTC event date and the rejects
(with their reason) in a quarantine folder; both writes replace only the
folders of that batch, so a re-run batch changes nothing. The checkpoint
records which files were taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from commerce_lake.functions.exprs import utc_date
from commerce_lake.sources import clickstream


def read_event_files(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Stream of landed JSON-lines files as clickstream records."""
    lines = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(landing)
    return lines.select(
        F.lit(None).cast("bigint").alias("record_offset"),
        F.lit(None).cast("int").alias("record_partition"),
        F.col("_metadata.file_name").alias("record_key"),
        F.col("value").alias("record_value"),
        F.col("_metadata.file_modification_time").alias("received_at"),
    )


def start_event_ingest(
    records: DataFrame, bronze: str, quarantine: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Land decoded events under ``bronze/event_date=.../batch_id=...`` and rejects
    under ``quarantine/batch_id=...``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        events = clickstream.accepted_events(batch).withColumn("event_date", utc_date("event_ts"))
        (
            events.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("event_date", "batch_id")
            .parquet(bronze)
        )
        rejects = clickstream.rejected_records(batch)
        rejects.write.mode("overwrite").parquet(f"{quarantine.rstrip('/')}/batch_id={batch_id}")

    writer = records.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
