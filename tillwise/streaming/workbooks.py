"""Structured Streaming over workbook uploads.

Uploads arriving in a landing folder (Parquet files with the declared upload
schema) are decoded per micro-batch with the batch decoder; decoded lines
and quarantine records are written under ``batch_id=N`` partitions with
overwrite, so a replayed micro-batch replaces its own output and the
checkpoint keeps every upload exactly-once across restarts. A re-upload
under a new upload_id is a new row and is ingested again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwise import schemas
from tillwise.sources import files
from tillwise.sources import workbooks as W


def start_workbook_ingest(spark: SparkSession, landing_dir: str, out_dir: str,
                          checkpoint_dir: str, available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(schemas.WORKBOOK_UPLOADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    uploads = reader.parquet(landing_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        decoded = W.decode_uploads(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            W.decoded_lines(decoded).write.mode("overwrite") \
                .parquet(f"{out_dir}/lines/batch_id={batch_id}")
            W.quarantine_records(decoded).write.mode("overwrite") \
                .parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        finally:
            decoded.unpersist()

    writer = (uploads.writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_stream_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    path = f"{out_dir}/lines"
    if not files.path_exists(spark, path):
        return spark.createDataFrame([], schemas.WORKBOOK_LINES)
    return spark.read.schema(schemas.WORKBOOK_LINES).parquet(path) \
        .select(*[f.name for f in schemas.WORKBOOK_LINES.fields])


def read_stream_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = schemas.WORKBOOK_QUARANTINE
    path = f"{out_dir}/quarantine"
    if not files.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
