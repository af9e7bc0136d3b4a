"""Workbook ingestion as a stored stage.

Each ingest decodes the uploads that no earlier one finished, and writes them as
a batch of its own: lines, rejected uploads with their reason, and at last the
validation report, which completes the batch. Readers take complete batches
only. So ingesting an upload again changes nothing, and an ingest that stopped
midway is simply repeated.

The decoded records are persisted for the three writes and released afterwards.
Lost cached blocks are recomputed from the uploads by lineage.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillwise import schemas
from tillwise.config import DEFAULT, Settings
from tillwise.plans.prepare import PreparedPaths, write_prepared
from tillwise.sources import files
from tillwise.sources import workbooks as W


@dataclass(frozen=True)
class IngestPaths:
    lines: str
    quarantine: str
    report: str


def ingest_paths(out_dir: str) -> IngestPaths:
    base = out_dir.rstrip("/")
    return IngestPaths(f"{base}/workbook_lines", f"{base}/quarantine", f"{base}/validation")


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.WORKBOOK_UPLOADS).parquet(path)


def _complete_batches(spark: SparkSession, out_dir: str) -> list[str]:
    report = ingest_paths(out_dir).report
    return [name for name in files.folder_names(spark, report)
            if files.path_exists(spark, f"{report}/{name}/_SUCCESS")]


def _read(spark: SparkSession, out_dir: str, table: str, schema: T.StructType) -> DataFrame:
    """The rows of all complete batches."""
    paths = [f"{table}/{name}" for name in _complete_batches(spark, out_dir)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_workbook_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read(spark, out_dir, ingest_paths(out_dir).lines, schemas.WORKBOOK_LINES)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read(spark, out_dir, ingest_paths(out_dir).quarantine, schemas.WORKBOOK_QUARANTINE)


def ingest_uploads(spark: SparkSession, uploads: DataFrame, out_dir: str) -> None:
    """Decode the uploads that are not yet under out_dir and add them there."""
    paths, batch = ingest_paths(out_dir), uuid.uuid4().hex
    done = _read(spark, out_dir, paths.report, schemas.WORKBOOK_REPORT).select("upload_id")
    decoded = W.decode_uploads(uploads.join(done, "upload_id", "left_anti")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        W.decoded_lines(decoded).write.parquet(f"{paths.lines}/{batch}")
        W.quarantine_records(decoded).write.parquet(f"{paths.quarantine}/{batch}")
        W.validation_report(decoded).write.parquet(f"{paths.report}/{batch}")
    finally:
        decoded.unpersist()


def prepare_from_uploads(spark: SparkSession, uploads: DataFrame, out_dir: str,
                         settings: Settings = DEFAULT) -> PreparedPaths:
    """Ingest uploads, then run the preparation stage on the accepted lines."""
    ingest_uploads(spark, uploads, out_dir)
    lines = W.lines_for_preparation(read_workbook_lines(spark, out_dir))
    return write_prepared(spark, lines, f"{out_dir.rstrip('/')}/prepared", settings)
