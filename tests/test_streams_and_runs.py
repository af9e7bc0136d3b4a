"""Streams and staged runs survive a stop and a restart without loss or repeats."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from helpers import lines_frame
from tillwise import schemas
from tillwise.config import Settings
from tillwise.operators import cleaning as C
from tillwise.operators import daily as D
from tillwise.plans import optimization as RUN


def _arrivals(spark, rows, loaded_at):
    df = lines_frame(spark, rows).withColumn("LoadedAt", F.lit(loaded_at).cast("timestamp_ntz"))
    return df.select(*[f.name for f in schemas.CURRENT_SHEET.fields])


def _standard_arrivals(spark, rows):
    return lines_frame(spark, rows).withColumn("LoadedAt", F.lit("2024-02-01 10:00:00").cast("timestamp_ntz"))


# Invented arriving lines, including rejects and a repeated line.
FIRST = [("1", "A", 2, "2024-01-05 09:00:00", 1.0, "UK"), ("1", "A", 2, "2024-01-05 09:00:00", 1.0, "UK"),
         ("C2", "A", 1, "2024-01-05 09:00:00", 1.0, "UK")]
SECOND = [("3", "B", 0, "2024-01-06 09:00:00", 1.0, "FR"), ("4", "B", 5, "2024-01-02 09:00:00", 2.0, "FR"),
          ("5", "B", 1, "2024-01-07 09:00:00", float("nan"), None)]


def _rows_written(store, table="daily"):
    """Rows of the newest run of a table."""
    return store.progress()["runs"][table][-1]["rows"]


def test_staged_run_resumes_after_the_last_complete_stage(spark, scratch_dir):
    source = sf_dir("sf0.001")
    fast = Settings(max_iter=5, max_bins=32)
    run_dir = os.path.join(scratch_dir, "run")
    assert RUN.run_stages(spark, source, run_dir, fast, stop_after="train") == ["prepare", "train"]
    assert RUN.run_stages(spark, source, run_dir, fast) == ["recommend", "backtest"]
    first = RUN.read_summary(spark, run_dir).first()
    assert RUN.run_stages(spark, source, run_dir, fast) == []
    assert RUN.read_summary(spark, run_dir).first() == first
    assert first["rows"] > 0


def test_a_failing_stage_is_named(spark, scratch_dir):
    # Invented sheets without a Country column anywhere.
    src = os.path.join(scratch_dir, "src")
    cols = ("Invoice string, InvoiceDate string, StockCode string, Description string, "
            "Price double, Quantity double, Customer_ID string")
    row = [("1", "2024-01-01 10:00:00", "A", "X", 1.0, 1.0, "7")]
    spark.createDataFrame(row, cols).write.parquet(os.path.join(src, "retail_lines_legacy.parquet"))
    spark.createDataFrame(row, cols).write.parquet(os.path.join(src, "retail_lines.parquet"))
    with pytest.raises(RUN.StageFailed) as err:
        RUN.run_stages(spark, src, os.path.join(scratch_dir, "run"), Settings())
    assert err.value.stage == "prepare" and "Country" in str(err.value)
