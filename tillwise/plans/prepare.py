"""Preparation as a stored stage: the daily panel and SKU price statistics.

Both tables are written as Parquet and replace earlier outputs whole. The
daily table is written sorted by (StockCode, Country_top, date); the SKU
statistics are computed from the stored daily table, so the raw lines are
scanned once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillwise import schemas
from tillwise.config import DEFAULT, Settings
from tillwise.operators import daily as D


@dataclass(frozen=True)
class PreparedPaths:
    daily: str
    sku_stats: str


def prepared_paths(out_dir: str) -> PreparedPaths:
    base = out_dir.rstrip("/")
    return PreparedPaths(f"{base}/daily", f"{base}/sku_stats")


def write_prepared(spark: SparkSession, lines: DataFrame, out_dir: str,
                   settings: Settings = DEFAULT) -> PreparedPaths:
    """Prepare from standard lines and store daily and sku_stats under out_dir."""
    return store_prepared(spark, D.prepare_daily(lines, settings), out_dir)


def store_prepared(spark: SparkSession, daily: DataFrame, out_dir: str) -> PreparedPaths:
    """Store a prepared daily panel sorted by key, then its SKU statistics from the stored copy."""
    paths = prepared_paths(out_dir)
    daily.orderBy(*schemas.DAILY_KEY).write.mode("overwrite").parquet(paths.daily)
    stored = read_daily(spark, paths.daily)
    D.sku_price_stats(stored).write.mode("overwrite").parquet(paths.sku_stats)
    return paths


def read_daily(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.DAILY).parquet(path)


def read_sku_stats(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.SKU_STATS).parquet(path)
