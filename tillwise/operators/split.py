"""The time split: one global cutoff separates training days from the holdout.

The cutoff is a single date read off the daily table (its latest date minus
7 x weeks days). It is carried as a literal, so the holdout filter reaches
the Parquet scan of a stored daily table as a pushed predicate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise import schemas
from tillwise.config import DEFAULT, Settings
from tillwise.operators.daily import FEATURES_SQL_CTE


def holdout_cutoff(daily: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row (last_date, cutoff_date); no row when the table is empty."""
    return (daily.agg(F.max("date").alias("last_date"))
            .filter(F.col("last_date").isNotNull())
            .withColumn("cutoff_date", F.date_sub("last_date", settings.holdout_days)))


def cutoff_date(daily: DataFrame, settings: Settings = DEFAULT) -> dt.date | None:
    """The cutoff as a value (one scalar aggregate), or None for an empty table."""
    row = daily.agg(F.max("date").alias("last_date")).first()
    if row is None or row["last_date"] is None:
        return None
    return row["last_date"] - dt.timedelta(days=settings.holdout_days)


def complete_rows(daily: DataFrame) -> DataFrame:
    """Rows with the target and every model feature present."""
    return daily.na.drop(subset=[schemas.TARGET] + schemas.MODEL_FEATURES)


def _on_or_before(cutoff: dt.date | None) -> F.Column:
    if cutoff is None:
        return F.lit(False)
    return F.col("date") <= F.lit(cutoff)


def train_rows(daily: DataFrame, cutoff: dt.date | None) -> DataFrame:
    return daily.filter(_on_or_before(cutoff))


def holdout_rows(daily: DataFrame, cutoff: dt.date | None) -> DataFrame:
    if cutoff is None:
        return daily.filter(F.lit(False))
    return daily.filter(F.col("date") > F.lit(cutoff))


def with_side(daily: DataFrame, cutoff: dt.date | None) -> DataFrame:
    """Add side: 'train' on or before the cutoff, 'holdout' after."""
    side = F.when(_on_or_before(cutoff), F.lit("train")).otherwise(F.lit("holdout"))
    return daily.withColumn("side", side)


def time_split_counts(daily: DataFrame, cutoff: dt.date | None) -> DataFrame:
    """Rows, distinct dates, series and SKUs per side of complete rows; always two rows."""
    rows = complete_rows(daily)
    is_train = _on_or_before(cutoff)
    aggs = []
    for side, cond in (("train", is_train), ("holdout", ~is_train)):
        series = F.struct("StockCode", "Country_top")
        aggs += [
            F.count(F.when(cond, F.lit(1))).alias(f"{side}_rows"),
            F.count_distinct(F.when(cond, F.col("date"))).alias(f"{side}_dates"),
            F.count_distinct(F.when(cond, series)).alias(f"{side}_series"),
            F.count_distinct(F.when(cond, F.col("StockCode"))).alias(f"{side}_skus"),
        ]
    stack = ", ".join(
        f"'{s}', {s}_rows, {s}_dates, {s}_series, {s}_skus" for s in ("train", "holdout"))
    return rows.agg(*aggs).selectExpr(
        f"stack(2, {stack}) as (side, n_rows, n_dates, n_series, n_skus)")


# Oracle SQL (DuckDB) stating what the split queries return; tests compare
# the Spark jobs against it.
CUTOFF_SQL_CTE = FEATURES_SQL_CTE + """,
cutoff AS (
    SELECT max(date) AS last_date, CAST(max(date) - 56 AS DATE) AS cutoff_date
    FROM prepared HAVING max(date) IS NOT NULL
),
complete AS (
    SELECT p.*, CASE WHEN p.date <= c.cutoff_date THEN 'train' ELSE 'holdout' END AS side
    FROM prepared p, cutoff c
    WHERE log_qty IS NOT NULL AND log_price IS NOT NULL AND rolling_qty_7 IS NOT NULL
      AND rolling_price_7 IS NOT NULL AND rolling_price_change_7 IS NOT NULL
      AND dow IS NOT NULL AND month IS NOT NULL AND is_weekend IS NOT NULL
      AND Country_top IS NOT NULL
)"""

HOLDOUT_CUTOFF_SQL = f"WITH {CUTOFF_SQL_CTE} SELECT last_date, cutoff_date FROM cutoff"

TIME_SPLIT_SQL = f"""WITH {CUTOFF_SQL_CTE},
sides AS (SELECT * FROM (VALUES ('train'), ('holdout')) t(side))
SELECT s.side, count(c.side) AS n_rows, count(DISTINCT c.date) AS n_dates,
       count(DISTINCT CASE WHEN c.side IS NOT NULL THEN (c.StockCode, c.Country_top) END)
           AS n_series,
       count(DISTINCT c.StockCode) AS n_skus
FROM sides s LEFT JOIN complete c ON s.side = c.side
GROUP BY s.side"""
