"""The daily SKU-by-country-bucket panel and its features.

Plan shape: clean lines are rolled up once, with map-side partial
aggregation, to (StockCode, Country, date) partials - so a best-selling SKU
or a dominant country never concentrates raw lines in one task - and the
partials are checkpointed to the shared checkpoint folder. The country
ranking and the bucketed daily rollup both read that small table, so the
raw lines are scanned once. The daily table (bounded by dates x buckets per
SKU) is hash-partitioned by StockCode once, and every later window and
per-SKU aggregate reuses that partitioning.
"""

from __future__ import annotations

from bisect import insort

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise import schemas
from tillwise.config import DEFAULT, Settings
from tillwise.functions import columns as X
from tillwise.operators.cleaning import (
    BUCKETED_SQL_CTE, clean_transactions, rank_top_countries, with_country_bucket,
)
from tillwise.session import checkpoint_root

# Rows per (SKU, country, day) that a task turns into daily rows of the panel.
ROWS_PER_TASK = 400_000


def country_day_partials(clean: DataFrame) -> DataFrame:
    """Units, value and line count per (StockCode, Country, date); null dates kept.

    Line values are summed as decimals, so that a price has the same last bits
    on any cluster; the few too large for that are summed apart in ``excess``.
    Incremental jobs keep this level as state, since the country ranking and
    so the buckets can change as lines arrive.
    """
    value = F.col("UnitPrice") * F.col("Quantity")
    return clean.withColumn("_value", value).groupBy("StockCode", "Country", "date").agg(
        F.sum("Quantity").alias("qty"),
        F.sum(X.exact("_value")).alias("value"),
        F.sum(F.when(X.exact("_value").isNull(), F.col("_value"))).alias("excess"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def top_countries_from_partials(partials: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    counts = partials.groupBy("Country").agg(F.sum("n_lines").alias("n_lines"))
    return rank_top_countries(counts, settings)


def daily_from_partials(partials: DataFrame, top: DataFrame) -> DataFrame:
    """Daily qty and quantity-weighted price per (StockCode, Country_top, date)."""
    dated = with_country_bucket(partials.filter(F.col("date").isNotNull()), top)
    return (dated.groupBy(*schemas.DAILY_KEY)
            .agg(F.sum("qty").alias("qty"), F.sum("value").alias("value"), F.sum("excess").alias("excess"))
            .select(*schemas.DAILY_KEY, F.col("qty").cast("bigint").alias("qty"),
                    X.safe_ratio(F.coalesce(F.col("value").cast("double"), F.lit(0.0))
                                 + F.coalesce("excess", F.lit(0.0)), "qty").alias("price")))


def materialised(df: DataFrame) -> DataFrame:
    """df written to the shared checkpoint folder (lineage cut, partitioning kept)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def clean_partials(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Checkpointed (StockCode, Country, date) partials of the clean lines: one scan."""
    return materialised(country_day_partials(clean_transactions(lines, settings)))


def daily_sales(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Standard lines -> (StockCode, Country_top, date, qty, price)."""
    return daily_sales_from_partials(clean_partials(lines, settings), settings)


def daily_sales_from_partials(partials: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Clean-line partials -> (StockCode, Country_top, date, qty, price)."""
    return daily_from_partials(partials, top_countries_from_partials(partials, settings))


def add_calendar_log_features(daily: DataFrame) -> DataFrame:
    dow = X.day_of_week("date")
    return daily.withColumns({
        "dow": dow,
        "month": F.month("date").cast("int"),
        "is_weekend": X.is_weekend(dow),
        "log_qty": X.log_qty("qty"),
        "log_price": X.log_price("price"),
    })


def series_window() -> Window:
    return Window.partitionBy(*schemas.SERIES_KEY).orderBy("date")


def add_rolling_features(daily: DataFrame) -> DataFrame:
    """Means over the current row and up to six earlier rows of the series.

    "Seven days" means seven observed rows, however far apart: days without
    sales have no row. rolling_qty_7 includes the row's own quantity. The
    relative price change is 0 on a series' first row, and that 0 counts in
    its rolling mean.
    """
    w = series_window()
    w7 = w.rowsBetween(-6, 0)
    change = F.coalesce(F.try_divide("price", F.lag("price").over(w)) - F.lit(1.0), F.lit(0.0))
    staged = daily.withColumns({
        "rolling_qty_7": F.avg(F.col("qty").cast("double")).over(w7),
        "rolling_price_7": F.avg("price").over(w7),
        "_change": change,
    })
    return (staged.withColumn("rolling_price_change_7",
                              F.coalesce(F.avg("_change").over(w7), F.lit(0.0)))
            .drop("_change"))


def sku_observation_counts(daily: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Daily rows per SKU over all buckets (rows, not distinct dates) and the density flag."""
    return (daily.groupBy("StockCode").agg(F.count(F.lit(1)).alias("n_obs"))
            .withColumn("dense", F.col("n_obs") >= F.lit(settings.min_obs)))


def keep_dense_skus(daily: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Drop SKUs with fewer than min_obs daily rows, via a count window.

    The window is partitioned by StockCode, which the series windows'
    partitioning already satisfies, and ordered like them over a full frame,
    so it shares their sort: no second scan, join or exchange is needed.
    """
    sku = (Window.partitionBy("StockCode").orderBy("Country_top", "date")
           .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    n_obs = F.count(F.lit(1)).over(sku)
    return (daily.withColumn("_n_obs", n_obs)
            .filter(F.col("_n_obs") >= F.lit(settings.min_obs)).drop("_n_obs"))


def prepare_daily(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Standard lines -> the 13-column daily panel of dense SKUs.

    Rolling features are computed on whole series before sparse SKUs are
    dropped (dropping is by SKU, so whole series go together).
    """
    return prepare_daily_from_partials(clean_partials(lines, settings), settings)


def dealt_by_sku(partials: DataFrame) -> DataFrame:
    """The partials with each SKU in one task, and about ROWS_PER_TASK rows in each task of a large table.

    The tasks sort their rows several times, so their memory must not grow with the table.
    """
    tasks = max(partials.sparkSession.sparkContext.defaultParallelism, partials.count() // ROWS_PER_TASK)
    return partials.repartition(tasks, "StockCode")


def prepare_daily_from_partials(partials: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Clean-line partials -> the 13-column daily panel of dense SKUs."""
    top = top_countries_from_partials(partials, settings)
    return panel_from_partials(dealt_by_sku(partials), top, settings)


def panel_from_partials(partials: DataFrame, top: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The panel of the SKUs in ``partials``, which must hold all their days.

    Partials that are partitioned by StockCode are not shuffled again.
    """
    daily = daily_from_partials(partials, top)
    featured = add_rolling_features(add_calendar_log_features(daily))
    return keep_dense_skus(featured, settings).select(*schemas.DAILY_COLUMNS)


def sku_price_stats(daily: DataFrame) -> DataFrame:
    """Per SKU: min, max and exact median of the daily price, buckets pooled."""
    return daily.groupBy("StockCode").agg(
        F.min("price").alias("hist_min_price"),
        F.max("price").alias("hist_max_price"),
        F.median("price").alias("median_price"),
    )


def _running_prices(rows: pa.Table) -> pa.Table:
    """One SKU's price statistics on each of its dates, over the rows up to it."""
    rows = rows.sort_by("date")
    dates, found, seen = rows["date"].to_pylist(), [], []
    for i, price in enumerate(rows["price"].to_pylist()):
        if price is not None:
            insort(seen, price)
        if i + 1 == len(dates) or dates[i + 1] != dates[i]:
            half = len(seen) // 2
            middle = None if not seen else seen[half] if len(seen) % 2 else (seen[half - 1] + seen[half]) / 2
            found.append((dates[i], i + 1, seen[0] if seen else None, seen[-1] if seen else None, middle))
    columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.date32(), pa.int64(), *[pa.float64()] * 3))]
    return pa.table([pa.array([rows["StockCode"][0].as_py()] * len(found)), *columns], schemas.PRICE_HISTORY.names)


def price_history(daily: DataFrame) -> DataFrame:
    """sku_price_stats as of every date on which the SKU sold, buckets pooled.

    Spark has no running median: its window would sort each date's history
    anew. A SKU has at most one row per day and bucket, so a task keeps its
    prices in order while it walks through them.
    """
    return daily.select("StockCode", "date", "price").groupBy("StockCode").applyInArrow(
        _running_prices, schemas.PRICE_HISTORY)


def approx_sku_price_stats(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """As sku_price_stats, with a Greenwald-Khanna median of rank error <= n / accuracy.

    The sketch keeps bounded memory per SKU however long the history grows.
    """
    return daily.groupBy("StockCode").agg(
        F.min("price").alias("hist_min_price"),
        F.max("price").alias("hist_max_price"),
        F.percentile_approx("price", 0.5, accuracy).alias("median_price"),
    )


def series_coverage(daily: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per series: row count, first and last date, total units, and the SKU density flag."""
    per_series = daily.groupBy(*schemas.SERIES_KEY).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("qty").cast("bigint").alias("total_qty"),
    )
    sku_rows = F.sum("n_days").over(Window.partitionBy("StockCode"))
    return (per_series.withColumn("sku_dense", sku_rows >= F.lit(settings.min_obs))
            .select(*schemas.SERIES_KEY, "n_days", "first_date", "last_date", "total_qty",
                    "sku_dense"))


# Oracle SQL (DuckDB) stating what the daily-panel queries return; tests
# compare the Spark jobs against it.
DAILY_SQL_CTE = BUCKETED_SQL_CTE + """,
daily_sales AS (
    SELECT StockCode, Country_top, date, CAST(sum(Quantity) AS BIGINT) AS qty,
           sum(UnitPrice * Quantity) / sum(Quantity) AS price
    FROM bucketed WHERE date IS NOT NULL
    GROUP BY StockCode, Country_top, date
)"""

FEATURES_SQL_CTE = DAILY_SQL_CTE + """,
calendar AS (
    SELECT *, CAST(isodow(date) - 1 AS INTEGER) AS dow, CAST(month(date) AS INTEGER) AS month,
           CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
           ln(1 + qty) AS log_qty,
           ln(CASE WHEN price < 1e-6 THEN 1e-6 ELSE price END) AS log_price
    FROM daily_sales
),
changes AS (
    SELECT *, coalesce(price / lag(price) OVER s - 1, 0.0) AS change
    FROM calendar WINDOW s AS (PARTITION BY StockCode, Country_top ORDER BY date)
),
rolled AS (
    SELECT *, avg(qty) OVER w AS rolling_qty_7, avg(price) OVER w AS rolling_price_7,
           coalesce(avg(change) OVER w, 0.0) AS rolling_price_change_7,
           count(*) OVER (PARTITION BY StockCode) AS n_obs
    FROM changes
    WINDOW w AS (PARTITION BY StockCode, Country_top ORDER BY date
                 ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
),
prepared AS (
    SELECT StockCode, Country_top, date, qty, price, dow, month, is_weekend, rolling_qty_7,
           rolling_price_7, rolling_price_change_7, log_qty, log_price
    FROM rolled WHERE n_obs >= 60
)"""

DAILY_SALES_SQL = f"WITH {DAILY_SQL_CTE} SELECT * FROM daily_sales"

CALENDAR_LOG_FEATURES_SQL = f"""WITH {FEATURES_SQL_CTE}
SELECT StockCode, Country_top, date, qty, price, dow, month, is_weekend, log_qty, log_price
FROM calendar"""

ROLLING_FEATURES_SQL = f"""WITH {FEATURES_SQL_CTE}
SELECT StockCode, Country_top, date, qty, price, rolling_qty_7, rolling_price_7,
       rolling_price_change_7
FROM rolled"""

DENSE_SKUS_SQL = f"""WITH {DAILY_SQL_CTE}
SELECT StockCode, count(*) AS n_obs, count(*) >= 60 AS dense
FROM daily_sales GROUP BY StockCode"""

PREPARE_DAILY_SQL = f"WITH {FEATURES_SQL_CTE} SELECT * FROM prepared"

SKU_PRICE_STATS_SQL_CTE = FEATURES_SQL_CTE + """,
sku_stats AS (
    SELECT StockCode, min(price) AS hist_min_price, max(price) AS hist_max_price,
           median(price) AS median_price
    FROM prepared GROUP BY StockCode
)"""

SKU_PRICE_STATS_SQL = f"WITH {SKU_PRICE_STATS_SQL_CTE} SELECT * FROM sku_stats"

MEDIAN_PRICE_HISTORY_SQL = f"""WITH {FEATURES_SQL_CTE}
SELECT DISTINCT StockCode, date, count(*) OVER w AS n_rows, min(price) OVER w AS hist_min_price,
       max(price) OVER w AS hist_max_price, median(price) OVER w AS median_price
FROM prepared WINDOW w AS (PARTITION BY StockCode ORDER BY date RANGE UNBOUNDED PRECEDING)"""

SERIES_COVERAGE_SQL = f"""WITH {DAILY_SQL_CTE},
series AS (
    SELECT StockCode, Country_top, count(*) AS n_days, min(date) AS first_date,
           max(date) AS last_date, CAST(sum(qty) AS BIGINT) AS total_qty
    FROM daily_sales GROUP BY StockCode, Country_top
)
SELECT StockCode, Country_top, n_days, first_date, last_date, total_qty,
       sum(n_days) OVER (PARTITION BY StockCode) >= 60 AS sku_dense
FROM series"""
