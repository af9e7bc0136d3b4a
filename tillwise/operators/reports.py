"""Reports over lines, the daily panel and proposals.

All are single aggregates or joins over Spark-partitioned data; the top-k
reports are take-ordered over per-key partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise import schemas
from tillwise.config import DEFAULT, Settings
from tillwise.functions import columns as X
from tillwise.operators import cleaning as C
from tillwise.operators.cleaning import BUCKETED_SQL_CTE, CLEAN_SQL_CTE
from tillwise.operators.daily import FEATURES_SQL_CTE
from tillwise.operators.split import CUTOFF_SQL_CTE

DAY_MICROS = 86_400_000_000


def late_arrival_report(current_lines: DataFrame, late_after_days: int = 3) -> DataFrame:
    """Per arrival day: lines, lines later than the tolerance, largest lag, negative lags."""
    dated = current_lines.filter(F.col("InvoiceDate").isNotNull())
    lag = X.micros_between("InvoiceDate", "LoadedAt")
    return (dated.withColumn("_lag", lag)
            .groupBy(F.to_date("LoadedAt").alias("arrival_date")).agg(
                F.count(F.lit(1)).alias("n_lines"),
                F.count(F.when(F.col("_lag") > F.lit(late_after_days * DAY_MICROS), F.lit(1)))
                .alias("n_late"),
                (F.max("_lag").cast("double") / F.lit(3.6e9)).alias("max_lag_hours"),
                F.count(F.when(F.col("_lag") < F.lit(0), F.lit(1))).alias("n_negative")))


def approx_distinct_customers_by_country(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact line counts and a HyperLogLog++ estimate of distinct customers per country."""
    return clean.groupBy("Country").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.approx_count_distinct("CustomerID", rsd).alias("approx_customers"))


def top_skus_by_units(clean: DataFrame, k: int = 20) -> DataFrame:
    """The k SKUs with the most units over dated clean lines; ties by code.

    Per-SKU sums are partial aggregates (one pass over the lines, exact
    counts), and the top-k is a take-ordered over per-SKU totals.
    """
    units = (clean.filter(F.col("date").isNotNull()).groupBy("StockCode")
             .agg(F.sum("Quantity").cast("bigint").alias("approx_units")))
    order = [F.desc("approx_units"), F.asc("StockCode")]
    top = units.orderBy(*order).limit(k)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "StockCode", "approx_units"))


def top_skus_by_revenue(clean: DataFrame, k: int = 20) -> DataFrame:
    dated = clean.filter(F.col("date").isNotNull())
    per_sku = dated.groupBy("StockCode").agg(
        F.sum(F.col("UnitPrice") * F.col("Quantity")).alias("revenue"),
        F.sum("Quantity").cast("bigint").alias("units"),
        F.count_distinct("InvoiceNo").alias("n_invoices"))
    order = [F.desc("revenue"), F.asc("StockCode")]
    top = per_sku.orderBy(*order).limit(k)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "StockCode", "revenue", "units", "n_invoices"))


def country_daily_revenue(bucketed: DataFrame) -> DataFrame:
    dated = bucketed.filter(F.col("date").isNotNull())
    return dated.groupBy("Country_top", "date").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("Quantity").cast("bigint").alias("units"),
        F.sum(F.col("UnitPrice") * F.col("Quantity")).alias("revenue"),
        F.count_distinct("InvoiceNo").alias("n_invoices"))


def sku_price_elasticity(daily: DataFrame) -> DataFrame:
    """Least-squares slope of log_qty on log_price per SKU, and the squared correlation.

    Population moments from one aggregate; slope and r2 are null when
    log_price does not vary.
    """
    x, y = F.col("log_price"), F.col("log_qty")
    per_sku = daily.groupBy("StockCode").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.covar_pop(x, y).alias("_cov"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"))
    vx_pos = F.col("_vx") > F.lit(0.0)
    slope = F.when(vx_pos, F.col("_cov") / F.col("_vx"))
    r2 = F.when(vx_pos & (F.col("_vy") > F.lit(0.0)),
                F.col("_cov") * F.col("_cov") / (F.col("_vx") * F.col("_vy")))
    return per_sku.select("StockCode", "n_obs", slope.alias("slope"), r2.alias("r2"))


def duplicate_line_report(lines_with_source: DataFrame) -> DataFrame:
    """Groups of identical lines (eight standard columns; null equals null, NaN equals NaN).

    Spark's grouping already treats nulls as equal and normalises NaN, so a
    plain group-by states the rule; partial aggregation keeps a heavily
    repeated line from landing in one task as raw rows. The sheet count is
    two boolean maxima, so no distinct aggregate is needed.
    """
    keys = schemas.REQUIRED_COLUMNS
    sheets = sorted({"retail_lines", "retail_lines_legacy"})
    flags = [F.max((F.col("sheet") == F.lit(name)).cast("int")) for name in sheets]
    n_sheets = flags[0]
    for flag in flags[1:]:
        n_sheets = n_sheets + flag
    return (lines_with_source.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_copies"),
        n_sheets.cast("int").alias("n_sheets"))
        .filter(F.col("n_copies") >= F.lit(2)))


def combine_single_rows(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row DataFrames side by side.

    Each frame contributes its own columns to a union (others null), and a
    max per column collapses the union to one row, so no join is needed.
    """
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out.agg(*[F.max(c).alias(c) for c in out.columns])


def kpi_overview(lines: DataFrame, daily: DataFrame, cutoff_days: int,
                 settings: Settings = DEFAULT) -> DataFrame:
    """Headline counts in one row: lines read and kept, revenue, units, panel size and dates.

    Line counts, revenue and units come from one conditional aggregate over
    the lines (one scan); panel figures from one aggregate over the daily table.
    """
    filled = C.fill_missing_keys(lines)
    kept = C.passes_cleaning(settings)
    kept_dated = kept & F.col("InvoiceDate").isNotNull()
    li = filled.agg(
        F.count(F.lit(1)).alias("lines_in"),
        F.count(F.when(kept, F.lit(1))).alias("lines_clean"),
        F.sum(F.when(kept_dated, F.col("UnitPrice") * F.col("Quantity"))).alias("revenue"),
        F.sum(F.when(kept_dated, F.col("Quantity"))).cast("bigint").alias("units"))
    dl = daily.agg(
        F.count_distinct("StockCode").alias("n_skus"),
        F.count_distinct(F.struct(*schemas.SERIES_KEY)).alias("n_series"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))
    out = combine_single_rows(li, dl)
    return out.select(
        F.coalesce("lines_in", F.lit(0)).cast("bigint").alias("lines_in"),
        F.coalesce("lines_clean", F.lit(0)).cast("bigint").alias("lines_clean"),
        "revenue", "units",
        F.coalesce("n_skus", F.lit(0)).cast("bigint").alias("n_skus"),
        F.coalesce("n_series", F.lit(0)).cast("bigint").alias("n_series"),
        "first_date", "last_date",
        F.date_sub("last_date", cutoff_days).alias("cutoff_date"))


def proposal_validation(proposals: DataFrame, daily: DataFrame, cutoff) -> DataFrame:
    """Per proposal: known SKU and series, holdout rows affected, missing price, conflicts.

    A proposal conflicts when its key has another distinct non-null price,
    counted by a grouped distinct aggregate (never a collected list).
    Matching is exact; a null bucket matches nothing.
    """
    after = (F.col("date") > F.lit(cutoff)) if cutoff is not None else F.lit(False)
    skus = daily.groupBy("StockCode").agg(F.lit(True).alias("_sku"))
    series = daily.groupBy(*schemas.SERIES_KEY).agg(
        F.lit(True).alias("_series"), F.count(F.when(after, F.lit(1))).alias("_n_hold"))
    p = proposals.select("proposal_id", *schemas.SERIES_KEY, "recommended_price")
    n_prices = (p.filter(F.col("Country_top").isNotNull())
                .groupBy(*schemas.SERIES_KEY)
                .agg(F.count_distinct("recommended_price").alias("_n_prices")))
    out = (p.join(skus, "StockCode", "left")
           .join(series, schemas.SERIES_KEY, "left")
           .join(n_prices, schemas.SERIES_KEY, "left"))
    mine = F.col("recommended_price")
    conflicting = mine.isNotNull() & (F.coalesce(F.col("_n_prices"), F.lit(0)) >= F.lit(2))
    return out.select(
        "proposal_id",
        F.coalesce(F.col("_sku"), F.lit(False)).alias("known_sku"),
        F.coalesce(F.col("_series"), F.lit(False)).alias("known_series"),
        F.coalesce(F.col("_n_hold"), F.lit(0)).cast("bigint").alias("n_holdout_rows"),
        mine.isNull().alias("price_missing"),
        conflicting.alias("conflicting"))


# Oracle SQL (DuckDB) stating what the reports return; tests compare the
# Spark jobs against it.
LATE_ARRIVAL_REPORT_SQL = """
WITH lagged AS (
    SELECT CAST(LoadedAt AS TIMESTAMP) AS LoadedAt,
           epoch_us(CAST(LoadedAt AS TIMESTAMP)) - epoch_us(CAST(InvoiceDate AS TIMESTAMP)) AS lag
    FROM retail_lines WHERE InvoiceDate IS NOT NULL
)
SELECT CAST(LoadedAt AS DATE) AS arrival_date, count(*) AS n_lines,
       count(*) FILTER (WHERE lag > 259200000000) AS n_late,
       max(lag) / 3.6e9 AS max_lag_hours,
       count(*) FILTER (WHERE lag < 0) AS n_negative
FROM lagged GROUP BY 1"""

TOP_SKUS_BY_REVENUE_SQL = f"""WITH {CLEAN_SQL_CTE},
per_sku AS (
    SELECT StockCode, sum(UnitPrice * Quantity) AS revenue,
           CAST(sum(Quantity) AS BIGINT) AS units, count(DISTINCT InvoiceNo) AS n_invoices
    FROM clean WHERE date IS NOT NULL GROUP BY StockCode
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, StockCode) AS INTEGER) AS rank,
       StockCode, revenue, units, n_invoices
FROM per_sku QUALIFY rank <= 20"""

APPROX_TOP_SKUS_BY_UNITS_SQL = f"""WITH {CLEAN_SQL_CTE},
per_sku AS (
    SELECT StockCode, CAST(sum(Quantity) AS BIGINT) AS approx_units
    FROM clean WHERE date IS NOT NULL GROUP BY StockCode
)
SELECT CAST(row_number() OVER (ORDER BY approx_units DESC, StockCode) AS INTEGER) AS rank,
       StockCode, approx_units
FROM per_sku QUALIFY rank <= 20"""

COUNTRY_DAILY_REVENUE_SQL = f"""WITH {BUCKETED_SQL_CTE}
SELECT Country_top, date, count(*) AS n_lines, CAST(sum(Quantity) AS BIGINT) AS units,
       sum(UnitPrice * Quantity) AS revenue, count(DISTINCT InvoiceNo) AS n_invoices
FROM bucketed WHERE date IS NOT NULL GROUP BY Country_top, date"""

DUPLICATE_LINE_REPORT_SQL = """
WITH tagged AS (
    SELECT InvoiceNo, StockCode, Description, CAST(Quantity AS BIGINT) AS Quantity,
           CAST(InvoiceDate AS TIMESTAMP) AS InvoiceDate, UnitPrice, CustomerID, Country,
           'retail_lines' AS sheet
    FROM retail_lines
    UNION ALL
    SELECT Invoice, StockCode, Description, CAST(Quantity AS BIGINT),
           strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S'), Price, Customer_ID, Country,
           'retail_lines_legacy'
    FROM retail_lines_legacy
)
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       count(*) AS n_copies, CAST(count(DISTINCT sheet) AS INTEGER) AS n_sheets
FROM tagged
GROUP BY InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
HAVING count(*) >= 2"""

SKU_PRICE_ELASTICITY_SQL = f"""WITH {FEATURES_SQL_CTE},
m AS (
    SELECT StockCode, count(*) AS n_obs, covar_pop(log_price, log_qty) AS cov,
           var_pop(log_price) AS vx, var_pop(log_qty) AS vy
    FROM prepared GROUP BY StockCode
)
SELECT StockCode, n_obs,
       CASE WHEN vx > 0 THEN cov / vx END AS slope,
       CASE WHEN vx > 0 AND vy > 0 THEN cov * cov / (vx * vy) END AS r2
FROM m"""

KPI_OVERVIEW_SQL = f"""WITH {CUTOFF_SQL_CTE}
SELECT (SELECT count(*) FROM lines) AS lines_in,
       (SELECT count(*) FROM clean) AS lines_clean,
       (SELECT sum(UnitPrice * Quantity) FROM clean WHERE date IS NOT NULL) AS revenue,
       (SELECT CAST(sum(Quantity) AS BIGINT) FROM clean WHERE date IS NOT NULL) AS units,
       (SELECT count(DISTINCT StockCode) FROM prepared) AS n_skus,
       (SELECT count(*) FROM (SELECT DISTINCT StockCode, Country_top FROM prepared)) AS n_series,
       (SELECT min(date) FROM prepared) AS first_date,
       (SELECT max(date) FROM prepared) AS last_date,
       (SELECT cutoff_date FROM cutoff) AS cutoff_date"""

PROPOSAL_VALIDATION_SQL = f"""WITH {CUTOFF_SQL_CTE}
SELECT p.proposal_id,
       EXISTS (SELECT 1 FROM prepared d WHERE d.StockCode = p.StockCode) AS known_sku,
       EXISTS (SELECT 1 FROM prepared d
               WHERE d.StockCode = p.StockCode AND d.Country_top = p.Country_top) AS known_series,
       (SELECT count(*) FROM prepared d, cutoff c
        WHERE d.StockCode = p.StockCode AND d.Country_top = p.Country_top
          AND d.date > c.cutoff_date) AS n_holdout_rows,
       p.recommended_price IS NULL AS price_missing,
       coalesce(EXISTS (SELECT 1 FROM price_proposals o
               WHERE o.StockCode = p.StockCode AND o.Country_top = p.Country_top
                 AND o.proposal_id <> p.proposal_id AND o.recommended_price IS NOT NULL
                 AND o.recommended_price <> p.recommended_price), false) AS conflicting
FROM price_proposals p"""


def series_price_history(daily: DataFrame) -> DataFrame:
    """Units, revenue and quantity-weighted price per series and ISO week.

    A day without a price counts in units only.
    """
    monday = F.date_trunc("week", F.col("date").cast("timestamp_ntz")).cast("date")
    weekly = daily.groupBy("StockCode", "Country_top", monday.alias("week_start")).agg(
        F.sum("qty").alias("units"), F.sum(F.col("price") * F.col("qty")).alias("revenue"),
        F.sum(F.when(F.col("price").isNotNull(), F.col("qty"))).alias("priced"))
    thursday = F.date_add("week_start", 3)  # the day that decides a week's ISO year
    return weekly.select(
        "StockCode", "Country_top", "week_start", F.year(thursday).alias("iso_year"),
        F.weekofyear("week_start").alias("iso_week"), "units", "revenue",
        F.try_divide("revenue", "priced").alias("price"))
