"""Cleaning and country bucketing of invoice lines.

Cleaning fills missing keys, drops cancellations and lines with a
non-positive quantity or price, and adds the calendar day. Cancellations are
not netted against the sale they cancel; repeated lines all stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise import schemas
from tillwise.config import DEFAULT, Settings
from tillwise.functions.columns import starts_with_upper_c
from tillwise.sources.sheets import LINES_SQL_CTE

OUTCOMES = ["cancelled", "bad_quantity", "bad_price", "no_date", "kept"]


def fill_missing_keys(lines: DataFrame) -> DataFrame:
    """A null invoice number or SKU becomes the text 'nan'; a null country 'Unknown'."""
    return lines.withColumns({
        "InvoiceNo": F.coalesce(F.col("InvoiceNo"), F.lit("nan")),
        "StockCode": F.coalesce(F.col("StockCode"), F.lit("nan")),
        "Country": F.coalesce(F.col("Country"), F.lit("Unknown")),
    })


def is_cancelled() -> F.Column:
    return starts_with_upper_c("InvoiceNo")


def bad_quantity(settings: Settings = DEFAULT) -> F.Column:
    q = F.col("Quantity")
    return q.isNull() | (q < F.lit(settings.min_qty))


def bad_price(settings: Settings = DEFAULT) -> F.Column:
    p = F.col("UnitPrice")
    return p.isNull() | F.isnan(p) | (p < F.lit(settings.min_price))


def cleaning_outcome(settings: Settings = DEFAULT) -> F.Column:
    """First outcome that applies, over key-filled lines."""
    return (F.when(is_cancelled(), F.lit("cancelled"))
            .when(bad_quantity(settings), F.lit("bad_quantity"))
            .when(bad_price(settings), F.lit("bad_price"))
            .when(F.col("InvoiceDate").isNull(), F.lit("no_date"))
            .otherwise(F.lit("kept")))


def passes_cleaning(settings: Settings = DEFAULT) -> F.Column:
    return ~is_cancelled() & ~bad_quantity(settings) & ~bad_price(settings)


def clean_transactions(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Clean lines with their calendar day; lines without a date are kept, date null."""
    filled = fill_missing_keys(lines)
    return (filled.filter(passes_cleaning(settings))
            .withColumn("date", F.to_date(F.col("InvoiceDate")))
            .select(*schemas.CLEAN_LINES_COLUMNS))


def reject_lines(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Lines that fail cleaning, with the first failing rule as ``reason``."""
    filled = fill_missing_keys(lines)
    reason = (F.when(is_cancelled(), F.lit("cancelled"))
              .when(bad_quantity(settings), F.lit("bad_quantity"))
              .when(bad_price(settings), F.lit("bad_price")))
    return filled.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def cleaning_drop_report(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Lines and units per cleaning outcome; always one row per outcome.

    One global aggregate with a conditional count and sum per outcome, then
    unpivoted, so the lines are scanned once and only partial sums move.
    """
    outcome = cleaning_outcome(settings)
    filled = fill_missing_keys(lines).withColumn("_outcome", outcome)
    aggs = []
    for name in OUTCOMES:
        hit = F.col("_outcome") == F.lit(name)
        aggs.append(F.count(F.when(hit, F.lit(1))).alias(f"n_{name}"))
        aggs.append(F.coalesce(F.sum(F.when(hit, F.col("Quantity"))), F.lit(0)).cast("bigint")
                    .alias(f"q_{name}"))
    totals = filled.agg(*aggs)
    stack = ", ".join(f"'{n}', n_{n}, q_{n}" for n in OUTCOMES)
    return totals.selectExpr(f"stack({len(OUTCOMES)}, {stack}) as (outcome, n_lines, total_quantity)")


def country_line_counts(clean: DataFrame) -> DataFrame:
    """Clean lines per country (exact text), null dates included."""
    return clean.groupBy("Country").agg(F.count(F.lit(1)).alias("n_lines"))


def rank_top_countries(counts: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The k countries with the most lines from (Country, n_lines); ties go to the lower name.

    The top-k is a take-ordered over per-country counts, whose size is the
    number of countries; the rank is then computed over at most k rows.
    """
    order = [F.desc("n_lines"), F.asc("Country")]
    top = counts.orderBy(*order).limit(settings.top_countries)
    rank = F.row_number().over(Window.orderBy(*order))
    return top.withColumn("rank", rank.cast("int")).select("Country", "n_lines", "rank")


def top_countries(clean: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The k countries with the most clean lines."""
    return rank_top_countries(country_line_counts(clean), settings)


def with_country_bucket(df: DataFrame, top: DataFrame) -> DataFrame:
    """Add Country_top: the country when it is in ``top``, else 'Other'.

    ``top`` holds at most k rows, so it is broadcast.
    """
    keep = F.broadcast(top.select(F.col("Country").alias("_top_country")))
    joined = df.join(keep, df["Country"] == keep["_top_country"], "left")
    return joined.withColumn(
        "Country_top",
        F.when(F.col("_top_country").isNotNull(), F.col("Country")).otherwise(F.lit("Other")),
    ).drop("_top_country")


def bucket_countries(clean: DataFrame, top: DataFrame) -> DataFrame:
    """Clean lines labelled with their country bucket."""
    return with_country_bucket(clean, top).select(*schemas.CLEAN_LINES_COLUMNS, "Country_top")


def bucketed_lines(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Clean lines labelled with their country bucket."""
    clean = clean_transactions(lines, settings)
    return bucket_countries(clean, top_countries(clean, settings))


# Oracle SQL (DuckDB) stating what the cleaning queries return; tests
# compare the Spark jobs against it.
CLEAN_SQL_CTE = LINES_SQL_CTE + """,
clean AS (
    SELECT coalesce(InvoiceNo, 'nan') AS InvoiceNo, coalesce(StockCode, 'nan') AS StockCode,
           Description, Quantity, InvoiceDate, UnitPrice, CustomerID,
           coalesce(Country, 'Unknown') AS Country, LoadedAt,
           CAST(InvoiceDate AS DATE) AS date
    FROM lines
    WHERE NOT starts_with(coalesce(InvoiceNo, 'nan'), 'C')
      AND Quantity IS NOT NULL AND Quantity >= 1
      AND UnitPrice IS NOT NULL AND NOT isnan(UnitPrice) AND UnitPrice >= 0.01
)"""

TOP_COUNTRIES_SQL_CTE = CLEAN_SQL_CTE + """,
country_counts AS (SELECT Country, count(*) AS n_lines FROM clean GROUP BY Country),
top AS (
    SELECT Country, n_lines,
           CAST(row_number() OVER (ORDER BY n_lines DESC, Country) AS INTEGER) AS rank
    FROM country_counts
    QUALIFY rank <= 5
)"""

BUCKETED_SQL_CTE = TOP_COUNTRIES_SQL_CTE + """,
bucketed AS (
    SELECT c.*, CASE WHEN t.Country IS NOT NULL THEN c.Country ELSE 'Other' END AS Country_top
    FROM clean c LEFT JOIN top t ON c.Country = t.Country
)"""

CLEAN_TRANSACTIONS_SQL = f"WITH {CLEAN_SQL_CTE} SELECT * FROM clean"

TOP_COUNTRIES_SQL = f"WITH {TOP_COUNTRIES_SQL_CTE} SELECT Country, n_lines, rank FROM top"

BUCKET_COUNTRIES_SQL = f"WITH {BUCKETED_SQL_CTE} SELECT * FROM bucketed"

CLEANING_DROP_REPORT_SQL = f"""
WITH {LINES_SQL_CTE},
outcomes AS (
    SELECT CASE
               WHEN starts_with(coalesce(InvoiceNo, 'nan'), 'C') THEN 'cancelled'
               WHEN Quantity IS NULL OR Quantity < 1 THEN 'bad_quantity'
               WHEN UnitPrice IS NULL OR isnan(UnitPrice) OR UnitPrice < 0.01 THEN 'bad_price'
               WHEN InvoiceDate IS NULL THEN 'no_date'
               ELSE 'kept' END AS outcome,
           Quantity
    FROM lines
),
names AS (
    SELECT * FROM (VALUES ('cancelled'), ('bad_quantity'), ('bad_price'), ('no_date'),
                          ('kept')) t(outcome)
)
SELECT n.outcome, count(o.outcome) AS n_lines,
       CAST(coalesce(sum(o.Quantity), 0) AS BIGINT) AS total_quantity
FROM names n LEFT JOIN outcomes o ON n.outcome = o.outcome
GROUP BY n.outcome
"""
