"""Price search: contexts, candidate grids, profit curves and recommendations.

Every series' latest daily row is its pricing context. Its SKU's price
statistics give a grid of candidate prices; the context is scored at each
candidate with only log_price replaced, and the most profitable candidate
wins. All series are searched in one plan: the grid is an explode of a
generated sequence (a narrow operator), scoring is one model transform over
all candidates, and the argmax is a grouped max_by whose partial aggregate
reduces each series to one row before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise import schemas
from tillwise.config import DEFAULT, Settings
from tillwise.functions import columns as X
from tillwise.operators.daily import SKU_PRICE_STATS_SQL_CTE
from tillwise.operators.demand import with_demand_at

STATS_COLUMNS = ["hist_min_price", "hist_max_price", "median_price"]
RECOMMENDATION_COLUMNS = [
    "StockCode", "Country_top", "recommended_price", "predicted_qty", "predicted_profit",
    "unit_cost_assumed", "hist_min_price", "hist_max_price", "median_price",
]


def latest_rows(daily: DataFrame) -> DataFrame:
    """The latest daily row of each series, however old (a top-1 per group)."""
    w = Window.partitionBy(*schemas.SERIES_KEY).orderBy(F.desc("date"))
    return daily.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_context(daily: DataFrame, stats: DataFrame) -> DataFrame:
    """Latest daily row per series with its SKU's price statistics (null if none)."""
    ctx = latest_rows(daily.select(*schemas.DAILY_COLUMNS))
    return (ctx.join(stats.select("StockCode", *STATS_COLUMNS), "StockCode", "left")
            .select(*schemas.DAILY_COLUMNS, *STATS_COLUMNS))


def grid_rows(context: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Context rows repeated once per candidate price, with grid_idx, candidate_price, unit_cost.

    Series without statistics get no candidates.
    """
    n = settings.grid_steps
    with_stats = context.filter(F.col("hist_min_price").isNotNull()
                                & F.col("hist_max_price").isNotNull())
    lo, hi = X.grid_bounds("hist_min_price", "hist_max_price",
                           settings.price_lower_mult, settings.price_upper_mult)
    exploded = with_stats.withColumn("grid_idx", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    return exploded.withColumns({
        "grid_idx": F.col("grid_idx").cast("int"),
        "candidate_price": X.grid_point(lo, hi, F.col("grid_idx"), n),
        "unit_cost": F.col("median_price") * F.lit(settings.cost_ratio),
    })


def price_grid(context: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return grid_rows(context, settings).select(
        *schemas.SERIES_KEY, "grid_idx", "candidate_price", "unit_cost")


def scored_grid(context: DataFrame, scorer, settings: Settings = DEFAULT) -> DataFrame:
    """Grid rows with pred_qty and pred_profit at each candidate price."""
    grid = grid_rows(context, settings)
    scored = with_demand_at(scorer, grid, F.col("candidate_price"), "pred_qty")
    return scored.withColumn("pred_profit",
                             X.profit("candidate_price", "unit_cost", "pred_qty"))


def profit_curves(context: DataFrame, scorer, settings: Settings = DEFAULT) -> DataFrame:
    return scored_grid(context, scorer, settings).select(
        *schemas.SERIES_KEY, "grid_idx", "candidate_price", "pred_qty", "pred_profit")


def best_candidates(curves: DataFrame) -> DataFrame:
    """The most profitable candidate per series; ties go to the lowest grid_idx.

    Adding 0.0 turns -0.0 into 0.0, so the two compare equal.
    """
    order = F.struct((F.col("pred_profit") + F.lit(0.0)).alias("p"),
                     (-F.col("grid_idx")).alias("i"))
    carried = [c for c in curves.columns if c not in schemas.SERIES_KEY]
    best = curves.groupBy(*schemas.SERIES_KEY).agg(
        F.max_by(F.struct(*carried), order).alias("_best"))
    return best.select(*schemas.SERIES_KEY, "_best.*")


def recommendations_with_index(context: DataFrame, scorer,
                               settings: Settings = DEFAULT) -> DataFrame:
    """One recommendation per series, keeping the winning grid_idx."""
    curves = scored_grid(context, scorer, settings).select(
        *schemas.SERIES_KEY, "grid_idx", "candidate_price", "pred_qty", "pred_profit",
        "unit_cost", *STATS_COLUMNS)
    best = best_candidates(curves)
    return best.select(
        *schemas.SERIES_KEY, "grid_idx",
        F.col("candidate_price").alias("recommended_price"),
        F.col("pred_qty").alias("predicted_qty"),
        F.col("pred_profit").alias("predicted_profit"),
        F.col("unit_cost").alias("unit_cost_assumed"),
        *STATS_COLUMNS)


def recommend_prices(context: DataFrame, scorer, settings: Settings = DEFAULT) -> DataFrame:
    return recommendations_with_index(context, scorer, settings).select(*RECOMMENDATION_COLUMNS)


def ranked_recommendations(recos: DataFrame) -> DataFrame:
    """Highest predicted profit first (the report order)."""
    return recos.orderBy(F.desc("predicted_profit"), *schemas.SERIES_KEY)


def grid_edge_share(recos_with_index: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    last = settings.grid_steps - 1
    return (recos_with_index.groupBy("Country_top").agg(
        F.count(F.lit(1)).alias("n_series"),
        F.count(F.when(F.col("grid_idx") == 0, F.lit(1))).alias("n_at_low"),
        F.count(F.when(F.col("grid_idx") == last, F.lit(1))).alias("n_at_high"))
        .withColumn("edge_share",
                    (F.col("n_at_low") + F.col("n_at_high")) / F.col("n_series")))


def recommendation_summary_by_country(recos: DataFrame) -> DataFrame:
    return recos.groupBy("Country_top").agg(
        F.count(F.lit(1)).alias("n_series"),
        F.avg(F.try_divide("recommended_price", "median_price")).alias("mean_price_ratio"),
        F.count(F.when(F.col("recommended_price") < F.col("unit_cost_assumed"), F.lit(1)))
        .alias("n_below_cost"),
        F.sum("predicted_profit").alias("total_predicted_profit"),
    )


def recommendation_price_moves(context: DataFrame, recos: DataFrame) -> DataFrame:
    """Per series: the latest observed price, the recommendation, their ratio and direction."""
    joined = recos.select(*schemas.SERIES_KEY, "recommended_price").join(
        context.select(*schemas.SERIES_KEY, "date", "price"), schemas.SERIES_KEY, "inner")
    ratio = X.safe_ratio("recommended_price", "price")
    direction = (F.when(F.col("recommended_price") > F.col("price"), F.lit("up"))
                 .when(F.col("recommended_price") < F.col("price"), F.lit("down"))
                 .otherwise(F.lit("same")))
    return joined.select(*schemas.SERIES_KEY, F.col("date").alias("context_date"),
                         F.col("price").alias("latest_price"), "recommended_price",
                         ratio.alias("price_ratio"), direction.alias("direction"))


def what_if_demand(context: DataFrame, proposals: DataFrame, scorer) -> DataFrame:
    """Each proposal's series context scored at the proposed price.

    Proposals without a price or whose exact key has no context are left out.
    """
    priced = proposals.filter(F.col("recommended_price").isNotNull()).select(
        "proposal_id", *schemas.SERIES_KEY, "recommended_price")
    joined = priced.join(context.select(*schemas.DAILY_COLUMNS), schemas.SERIES_KEY, "inner")
    scored = with_demand_at(scorer, joined, F.col("recommended_price"), "pred_qty")
    return scored.select("proposal_id", *schemas.SERIES_KEY, "recommended_price", "pred_qty")


# Oracle SQL (DuckDB) stating what the context and grid queries return;
# tests compare the Spark jobs against it.
CONTEXT_SQL_CTE = SKU_PRICE_STATS_SQL_CTE + """,
context AS (
    SELECT p.*, s.hist_min_price, s.hist_max_price, s.median_price
    FROM prepared p LEFT JOIN sku_stats s ON p.StockCode = s.StockCode
    QUALIFY row_number() OVER (PARTITION BY p.StockCode, p.Country_top ORDER BY p.date DESC) = 1
),
bounds AS (
    SELECT StockCode, Country_top, median_price,
           CASE WHEN hist_min_price * 0.8 < 1e-6 THEN 1e-6 ELSE hist_min_price * 0.8 END AS lo,
           hist_max_price * 1.2 AS hi_raw
    FROM context WHERE hist_min_price IS NOT NULL AND hist_max_price IS NOT NULL
),
grid AS (
    SELECT b.StockCode, b.Country_top, CAST(i AS INTEGER) AS grid_idx,
           CASE WHEN i = 24 THEN greatest(b.lo, b.hi_raw)
                ELSE b.lo + i * ((greatest(b.lo, b.hi_raw) - b.lo) / 24) END AS candidate_price,
           b.median_price * 0.6 AS unit_cost
    FROM bounds b, range(0, 25) r(i)
)"""

LATEST_CONTEXT_SQL = f"WITH {CONTEXT_SQL_CTE} SELECT * FROM context"

PRICE_GRID_SQL = f"WITH {CONTEXT_SQL_CTE} SELECT * FROM grid"


def price_tradeoffs(curves: DataFrame) -> DataFrame:
    """Candidates of each series that no other beats on both predicted units and predicted profit.

    From the highest profit down, a candidate stays if it sells more than every one before it.
    """
    best_first = Window.partitionBy(*schemas.SERIES_KEY).orderBy(
        F.desc("pred_profit"), F.desc("pred_qty"), "grid_idx")
    most_before = F.max("pred_qty").over(best_first.rowsBetween(Window.unboundedPreceding, -1))
    return (curves.withColumn("_most", most_before)
            .filter(F.col("_most").isNull() | (F.col("pred_qty") > F.col("_most"))).drop("_most"))
