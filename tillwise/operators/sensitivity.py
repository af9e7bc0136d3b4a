"""How far the backtest's uplift depends on assumptions of the price search.

Predicted demand doesn't depend on the cost ratio, so each price range is
scored once and every cost ratio picks its prices from the same curve. The
holdout's baseline is scored once for all settings.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise import schemas
from tillwise.config import DEFAULT, Settings
from tillwise.functions import columns as X
from tillwise.operators.demand import with_demand_at

COST_RATIOS = (0.5, 0.6, 0.7)
PRICE_RANGES = ((1.0, 1.0), (0.9, 1.1), (0.8, 1.2))


def best_prices(context: DataFrame, scorer, cost_ratios: Sequence[float], ranges: Sequence[tuple[float, float]],
                settings: Settings = DEFAULT) -> DataFrame:
    """Per series, ``picks``: the most profitable candidate under each cost ratio and price range, in their order."""
    n = settings.grid_steps
    spans = F.array(*[F.struct(F.lit(i).alias("range"), lo.alias("lo"), hi.alias("hi")) for i, (lo, hi) in enumerate(
        X.grid_bounds("hist_min_price", "hist_max_price", *mults) for mults in ranges)])
    grid = (context.filter(F.col("hist_min_price").isNotNull() & F.col("hist_max_price").isNotNull())
            .select("*", F.inline(spans)).withColumn("grid_idx", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
            .withColumn("candidate_price", X.grid_point(F.col("lo"), F.col("hi"), F.col("grid_idx"), n)))

    def best(ratio: float, span: int) -> Column:
        # Adding 0.0 turns -0.0 into 0.0, so that the two tie; ties go to the lowest index.
        profit = X.profit("candidate_price", F.col("median_price") * F.lit(ratio), "pred_qty") + F.lit(0.0)
        order = F.struct(profit.alias("profit"), (-F.col("grid_idx")).alias("first"))
        return F.max_by(F.struct("grid_idx", "candidate_price"), F.when(F.col("range") == span, order))

    scored = with_demand_at(scorer, grid, F.col("candidate_price"), "pred_qty")
    return scored.groupBy(*schemas.SERIES_KEY).agg(
        F.array(*[best(r, i) for r, i in product(cost_ratios, range(len(ranges)))]).alias("picks"))


def settings_sensitivity(context: DataFrame, holdout: DataFrame, scorer, settings: Settings = DEFAULT,
                         cost_ratios: Sequence[float] = COST_RATIOS,
                         ranges: Sequence[tuple[float, float]] = PRICE_RANGES) -> DataFrame:
    """Recommendations and backtest totals under each cost ratio and price range, with one fitted model.

    Every setting has a row. Totals are sums of exact decimals, so equal baselines have equal totals.
    """
    tried = [(i, float(r), *map(float, mults)) for i, (r, mults) in enumerate(product(cost_ratios, ranges))]
    tried = holdout.sparkSession.createDataFrame(
        tried, "setting int, cost_ratio double, lower_mult double, upper_mult double")
    picks = best_prices(context, scorer, cost_ratios, ranges, settings)
    made = picks.select(F.posexplode("picks").alias("setting", "pick")).groupBy("setting").agg(
        F.count(F.lit(1)).alias("n_series"),
        F.avg(F.col("pick.grid_idx").isin(0, settings.grid_steps - 1).cast("int")).alias("edge_share"))

    staged = holdout.withColumn("_base", F.coalesce("baseline_price", "price"))
    rows = with_demand_at(scorer, staged, F.col("_base"), "_base_qty").join(picks, schemas.SERIES_KEY, "left")
    ratios = F.array(*[F.lit(float(r)) for r, _ in product(cost_ratios, ranges)])
    rows = rows.select("*", F.posexplode(ratios).alias("setting", "_ratio")).withColumns({
        "_price": F.coalesce(F.get("picks", F.col("setting"))["candidate_price"], F.col("price")),
        "_cost": F.coalesce(F.col("median_price_all") * F.col("_ratio"), F.lit(0.0))}).drop("picks")
    scored = with_demand_at(scorer, rows, F.col("_price"), "_reco_qty")
    totals = scored.groupBy("setting").agg(
        F.sum(X.exact(X.profit("_base", "_cost", "_base_qty"))).cast("double").alias("base"),
        F.sum(X.exact(X.profit("_price", "_cost", "_reco_qty"))).cast("double").alias("reco"))
    return (tried.join(made, "setting", "left").join(totals, "setting", "left")
            .na.fill(0, ["n_series", "base", "reco"]).select(
                "cost_ratio", "lower_mult", "upper_mult", "n_series", "edge_share",
                F.col("base").alias("baseline_profit_total"), F.col("reco").alias("recommended_profit_total"),
                X.relative_uplift("reco", "base").alias("uplift_pct_vs_baseline")))
