"""Candidate grids, profit curves and the best-price rule, with formula scorers."""

import math

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from helpers import daily_frame
from tillwise.config import Settings
from tillwise.operators import daily as D
from tillwise.operators import pricing as P

FIVE = Settings(grid_steps=5)

# Scorer whose predicted quantity is 14 - price.
def linear():
    return SQLTransformer(
        statement="SELECT *, ln(15.0D - exp(log_price)) AS pred_log_qty FROM __THIS__")
# Scorer that predicts no demand anywhere.
def no_demand():
    return SQLTransformer(statement="SELECT *, -1.0D AS pred_log_qty FROM __THIS__")


def _context(spark):
    rows = [("A", "UK", "2024-01-01", 3, 5.0), ("A", "UK", "2024-01-02", 3, 10.0),
            ("A", "FR", "2024-01-03", 3, 7.5), ("A", "FR", "2024-01-04", 3, 7.5)]
    daily = daily_frame(spark, rows)
    return P.latest_context(daily, D.sku_price_stats(daily))


def test_grid_and_cost(spark):
    grid = P.price_grid(_context(spark), FIVE).filter(F.col("Country_top") == "UK") \
        .orderBy("grid_idx").collect()
    assert [r["candidate_price"] for r in grid] == [4.0, 6.0, 8.0, 10.0, 12.0]
    assert all(r["unit_cost"] == 4.5 for r in grid)


def test_best_price_maximises_profit(spark):
    curves = P.profit_curves(_context(spark), linear(), FIVE).filter(F.col("Country_top") == "UK") \
        .orderBy("grid_idx").collect()
    assert [round(r["pred_profit"], 9) for r in curves] == [-5.0, 12.0, 21.0, 22.0, 15.0]
    recos = {r["Country_top"]: r for r in P.recommend_prices(_context(spark), linear(), FIVE).collect()}
    assert recos["UK"]["recommended_price"] == 10.0
    assert math.isclose(recos["UK"]["predicted_profit"], 22.0)
    assert recos["UK"]["unit_cost_assumed"] == 4.5


def test_zero_demand_picks_the_lowest_candidate(spark):
    recos = P.recommend_prices(_context(spark), no_demand(), FIVE).collect()
    assert {r["recommended_price"] for r in recos} == {4.0}
    assert all(r["predicted_qty"] == 0.0 for r in recos)


def test_no_candidate_beats_the_recommendation(spark):
    ctx = _context(spark)
    curves = P.profit_curves(ctx, linear(), Settings())
    best = curves.groupBy("StockCode", "Country_top").agg(F.max("pred_profit").alias("m"))
    recos = P.recommend_prices(ctx, linear(), Settings())
    joined = recos.join(best, ["StockCode", "Country_top"]).collect()
    assert joined and all(math.isclose(r["predicted_profit"], r["m"]) for r in joined)
