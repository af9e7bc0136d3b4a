"""Approximate reports against exact brute-force results, and laws of the price reports."""

import math

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from conftest import sf_dir
from tillwise import jobs
from tillwise.config import Settings
from tillwise.operators import pricing as P
from tillwise.operators import reports as R


def test_approx_median_lies_within_the_allowed_ranks(spark):
    source = sf_dir("sf0.01")
    approx = {r["StockCode"]: r for r in jobs.approx_sku_price_stats(spark, source).collect()}
    prices = {}
    for r in jobs.daily_of(spark, source).select("StockCode", "price").collect():
        prices.setdefault(r["StockCode"], []).append(r["price"])
    assert set(approx) == set(prices)
    for sku, values in prices.items():
        values.sort()
        n = len(values)
        lo = values[max(1, math.floor(0.49 * n)) - 1]
        hi = values[min(n, math.ceil(0.51 * n)) - 1]
        row = approx[sku]
        assert row["hist_min_price"] == values[0] and row["hist_max_price"] == values[-1]
        assert lo <= row["median_price"] <= hi


def test_approx_distinct_customers_within_five_percent(spark):
    source = sf_dir("odd")
    clean = jobs.clean_transactions(spark, source)
    exact = {r["Country"]: (r["n"], r["c"]) for r in clean.groupBy("Country").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("CustomerID").alias("c")).collect()}
    got = {r["Country"]: r for r in R.approx_distinct_customers_by_country(clean).collect()}
    assert set(got) == set(exact)
    for country, (n, c) in exact.items():
        assert got[country]["n_lines"] == n
        if c == 0:
            assert got[country]["approx_customers"] == 0
        else:
            assert abs(got[country]["approx_customers"] - c) <= 0.05 * c


def test_top_skus_by_units_match_the_exact_ranking(spark):
    source = sf_dir("odd")
    clean = jobs.clean_transactions(spark, source).filter(F.col("date").isNotNull())
    totals = sorted(((-r["u"], r["StockCode"]) for r in
                     clean.groupBy("StockCode").agg(F.sum("Quantity").alias("u")).collect()))
    want = [(i + 1, sku, -u) for i, (u, sku) in enumerate(totals[:20])]
    got = [(r["rank"], r["StockCode"], r["approx_units"])
           for r in jobs.approx_top_skus_by_units(spark, source).orderBy("rank").collect()]
    assert got == want


def test_recommendation_reports_obey_their_laws(spark):
    source = sf_dir("sf0.001")
    # A formula scorer stands in for the trees: demand falls with price.
    scorer = SQLTransformer(statement="SELECT *, ln(1.0D + rolling_qty_7) - 1.2D * "
                                      "(log_price - ln(rolling_price_7)) AS pred_log_qty FROM __THIS__")
    daily = jobs.daily_of(spark, source)
    ctx = P.latest_context(daily, jobs.D.sku_price_stats(daily))
    recos = P.recommendations_with_index(ctx, scorer, Settings())
    for r in recos.collect():
        ratio = r["recommended_price"] / r["median_price"]
        assert 0.8 * r["hist_min_price"] / r["median_price"] - 1e-12 <= ratio
        assert ratio <= 1.2 * r["hist_max_price"] / r["median_price"] + 1e-12
        assert 0 <= r["grid_idx"] <= 24
    summary = P.recommendation_summary_by_country(recos).collect()
    assert sum(r["n_series"] for r in summary) == recos.count()
    edges = P.grid_edge_share(recos).collect()
    for r in edges:
        assert math.isclose(r["edge_share"], (r["n_at_low"] + r["n_at_high"]) / r["n_series"])
    proposals = jobs.proposals_of(spark, source)
    what_if = P.what_if_demand(ctx, proposals, scorer)
    rows = what_if.collect()
    assert all(r["pred_qty"] >= 0 for r in rows)
    keyed = {}
    for r in rows:
        keyed.setdefault((r["StockCode"], r["Country_top"], r["recommended_price"]), set()).add(
            round(r["pred_qty"], 9))
    assert all(len(v) == 1 for v in keyed.values())
