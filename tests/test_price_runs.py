"""Runs over past states, proposals in force and uplift intervals, against their laws and plain versions."""

import datetime as dt
import random
import threading

import numpy as np
from conftest import sf_dir
from helpers import d
from tillwise import jobs, schemas
from tillwise.config import Settings
from tillwise.operators import daily as D
from tillwise.operators import demand as M
from tillwise.operators import uncertainty as U

FAST = Settings(max_iter=3, max_bins=32)


def test_both_models_are_fitted_at_the_same_time(spark, monkeypatch):
    fit, together = M.fit_demand_model, threading.Barrier(2, timeout=120)

    def once_both_have_begun(*args):
        together.wait()
        return fit(*args)

    monkeypatch.setattr(M, "fit_demand_model", once_both_have_begun)
    for job in (jobs.recommend_net_of_cancellations, jobs.recommendation_stability, jobs.demand_model_comparison):
        jobs.forget_session_results()
        assert job(spark, sf_dir("sf0.001"), FAST).count()


def test_proposal_results_cover_every_proposal(spark):
    source = sf_dir("sf0.001")
    rows = jobs.backtest_proposals_in_force(spark, source, FAST).collect()
    assert len(rows) == jobs.proposals_of(spark, source).count()
    assert sum(r["n_rows"] for r in rows) <= jobs.holdout_frame(spark, source, FAST).count()
    assert all((r["first_date"] is None) == (r["n_rows"] == 0) for r in rows)


def scored(spark, profits):
    """Backtest rows from (SKU, baseline profit, recommended profit)."""
    rows = [(d("2024-01-01"), s, "UK", 1.0, 1.0, 1.0, 1.0, 1.0, a, b) for s, a, b in profits]
    return spark.createDataFrame(rows, schemas.BACKTEST_ROWS)


def test_intervals_match_plain_resampling(spark):
    rng = np.random.default_rng(5)
    profits = [(f"S{i}", float(a), float(a + b)) for i, (a, b) in enumerate(zip(rng.gamma(2, 9, 150), rng.normal(3, 8, 150)))]
    rows = scored(spark, profits)
    got = {r["measure"]: r for r in U.uplift_interval(rows).collect()}
    base, reco = np.array([p[1:] for p in profits]).T
    drawn = rng.integers(0, 150, (40_000, 150))
    totals = base[drawn].sum(axis=1), reco[drawn].sum(axis=1)
    for measure, values in (("profit_uplift", totals[1] - totals[0]), ("uplift_pct_vs_baseline", totals[1] / totals[0] - 1)):
        low, high = np.quantile(values, [0.025, 0.975])
        r = got[measure]
        assert r["n_skus"] == 150 and r["lower"] < r["estimate"] < r["upper"]
        assert abs(r["lower"] - low) < 0.1 * (high - low) and abs(r["upper"] - high) < 0.1 * (high - low)
    again = U.uplift_interval(rows.repartition(7))
    assert [tuple(r)[3:] for r in again.collect()] == [tuple(got[m])[3:] for m in got]


def test_intervals_of_one_sku_and_of_none(spark):
    one = U.uplift_interval(scored(spark, [("A", 2.0, 3.0), ("A", 2.0, 3.0)])).collect()
    assert [tuple(r)[1:] for r in one] == [(1, 2.0, 2.0, 2.0), (1, 0.5, 0.5, 0.5)]
    none = U.uplift_interval(scored(spark, [])).collect()
    assert [tuple(r)[1:] for r in none] == [(0, 0.0, None, None), (0, None, None, None)]
