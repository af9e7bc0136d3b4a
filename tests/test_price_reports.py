"""Volume-keeping plans, settings sensitivity and model comparison, against plain versions and their laws."""

import itertools
import random

import pytest
from tillwise.config import Settings
from tillwise.operators import price_plan as PP
from tillwise.operators import pricing as P

FAST = Settings(max_iter=3, max_bins=32)
CURVES = ("StockCode string, Country_top string, grid_idx int, candidate_price double, pred_qty double, "
          "pred_profit double, median_price double")


@pytest.mark.parametrize("seed", range(8))
def test_plan_is_within_one_series_of_the_best(spark, seed):
    rng = random.Random(seed)
    whole = seed % 2  # whole numbers bring ties and points on one line
    draw = (lambda low, high: float(rng.randint(low, high))) if whole else rng.uniform
    curves = {(f"S{i}", "UK"): [(g, 1.0 + g, draw(0, 9), draw(-3, 12)) for g in range(5)] for i in range(6)}
    medians = {key: draw(1, 5) for key in curves}
    rows = [(*key, *c, medians[key]) for key, cs in curves.items() for c in cs]
    got = {(r[0], r[1]): r for r in PP.volume_keeping_plan(spark.createDataFrame(rows, CURVES)).collect()}

    assert got.keys() == curves.keys()
    middle = {key: min(cs, key=lambda c: (abs(c[1] - medians[key]), c[0])) for key, cs in curves.items()}
    for key, r in got.items():
        assert tuple(r)[2:6] in curves[key] and tuple(r)[6:] == (middle[key][0], *middle[key][2:])
    wanted = sum(c[2] for c in middle.values()) * (1 - 1e-9)
    best = max(sum(c[3] for c in plan) for plan in itertools.product(*curves.values()) if sum(c[2] for c in plan) >= wanted)
    earned = sum(r["pred_profit"] for r in got.values())
    widest = max(max(c[3] for c in cs) - min(c[3] for c in cs) for cs in curves.values())
    assert sum(r["pred_qty"] for r in got.values()) >= wanted
    assert best - widest - 1e-9 <= earned <= best + 1e-9
    assert earned >= sum(c[3] for c in middle.values()) - 1e-9


def test_plan_keeps_the_best_prices_where_they_sell_enough(spark):
    rows = [("A", "UK", 0, 1.0, 9.0, 5.0, 2.0), ("A", "UK", 1, 2.0, 4.0, 3.0, 2.0), ("B", "UK", 0, 1.0, 2.0, 1.0, 1.0)]
    got = PP.volume_keeping_plan(spark.createDataFrame(rows, CURVES)).orderBy("StockCode").collect()
    assert [(r["grid_idx"], r["median_idx"]) for r in got] == [(0, 1), (0, 0)]
    assert PP.volume_keeping_plan(spark.createDataFrame([], CURVES)).count() == 0
