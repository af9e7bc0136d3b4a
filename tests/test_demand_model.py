"""The boosted-tree demand model on a planted demand curve."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from tillwise import schemas
from tillwise.config import Settings
from tillwise.operators import daily as D
from tillwise.operators import demand as M
from tillwise.operators import split as SP

FAST = Settings(max_iter=8, max_bins=32, min_rows_per_leaf=5)


def planted_daily(spark):
    """Invented daily rows whose units fall with price: qty = 60 * price^-1.5."""
    rng = random.Random(7)
    rows = []
    start = dt.date(2024, 1, 1)
    for sku in ("A", "B", "C"):
        for country in ("UK", "FR"):
            for i in range(150):
                price = rng.uniform(1.0, 10.0)
                qty = max(1, int(round(60 * price ** -1.5 * rng.uniform(0.8, 1.2))))
                rows.append((sku, country, start + dt.timedelta(days=i), qty, price))
    df = spark.createDataFrame(rows, "StockCode string, Country_top string, date date, "
                                     "qty bigint, price double")
    return D.add_rolling_features(D.add_calendar_log_features(df)).select(*schemas.DAILY_COLUMNS)


def test_model_beats_the_mean_and_round_trips(spark, scratch_dir):
    daily = planted_daily(spark).cache()
    cutoff = SP.cutoff_date(daily)
    model = M.fit_demand_model(daily, cutoff, FAST)
    rows = SP.complete_rows(daily)
    train_mean = SP.train_rows(rows, cutoff).agg(F.avg("log_qty")).first()[0]
    hold = SP.holdout_rows(rows, cutoff)
    mean_mae = hold.agg(F.avg(F.abs(F.col("log_qty") - F.lit(train_mean)))).first()[0]
    assert model.mae is not None and model.mae < mean_mae
    meta = model.metadata(spark).first()
    assert meta["countries"] == ["FR", "UK"]
    assert meta["features"][-1] == "Country_top" and meta["target"] == "log_qty"
    assert meta["cutoff_date"] == cutoff.isoformat()

    path = f"{scratch_dir}/model"
    M.save_model(model, path)
    again = M.load_model(spark, path)
    before = {(r["StockCode"], r["Country_top"], r["date"]): r["pred_log_qty"]
              for r in M.predict(model, rows).collect()}
    after = {(r["StockCode"], r["Country_top"], r["date"]): r["pred_log_qty"]
             for r in M.predict(again, rows).collect()}
    assert before == after
    assert again.countries == model.countries and again.cutoff == cutoff


def test_unseen_bucket_scores_and_units_are_never_negative(spark):
    daily = planted_daily(spark)
    model = M.fit_demand_model(daily, SP.cutoff_date(daily), FAST)
    odd = daily.limit(5).withColumn("Country_top", F.lit("Nowhere"))
    scored = M.score_daily_demand(model, odd).collect()
    assert len(scored) == 5 and all(r["pred_qty"] >= 0 for r in scored)


def test_equal_features_give_equal_predictions(spark):
    daily = planted_daily(spark)
    model = M.fit_demand_model(daily, SP.cutoff_date(daily), FAST)
    row = daily.limit(1)
    twins = row.unionByName(row.withColumn("StockCode", F.lit("ZZZ")))
    preds = [r["pred_log_qty"] for r in M.predict(model, twins).collect()]
    assert math.isclose(preds[0], preds[1])


def test_fit_with_an_empty_holdout(spark):
    daily = planted_daily(spark)
    model = M.fit_demand_model(daily, dt.date(2030, 1, 1), FAST)
    assert model.mae is None


def test_scaling_uses_population_deviation(spark):
    df = spark.createDataFrame([(1.0,), (3.0,)], "v double")
    for c in schemas.NUMERIC_FEATURES:
        df = df.withColumn(c, F.col("v"))
    stats = {r["feature"]: r for r in M.feature_scaling_stats(df).collect()}
    assert stats["log_price"]["mean"] == 2.0 and stats["log_price"]["std"] == 1.0
    const = df.withColumn("dow", F.lit(3.0))
    assert {r["feature"]: r for r in M.feature_scaling_stats(const).collect()}["dow"]["scale"] == 1.0
