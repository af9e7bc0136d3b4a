"""Rolling features count observed rows, not calendar days."""

import math

from helpers import daily_frame
from pyspark.sql import functions as F

from tillwise.operators import daily as D

SERIES = [
    ("2024-01-01", 1, 2, 1.0, 2.0, 0.0),
    ("2024-01-02", 2, 4, 1.5, 3.0, 0.5),
    ("2024-01-20", 3, 4, 2.0, 3.333333, 0.333333),
    ("2024-01-21", 4, 1, 2.5, 2.75, 0.0625),
    ("2024-02-15", 5, 1, 3.0, 2.4, 0.05),
    ("2024-02-16", 6, 2, 3.5, 2.333333, 0.208333),
    ("2024-03-01", 7, 2, 4.0, 2.285714, 0.178571),
    ("2024-03-30", 8, 3, 5.0, 2.428571, 0.25),
]


def test_rolling_means_over_a_series_with_gaps(spark):
    df = daily_frame(spark, [("A", "UK", day, q, float(p)) for day, q, p, *_ in SERIES])
    got = {str(r["date"]): r for r in df.collect()}
    for day, _, _, rq, rp, rc in SERIES:
        row = got[day]
        assert math.isclose(row["rolling_qty_7"], rq, abs_tol=1e-6)
        assert math.isclose(row["rolling_price_7"], rp, abs_tol=1e-6)
        assert math.isclose(row["rolling_price_change_7"], rc, abs_tol=1e-6)


def test_rolling_is_per_series(spark):
    rows = [("A", "UK", "2024-01-01", 1, 1.0), ("A", "FR", "2024-01-02", 9, 9.0),
            ("A", "UK", "2024-01-03", 3, 3.0)]
    got = {(r["Country_top"], str(r["date"])): r for r in daily_frame(spark, rows).collect()}
    assert got[("UK", "2024-01-03")]["rolling_qty_7"] == 2.0
    assert got[("FR", "2024-01-02")]["rolling_price_change_7"] == 0.0


def test_tasks_keep_their_size_when_the_table_grows(spark, monkeypatch):
    monkeypatch.setattr(D, "ROWS_PER_TASK", 10)
    rows = spark.range(1000).select((F.col("id") % 300).cast("string").alias("StockCode"), "id")
    dealt = D.dealt_by_sku(rows)
    assert dealt.rdd.getNumPartitions() == 100
    tasks = dealt.select("StockCode", F.spark_partition_id().alias("task")).distinct()
    assert tasks.count() == 300
