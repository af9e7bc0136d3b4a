"""Cleaning, bucketing, daily rollup and SKU statistics on a small hand-made case."""

import math

from helpers import d, lines_frame
from tillwise.config import Settings
from tillwise.operators import cleaning as C
from tillwise.operators import daily as D

# Invented invoice lines covering every cleaning rule.
ROWS = [
    ("1001", "A", 2, "2024-01-05 09:00:00", 1.00, "UK"),
    ("1002", "A", 6, "2024-01-05 23:59:59", 3.00, "UK"),
    ("C1003", "A", 2, "2024-01-05 10:00:00", 1.00, "UK"),
    ("c1004", "B", 1, "2024-01-06 12:00:00", 0.01, "FR"),
    ("1005", "B", 0, "2024-01-06 12:00:00", 5.00, "FR"),
    ("1006", "B", 3, "2024-01-06 12:00:00", 0.009, "FR"),
    (None, "B", 4, "2024-01-07 12:00:00", 2.00, None),
    ("1008", "B", None, "2024-01-07 12:00:00", 2.00, "FR"),
    ("1009", "B", 1, "2024-01-07 12:00:00", float("nan"), "FR"),
    ("1010", "B", 1, None, 2.00, "UK"),
]

K1 = Settings(top_countries=1, min_obs=2)


def test_cleaning_keeps_the_right_lines(spark):
    clean = C.clean_transactions(lines_frame(spark, ROWS), K1).collect()
    kept = sorted((r["InvoiceNo"], r["Country"]) for r in clean)
    assert kept == [("1001", "UK"), ("1002", "UK"), ("1010", "UK"), ("c1004", "FR"),
                    ("nan", "Unknown")]
    no_date = [r for r in clean if r["InvoiceNo"] == "1010"][0]
    assert no_date["date"] is None


def test_drop_report_counts_every_outcome(spark):
    rep = {r["outcome"]: (r["n_lines"], r["total_quantity"])
           for r in C.cleaning_drop_report(lines_frame(spark, ROWS), K1).collect()}
    assert rep == {"cancelled": (1, 2), "bad_quantity": (2, 0), "bad_price": (2, 4),
                   "no_date": (1, 1), "kept": (4, 13)}
    assert sum(n for n, _ in rep.values()) == len(ROWS)


def test_top_country_and_buckets(spark):
    lines = lines_frame(spark, ROWS)
    top = C.top_countries(C.clean_transactions(lines, K1), K1).collect()
    assert [(r["Country"], r["n_lines"], r["rank"]) for r in top] == [("UK", 3, 1)]
    daily = sorted(tuple(r) for r in D.daily_sales(lines, K1).collect())
    assert daily == [("A", "UK", d("2024-01-05"), 8, 2.5),
                     ("B", "Other", d("2024-01-06"), 1, 0.01),
                     ("B", "Other", d("2024-01-07"), 4, 2.0)]


def test_calendar_features(spark):
    feats = {r["date"]: r for r in
             D.add_calendar_log_features(D.daily_sales(lines_frame(spark, ROWS), K1)).collect()}
    assert (feats[d("2024-01-05")]["dow"], feats[d("2024-01-05")]["is_weekend"]) == (4, 0)
    assert (feats[d("2024-01-06")]["dow"], feats[d("2024-01-06")]["is_weekend"]) == (5, 1)
    assert (feats[d("2024-01-07")]["dow"], feats[d("2024-01-07")]["is_weekend"]) == (6, 1)
    assert math.isclose(feats[d("2024-01-05")]["log_qty"], math.log(9))
    assert math.isclose(feats[d("2024-01-06")]["log_price"], math.log(0.01))


def test_density_and_stats(spark):
    daily = D.prepare_daily(lines_frame(spark, ROWS), K1)
    stats = [tuple(r) for r in D.sku_price_stats(daily).collect()]
    assert len(stats) == 1
    sku, lo, hi, med = stats[0]
    assert sku == "B" and lo == 0.01 and hi == 2.0 and math.isclose(med, 1.005)


def test_ties_in_country_ranking_go_to_the_lower_name(spark):
    # Invented lines: two countries with equal counts.
    rows = [("1", "A", 1, "2024-01-01 10:00:00", 1.0, "Zed"),
            ("2", "A", 1, "2024-01-01 10:00:00", 1.0, "Abc"),
            ("3", "A", 1, "2024-01-01 10:00:00", 1.0, "abc")]
    top = C.top_countries(C.clean_transactions(lines_frame(spark, rows)), Settings(top_countries=2))
    assert [r["Country"] for r in top.collect()] == ["Abc", "Zed"]


def test_a_sku_over_two_buckets_counts_rows_not_dates(spark):
    # Invented lines: one SKU on 30 dates in two countries.
    rows = []
    for i in range(30):
        day = f"2024-01-{i + 1:02d} 10:00:00" if i < 31 else None
        rows.append((f"{i}", "S", 1, day, 1.0, "UK"))
        rows.append((f"{i}b", "S", 1, day, 1.0, "FR"))
    daily = D.prepare_daily(lines_frame(spark, rows), Settings(top_countries=2, min_obs=60))
    assert daily.count() == 60
