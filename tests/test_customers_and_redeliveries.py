"""Customer estimates against exact counts, and re-deliveries against a plain pass over made-up lines."""

import datetime as dt
import os
import random

from conftest import duck_for, sf_dir
from compare import assert_same_rows
from tillwise import jobs
from tillwise.operators import customers as CU
from tillwise.operators import daily as D


def sales(spark, rows):
    """Clean lines from (Country, date, CustomerID)."""
    return spark.createDataFrame(rows, "Country string, date date, CustomerID string")


def test_estimates_are_close_for_any_period(spark):
    rng = random.Random(1)
    start = dt.date(2023, 1, 1)
    rows = [(rng.choice(["UK", "UK", "FR"]), start + dt.timedelta(days=int(rng.random() ** 2 * 500)),
             rng.choice([None, *[str(int(rng.paretovariate(0.4)) % 9000)] * 9])) for _ in range(40_000)]
    rows += [("Quiet", start, None), ("UK", None, "1")]
    summaries = CU.customer_summaries(sales(spark, rows)).cache()

    def exact(country, first, last):
        return len({c for place, day, c in rows if place == country and day and first <= day <= last and c})

    got = CU.active_customers(summaries).collect()
    assert len(got) == len({r[:2] for r in rows if r[1]})
    for r in rng.sample(got, 60) + [r for r in got if r["Country"] == "Quiet"]:
        assert r["n_lines"] == sum((p, day) == (r["Country"], r["date"]) for p, day, _ in rows)
        for n in CU.PERIODS:
            want = exact(r["Country"], r["date"] - dt.timedelta(days=n - 1), r["date"])
            assert abs(r[f"customers_{n}"] - want) <= max(1, 0.05 * want)

    periods = [("UK", start + dt.timedelta(days=a), start + dt.timedelta(days=a + n))
               for a, n in ((0, 0), (3, 12), (7, 1000), (-900, 2500), (600, 5))]
    asked = CU.distinct_customers(summaries, spark.createDataFrame(periods, "Country string, first date, last date"))
    for r in asked.collect():
        assert abs(r["customers"] - exact(*r[:3])) <= max(1, 0.05 * exact(*r[:3]))

    twice = CU.active_customers(CU.customer_summaries(sales(spark, rows[::-1] + rows))).drop("n_lines")
    assert sorted(map(tuple, twice.collect())) == sorted((*r[:2], *r[3:]) for r in got)


def test_price_history_equals_the_sql(spark):
    source = sf_dir("sf0.001")
    got = D.price_history(jobs.daily_of(spark, source))
    want = duck_for(source).execute(D.MEDIAN_PRICE_HISTORY_SQL)
    assert_same_rows(got.columns, got.collect(), [c[0] for c in want.description], want.fetchall(), ["StockCode", "date"])
