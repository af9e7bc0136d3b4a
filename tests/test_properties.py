"""Properties of the relational core on generated inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings as hsettings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillwise import schemas
from tillwise.config import Settings
from tillwise.operators import cleaning as C
from tillwise.operators import daily as D

# Generated invoice lines: a few SKUs and countries, dirty quantities and prices.
LINE = st.tuples(
    st.sampled_from(["1", "2", "C3", "c4", None]),
    st.sampled_from(["A", "B", "b", "A ", None]),
    st.one_of(st.none(), st.integers(min_value=-3, max_value=20)),
    st.one_of(st.none(), st.integers(min_value=0, max_value=40)),
    st.one_of(st.none(), st.sampled_from([0.0, 0.005, 0.01, 1.5, 2.25, float("nan")])),
    st.sampled_from(["UK", "FR", "DE", "Other", None]),
)

FEW = hsettings(max_examples=12, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows):
    start = dt.datetime(2024, 1, 1, 9, 0)
    full = [(inv, sku, "item", q, start + dt.timedelta(days=day) if day is not None else None,
             price, None, country, None) for inv, sku, q, day, price, country in rows]
    return spark.createDataFrame(full, schemas.LINES)


@FEW
@given(st.lists(LINE, min_size=1, max_size=40))
def test_rollup_conserves_quantity(spark, rows):
    lines = _frame(spark, rows)
    s = Settings(top_countries=2)
    clean = C.clean_transactions(lines, s).filter(F.col("date").isNotNull())
    want = clean.agg(F.coalesce(F.sum("Quantity"), F.lit(0))).first()[0]
    got = D.daily_sales(lines, s).agg(F.coalesce(F.sum("qty"), F.lit(0))).first()[0]
    assert got == want
    report = C.cleaning_drop_report(lines, s).agg(F.sum("n_lines")).first()[0]
    assert report == len(rows)


@FEW
@given(st.lists(LINE, min_size=1, max_size=40))
def test_panel_does_not_depend_on_partitioning(spark, rows):
    s = Settings(top_countries=2, min_obs=2)
    lines = _frame(spark, rows)
    one = D.prepare_daily(lines.coalesce(1), s)
    many = D.prepare_daily(lines.repartition(5), s)
    key = schemas.DAILY_KEY
    a = {tuple(r[k] for k in key): (r["qty"], round(r["rolling_price_7"] or 0, 9))
         for r in one.collect()}
    b = {tuple(r[k] for k in key): (r["qty"], round(r["rolling_price_7"] or 0, 9))
         for r in many.collect()}
    assert a == b
