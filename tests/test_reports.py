"""Report semantics on small invented inputs."""

import datetime as dt
import math

from helpers import d, daily_frame
from tillwise import schemas
from tillwise.operators import reports as R


def test_proposal_checks(spark):
    daily = daily_frame(spark, [("A", "UK", "2024-01-01", 1, 1.0), ("A", "UK", "2024-03-01", 1, 2.0),
                                ("A", "FR", "2024-01-02", 1, 1.0)])
    when = dt.datetime(2024, 2, 1)
    # Invented proposals: duplicates, a conflict, a missing price, unknown keys.
    proposals = spark.createDataFrame([
        (1, "A", "UK", 3.0, "team", when), (2, "A", "UK", 3.0, "team", when),
        (3, "A", "FR", 3.0, None, when), (4, "A", "FR", 4.0, None, when),
        (5, "A", "FR", None, None, when), (6, "A", None, 3.0, None, when),
        (7, "Z", "UK", 3.0, None, when), (8, "A", "UK ", 3.0, None, when)],
        schemas.PRICE_PROPOSALS)
    got = {r["proposal_id"]: tuple(r)[1:] for r in
           R.proposal_validation(proposals, daily, d("2024-02-01")).collect()}
    assert got[1] == (True, True, 1, False, False)
    assert got[2] == (True, True, 1, False, False)
    assert got[3] == (True, True, 0, False, True)
    assert got[4] == (True, True, 0, False, True)
    assert got[5] == (True, True, 0, True, False)
    assert got[6] == (True, False, 0, False, False)
    assert got[7] == (False, False, 0, False, False)
    assert got[8] == (True, False, 0, False, False)


def test_elasticity_slope_and_fit(spark):
    rows = [("A", "UK", f"2024-01-{i:02d}", q, p) for i, (q, p) in
            enumerate([(8, 1.0), (4, 2.0), (2, 4.0), (1, 8.0)], start=1)]
    rows += [("B", "UK", "2024-01-01", 3, 2.0), ("B", "UK", "2024-01-02", 5, 2.0)]
    got = {r["StockCode"]: r for r in R.sku_price_elasticity(daily_frame(spark, rows)).collect()}
    assert got["A"]["n_obs"] == 4 and got["A"]["slope"] < 0 and 0.9 < got["A"]["r2"] <= 1.0
    assert got["B"]["slope"] is None and got["B"]["r2"] is None


def test_late_arrivals(spark):
    schema = schemas.struct("InvoiceDate timestamp_ntz, LoadedAt timestamp_ntz")
    t = dt.datetime(2024, 1, 1, 12, 0)
    rows = [(t, t + dt.timedelta(hours=2)), (t, t + dt.timedelta(days=5)),
            (t, t - dt.timedelta(hours=1)), (None, t)]
    got = {r["arrival_date"]: r for r in R.late_arrival_report(spark.createDataFrame(rows, schema)).collect()}
    assert got[dt.date(2024, 1, 1)]["n_lines"] == 2
    assert got[dt.date(2024, 1, 1)]["n_negative"] == 1
    assert got[dt.date(2024, 1, 6)]["n_late"] == 1
    assert math.isclose(got[dt.date(2024, 1, 6)]["max_lag_hours"], 120.0)
