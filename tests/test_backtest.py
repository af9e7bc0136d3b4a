"""Holdout frame, attached prices and the predicted-profit backtest."""

import math

from pyspark.ml.feature import SQLTransformer

from helpers import d, daily_frame
from tillwise.operators import split as SP

def linear():
    return SQLTransformer(
        statement="SELECT *, ln(15.0D - exp(log_price)) AS pred_log_qty FROM __THIS__")


def _daily(spark):
    rows = [("A", "UK", "2024-01-10", 1, 5.0), ("A", "UK", "2024-02-04", 1, 7.0),
            ("A", "UK", "2024-02-05", 1, 8.0), ("A", "UK", "2024-03-31", 1, 10.0),
            ("B", "UK", "2024-03-31", 1, 5.0)]
    return daily_frame(spark, rows)


def test_cutoff_is_latest_date_minus_eight_weeks(spark):
    assert SP.cutoff_date(_daily(spark)) == d("2024-02-04")
