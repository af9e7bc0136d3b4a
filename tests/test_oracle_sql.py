"""Every job with oracle SQL returns the same rows as DuckDB running that SQL."""

import decimal

import pytest

from conftest import duck_for, sf_dir
from compare import assert_same_rows
from tillwise import jobs
from tillwise.oracles import ORACLE_SQL

# Keys that identify a row, used to pair rows before comparing floats.
KEYS = {
    "daily_sales": ["StockCode", "Country_top", "date"],
    "calendar_log_features": ["StockCode", "Country_top", "date"],
    "rolling_features": ["StockCode", "Country_top", "date"],
    "prepare_daily": ["StockCode", "Country_top", "date"],
    "encoded_features": ["StockCode", "Country_top", "date"],
    "latest_context": ["StockCode", "Country_top"],
    "price_grid": ["StockCode", "Country_top", "grid_idx"],
    "holdout_frame": ["StockCode", "Country_top", "date"],
    "sku_price_stats": ["StockCode"],
    "baseline_prices": ["StockCode"],
    "sku_price_elasticity": ["StockCode"],
    "country_daily_revenue": ["Country_top", "date"],
    "top_skus_by_revenue": ["StockCode"],
    "feature_scaling_stats": ["feature"],
}


def _plain(v):
    return int(v) if isinstance(v, decimal.Decimal) else v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_oracle_sql(spark, name, folder):
    source = sf_dir(folder)
    df = getattr(jobs, name)(spark, source)
    actual = df.collect()
    con = duck_for(source)
    cur = con.execute(ORACLE_SQL[name])
    expected_cols = [d[0] for d in cur.description]
    expected = [tuple(_plain(v) for v in row) for row in cur.fetchall()]
    assert_same_rows(df.columns, actual, expected_cols, expected, key=KEYS.get(name),
                     rel=1e-7, abs_=1e-9)
