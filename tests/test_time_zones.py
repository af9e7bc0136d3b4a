"""Times are wall-clock values without zone: results do not depend on the session time zone."""

import decimal

from conftest import duck_for, sf_dir
from compare import assert_same_rows
from tillwise import jobs
from tillwise.oracles import ORACLE_SQL


def test_time_based_queries_ignore_the_session_zone(spark):
    source = sf_dir("sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for name in ("union_sheets", "late_arrival_report", "clean_transactions"):
            df = getattr(jobs, name)(spark, source)
            cur = duck_for(source).execute(ORACLE_SQL[name])
            expected = [tuple(int(v) if isinstance(v, decimal.Decimal) else v for v in row)
                        for row in cur.fetchall()]
            assert_same_rows(df.columns, df.collect(), [c[0] for c in cur.description], expected)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
