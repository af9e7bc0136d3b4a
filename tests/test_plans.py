"""Physical plans: no Python in the relational core, filters reach the scan, few shuffles."""

from conftest import sf_dir
from tillwise import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rollup_scan_pushes_filters_and_prunes_columns(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    lines = jobs.lines_of(spark, sf_dir("sf0.001"))
    plan = _plan(jobs.D.country_day_partials(jobs.C.clean_transactions(lines)))
    assert "GreaterThanOrEqual(Quantity,1)" in plan and "GreaterThanOrEqual(UnitPrice,0.01)" in plan
    assert "Description" not in plan and "CustomerID" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_prepare_plan_is_jvm_only_with_one_shuffle_after_the_rollup(spark):
    df = jobs.D.prepare_daily(jobs.lines_of(spark, sf_dir("sf0.001")))
    plan = _plan(df)
    assert not any(node in plan for node in PYTHON_NODES)
    # One repartition of the partials by SKU, one tiny per-country count.
    assert plan.count("Exchange hashpartitioning") <= 2, plan
    assert plan.count("Sort [") == 1, plan


def test_price_search_plan_is_jvm_only(spark):
    from pyspark.ml.feature import SQLTransformer
    scorer = SQLTransformer(statement="SELECT *, 0.5D AS pred_log_qty FROM __THIS__")
    daily = jobs.daily_of(spark, sf_dir("sf0.001"))
    ctx = jobs.P.latest_context(daily, jobs.D.sku_price_stats(daily))
    plan = _plan(jobs.P.recommend_prices(ctx, scorer))
    assert not any(node in plan for node in PYTHON_NODES)
