"""Oracle SQL per query, for DuckDB over the source tables registered as views.

Each statement states what the Spark job of the same name returns; the test
suite runs both and compares them. Queries whose result depends on the
fitted trees or on a sketch's estimate have no entry.
"""

from tillwise.operators import cleaning, daily, demand, pricing, reports, split
from tillwise.sources import sheets

ORACLE_SQL = {
    "union_sheets": sheets.UNION_SHEETS_SQL,
    "check_required_columns": sheets.CHECK_REQUIRED_COLUMNS_SQL,
    "clean_transactions": cleaning.CLEAN_TRANSACTIONS_SQL,
    "cleaning_drop_report": cleaning.CLEANING_DROP_REPORT_SQL,
    "top_countries": cleaning.TOP_COUNTRIES_SQL,
    "bucket_countries": cleaning.BUCKET_COUNTRIES_SQL,
    "daily_sales": daily.DAILY_SALES_SQL,
    "calendar_log_features": daily.CALENDAR_LOG_FEATURES_SQL,
    "rolling_features": daily.ROLLING_FEATURES_SQL,
    "dense_skus": daily.DENSE_SKUS_SQL,
    "prepare_daily": daily.PREPARE_DAILY_SQL,
    "sku_price_stats": daily.SKU_PRICE_STATS_SQL,
    "median_price_history": daily.MEDIAN_PRICE_HISTORY_SQL,
    "series_coverage": daily.SERIES_COVERAGE_SQL,
    "late_arrival_report": reports.LATE_ARRIVAL_REPORT_SQL,
    "approx_top_skus_by_units": reports.APPROX_TOP_SKUS_BY_UNITS_SQL,
    "top_skus_by_revenue": reports.TOP_SKUS_BY_REVENUE_SQL,
    "country_daily_revenue": reports.COUNTRY_DAILY_REVENUE_SQL,
    "duplicate_line_report": reports.DUPLICATE_LINE_REPORT_SQL,
    "sku_price_elasticity": reports.SKU_PRICE_ELASTICITY_SQL,
    "kpi_overview": reports.KPI_OVERVIEW_SQL,
    "holdout_cutoff": split.HOLDOUT_CUTOFF_SQL,
    "time_split": split.TIME_SPLIT_SQL,
    "country_categories": demand.COUNTRY_CATEGORIES_SQL,
    "feature_scaling_stats": demand.FEATURE_SCALING_STATS_SQL,
    "encoded_features": demand.ENCODED_FEATURES_SQL,
    "latest_context": pricing.LATEST_CONTEXT_SQL,
    "price_grid": pricing.PRICE_GRID_SQL,
    "proposal_validation": reports.PROPOSAL_VALIDATION_SQL,
}
