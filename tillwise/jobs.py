"""Jobs over a source folder of invoice tables.

Each function takes a SparkSession and the folder holding the tables
(retail_lines, retail_lines_legacy, price_proposals, workbook_uploads as
Parquet) and returns a DataFrame; nothing is collected except model-sized
values (the cutoff date, scaling moments, category labels). Settings default
to the standard configuration and may be overridden per call.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise import schemas
from tillwise.config import DEFAULT, Settings
from tillwise.operators import backtest as B
from tillwise.operators import cancellations as CA
from tillwise.operators import cleaning as C
from tillwise.operators import customers as CU
from tillwise.operators import daily as D
from tillwise.operators import demand as M
from tillwise.operators import model_comparison as MC
from tillwise.operators import price_plan as PP
from tillwise.operators import pricing as P
from tillwise.operators import reports as R
from tillwise.operators import sensitivity as SE
from tillwise.operators import split as SP
from tillwise.operators import uncertainty as U
from tillwise.plans import incremental as INC
from tillwise.plans import optimization as RUN
from tillwise.plans import price_runs as PR
from tillwise.plans import workbooks as WB
from tillwise.plans.prepare import read_daily, store_prepared
from tillwise.session import stable_folder, work_folder
from tillwise.sources import files
from tillwise.sources import workbooks as W
from tillwise.sources.sheets import (
    check_required_columns as _check_required, invoice_sheets, read_sheet,
    union_sheets as _union_sheets,
)


# -- inputs -----------------------------------------------------------------

def lines_of(spark: SparkSession, source_dir: str, with_source: bool = False) -> DataFrame:
    return _union_sheets(spark, invoice_sheets(source_dir), with_source=with_source)


def current_lines_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_sheet(spark, invoice_sheets(source_dir)[0])


def proposals_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return files.read_price_proposals(spark, f"{source_dir.rstrip('/')}/price_proposals.parquet")


_PANELS: dict[tuple, DataFrame] = {}


def _session_key(spark: SparkSession, source_dir: str, settings: Settings) -> tuple:
    """What a kept result depends on: the session, the settings and the state of the invoice files."""
    source = files.source_identity(spark, [sheet.path for sheet in invoice_sheets(source_dir)])
    return (spark.sparkContext.applicationId, source_dir.rstrip("/"), source, settings)


def daily_of(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The prepared daily panel, built once per session, source folder and settings.

    It is stored as Parquet in the shared checkpoint folder, so filters and
    column choices reach the scan, and the many jobs built on it read the panel instead of re-reading raw
    lines, and a lost executor costs a re-read, not a recomputation. A changed
    source file gives a new panel; ``forget_session_results`` frees old ones.
    """
    key = _session_key(spark, source_dir, settings)
    panel = _PANELS.get(key)
    if panel is None:
        path = f"{work_folder(spark, 'panels')}/daily"
        D.prepare_daily_from_partials(partials_of(spark, source_dir, settings), settings).write.parquet(path)
        panel = read_daily(spark, path)
        _PANELS[key] = panel
    return panel


def partials_of(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Checkpointed (StockCode, Country, date) partials of the clean lines, built once per
    session, source folder and settings; every daily rollup derives from them."""
    key = ("partials",) + _session_key(spark, source_dir, settings)
    partials = _PANELS.get(key)
    if partials is None:
        partials = D.clean_partials(lines_of(spark, source_dir), settings)
        _PANELS[key] = partials
    return partials


def forget_session_results() -> None:
    """Drop the per-session panels and models (e.g. after the source tables change)."""
    _PANELS.clear()
    _MODELS.clear()


# -- preparation ------------------------------------------------------------

def union_sheets(spark: SparkSession, source_dir: str) -> DataFrame:
    return lines_of(spark, source_dir)


def check_required_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return _check_required(spark, invoice_sheets(source_dir))


def clean_transactions(spark: SparkSession, source_dir: str,
                       settings: Settings = DEFAULT) -> DataFrame:
    return C.clean_transactions(lines_of(spark, source_dir), settings)


def cleaning_drop_report(spark: SparkSession, source_dir: str,
                         settings: Settings = DEFAULT) -> DataFrame:
    return C.cleaning_drop_report(lines_of(spark, source_dir), settings)


def top_countries(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The k countries with the most clean lines, counted from the session's partials."""
    return D.top_countries_from_partials(partials_of(spark, source_dir, settings), settings)


def bucket_countries(spark: SparkSession, source_dir: str,
                     settings: Settings = DEFAULT) -> DataFrame:
    """Clean lines with their bucket; the ranking comes from the session's partials,
    so the lines themselves are scanned once here."""
    clean = clean_transactions(spark, source_dir, settings)
    return C.bucket_countries(clean, top_countries(spark, source_dir, settings))


def daily_sales(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return D.daily_sales_from_partials(partials_of(spark, source_dir, settings), settings)


def calendar_log_features(spark: SparkSession, source_dir: str,
                          settings: Settings = DEFAULT) -> DataFrame:
    return D.add_calendar_log_features(daily_sales(spark, source_dir, settings))


def rolling_features(spark: SparkSession, source_dir: str,
                     settings: Settings = DEFAULT) -> DataFrame:
    partials = partials_of(spark, source_dir, settings)
    daily = D.daily_from_partials(D.dealt_by_sku(partials), D.top_countries_from_partials(partials, settings))
    return D.add_rolling_features(daily).select(
        *schemas.DAILY_KEY, "qty", "price", "rolling_qty_7", "rolling_price_7",
        "rolling_price_change_7")


def dense_skus(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return D.sku_observation_counts(daily_sales(spark, source_dir, settings), settings)


def prepare_daily(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT,
                  out_dir: str | None = None) -> DataFrame:
    """The daily panel, stored sorted as Parquet with its SKU statistics; returns the stored table.

    This and the other storing jobs write under ``out_dir``, or a new folder if none is named.
    """
    paths = store_prepared(spark, daily_of(spark, source_dir, settings), out_dir or work_folder(spark, "prepared"))
    return read_daily(spark, paths.daily)


def sku_price_stats(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return D.sku_price_stats(daily_of(spark, source_dir, settings))


def approx_sku_price_stats(spark: SparkSession, source_dir: str,
                           settings: Settings = DEFAULT) -> DataFrame:
    return D.approx_sku_price_stats(daily_of(spark, source_dir, settings))


def series_coverage(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return D.series_coverage(daily_sales(spark, source_dir, settings), settings)


# -- line reports -----------------------------------------------------------

def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.late_arrival_report(current_lines_of(spark, source_dir))


def approx_distinct_customers_by_country(spark: SparkSession, source_dir: str,
                                         settings: Settings = DEFAULT) -> DataFrame:
    return R.approx_distinct_customers_by_country(clean_transactions(spark, source_dir, settings))


def approx_top_skus_by_units(spark: SparkSession, source_dir: str,
                             settings: Settings = DEFAULT) -> DataFrame:
    """Top SKUs by units, summed from the session's partials (units per SKU, country and day)."""
    partials = partials_of(spark, source_dir, settings)
    return R.top_skus_by_units(partials.withColumnRenamed("qty", "Quantity"))


def top_skus_by_revenue(spark: SparkSession, source_dir: str,
                        settings: Settings = DEFAULT) -> DataFrame:
    return R.top_skus_by_revenue(clean_transactions(spark, source_dir, settings))


def country_daily_revenue(spark: SparkSession, source_dir: str,
                          settings: Settings = DEFAULT) -> DataFrame:
    return R.country_daily_revenue(bucket_countries(spark, source_dir, settings))


def duplicate_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.duplicate_line_report(lines_of(spark, source_dir, with_source=True))


def sku_price_elasticity(spark: SparkSession, source_dir: str,
                         settings: Settings = DEFAULT) -> DataFrame:
    return R.sku_price_elasticity(daily_of(spark, source_dir, settings))


def kpi_overview(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    lines = lines_of(spark, source_dir)
    return R.kpi_overview(lines, daily_of(spark, source_dir, settings), settings.holdout_days,
                          settings)


def series_price_history(spark: SparkSession, source_dir: str,
                         settings: Settings = DEFAULT) -> DataFrame:
    return R.series_price_history(daily_of(spark, source_dir, settings))


def active_customers(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT,
                     out_dir: str | None = None) -> DataFrame:
    """Distinct customers per country over the last day, four weeks and year; the summaries are stored."""
    path = f"{out_dir or work_folder(spark, 'customers')}/customer_summaries"
    summaries = CU.customer_summaries(clean_transactions(spark, source_dir, settings))
    summaries.write.mode("overwrite").parquet(path)
    return CU.active_customers(spark.read.schema(summaries.schema).parquet(path))


def match_cancellations(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Every cancellation with the time of the sale it undoes in full."""
    return CA.match_cancellations(lines_of(spark, source_dir), settings)


# -- time split and model inputs --------------------------------------------

def holdout_cutoff(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return SP.holdout_cutoff(daily_of(spark, source_dir, settings), settings)


def _daily_and_cutoff(spark, source_dir, settings) -> tuple[DataFrame, dt.date | None]:
    daily = daily_of(spark, source_dir, settings)
    return daily, SP.cutoff_date(daily, settings)


def time_split(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    daily, cutoff = _daily_and_cutoff(spark, source_dir, settings)
    return SP.time_split_counts(daily, cutoff)


def country_categories(spark: SparkSession, source_dir: str,
                       settings: Settings = DEFAULT) -> DataFrame:
    return M.country_categories(daily_of(spark, source_dir, settings))


def feature_scaling_stats(spark: SparkSession, source_dir: str,
                          settings: Settings = DEFAULT) -> DataFrame:
    daily, cutoff = _daily_and_cutoff(spark, source_dir, settings)
    return M.feature_scaling_stats(SP.train_rows(SP.complete_rows(daily), cutoff))


def encoded_features(spark: SparkSession, source_dir: str,
                     settings: Settings = DEFAULT) -> DataFrame:
    daily, cutoff = _daily_and_cutoff(spark, source_dir, settings)
    rows = SP.complete_rows(daily)
    scaling = M.scaling_values(SP.train_rows(rows, cutoff))
    countries = M.category_list(daily)
    return M.encoded_features(SP.with_side(rows, cutoff), scaling, countries)


# -- the demand model -------------------------------------------------------

_MODELS: dict[tuple, M.DemandModel] = {}


def demand_model(spark: SparkSession, source_dir: str,
                 settings: Settings = DEFAULT) -> M.DemandModel:
    """The fitted model for a source folder and settings, fitted once per session."""
    key = _session_key(spark, source_dir, settings)
    model = _MODELS.get(key)
    if model is None:
        daily, cutoff = _daily_and_cutoff(spark, source_dir, settings)
        model = M.fit_demand_model(daily, cutoff, settings)
        _MODELS[key] = model
    return model


def train_demand_model(spark: SparkSession, source_dir: str,
                       settings: Settings = DEFAULT, model_dir: str | None = None) -> DataFrame:
    """Fit (or reuse) the model, save it with its metadata, return the saved metadata row."""
    model = demand_model(spark, source_dir, settings)
    model_dir = model_dir or work_folder(spark, "models")
    M.save_model(model, model_dir)
    return spark.read.schema(schemas.MODEL_METADATA).json(f"{model_dir}/metadata")


def _complete_rows_and_model(spark, source_dir, settings):
    model = demand_model(spark, source_dir, settings)
    rows = SP.complete_rows(daily_of(spark, source_dir, settings))
    return rows, model


def score_daily_demand(spark: SparkSession, source_dir: str,
                       settings: Settings = DEFAULT) -> DataFrame:
    rows, model = _complete_rows_and_model(spark, source_dir, settings)
    return M.score_daily_demand(model, rows)


def _scored_holdout(spark, source_dir, settings):
    rows, model = _complete_rows_and_model(spark, source_dir, settings)
    return M.predict(model, SP.holdout_rows(rows, model.cutoff))


def holdout_mae(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return M.holdout_mae(_scored_holdout(spark, source_dir, settings))


def holdout_error_by_country(spark: SparkSession, source_dir: str,
                             settings: Settings = DEFAULT) -> DataFrame:
    return M.holdout_error_by_country(_scored_holdout(spark, source_dir, settings))


def holdout_error_by_sku(spark: SparkSession, source_dir: str,
                         settings: Settings = DEFAULT) -> DataFrame:
    return M.holdout_error_by_sku(_scored_holdout(spark, source_dir, settings))


def demand_model_comparison(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The model's holdout error beside that of a model without the day's own sales, and of simple forecasts."""
    daily, cutoff = _daily_and_cutoff(spark, source_dir, settings)
    return MC.compare(MC.forecasts(daily, *PR.side_by_side(
        spark, lambda: demand_model(spark, source_dir, settings), lambda: MC.fit_without_own_day(daily, cutoff, settings))))


# -- pricing ----------------------------------------------------------------

def _context(spark, source_dir, settings) -> DataFrame:
    daily = daily_of(spark, source_dir, settings)
    return P.latest_context(daily, D.sku_price_stats(daily))


def latest_context(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return _context(spark, source_dir, settings)


def price_grid(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return P.price_grid(_context(spark, source_dir, settings), settings)


def profit_curves(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    model = demand_model(spark, source_dir, settings)
    return P.profit_curves(_context(spark, source_dir, settings), model, settings)


def price_tradeoffs(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return P.price_tradeoffs(profit_curves(spark, source_dir, settings))


def volume_keeping_price_plan(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The most profitable prices that together sell as many units as median prices would."""
    model = demand_model(spark, source_dir, settings)
    return PP.volume_keeping_plan(P.scored_grid(_context(spark, source_dir, settings), model, settings))


def recommend_prices(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT,
                     out_dir: str | None = None) -> DataFrame:
    """Recommendations, highest predicted profit first, stored as Parquet with a CSV export."""
    model = demand_model(spark, source_dir, settings)
    recos = P.recommend_prices(_context(spark, source_dir, settings), model, settings)
    return files.export_table(P.ranked_recommendations(recos),
                              f"{out_dir or work_folder(spark, 'recommendations')}/price_recos")


def grid_edge_share(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    model = demand_model(spark, source_dir, settings)
    recos = P.recommendations_with_index(_context(spark, source_dir, settings), model, settings)
    return P.grid_edge_share(recos, settings)


def recommendation_summary_by_country(spark: SparkSession, source_dir: str,
                                      settings: Settings = DEFAULT) -> DataFrame:
    return P.recommendation_summary_by_country(recommend_prices(spark, source_dir, settings))


def recommendation_price_moves(spark: SparkSession, source_dir: str,
                               settings: Settings = DEFAULT) -> DataFrame:
    model = demand_model(spark, source_dir, settings)
    context = _context(spark, source_dir, settings)
    return P.recommendation_price_moves(context, P.recommend_prices(context, model, settings))


def what_if_demand(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    model = demand_model(spark, source_dir, settings)
    return P.what_if_demand(_context(spark, source_dir, settings),
                            proposals_of(spark, source_dir), model)


# -- backtest ---------------------------------------------------------------

def baseline_prices(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    daily, cutoff = _daily_and_cutoff(spark, source_dir, settings)
    return B.baseline_prices(daily, cutoff)


def holdout_frame(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    daily, cutoff = _daily_and_cutoff(spark, source_dir, settings)
    return B.holdout_frame(daily, cutoff)


def attach_recommendations(spark: SparkSession, source_dir: str,
                           settings: Settings = DEFAULT) -> DataFrame:
    """Holdout rows with the external price proposals attached."""
    hold = holdout_frame(spark, source_dir, settings)
    return B.attach_recommendations(hold, proposals_of(spark, source_dir))


def backtest_prices(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT,
                    out_dir: str | None = None) -> DataFrame:
    """Holdout rows scored at baseline and at the model's own recommendations.

    The rows are stored with a CSV export and the summary as JSON; the cutoff is
    recomputed from the daily panel. Returns the stored rows.
    """
    model = demand_model(spark, source_dir, settings)
    daily = daily_of(spark, source_dir, settings)
    cutoff = SP.cutoff_date(daily, settings)
    recos = P.recommend_prices(P.latest_context(daily, D.sku_price_stats(daily)), model, settings)
    attached = B.attach_recommendations(B.holdout_frame(daily, cutoff), recos)
    out_dir = out_dir or work_folder(spark, "backtest")
    rows = files.export_table(B.backtest_rows(attached, model, settings), f"{out_dir}/uplift_rows")
    files.write_json_record(B.backtest_summary(rows), f"{out_dir}/summary")
    return rows


def backtest_summary(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return B.backtest_summary(backtest_prices(spark, source_dir, settings))


def uplift_by_series(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return B.uplift_by_series(backtest_prices(spark, source_dir, settings))


def backtest_price_proposals(spark: SparkSession, source_dir: str,
                             settings: Settings = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Backtest the proposals; scored rows are stored with a CSV export, the summary as JSON."""
    model = demand_model(spark, source_dir, settings)
    attached = attach_recommendations(spark, source_dir, settings)
    out_dir = out_dir or work_folder(spark, "proposal_backtest")
    rows = files.export_table(B.backtest_rows(attached, model, settings), f"{out_dir}/rows")
    files.write_json_record(B.backtest_summary(rows), f"{out_dir}/summary")
    return spark.read.schema(schemas.BACKTEST_SUMMARY).json(f"{out_dir}/summary")


def proposal_validation(spark: SparkSession, source_dir: str,
                        settings: Settings = DEFAULT) -> DataFrame:
    daily, cutoff = _daily_and_cutoff(spark, source_dir, settings)
    return R.proposal_validation(proposals_of(spark, source_dir), daily, cutoff)


def backtest_proposals_in_force(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """What each price proposal would have earned on the holdout days when it was the latest one."""
    model, proposals = demand_model(spark, source_dir, settings), proposals_of(spark, source_dir)
    rows = B.proposals_in_force(holdout_frame(spark, source_dir, settings), proposals)
    return B.proposal_results(proposals, B.backtest_rows(rows, model, settings, carried=("proposal_id", "qty")))


def uplift_interval(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The backtest's uplift with the range it would have over other draws of products."""
    return U.uplift_interval(backtest_prices(spark, source_dir, settings), seed=settings.seed)


def settings_sensitivity(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The backtest's uplift under other cost ratios and price ranges, with the same model."""
    model = demand_model(spark, source_dir, settings)
    return SE.settings_sensitivity(_context(spark, source_dir, settings), holdout_frame(spark, source_dir, settings),
                                   model, settings)


# -- other states of the data -------------------------------------------------

def _price_run(spark: SparkSession, source_dir: str, settings: Settings) -> PR.PriceRun:
    """The session's own panel and model."""
    return PR.PriceRun(daily_of(spark, source_dir, settings), demand_model(spark, source_dir, settings), settings)


def walk_forward_backtest(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The backtest repeated at past cutoffs, each with what was known then."""
    return PR.walk_forward_backtest(spark, daily_of(spark, source_dir, settings), settings,
                                    newest=demand_model(spark, source_dir, settings))


def recommendation_stability(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Recommendations beside those of a run without the last week of sales."""
    last = daily_of(spark, source_dir, settings).agg(F.max("date")).first()[0]
    week_ago = PR.up_to(partials_of(spark, source_dir, settings), last and last - dt.timedelta(days=7))
    return PR.recommendation_stability(*PR.side_by_side(
        spark, lambda: PR.price_run(spark, week_ago, settings), lambda: _price_run(spark, source_dir, settings)))


def recommend_net_of_cancellations(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Recommendations beside those from sales that were not cancelled later."""
    def net() -> PR.PriceRun:
        kept = CA.without_undone_sales(lines_of(spark, source_dir), settings)
        return PR.price_run(spark, D.clean_partials(kept, settings), settings)

    return PR.recommendations_net_of_cancellations(
        *PR.side_by_side(spark, lambda: _price_run(spark, source_dir, settings), net))


# -- workbooks --------------------------------------------------------------

def _uploads(spark: SparkSession, source_dir: str) -> DataFrame:
    return WB.read_uploads(spark, f"{source_dir.rstrip('/')}/workbook_uploads.parquet")


def workbook_validation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.validation_report(W.decode_uploads(_uploads(spark, source_dir)))


def ingest_workbooks(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode every new upload and append its lines to a table (rejects quarantined); return the table."""
    out_dir = out_dir or work_folder(spark, "workbooks")
    WB.ingest_uploads(spark, _uploads(spark, source_dir), out_dir)
    return WB.read_workbook_lines(spark, out_dir)


def prepare_from_workbooks(spark: SparkSession, source_dir: str,
                           settings: Settings = DEFAULT) -> DataFrame:
    """Daily panel prepared from the accepted uploads (stored with its SKU statistics)."""
    out_dir = work_folder(spark, "workbooks")
    paths = WB.prepare_from_uploads(spark, _uploads(spark, source_dir), out_dir, settings)
    return read_daily(spark, paths.daily)


# -- full runs --------------------------------------------------------------

def run_price_optimization(spark: SparkSession, source_dir: str,
                           settings: Settings = DEFAULT) -> DataFrame:
    return RUN.run_price_optimization(spark, source_dir, settings)


def resume_price_optimization(spark: SparkSession, source_dir: str,
                              settings: Settings = DEFAULT) -> DataFrame:
    return RUN.resume_price_optimization(spark, source_dir, settings)


# -- incremental panel -------------------------------------------------------

def panel_store(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT,
                root: str | None = None, batch_days: int = 180) -> INC.DailyPanelStore:
    """A stored panel initialised from the legacy sheet and caught up on the current one.

    The store lives in a folder named by the source folder and settings, so
    a later call (or a restarted session) merges only lines that arrived
    after the last merged LoadedAt.
    """
    current, legacy = invoice_sheets(source_dir)
    root = root or stable_folder(spark, "panel_runs", {
        "source_dir": source_dir.rstrip("/"), "settings": settings.as_dict(),
        "legacy": files.source_identity(spark, [legacy.path])})
    store = INC.DailyPanelStore(spark, root, settings)
    store.initialise(read_sheet(spark, legacy))
    store.catch_up(read_sheet(spark, current), batch_days=batch_days)
    return store


def upsert_daily_features(spark: SparkSession, source_dir: str,
                          settings: Settings = DEFAULT) -> DataFrame:
    return panel_store(spark, source_dir, settings).daily()


def upsert_sku_stats(spark: SparkSession, source_dir: str,
                     settings: Settings = DEFAULT) -> DataFrame:
    return panel_store(spark, source_dir, settings).sku_stats()


def median_price_history(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Price statistics of every SKU as they were known on each day it sold."""
    return panel_store(spark, source_dir, settings).price_history()
