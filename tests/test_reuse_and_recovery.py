"""Exact keys in stored outputs, reuse tied to the data, safe restarts and damaged uploads."""

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from helpers import daily_frame
from tillwise import jobs, schemas
from tillwise.config import Settings
from tillwise.operators import pricing, reports
from tillwise.plans import optimization as RUN
from tillwise.sources import files
from tillwise.sources import workbooks as W

FAST = Settings(max_iter=3, max_bins=32)


def test_keys_come_back_from_csv_as_they_were(spark, scratch_dir):
    keys = ["02460", "02460 ", " 02460", 'a"b', "a\\b", 'a\\"b', "a\nb", "a,b", "é"]
    table = spark.createDataFrame([(k, 1.5) for k in keys], "k string, v double")
    stored = files.export_table(table, f"{scratch_dir}/t")
    exported = files.read_csv(spark, f"{scratch_dir}/t_csv", table.schema)
    assert sorted(r.k for r in stored.collect()) == sorted(keys)
    assert sorted(r.k for r in exported.collect()) == sorted(keys)


def _copy_sheets(spark, target, keep):
    for name in ("retail_lines", "retail_lines_legacy"):
        source = spark.read.parquet(f"{sf_dir('sf0.001')}/{name}.parquet")
        source.filter(keep).write.mode("overwrite").parquet(f"{target}/{name}.parquet")


def test_a_replaced_source_changes_the_next_result(spark, scratch_dir):
    _copy_sheets(spark, scratch_dir, F.lit(True))
    before = {r.Country: r.n_lines for r in jobs.top_countries(spark, scratch_dir).collect()}
    largest = max(before, key=before.get)
    _copy_sheets(spark, scratch_dir, F.coalesce(F.col("Country") != largest, F.lit(True)))
    assert largest not in {r.Country for r in jobs.top_countries(spark, scratch_dir).collect()}


@pytest.mark.parametrize("stage", RUN.STAGES)
def test_a_stage_stopped_midway_runs_again(spark, scratch_dir, monkeypatch, stage):
    def quick(name):
        return lambda *args: files.write_text(spark, f"{scratch_dir}/{name}/output", name)

    for name in RUN.STAGES:
        monkeypatch.setattr(RUN, f"_{name}", quick(name))
    source = sf_dir("sf0.001")
    assert RUN.run_stages(spark, source, scratch_dir) == RUN.STAGES
    assert RUN.run_stages(spark, source, scratch_dir) == []

    def stop(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(RUN, f"_{stage}", stop)
    with pytest.raises(KeyboardInterrupt):
        RUN.run_stages(spark, source, scratch_dir, resume=False)
    monkeypatch.setattr(RUN, f"_{stage}", quick(stage))
    assert RUN.run_stages(spark, source, scratch_dir) == RUN.STAGES[RUN.STAGES.index(stage):]


def _workbook(sheet_rows: str) -> bytes:
    """A small made-up workbook around the given sheet rows."""
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", f'<workbook {main}><sheets><sheet name="S"/></sheets></workbook>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {main}><sheetData>{sheet_rows}</sheetData></worksheet>")
    return out.getvalue()


def _row(*values):
    return "<row>" + "".join(f'<c t="inlineStr"><is><t>{v}</t></is></c>' for v in values) + "</row>"


def test_damaged_uploads_do_not_stop_good_ones(spark):
    """All workbooks here are made up; three are deliberately damaged."""
    good = _workbook(_row(*schemas.REQUIRED_COLUMNS) + _row(*[
        "05/01/2024" if c == "InvoiceDate" else "1" for c in schemas.REQUIRED_COLUMNS]))
    bad_index = _workbook('<row><c t="s"><v>7</v></c></row>')
    at = good.index(b"sheet1.xml") + len(b"sheet1.xml")
    bad_bytes = good[:at] + b"\xff" * 40 + good[at + 40:]
    uploads = spark.createDataFrame(
        [(1, "good", None, bytearray(good)), (2, "index", None, bytearray(bad_index)),
         (3, "bytes", None, bytearray(bad_bytes)), (4, "text", None, bytearray(b"not a workbook"))],
        schemas.WORKBOOK_UPLOADS)
    decoded = W.decode_uploads(uploads)
    lines = W.decoded_lines(decoded).collect()
    assert [(r.upload_id, r.InvoiceDate, r.StockCode) for r in lines] == [(1, None, "1")]
    reasons = {r.upload_id: r.reason for r in W.quarantine_records(decoded).collect()}
    assert reasons[1] == "unreadable dates: 1"
    assert all(reasons[i].startswith("unreadable: ") for i in (2, 3, 4))


def test_absent_proposals_mean_the_observed_price(spark, scratch_dir):
    _copy_sheets(spark, scratch_dir, F.lit(True))
    rows = jobs.attach_recommendations(spark, scratch_dir)
    assert rows.filter("recommended_price <> price").count() == 0


def test_a_free_day_has_no_relative_price_change(spark):
    daily = daily_frame(spark, [("A", "X", "2022-01-03", 1, 0.0), ("A", "X", "2022-01-04", 1, 2.0)])
    assert [r.rolling_price_change_7 for r in daily.orderBy("date").collect()] == [0.0, 0.0]


def test_saved_error_and_series_sums_agree_with_their_totals(spark):
    source = sf_dir("sf0.01")
    saved = jobs.train_demand_model(spark, source, FAST).first()["mae_log_qty_holdout"]
    assert pytest.approx(saved) in list(jobs.holdout_mae(spark, source, FAST).first())
    total = jobs.backtest_summary(spark, source, FAST).first()
    series = jobs.uplift_by_series(spark, source, FAST).agg(F.sum("base_profit"), F.sum("reco_profit")).first()
    assert list(series) == pytest.approx([total["baseline_profit_total"], total["recommended_profit_total"]])


def test_weekly_history_uses_iso_weeks(spark):
    daily = daily_frame(spark, [("A", "X", "2023-01-01", 2, 3.0), ("A", "X", "2022-12-30", 1, None),
                                ("A", "X", "2023-01-02", 5, 1.0)])
    got = [(str(r.week_start), r.iso_year, r.iso_week, r.units, r.revenue, r.price)
           for r in reports.series_price_history(daily).orderBy("week_start").collect()]
    assert got == [("2022-12-26", 2022, 52, 3, 6.0, 3.0), ("2023-01-02", 2023, 1, 5, 5.0, 1.0)]


def test_tradeoffs_leave_out_beaten_candidates(spark):
    rows = [("A", "X", i, 1.0, q, p) for i, (q, p) in enumerate(
        [(9.0, 1.0), (8.0, 1.0), (7.0, 5.0), (7.0, 5.0), (3.0, 6.0), (2.0, 2.0)])]
    curves = spark.createDataFrame(rows, "StockCode string, Country_top string, grid_idx int, "
                                   "candidate_price double, pred_qty double, pred_profit double")
    assert sorted(r.grid_idx for r in pricing.price_tradeoffs(curves).collect()) == [0, 2, 4]
