"""The full run: prepare, train, recommend and backtest, as stored stages.

Each stage reads only the saved outputs of earlier stages and writes its
own; a stage is marked complete only after all its outputs are written. The
marker records the settings and a token of the upstream stage it consumed,
so a restart skips a stage only when it finished on exactly the inputs now
present, and never reads a partial output. The first failing stage stops
the run with an error naming it.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillwise import schemas
from tillwise.config import DEFAULT, Settings
from tillwise.operators import backtest as B
from tillwise.operators import demand as M
from tillwise.operators import pricing as P
from tillwise.operators import split as SP
from tillwise.plans.prepare import prepared_paths, read_daily, read_sku_stats, write_prepared
from tillwise.session import stable_folder, work_folder
from tillwise.sources import files
from tillwise.sources.sheets import invoice_sheets, union_sheets

STAGES = ["prepare", "train", "recommend", "backtest"]


class StageFailed(RuntimeError):
    def __init__(self, stage: str, cause: BaseException):
        super().__init__(f"stage '{stage}' failed: {type(cause).__name__}: {cause}")
        self.stage = stage
        self.cause = cause


def _stage_dir(run_dir: str, stage: str) -> str:
    return f"{run_dir.rstrip('/')}/{stage}"


def _marker(spark: SparkSession, run_dir: str, stage: str) -> dict | None:
    text = files.read_text(spark, f"{_stage_dir(run_dir, stage)}/{files.COMPLETE_MARKER}")
    if text is None:
        return None
    try:
        return json.loads(text)
    except ValueError:
        return None


def _mark(spark, run_dir, stage, config: dict, upstream: str | None) -> str:
    token = uuid.uuid4().hex
    files.write_text(spark, f"{_stage_dir(run_dir, stage)}/{files.COMPLETE_MARKER}",
                     json.dumps({"config": config, "upstream": upstream, "token": token},
                                sort_keys=True))
    return token


def _unmark(spark: SparkSession, run_dir: str, stage: str) -> None:
    """Blank an earlier run's marker, so that outputs now being replaced don't count as complete."""
    path = f"{_stage_dir(run_dir, stage)}/{files.COMPLETE_MARKER}"
    if files.path_exists(spark, path):
        files.write_text(spark, path, "")


def _config(spark: SparkSession, source_dir: str, settings: Settings) -> dict:
    """What a run depends on: the settings and the state of the invoice files."""
    sheets = [sheet.path for sheet in invoice_sheets(source_dir)]
    return {"source_dir": source_dir.rstrip("/"), "settings": settings.as_dict(),
            "source": files.source_identity(spark, sheets)}


def stable_run_dir(spark: SparkSession, source_dir: str, settings: Settings) -> str:
    """A run folder named by the inputs and settings, shared by restarts."""
    return stable_folder(spark, "runs", _config(spark, source_dir, settings))


def _prepare(spark, source_dir, run_dir, settings):
    lines = union_sheets(spark, invoice_sheets(source_dir))
    write_prepared(spark, lines, _stage_dir(run_dir, "prepare"), settings)


def _train(spark, run_dir, settings):
    paths = prepared_paths(_stage_dir(run_dir, "prepare"))
    daily = read_daily(spark, paths.daily)
    model = M.fit_demand_model(daily, SP.cutoff_date(daily, settings), settings)
    M.save_model(model, f"{_stage_dir(run_dir, 'train')}/model")


def _recommend(spark, run_dir, settings):
    paths = prepared_paths(_stage_dir(run_dir, "prepare"))
    daily = read_daily(spark, paths.daily)
    model = M.load_model(spark, f"{_stage_dir(run_dir, 'train')}/model")
    context = P.latest_context(daily, read_sku_stats(spark, paths.sku_stats))
    recos = P.recommend_prices(context, model, settings)
    files.export_table(P.ranked_recommendations(recos),
                       f"{_stage_dir(run_dir, 'recommend')}/price_recos")


def _backtest(spark, run_dir, settings):
    paths = prepared_paths(_stage_dir(run_dir, "prepare"))
    daily = read_daily(spark, paths.daily)
    model = M.load_model(spark, f"{_stage_dir(run_dir, 'train')}/model")
    recos = spark.read.schema(schemas.RECOMMENDATIONS).parquet(
        f"{_stage_dir(run_dir, 'recommend')}/price_recos")
    cutoff = SP.cutoff_date(daily, settings)
    attached = B.attach_recommendations(B.holdout_frame(daily, cutoff), recos)
    out = _stage_dir(run_dir, "backtest")
    rows = files.export_table(B.backtest_rows(attached, model, settings), f"{out}/uplift_rows")
    files.write_json_record(B.backtest_summary(rows), f"{out}/summary")


def read_summary(spark: SparkSession, run_dir: str) -> DataFrame:
    return spark.read.schema(schemas.BACKTEST_SUMMARY).json(
        f"{_stage_dir(run_dir, 'backtest')}/summary")


def run_stages(spark: SparkSession, source_dir: str, run_dir: str,
               settings: Settings = DEFAULT, resume: bool = True,
               stop_after: str | None = None) -> list[str]:
    """Run the stages in order into run_dir; returns the stages actually run.

    With ``resume`` a stage whose marker matches the current settings and
    upstream token is skipped. ``stop_after`` ends the run after that stage
    (an interruption point for restarts).
    """
    config = _config(spark, source_dir, settings)
    actions = {
        "prepare": lambda: _prepare(spark, source_dir, run_dir, settings),
        "train": lambda: _train(spark, run_dir, settings),
        "recommend": lambda: _recommend(spark, run_dir, settings),
        "backtest": lambda: _backtest(spark, run_dir, settings),
    }
    ran: list[str] = []
    upstream: str | None = None
    for stage in STAGES:
        marker = _marker(spark, run_dir, stage) if resume else None
        if marker and marker.get("config") == json.loads(json.dumps(config)) \
                and marker.get("upstream") == upstream:
            upstream = marker["token"]
        else:
            for stale in STAGES[STAGES.index(stage):]:
                _unmark(spark, run_dir, stale)
            try:
                actions[stage]()
            except Exception as exc:
                raise StageFailed(stage, exc) from exc
            upstream = _mark(spark, run_dir, stage, config, upstream)
            ran.append(stage)
        if stage == stop_after:
            break
    return ran


def run_price_optimization(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT,
                           run_dir: str | None = None) -> DataFrame:
    """A fresh full run; returns the backtest summary row."""
    run_dir = run_dir or work_folder(spark, "runs/fresh")
    run_stages(spark, source_dir, run_dir, settings, resume=False)
    return read_summary(spark, run_dir)


def resume_price_optimization(spark: SparkSession, source_dir: str,
                              settings: Settings = DEFAULT,
                              run_dir: str | None = None) -> DataFrame:
    """Continue the run for these inputs and settings from its last complete stage."""
    run_dir = run_dir or stable_run_dir(spark, source_dir, settings)
    run_stages(spark, source_dir, run_dir, settings, resume=True)
    return read_summary(spark, run_dir)
