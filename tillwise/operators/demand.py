"""The global demand model of log quantity.

Features, in fixed order: the seven numeric columns standardised with
training-set mean and population standard deviation, then one indicator per
country bucket in ascending text order. StockCode is not a feature, so SKUs
differ only through price and context. The model is an MLlib pipeline:

    SQLTransformer (standardise + indicators) -> VectorAssembler -> BoostedTrees

so the scaling and the category order are saved and reloaded with the
trees. Fitting is distributed; only model-sized values (14 moments, at most
k + 1 labels, sums per tree node and bin) reach the driver.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise import schemas
from tillwise.config import DEFAULT, Settings
from tillwise.functions import columns as X
from tillwise.operators.boosting import fit_trees
from tillwise.operators.split import (
    CUTOFF_SQL_CTE, complete_rows, holdout_rows, train_rows,
)

PREDICTION = "pred_log_qty"
_FEATURES_VEC = "_m_features"
# Daily rows that a task takes when the model is fitted: at least so many, so that starting
# tasks doesn't outweigh their work, and about so many at most on tables of any length.
FEWEST_ROWS, MOST_ROWS = 50_000, 2_000_000


def _z(name: str) -> str:
    return f"_m_z_{name}"


def _c(i: int) -> str:
    return f"_m_c_{i}"


def country_categories(daily: DataFrame) -> DataFrame:
    """Distinct Country_top values with their 0-based position in binary text order.

    There are at most k + 1 buckets, so the position is ranked over that many rows.
    """
    distinct = daily.select("Country_top").filter(F.col("Country_top").isNotNull()).distinct()
    pos = F.row_number().over(Window.orderBy("Country_top")) - F.lit(1)
    return distinct.withColumn("position", pos.cast("int"))


def category_list(daily: DataFrame) -> list[str]:
    """The model's category order (at most k + 1 labels)."""
    row = daily.agg(F.sort_array(F.collect_set("Country_top")).alias("c")).first()
    return list(row["c"]) if row and row["c"] else []


def feature_scaling_stats(train: DataFrame) -> DataFrame:
    """(feature, mean, std, scale) for the numeric features over training rows.

    std is the population deviation; scale is std, or 1 where std is 0. Sums
    are exact, so the model's inputs don't depend on the order of the rows.
    """
    aggs = []
    for name in schemas.NUMERIC_FEATURES:
        v = F.col(name)  # whole numbers become decimals much faster than doubles do
        mean = F.avg(X.exact(v)).cast("double")
        spread = F.sqrt(F.greatest(F.avg(X.exact(v * v)).cast("double") - mean * mean, F.lit(0.0)))
        aggs += [mean.alias(f"m_{name}"),
                 F.when(F.min(v) == F.max(v), F.lit(0.0)).otherwise(spread).alias(f"s_{name}")]
    stack = ", ".join(f"'{n}', m_{n}, s_{n}" for n in schemas.NUMERIC_FEATURES)
    return (train.agg(*aggs)
            .selectExpr(f"stack({len(schemas.NUMERIC_FEATURES)}, {stack}) as (feature, mean, std)")
            .withColumn("scale", F.when(F.col("std") == F.lit(0.0), F.lit(1.0))
                        .otherwise(F.col("std"))))


def scaling_values(train: DataFrame) -> list[tuple[str, float, float, float]]:
    rows = {r["feature"]: r for r in feature_scaling_stats(train).collect()}
    out = []
    for name in schemas.NUMERIC_FEATURES:
        r = rows[name]
        mean = r["mean"] if r["mean"] is not None else 0.0
        std = r["std"] if r["std"] is not None else 0.0
        scale = r["scale"] if r["scale"] is not None else 1.0
        out.append((name, float(mean), float(std), float(scale)))
    return out


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def encoding_statement(scaling: list[tuple[str, float, float, float]], countries: list[str]) -> str:
    """SQL of the encoding stage: z-scores, then one indicator per category."""
    parts = [f"(CAST(`{n}` AS DOUBLE) - ({m!r})) / ({s!r}) AS `{_z(n)}`"
             for n, m, _, s in scaling]
    parts += [f"CASE WHEN Country_top = {_sql_text(c)} THEN 1.0D ELSE 0.0D END AS `{_c(i)}`"
              for i, c in enumerate(countries)]
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"


def encoding_stages(scaling, countries) -> list:
    inputs = [_z(n) for n, *_ in scaling] + [_c(i) for i in range(len(countries))]
    return [
        SQLTransformer(statement=encoding_statement(scaling, countries)),
        VectorAssembler(inputCols=inputs, outputCol=_FEATURES_VEC),
    ]


def _intermediate_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("_m_")]


def encoded_features(rows: DataFrame, scaling, countries) -> DataFrame:
    """(StockCode, Country_top, date, side, features array, log_qty) for complete rows."""
    enc = PipelineModel(stages=encoding_stages(scaling, countries)).transform(rows)
    return enc.select("StockCode", "Country_top", "date", "side",
                      vector_to_array(F.col(_FEATURES_VEC)).alias("features"), schemas.TARGET)


@dataclass
class DemandModel:
    """A fitted pipeline plus the metadata needed to use and audit it."""

    pipeline: PipelineModel
    countries: list[str]
    scaling: list[tuple[str, float, float, float]]
    cutoff: dt.date | None
    mae: float | None = None

    def metadata_row(self) -> dict:
        return {
            "countries": list(self.countries),
            "features": list(schemas.MODEL_FEATURES),
            "target": schemas.TARGET,
            "mae_log_qty_holdout": self.mae,
            "cutoff_date": self.cutoff.isoformat() if self.cutoff else None,
        }

    def metadata(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([self.metadata_row()], schemas.MODEL_METADATA)


def fit_demand_model(daily: DataFrame, cutoff: dt.date | None,
                     settings: Settings = DEFAULT) -> DemandModel:
    """Fit on complete rows on or before the cutoff; measure MAE on the holdout.

    The complete rows are persisted (memory, spilling to disk) only while the
    model is built: the category, scaling, fitting and error passes then read
    the daily panel once instead of recomputing it from raw lines. Cached
    blocks lost with an executor are recomputed from lineage.
    """
    # Bins are placed by the values of each partition: the same rows in each partition
    # give the same trees on any cluster, so the number of partitions follows from the rows.
    n = daily.count()
    parts = max(min(settings.training_partitions, n // FEWEST_ROWS), n // MOST_ROWS, 1)
    rows = (complete_rows(daily).repartition(parts, *schemas.DAILY_KEY)
            .select("date", schemas.TARGET, *schemas.MODEL_FEATURES).persist(StorageLevel.MEMORY_AND_DISK))
    try:
        train = train_rows(rows, cutoff)
        countries = category_list(daily)
        scaling = scaling_values(train)
        encoding = PipelineModel(stages=encoding_stages(scaling, countries))
        statement, assembler = encoding.stages
        # The same values as the assembler's vectors, which take longer to build and read.
        features = statement.transform(train).withColumn(_FEATURES_VEC, F.array(*assembler.getInputCols()))
        trees = fit_trees(features, _FEATURES_VEC, schemas.TARGET, PREDICTION, settings)
        model = DemandModel(PipelineModel(stages=encoding.stages + [trees]), countries, scaling, cutoff)
        model.mae = mae_value(predict(model, holdout_rows(rows, cutoff)))
    finally:
        rows.unpersist()
    return model


def transformer_of(model):
    """The MLlib transformer behind a scorer.

    A scorer is a DemandModel or any Transformer that adds pred_log_qty.
    """
    return model.pipeline if isinstance(model, DemandModel) else model


def predict(model, df: DataFrame) -> DataFrame:
    """df plus pred_log_qty; the pipeline's working columns are dropped."""
    out = transformer_of(model).transform(df)
    return out.drop(*_intermediate_columns(out))


def with_demand_at(model, df: DataFrame, price: str | F.Column,
                   qty_col: str) -> DataFrame:
    """df plus predicted units at another price, changing only log_price.

    Every other feature, the rolling prices included, keeps its value, and
    df's own log_price is returned unchanged.
    """
    original = df.columns
    staged = (df.withColumn("_m_kept_log_price", F.col("log_price"))
              .withColumn("log_price", X.log_price(price)))
    out = (transformer_of(model).transform(staged)
           .withColumn(qty_col, X.qty_from_log(PREDICTION))
           .withColumn("log_price", F.col("_m_kept_log_price")))
    return out.select(*original, qty_col)


def mae_value(scored: DataFrame) -> float | None:
    row = scored.agg(F.avg(F.abs(F.col(schemas.TARGET) - F.col(PREDICTION))).alias("mae")).first()
    return None if row is None else row["mae"]


def holdout_mae(scored_holdout: DataFrame) -> DataFrame:
    """(n_rows, mae) over scored holdout rows; mae null when there are none."""
    return scored_holdout.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.abs(F.col(schemas.TARGET) - F.col(PREDICTION))).alias("mae"),
    )


def holdout_error_by_country(scored_holdout: DataFrame) -> DataFrame:
    return scored_holdout.groupBy("Country_top").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.abs(F.col(schemas.TARGET) - F.col(PREDICTION))).alias("mae"),
        F.sum("qty").cast("bigint").alias("actual_qty"),
        F.sum(X.qty_from_log(PREDICTION)).alias("predicted_qty"),
    )


def holdout_error_by_sku(scored_holdout: DataFrame) -> DataFrame:
    """Holdout error per SKU, to find the products the global model fits worst."""
    return scored_holdout.groupBy("StockCode").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.abs(F.col(schemas.TARGET) - F.col(PREDICTION))).alias("mae"),
        F.sum("qty").cast("bigint").alias("actual_qty"),
        F.sum(X.qty_from_log(PREDICTION)).alias("predicted_qty"),
    )


def score_daily_demand(model, rows: DataFrame) -> DataFrame:
    scored = predict(model, rows)
    return scored.select("StockCode", "Country_top", "date", schemas.TARGET, PREDICTION,
                         X.qty_from_log(PREDICTION).alias("pred_qty"))


_SAVED_METADATA = schemas.struct(
    "countries array<string>, features array<string>, target string, "
    "mae_log_qty_holdout double, cutoff_date string, scaling_json string")


def save_model(model: DemandModel, path: str) -> None:
    """Pipeline under path/pipeline; metadata (with scaling) as JSON under path/metadata."""
    model.pipeline.write().overwrite().save(f"{path}/pipeline")
    spark = SparkSession.getActiveSession()
    meta = model.metadata_row()
    meta["scaling_json"] = json.dumps(model.scaling)
    spark.createDataFrame([meta], _SAVED_METADATA).coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(f"{path}/metadata")


def load_model(spark: SparkSession, path: str) -> DemandModel:
    pipeline = PipelineModel.load(f"{path}/pipeline")
    meta = spark.read.schema(_SAVED_METADATA).json(f"{path}/metadata").first()
    cutoff = dt.date.fromisoformat(meta["cutoff_date"]) if meta["cutoff_date"] else None
    scaling = [tuple(x) for x in json.loads(meta["scaling_json"])]
    return DemandModel(pipeline, list(meta["countries"] or []), scaling, cutoff,
                       meta["mae_log_qty_holdout"])


# Oracle SQL (DuckDB) stating what the model-input queries return; tests
# compare the Spark jobs against it.
SCALING_SQL_CTE = CUTOFF_SQL_CTE + """,
train AS (SELECT * FROM complete WHERE side = 'train'),
scaling AS (
    SELECT 'log_price' AS feature, avg(log_price) AS mean, stddev_pop(log_price) AS std FROM train
    UNION ALL SELECT 'rolling_qty_7', avg(rolling_qty_7), stddev_pop(rolling_qty_7) FROM train
    UNION ALL SELECT 'rolling_price_7', avg(rolling_price_7), stddev_pop(rolling_price_7) FROM train
    UNION ALL SELECT 'rolling_price_change_7', avg(rolling_price_change_7),
                     stddev_pop(rolling_price_change_7) FROM train
    UNION ALL SELECT 'dow', avg(dow), stddev_pop(dow) FROM train
    UNION ALL SELECT 'month', avg(month), stddev_pop(month) FROM train
    UNION ALL SELECT 'is_weekend', avg(is_weekend), stddev_pop(is_weekend) FROM train
),
scales AS (SELECT feature, mean, std, CASE WHEN std = 0 THEN 1.0 ELSE std END AS scale
           FROM scaling),
categories AS (
    SELECT Country_top, CAST(row_number() OVER (ORDER BY Country_top) - 1 AS INTEGER) AS position
    FROM (SELECT DISTINCT Country_top FROM prepared WHERE Country_top IS NOT NULL)
)"""

FEATURE_SCALING_STATS_SQL = f"WITH {SCALING_SQL_CTE} SELECT * FROM scales"

COUNTRY_CATEGORIES_SQL = f"WITH {SCALING_SQL_CTE} SELECT * FROM categories"

ENCODED_FEATURES_SQL = f"""WITH {SCALING_SQL_CTE},
m AS (SELECT map(list(feature), list(mean)) AS mean, map(list(feature), list(scale)) AS scale
      FROM scales),
cats AS (SELECT list(Country_top ORDER BY position) AS labels FROM categories)
SELECT c.StockCode, c.Country_top, c.date, c.side,
       list_concat(
           [(c.log_price - m.mean['log_price']) / m.scale['log_price'],
            (c.rolling_qty_7 - m.mean['rolling_qty_7']) / m.scale['rolling_qty_7'],
            (c.rolling_price_7 - m.mean['rolling_price_7']) / m.scale['rolling_price_7'],
            (c.rolling_price_change_7 - m.mean['rolling_price_change_7'])
                / m.scale['rolling_price_change_7'],
            (c.dow - m.mean['dow']) / m.scale['dow'],
            (c.month - m.mean['month']) / m.scale['month'],
            (c.is_weekend - m.mean['is_weekend']) / m.scale['is_weekend']],
           list_transform(cats.labels,
                          lambda x: CASE WHEN x = c.Country_top THEN 1.0 ELSE 0.0 END)::DOUBLE[]
       ) AS features,
       c.log_qty
FROM complete c, m, cats"""
