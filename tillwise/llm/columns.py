"""Column expressions and storage helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.session import work_folder


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, evaluating ``value`` once per row however often body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def space_words(text: Column) -> Column:
    """Maximal runs of characters other than the six ASCII white-space characters, in order."""
    return F.array_remove(F.split(text, "[ \t-\r]+"), "")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    spark: SparkSession = df.sparkSession
    path = work_folder(spark, f"corpus/{name}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
