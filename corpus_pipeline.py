"""Text corpus preparation in five stages, from raw documents to token ids.

Every stage takes the documents its predecessor kept and returns those it
keeps, with the columns of the ``documents`` table; the last returns token ids
with their spans in the text. ``run`` writes each stage's result as Parquet in
the shared checkpoint folder and hands the stored table on.

Stages that reject documents do so by ``doc_id``: rows that share an id go
together, and a row without one is never rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import decontamination, jobs, quality, sentencepiece_codec, simhash, toxicity
from tillwise.llm.columns import stored


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the base rule and the learned quality rules."""
    verdicts = quality.judge(docs.select("doc_id", "text"), jobs.table(spark, source_dir, "labels"))
    return _without(docs, verdicts.filter(~F.col("kept")))


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    model = toxicity.fit(docs, jobs.table(spark, source_dir, "labels"))
    return _without(docs, toxicity.score(docs, model).filter("score >= 0.5"))


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents of which less than 5% repeats benchmark passages."""
    found = decontamination.contamination(docs, jobs.table(spark, source_dir, "benchmark"))
    return _without(docs, found.filter("contaminated"))


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document with their byte spans."""
    return sentencepiece_codec.encode_documents(docs, jobs.piece_model(spark))


STAGES = [
    ("quality rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_near_duplicate),
    ("benchmark decontamination", drop_contaminated),
    ("sentencepiece encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``source_dir``."""
    docs = jobs.table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "_"))
    return docs
