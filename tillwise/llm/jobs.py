"""Jobs over a folder of text tables.

Each function takes a SparkSession and the folder holding ``documents``,
``labels``, ``benchmark`` and ``pages`` as Parquet, applies one operator to
the whole table and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import (
    decontamination, html_text, katz, personal_data, quality, sentencepiece_codec, sharding, simhash,
    source_divergence, token_counts, toxicity, vector_codes,
)

PIECE_MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def piece_model(spark: SparkSession, tokenizer_dir: str | None = None) -> bytes:
    """The SentencePiece model in ``tokenizer_dir`` (default: the TOKENIZER_DIR variable)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return sentencepiece_codec.read_model(spark, f"{folder.rstrip('/')}/{PIECE_MODEL}")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, source_dir, "documents"))


def encoded_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and decoded text, to compare encoders."""
    return sentencepiece_codec.encoding_digests(
        table(spark, source_dir, "documents"), piece_model(spark, tokenizer_dir))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats benchmark passages, and which items."""
    found = decontamination.contamination(
        table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        "contaminated", F.size("near_items").cast("long").alias("n_near_items"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(table(spark, source_dir, "pages"))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document under a back-off model of the training documents."""
    docs = table(spark, source_dir, "documents")
    return katz.score(docs, *katz.fit(docs))


def document_token_counts(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Words and unigram-model tokens of every document."""
    return token_counts.count_tokens(table(spark, source_dir, "documents"), piece_model(spark, tokenizer_dir))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document by a model that never saw the held-out labels."""
    docs = table(spark, source_dir, "documents")
    labels = table(spark, source_dir, "labels").filter(~toxicity.held_out())
    return toxicity.score(docs, toxicity.fit(docs, labels)).select(
        "doc_id", toxicity.held_out().alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    judged = quality.judge(table(spark, source_dir, "documents").select("doc_id", "text"),
                           table(spark, source_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def shard_assignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document."""
    return sharding.assign_shards(table(spark, source_dir, "documents"))


def source_divergence_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distances between the sources of each language, and each source's most over-used terms."""
    return source_divergence.divergence(table(spark, source_dir, "documents"))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of what is written plainly, and all spans."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = personal_data.find_in_documents(table(spark, source_dir, "documents"))
    plain = F.filter("spans", lambda s: ~s["disguised"])
    return found.select(
        "doc_id", *[F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
                    for kind in personal_data.KINDS],
        F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def vector_code_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product-quantised code and error of every usable vector."""
    codes, codebooks = vector_codes.compress(table(spark, source_dir, "embeddings"))
    return codes.withColumn("codebooks_sha256", F.lit(vector_codes.codebooks_digest(codebooks)))
