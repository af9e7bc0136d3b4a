"""Sharding by proportional stratified interleaving.

Rows of every source are put in a seeded random order; a row's fractional
rank is its place in that order over the size of its source. Sorting all rows
by fractional rank interleaves the sources in proportion, and cutting the
sorted order into equal runs gives shards of equal row count (at most one
apart) that all match the overall mixture.

Ranks are counted in buckets of the sort key, so neither a source nor the
whole table is ever sorted in one task. Defined results: a null text has
size 8 and checksum 0; rows without a source form one source; repeated rows
are placed one by one; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.columns import stored, text_or_empty

N_SHARDS = 24
ROWS_PER_BUCKET = 4096
ROW_OVERHEAD = 8


def _unit(column: Column) -> Column:
    """A hash value spread evenly over 0 to 1 (exclusive)."""
    return F.shiftrightunsigned(column, 12) / float(1 << 52)


def ranked(rows: DataFrame, within: list[str], key: str, ties: list[str], n_buckets: int,
           rank: str, size: str) -> DataFrame:
    """``rows`` with their 0-based place by ``key`` (0 to 1) in their group, and the group's size.

    Rows are counted per bucket of the key; a row's place is the number of
    rows in earlier buckets plus its place in its own.
    """
    bucketed = rows.withColumn("_bucket", F.floor(F.col(key) * n_buckets))
    order = Window.partitionBy(*within).orderBy("_bucket")
    before = (bucketed.groupBy(*within, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_before", F.sum("_n").over(order) - F.col("_n"))
              .withColumn(size, F.sum("_n").over(Window.partitionBy(*within))).drop("_n"))
    own = Window.partitionBy(*within, "_bucket").orderBy(key, *ties)
    return (bucketed.withColumn("_own", F.row_number().over(own) - 1)
            .join(before, [*within, "_bucket"])
            .withColumn(rank, F.col("_before") + F.col("_own")).drop("_bucket", "_before", "_own"))


def assign_shards(docs: DataFrame, n_shards: int = N_SHARDS, seed: int = 42) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``law``, ``shard``, ``slot`` and ``grown_shard``.

    ``grown_shard`` is null: by this law a changed shard count moves rows.
    """
    text = text_or_empty().cast("binary")
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(F.lit(seed), F.col("source").isNull(), "source").alias("_source"),
    ).withColumn("_draw", _unit(F.xxhash64(F.lit(seed), "doc_id", "text_crc32"))), "shard_rows")
    total = rows.count()
    n_buckets = total // ROWS_PER_BUCKET + 1
    ties = ["doc_id", "text_crc32", "size"]
    # A random start per source spreads sources of a few rows over all shards.
    placed = ranked(rows, ["_source"], "_draw", ties, n_buckets, "_rank", "_of").withColumn(
        "_fraction", (F.col("_rank") + _unit(F.xxhash64("_source"))) / F.col("_of"))
    placed = ranked(placed.withColumn("_all", F.lit(0)), ["_all"], "_fraction", ["_source", *ties],
                    n_buckets, "_place", "_total")
    shard = F.floor(F.col("_place") * n_shards / F.col("_total"))
    first = F.ceil(shard * F.col("_total") / n_shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), shard.cast("int").alias("shard"),
        (F.col("_place") - first).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def write_shards(docs: DataFrame, path: str, n_shards: int = N_SHARDS, seed: int = 42) -> None:
    """``docs`` written as one Parquet folder per shard, in slot order within each file.

    Rows find their places by id and text; those that share both take theirs in turn, so every
    row is written once, whether ids are missing, repeated or neither.
    """
    def numbered(rows: DataFrame, size: Column | str, crc: Column | str) -> DataFrame:
        keyed = rows.withColumn("_key", F.xxhash64(F.col("doc_id").isNull(), "doc_id", size, crc))
        return keyed.withColumn("_copy", F.row_number().over(Window.partitionBy("_key").orderBy(F.lit(0))))

    text = text_or_empty().cast("binary")
    places = numbered(assign_shards(docs, n_shards, seed), "size", "text_crc32").select(
        "_key", "_copy", F.col("shard").alias("_shard"), F.col("slot").alias("_slot"))
    rows = numbered(docs, (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long"), F.crc32(text))
    (rows.join(places, ["_key", "_copy"]).repartition(n_shards, "_shard").sortWithinPartitions("_shard", "_slot")
     .select(*[c for c in docs.columns if c not in ("shard", "slot")], F.col("_shard").alias("shard"),
             F.col("_slot").alias("slot")).write.partitionBy("shard").parquet(path))
