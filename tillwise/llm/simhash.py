"""SimHash near-duplicates: fingerprints linked by a bounded number of differing bits.

A document's fingerprint is the bitwise majority of the XXH64 hashes of its
word shingles. Documents link when their fingerprints differ in at most
``max_bits`` bits, and a component is everything reachable through links.

Links are found on distinct fingerprints, so exact copies cost one row:

1. Fingerprints one or two bits apart share a one-bit neighbour. Each
   neighbour gathers at most 65 fingerprints, which are joined to the smallest
   of them; this collapses dense groups without listing their pairs.
2. Between the groups that remain, two fingerprints within ``max_bits`` agree
   on enough of their bit blocks to meet under a common key. A table of
   Hamming distances to reference fingerprints (pivots) discards a pair when
   any coordinate differs by more than ``max_bits`` - by the triangle
   inequality no true pair is lost - and survivors are verified exactly.

Defined results: null or empty text has fingerprint zero and links like any
other; a text shorter than a shingle is one shingle; repeated rows link to
each other; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.columns import stored
from tillwise.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

# Pivots: reference fingerprints whose bits alternate in runs of 1, 2, 4, ... 32, so that
# together they compare weights of different halves of the fingerprint, plus zero.
PIVOTS = (0x0, 0x5555555555555555, 0x3333333333333333, 0x0F0F0F0F0F0F0F0F,
          0x00FF00FF00FF00FF, 0x0000FFFF0000FFFF, 0x00000000FFFFFFFF, 0x6996966996696996)

# Byte value -> its eight bits spread over the eight bytes of a word, for counting bits by addition.
_SPREAD = sum(((np.arange(256, dtype=np.uint64) >> np.uint64(k)) & np.uint64(1)) << np.uint64(8 * k)
              for k in range(8))


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes set each of the 64 bits."""
    lanes = _SPREAD[hashes.view(np.uint8).reshape(-1, 8)]
    starts = np.arange(0, len(lanes), 255)  # a byte holds at most 255
    return np.add.reduceat(lanes, starts, axis=0).view(np.uint8).reshape(len(starts), 64).sum(axis=0)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as an unsigned 64-bit integer."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    majority = 2 * _bit_counts(hashes) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                 ids: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The long columns ``ids`` and the ``fingerprint`` (its 64 bits as a signed long) of every document."""
    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(len(ids))),
                               np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(bits.view(np.int64))],
                                             [*ids, "fingerprint"])

    schema = ", ".join(f"{name} long" for name in (*ids, "fingerprint"))
    return docs.select(*ids, "text").mapInArrow(per_batch, schema)


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _pivot_distances(fp: Column) -> Column:
    """Distances to the eight pivots, one per byte of a long."""
    return reduce(lambda a, b: a.bitwiseOR(b), [
        F.shiftleft(F.bit_count(fp.bitwiseXOR(F.lit(_signed(p)).cast("long"))).cast("long"), 8 * i)
        for i, p in enumerate(PIVOTS)])


def _pivots_allow(a: Column, b: Column, max_bits: int) -> Column:
    """Whether no pivot distance of a and b differs by more than ``max_bits``."""
    def coordinate(c: Column, i: int) -> Column:
        return F.shiftrightunsigned(c, 8 * i).bitwiseAND(F.lit(255))

    return reduce(lambda x, y: x & y, [
        F.abs(coordinate(a, i) - coordinate(b, i)) <= max_bits for i in range(len(PIVOTS))])


def _neighbour_links(distinct: DataFrame) -> DataFrame:
    """Links between representatives of fingerprints at most two bits apart."""
    flips = F.concat(F.array(F.lit(0).cast("long")),
                     F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.call_function(
                         "shiftleft", F.lit(1).cast("long"), i)))
    met = (distinct.select("rep", F.explode(flips).alias("flip"), "fp")
           .groupBy(F.col("fp").bitwiseXOR(F.col("flip")).alias("neighbour"))
           .agg(F.collect_set("rep").alias("reps")).filter(F.size("reps") > 1))
    return (met.select(F.array_min("reps").alias("a"), F.explode("reps").alias("b"))
            .filter("a < b").distinct())


def block_masks(max_bits: int, n_blocks: int) -> list[int]:
    """Bit masks such that fingerprints within ``max_bits`` agree on at least one of them.

    The 64 bits are cut into ``n_blocks``; at most ``max_bits`` blocks can
    differ, so some choice of the others agrees in full.
    """
    edges = [64 * i // n_blocks for i in range(n_blocks + 1)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, n_blocks - max_bits)]


def block_count(n_prints: int, max_bits: int) -> int:
    """The number of blocks with the least work for each fingerprint: its keys and the chance meetings under them.

    More blocks make more keys, but longer ones.
    """
    def work(n_blocks: int) -> float:
        return sum(1 + n_prints / 2 ** mask.bit_count() for mask in block_masks(max_bits, n_blocks))

    return min(range(max_bits + 2, max_bits + 8), key=work)


def _block_links(groups: DataFrame, max_bits: int, n_blocks: int) -> DataFrame:
    """Links between different groups, from pairs that agree on a block mask."""
    masks = block_masks(max_bits, n_blocks)
    keyed = groups.withColumn("pivots", _pivot_distances(F.col("fp"))).select(
        "fp", "component", "pivots",
        F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(_signed(m)).cast("long"))
                               for m in masks])).alias("mask", "bits"))
    a, b = keyed.alias("a"), keyed.alias("b")
    near = F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= max_bits
    return (a.join(b, (F.col("a.mask") == F.col("b.mask")) & (F.col("a.bits") == F.col("b.bits"))
                   & (F.col("a.component") < F.col("b.component"))
                   & _pivots_allow(F.col("a.pivots"), F.col("b.pivots"), max_bits) & near)
            .select(F.col("a.component").alias("a"), F.col("b.component").alias("b")).distinct())


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``fp`` and ``component`` (smallest reachable doc_id) of every distinct fingerprint."""
    distinct = stored(prints.groupBy(F.col("fingerprint").alias("fp"))
                      .agg(F.min("doc_id").alias("rep")), "fingerprints")
    groups = distinct.withColumn("component", F.col("rep"))
    if max_bits >= 2:
        groups = _with_components(groups, connected_components(_neighbour_links(distinct)))
        groups = stored(groups, "fingerprint_groups")
    links = _block_links(groups, max_bits, block_count(distinct.count(), max_bits))
    return _with_components(groups, connected_components(links)).select("fp", "component")


def _with_components(groups: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each group's component by the one its links lead to."""
    found = components.select(F.col("node").alias("component"), F.col("component").alias("_found"))
    return (groups.join(found, "component", "left")
            .withColumn("component", F.coalesce("_found", "component")).drop("_found"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document."""
    prints = stored(fingerprints(docs, shingle_words), "document_fingerprints")
    linked = link_fingerprints(prints, max_bits)
    return prints.join(linked, prints["fingerprint"] == linked["fp"]).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                     max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of every component: that with the smallest ``doc_id``, nulls last.

    Rows are told apart by a hash of all their columns, so ids may be missing or repeated.
    """
    rows = docs.withColumn("_row", F.xxhash64(*docs.columns))
    prints = stored(fingerprints(rows, shingle_words, ("doc_id", "_row")), "row_fingerprints")
    linked = link_fingerprints(prints.select(F.col("_row").alias("doc_id"), "fingerprint"), max_bits)
    first = F.min_by("_row", F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    chosen = stored(prints.join(linked, prints["fingerprint"] == linked["fp"]).groupBy("component")
                    .agg(first.alias("_row")).select("_row"), "kept_rows")
    kept = rows.join(chosen, "_row", "left_semi")
    repeated = (prints.join(chosen, "_row", "left_semi").groupBy("_row").agg(F.count(F.lit(1)).alias("n"))
                .filter("n > 1").select("_row"))
    if not repeated.isEmpty():  # rows that are equal in every column
        kept = kept.join(repeated, "_row", "left_anti").unionByName(
            kept.join(repeated, "_row", "left_semi").dropDuplicates(["_row"]))
    return kept.select(*docs.columns)
