"""Language-model scores from a Katz back-off model of word runs.

Counts come from the training documents: every word, and every run of up to
``order`` neighbouring words, however rare. Counts up to ``DISCOUNTED`` are
reduced by Good-Turing discounting; the mass this frees after a context goes to
the words not seen there, in proportion to their probability after the context
without its first word, by a weight that makes each context sum to one. A
token is scored by the longest run that the model has, times the weights of
the longer contexts it backs off from, and an unseen word by the free mass of
the single words.

A text's score is a sum over its runs of all lengths: a run the model has adds
the difference between its own probability and backing off, and a run that is
a context adds its weight. So runs are known by a 64-bit hash, and a document
needs one lookup for each of its runs, in any order. Each task holds the runs
above ``HELD_SHARE`` of the tokens, which are bounded in number at any corpus
size and take the hot keys out of the shuffle. All others are looked up by a
join with the stored tables.

Defined results: null text counts as empty, which is a single end token.
Without training documents every token is an unseen word of probability one.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil, log10

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.columns import stored

ORDER = 2
DISCOUNTED = 5
HELD_SHARE = 2.0 ** -23
FOLDS, HELD_OUT_FOLD = 7, 2
END = b" end"  # contains a space, so no word equals it
HASH_SEED = 42
_START = np.uint64(xxhash.xxh64_intdigest(b" start", HASH_SEED))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def is_held_out(doc_id: int | None) -> bool:
    return zlib.crc32(str(doc_id).encode()) % FOLDS == HELD_OUT_FOLD


def tokens(text: str | None) -> list[bytes]:
    """Words of the text with A-Z lower-cased, then the end token."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


def good_turing(of_counts: dict[int, int]) -> dict[int, float]:
    """Discount ratio per count up to ``DISCOUNTED``, from the number of types with each count.

    Where the estimate is not between 0 and 1 (too few types), half a count is taken off instead.
    """
    first = of_counts.get(1, 0)
    beyond = (DISCOUNTED + 1) * of_counts.get(DISCOUNTED + 1, 0) / first if first else 1.0
    ratios = {}
    for r in range(1, DISCOUNTED + 1):
        ratio = 0.0
        if of_counts.get(r) and beyond < 1:
            expected = (r + 1) * of_counts.get(r + 1, 0) / of_counts[r]
            ratio = (expected / r - beyond) / (1 - beyond)
        ratios[r] = ratio if 0 < ratio < 1 else (r - 0.5) / r
    return ratios


def _discounted(ratios: dict[int, float]) -> Column:
    """Column ``n`` after discounting."""
    return F.col("n") * F.coalesce(*[F.when(F.col("n") == r, v) for r, v in ratios.items()], F.lit(1.0))


def _types_by_count(counted: DataFrame) -> dict[int, int]:
    """How many rows have each ``n``, as far as discounting needs it."""
    return {r["n"]: r["types"] for r in counted.filter(F.col("n") <= DISCOUNTED + 1)
            .groupBy("n").agg(F.count(F.lit(1)).alias("types")).collect()}


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` over the training documents; tasks add up their own words first."""
    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def taken() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                if not is_held_out(doc_id.as_py()):
                    counts.update(tokens(text.as_py()))
                if len(counts) > 500_000:
                    yield taken()
        yield taken()

    partial = docs.select("doc_id", "text").mapInArrow(per_task, "word binary, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


def run_keys(words: list[bytes], order: int) -> list[np.ndarray]:
    """Keys of the text start and every word, then of every run of 2, 3, ... ``order`` of them.

    Run ``i`` of a length has run ``i`` of the length below as its context, and is run ``i + 1`` there
    without its first word.
    """
    single = np.fromiter((xxhash.xxh64_intdigest(w, HASH_SEED) for w in words), np.uint64, len(words))
    keys = [np.concatenate([[_START], single])]
    for length in range(1, order):
        keys.append(keys[-1][:-1] * _FACTOR + keys[0][length:])
    return keys


def count_runs(docs: DataFrame, length: int) -> DataFrame:
    """``key``, ``context``, ``lower`` (without the first word) and ``n`` of every run in the training documents."""
    names = ["key", "context", "lower", "n"]

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros((3, 0), np.uint64)]
        size = 0

        def taken() -> pa.RecordBatch:
            runs = np.concatenate(kept, axis=1).view(np.int64)
            del kept[1:]
            _, first, n = np.unique(runs[0], return_index=True, return_counts=True)
            return pa.RecordBatch.from_arrays([*map(pa.array, runs[:, first]), pa.array(n)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                if not is_held_out(doc_id.as_py()):
                    *_, below, own = run_keys(tokens(text.as_py()), length)
                    kept.append(np.stack([own, below[:-1], below[1:]]))
                    size += len(own)
                if size > 4_000_000:
                    yield taken()
                    size = 0
        yield taken()

    partial = docs.select("doc_id", "text").mapInArrow(per_task, "key long, context long, lower long, n long")
    return partial.groupBy("key", "context", "lower").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class KatzModel:
    """The part of the model that every task holds, and the totals that unseen words are scored with.

    Per sorted key, ``base`` is log10 of a word's count plus one (0: not a word), and ``own`` what the
    run adds to the score.
    """

    order: int
    train_tokens: int
    n_types: int
    free_mass: float
    keys: np.ndarray
    base: np.ndarray
    own: np.ndarray


def _entries(table: DataFrame, key: str, own: Column, base: Column | None = None) -> DataFrame:
    return table.select(F.col(key).alias("key"), "n", (F.lit(0.0) if base is None else base).cast("float").alias("base"),
                        own.cast("float").alias("own"))


def _longer_runs(docs: DataFrame, length: int, below: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs of ``length`` with their probability ``p`` and what they ``add`` to backing off, and the
    log10 ``weight`` of their contexts; ``below`` has the probabilities of the runs one word shorter."""
    shorter = below.select(F.col("key").alias("lower"), F.col("p").alias("lower_p"))
    runs = stored(count_runs(docs, length).join(shorter, "lower").drop("lower"), f"runs_{length}")
    left = _discounted(good_turing(_types_by_count(runs)))
    sums = runs.groupBy("context").agg(F.sum("n").alias("n"), F.sum(left).alias("left"),
                                       F.sum("lower_p").alias("lower"))
    # Where nothing was discounted, one more occurrence makes room for unseen words.
    times = F.col("n") + (F.col("left") > F.col("n") * (1 - 1e-9)).cast("int")
    contexts = stored(sums.withColumn("times", times).select(
        "context", "n", "times",
        F.log10((1 - F.col("left") / F.col("times")) / F.greatest(1 - F.col("lower"), F.lit(1e-12))).alias("weight")),
        f"contexts_{length}")
    known = (runs.withColumn("left", left).join(contexts.drop("n"), "context")
             .withColumn("p", F.col("left") / F.col("times"))
             .select("key", "n", "p", (F.log10("p") - F.col("weight") - F.log10("lower_p")).alias("add")))
    return stored(known, f"known_{length}"), contexts


def fit(docs: DataFrame, order: int = ORDER) -> tuple[KatzModel, DataFrame]:
    """The model, and the table of the runs it doesn't hold (``key``, ``n``, ``base``, ``own``)."""
    unigrams = stored(count_words(docs), "unigrams")
    sums = unigrams.agg(F.sum("n"), F.count(F.lit(1))).first()
    total, n_types = sums[0] or 0, sums[1]
    of_counts = _types_by_count(unigrams)
    ratios = good_turing(of_counts)
    freed = sum(r * n * (1 - ratios[r]) for r, n in of_counts.items() if r <= DISCOUNTED)
    # If no count is low enough to be discounted, unseen words get the share of one more token.
    per_count, free_mass = (1 / total, freed / total) if freed else (1 / (total + 1), 1 / (total + 1))

    known = unigrams.select(F.xxhash64("word").alias("key"), "n", (_discounted(ratios) * per_count).alias("p"))
    tables = [_entries(known, "key", F.log10("p") - log10(free_mass), F.log10(F.col("n") + 1))]
    for length in range(2, order + 1):
        known, contexts = _longer_runs(docs, length, known)
        tables += [_entries(contexts, "context", F.col("weight")), _entries(known, "key", F.col("add"))]
    entries = reduce(DataFrame.union, tables)

    # A context occurs as often as the run it is, so all entries of a key fall on the same side.
    hot = F.col("n") >= max(2, ceil(total * HELD_SHARE))
    held = entries.filter(hot).groupBy("key").agg(F.sum("base").alias("base"), F.sum("own").alias("own")).toArrow()
    by_key = np.argsort(held["key"].to_numpy())
    # The last key stands for none, so that every search ends at one.
    keys, base, own = (np.append(held[c].to_numpy()[by_key], last)
                       for c, last in (("key", np.iinfo(np.int64).max), ("base", 0.0), ("own", 0.0)))
    return KatzModel(order, total, n_types, free_mass, keys, base, own), entries.filter(~hot)


def score(docs: DataFrame, model: KatzModel, rare: DataFrame) -> DataFrame:
    """Per document: token counts, the add-one unigram ``base_score`` and the model's ``score`` (log10)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, b.num_rows, 1000)):
            rows, unknown = [], []
            for row, doc_id, text in zip(*batch.columns):
                words = tokens(text.as_py())
                keys = np.concatenate(run_keys(words, m.order)).view(np.int64)
                at = np.searchsorted(m.keys, keys)
                found = m.keys[at] == keys
                base = m.base[at[found]]
                unknown.append(keys[~found])
                rows.append((row.as_py(), doc_id.as_py(), is_held_out(doc_id.as_py()), len(words),
                             np.count_nonzero(base), float(base.sum()), float(m.own[at[found]].sum())))
            ends = np.cumsum([0, *map(len, unknown)])
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, t) for c, t in zip(zip(*rows), types)),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(unknown)))], names)

    types = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    names = ["row", "doc_id", "held_out", "n_tokens", "n_common", "base", "own", "keys"]
    scored = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        per_batch, "row long, doc_id long, held_out boolean, n_tokens long, n_common long, base double, "
        "own double, keys array<long>"), "common_scores")
    shared.destroy()  # the scores are stored, so no task needs the model again

    looked_up = (scored.select("row", F.explode("keys").alias("key")).join(rare.drop("n"), "key").groupBy("row").agg(
        F.count_if(F.col("base") > 0).alias("n_rare"), F.sum("base").alias("rare_base"),
        F.sum("own").alias("rare_own")))
    return scored.drop("keys").join(looked_up, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0))
         - F.col("n_tokens") * log10(model.train_tokens + model.n_types + 1)).alias("base_score"),
        (F.col("own") + F.coalesce("rare_own", F.lit(0.0))
         + F.col("n_tokens") * log10(model.free_mass)).alias("score"))
