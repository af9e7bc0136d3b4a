"""Vectors compressed to one short code for each of sixteen parts (product quantisation).

Components are scaled to integers, so that sums, means and ties are exact on
any cluster. Every part position has its own codebook, which starts as the
parts of the first vectors by id and moves to the means of the parts assigned
to its entries, for a fixed number of rounds.

The nearest entry is found in a geometric near-neighbour access tree (GNAT):
some entries are split points, every other entry belongs to the nearest of
them, and each split point knows the range of its distances to the entries of
each subtree. By the triangle inequality, a query's distance to a split point
excludes every subtree whose whole range is farther off than the best entry so
far. Distances are rounded so that only certain exclusions count, and what is
left is compared by exact integers, where ties go to the lower index.

Tasks hold the codebooks and return sums for their entries, which are bounded
by the size of the codebooks, whatever the number of vectors.

Defined results: vectors that are null or hold a null or non-finite component
are dropped; shorter vectors count as filled up with zeros to a common length
that sixteen divides; components beyond +-16384 count as that bound; repeated
rows count each time; fewer vectors than entries give smaller codebooks; an
empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.columns import stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
LIMIT = 1 << 22  # keeps squared distances, with an index added, within 64 bits
SPLITS = 8
_ROUNDING = 1e-12


def scaled_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``vec_id``, ``label`` and the integer ``vector`` of every usable row."""
    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.filter(batch.column(2).is_valid())
            lists = rows.column(2)
            values = lists.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy()
            ends = np.cumsum([0, *lists.value_lengths().to_pylist()])
            bad = np.cumsum([0, *~np.isfinite(values)])
            kept = pa.array(bad[ends[1:]] == bad[ends[:-1]], pa.bool_())
            whole = np.clip(np.floor(np.nan_to_num(values) * SCALE), -LIMIT, LIMIT).astype(np.int32)
            scaled = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(whole))
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), scaled],
                                             ["vec_id", "label", "vector"]).filter(kept)

    return vectors.select(F.col(id_column).cast("long"), F.col("label").cast("long"), vector_column).mapInArrow(
        per_batch, "vec_id long, label long, vector array<int>")


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of a and b."""
    return ((a[:, None] - b) ** 2).sum(axis=2)


class Gnat:
    """A search tree over the rows of ``entries``; ``index`` holds their numbers in the codebook."""

    def __init__(self, entries: np.ndarray, index: np.ndarray | None = None) -> None:
        index = np.arange(len(entries)) if index is None else index
        self.children: list[Gnat] = []
        if len(index) <= SPLITS:
            self.points, self.index = entries, index
            return
        # Split points are spread out: each is the entry farthest from those before it.
        chosen = [0]
        away = _squared(entries, entries[:1])[:, 0]
        while len(chosen) < SPLITS and away.max() > 0:
            chosen.append(int(away.argmax()))
            away = np.minimum(away, _squared(entries, entries[chosen[-1:]])[:, 0])
        self.points, self.index = entries[chosen], index[chosen]
        distances = _squared(entries, self.points)
        nearest = distances.argmin(axis=1)
        nearest[chosen] = -1
        if len(chosen) == 1:  # only copies of one entry: the lowest index always wins
            return
        groups = [g for g in (np.flatnonzero(nearest == i) for i in range(len(chosen))) if len(g)]
        self.home = np.array([nearest[g[0]] for g in groups])
        self.children = [Gnat(entries[g], index[g]) for g in groups]
        exact = np.sqrt(distances)
        self.low = np.stack([exact[g].min(axis=0) for g in groups]) * (1 - _ROUNDING)
        self.high = np.stack([exact[g].max(axis=0) for g in groups]) * (1 + _ROUNDING)

    def search(self, queries: np.ndarray, best: np.ndarray) -> None:
        """Lower each query's ``best`` (squared distance * ENTRIES + index) to that of its nearest entry here."""
        squared = _squared(queries, self.points)
        np.minimum(best, (squared * ENTRIES + self.index).min(axis=1), out=best)
        if not self.children:
            return
        away, closest = np.sqrt(squared), squared.argmin(axis=1)
        for at_home in (True, False):  # the subtree of the closest split point first: it narrows the rest
            for i, child in enumerate(self.children):
                rows = np.flatnonzero((closest == self.home[i]) == at_home)
                reach = np.sqrt(best[rows] // ENTRIES)[:, None] * (1 + _ROUNDING)
                excluded = ((away[rows] * (1 - _ROUNDING) - reach > self.high[i])
                            | (away[rows] * (1 + _ROUNDING) + reach < self.low[i])).any(axis=1)
                rows = rows[~excluded]
                if len(rows):
                    found = best[rows]
                    child.search(queries[rows], found)
                    best[rows] = found


def nearest_entries(parts: np.ndarray, trees: list[Gnat]) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the nearest entry for ``parts`` (vector, part, component)."""
    best = np.full(parts.shape[:2], np.iinfo(np.int64).max)
    for i, tree in enumerate(trees):
        column = best[:, i].copy()
        tree.search(parts[:, i], column)
        best[:, i] = column
    return best % ENTRIES, best // ENTRIES


def _parts(lists: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as an array of (vector, part, component), filled up with zeros."""
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    dense = np.zeros((len(lists), width), np.int64)
    dense[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return dense.reshape(len(lists), PARTS, width // PARTS)


def _moved(scaled: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round: every entry is the mean, rounded down, of the parts assigned to it."""
    n_parts, n_entries, size = codebooks.shape

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Gnat(c) for c in codebooks]
        sums = np.zeros((n_parts, n_entries, size + 1), np.int64)  # the last number counts
        for batch in (b.slice(i, 4096) for b in batches for i in range(0, b.num_rows, 4096)):
            parts = _parts(batch.column(0), n_parts * size)
            chosen, _ = nearest_entries(parts, trees)
            for i in range(n_parts):
                np.add.at(sums[i], (chosen[:, i], slice(size)), parts[:, i])
                sums[i, :, size] += np.bincount(chosen[:, i], minlength=n_entries)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["slot", "total"])

    totals = (scaled.select("vector").mapInArrow(per_task, "slot long, total long")
              .groupBy("slot").agg(F.sum("total").alias("total")).toArrow().sort_by("slot"))
    sums = totals["total"].to_numpy().reshape(n_parts, n_entries, size + 1)
    count = sums[:, :, size:]
    return np.where(count > 0, sums[:, :, :size] // np.maximum(count, 1), codebooks)


def fit_codebooks(scaled: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks as an array of (part, entry, component)."""
    longest = scaled.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-longest // PARTS)) * PARTS
    first = scaled.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(ENTRIES).select("vector").toArrow()
    codebooks = _parts(first["vector"].combine_chunks(), width).transpose(1, 0, 2)
    for _ in range(rounds if first.num_rows else 0):
        codebooks = _moved(scaled, codebooks)
    return codebooks


def encode(scaled: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hex digits per part) and squared ``error`` of every vector."""
    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Gnat(c) for c in codebooks]
        for batch in (b.slice(i, 4096) for b in batches for i in range(0, b.num_rows, 4096)):
            chosen, squared = nearest_entries(_parts(batch.column(2), codebooks.shape[0] * codebooks.shape[2]), trees)
            codes = [row.tobytes().hex() for row in chosen.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(codes, pa.string()), pa.array(squared.sum(axis=1))],
                ["vec_id", "label", "code", "error"])

    return scaled.mapInArrow(per_batch, "vec_id long, label long, code string, error long")


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of the codebooks' numbers, to compare models."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``code``, ``error`` and the ``label_error`` of all vectors with its label; and the codebooks."""
    scaled = stored(scaled_vectors(vectors), "scaled_vectors")
    codebooks = fit_codebooks(scaled)
    codes = stored(encode(scaled, codebooks), "vector_codes")
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, codes["label"].eqNullSafe(by_label["_label"])).select(
        "vec_id", "code", "error", "label_error"), codebooks
