"""Gradient-boosted regression trees that are fitted on every row of large tables.

MLlib's trees take about a microsecond per row and level, which is hours of
work for a hundred trees on tens of millions of rows. Here each feature value
is replaced by the number of its bin, and features with few bins share a byte,
so a row takes some ten bytes and stays in memory. A level of a tree is one
Spark job: every task sums its rows' residuals by node and byte, and only
these sums, whose size depends on bins and nodes but not on rows, are merged
to choose the splits. Below the first level only the smaller side of each
split is summed; the other side's sums are what remains of their node's.

Residuals are whole multiples of ``UNIT``. Their sums are exact, so the trees
don't depend on the order of the rows or the size of the cluster.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, keyword_only
from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillwise.config import DEFAULT, Settings
from tillwise.session import checkpoint_root

# Size of a residual's steps: with targets below 44 (the log of any long), the sum and the
# number of CHUNK residuals fit into one exact double, COUNT apart.
UNIT = 2.0 ** -15
CHUNK = 1 << 15
COUNT = 2.0 ** 38

# Values kept of each feature and partition to place the bins, evenly spaced by rank.
RANKS = 2048
# Partitions whose sums the driver merges by itself; more are first merged by tasks.
MERGED_AT_ONCE = 32
# Trees after which residuals are written to the checkpoint folder.
CHECKPOINT_EVERY = 25


def _matrix(values: pa.Array) -> np.ndarray:
    """An array column of equal lengths as a table with one row per feature."""
    flat = values.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(values), -1).T if len(values) else np.empty((0, 0))


def _ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The features' values in a partition, with the number of rows each stands for."""
    parts = [_matrix(b.column(0)) for b in batches if b.num_rows]
    for feature, values in enumerate(np.concatenate(parts, axis=1) if parts else []):
        values = np.sort(values)
        first = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
        found, rows = values[first], np.diff(first, append=len(values))
        if len(found) > RANKS:
            picked = np.linspace(0, len(values) - 1, RANKS).round().astype(int)
            found, rows = values[picked], np.full(RANKS, len(values) / RANKS)
        yield pa.record_batch([pa.array(np.full(len(found), feature)), pa.array(found), pa.array(rows.astype(float))],
                              ["feature", "value", "rows"])


def bin_edges(features: DataFrame, n_features: int, max_bins: int) -> list[np.ndarray]:
    """Per feature the upper edges of all bins but the last: one bin per value, or bins of about equal rows."""
    ranked = features.mapInArrow(_ranked, "feature long, value double, rows double").toArrow()
    numbers, values, rows = (ranked[c].to_numpy() for c in ranked.column_names)
    edges = []
    for feature in range(n_features):
        found, place = np.unique(values[numbers == feature], return_inverse=True)
        middles = (found[:-1] + found[1:]) / 2
        if len(found) > max_bins:
            below = np.cumsum(np.bincount(place, rows[numbers == feature]).round(3))
            wanted = below[-1] * np.arange(1, max_bins) / max_bins
            middles = middles[np.unique(np.minimum(np.searchsorted(below, wanted), len(middles) - 1))]
        edges.append(middles)
    return edges


def shared_bytes(edges: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """The features of each byte as (feature, step, bins): a byte is the sum of its features' bin times step."""
    packed, size = [], 256
    for feature, cuts in enumerate(edges):
        bins = len(cuts) + 1
        if size * bins > 256:
            packed.append([])
            size = 1
        packed[-1].append((feature, size, bins))
        size *= bins
    return packed


def encode(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    packed = shared_bytes(edges)
    codes = np.zeros((len(packed), values.shape[1]), np.uint8)
    for code, members in zip(codes, packed):
        for feature, step, _ in members:
            code += (np.searchsorted(edges[feature], values[feature]) * step).astype(np.uint8)
    return codes


# A level of a tree: per node the byte that its split reads, and per node and byte value the node below.
Level = tuple[np.ndarray, np.ndarray]


def level_of(features: np.ndarray, bins: np.ndarray, packed: list[list[tuple[int, int, int]]]) -> Level:
    """Rows up to the given bin of the given feature go left; with feature -1 all do."""
    place = {f: (column, step, n) for column, members in enumerate(packed) for f, step, n in members}
    columns, right = np.zeros(len(features), np.intp), np.zeros((len(features), 256), np.uint8)
    for node, (feature, last_left) in enumerate(zip(features, bins)):
        if feature >= 0:
            columns[node], step, n = place[feature]
            right[node] = np.arange(256) // step % n > last_left
    return columns, (right + 2 * np.arange(len(features))[:, None]).ravel()


def nodes_of(codes: np.ndarray, levels: list[Level]) -> np.ndarray:
    """The node that each row reaches below the given levels."""
    n = codes.shape[1]
    if not levels:
        return np.zeros(n, np.intp)
    (columns, below), *rest = levels
    node, flat, row = below.take(codes[columns[0]]), codes.ravel(), np.arange(n)
    for columns, below in rest:
        place = (columns * n).take(node)
        place += row
        node <<= 8
        node += flat.take(place)
        node = below.take(node)
    return node


def _chunks(n: int) -> Iterator[slice]:
    return (slice(i, i + CHUNK) for i in range(0, n, CHUNK))


def residual_sums(codes: np.ndarray, residuals: np.ndarray, levels: list[Level],
                  summed: np.ndarray | None = None) -> np.ndarray:
    """Sum and number of residuals per byte, node and byte value.

    ``summed`` says which nodes count, one of each two below a split; the result has one entry for each split.
    """
    size = 256 << len(levels) - (summed is not None)
    total = np.zeros((2, len(codes), size))
    for chunk in _chunks(len(residuals)):
        part, weights = codes[:, chunk], residuals[chunk] + COUNT
        first = nodes_of(part, levels)
        if summed is not None:
            rows = np.flatnonzero(summed.take(first))
            part, weights, first = part.take(rows, axis=1), weights.take(rows), first.take(rows) >> 1
        first <<= 8
        for column, code in enumerate(part):
            found = np.bincount(first + code, weights, size)
            count = np.rint(found / COUNT)
            total[0, column] += found - count * COUNT
            total[1, column] += count
    return total.reshape(2, len(codes), -1, 256)


def best_splits(total: np.ndarray, packed: list[list[tuple[int, int, int]]],
                settings: Settings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per node the split with the least squared error: feature, last bin on the left, both sides' residual sum and number."""
    whole = total[:, 0].sum(axis=2)
    nodes = np.arange(whole.shape[1])

    def gain(side: np.ndarray) -> np.ndarray:
        return side[0] ** 2 / (side[1] + settings.l2_penalty)

    best, features, bins = gain(whole) * (1 + 1e-12), np.full(len(nodes), -1), np.zeros(len(nodes), int)
    left = whole.copy()
    for column, members in enumerate(packed):
        for feature, step, n in members:
            if n == 1:
                continue
            of_bin = (np.arange(256) // step % n)[:, None] == np.arange(n)
            lower = np.cumsum(total[:, column] @ of_bin.astype(float), axis=2)[:, :, :-1]
            upper = whole[:, :, None] - lower
            allowed = np.minimum(lower[1], upper[1]) >= settings.min_rows_per_leaf
            gains = np.where(allowed, gain(lower) + gain(upper), -1.0)
            at = gains.argmax(axis=1)
            better = gains[nodes, at] > best
            best = np.where(better, gains[nodes, at], best)
            features, bins = np.where(better, feature, features), np.where(better, at, bins)
            left = np.where(better, lower[:, nodes, at], left)
    return features, bins, np.stack([left, whole - left], axis=2).reshape(2, -1)


def smaller_sides(rows: np.ndarray) -> np.ndarray:
    """Of each two nodes below a split, the one with fewer rows."""
    left = rows[::2] < rows[1::2]
    return np.stack([left, ~left], axis=1).ravel()


def with_other_sides(found: np.ndarray, above: np.ndarray, summed: np.ndarray) -> np.ndarray:
    """The sums of all nodes of a level, from those of the ``summed`` nodes and of the level above."""
    total = np.empty((*found.shape[:2], len(summed), 256))
    total[:, :, summed], total[:, :, ~summed] = found, above - found
    return total


def _sums_of_all(blocks: Iterator[tuple[np.ndarray, np.ndarray]], levels: list[Level],
                 summed: np.ndarray | None) -> Iterator[np.ndarray]:
    total = None
    for block in blocks:
        found = residual_sums(*block, levels, summed)
        total = found if total is None else np.add(total, found, out=total)
    return iter([] if total is None else [total])


def _less_tree(block: tuple[np.ndarray, np.ndarray], levels: list[Level],
               leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes, residuals = block
    return codes, np.concatenate([residuals[c] - leaves[nodes_of(codes[:, c], levels)] for c in _chunks(len(residuals))])


def _merged(sums: RDD) -> np.ndarray:
    return sums.treeReduce(np.add) if sums.getNumPartitions() > MERGED_AT_ONCE else sums.reduce(np.add)


def fit_trees(rows: DataFrame, features_col: str, target_col: str, prediction_col: str,
              settings: Settings = DEFAULT) -> "BoostedTrees":
    """Boosted trees with squared loss, fitted on all ``rows``, whose features are an array or a vector.

    The partitions of ``rows`` only place the bins. A level takes little time beside that of starting
    tasks, so the binned rows are dealt evenly over no more tasks than run at once.
    """
    is_array = isinstance(rows.schema[features_col].dataType, ArrayType)
    data = rows.select((F.col if is_array else vector_to_array)(features_col).alias("features"),
                       F.col(target_col).cast("double").alias("target"))
    n, mean = data.agg(F.count(F.lit(1)), F.avg(F.col("target").cast("decimal(38,18)")).cast("double")).first()
    if not n:
        raise ValueError("no rows to fit the trees on")
    edges = bin_edges(data.select("features"), len(data.first()["features"]), settings.max_bins)
    packed = shared_bytes(edges)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(encode(_matrix(b.column(0)), edges), np.rint((b.column(1).to_numpy() - mean) / UNIT).astype(np.int32))
                 for b in batches if b.num_rows]
        if parts:
            codes, residuals = (np.concatenate(p, axis=-1) for p in zip(*parts))
            for chunk in _chunks(len(residuals)):
                yield pa.record_batch([pa.array([codes[:, chunk].tobytes()], pa.binary()),
                                       pa.array([residuals[chunk].tobytes()], pa.binary())], ["codes", "residuals"])

    def arrays(row) -> tuple[np.ndarray, np.ndarray]:
        return (np.frombuffer(row["codes"], np.uint8).reshape(len(packed), -1), np.frombuffer(row["residuals"], np.int32))

    checkpoint_root(rows.sparkSession)
    binned, at_once = data.mapInArrow(blocks, "codes binary, residuals binary"), rows.sparkSession.sparkContext.defaultParallelism
    if data.rdd.getNumPartitions() > at_once:
        binned = binned.repartition(at_once)
    state = binned.rdd.map(arrays).persist(StorageLevel.MEMORY_AND_DISK)
    trees, before = [], None
    for number in range(1, settings.max_iter + 1):
        levels, features, bins, total, summed = [], [], [], None, None
        for _ in range(settings.max_depth):
            found = _merged(state.mapPartitions(
                lambda blocks, above=tuple(levels), nodes=summed: _sums_of_all(blocks, above, nodes)))
            total = found if summed is None else with_other_sides(found, total, summed)
            feature, last_left, (sums, counts) = best_splits(total, packed, settings)
            summed = smaller_sides(counts)
            levels.append(level_of(feature, last_left, packed))
            features += feature.tolist()
            bins += last_left.tolist()
            if before is not None:
                before.unpersist()
                before = None
        leaves = np.rint(sums / (counts + settings.l2_penalty) * settings.learning_rate).astype(np.int32)
        trees.append({"feature": features, "bin": bins, "leaf": leaves.tolist()})
        if number < settings.max_iter:
            before = state
            state = before.map(lambda block, tree=(tuple(levels), leaves): _less_tree(block, *tree))
            state.persist(StorageLevel.MEMORY_AND_DISK)
            if number % CHECKPOINT_EVERY == 0:
                state.checkpoint()
    state.unpersist()
    return BoostedTrees(featuresCol=features_col, predictionCol=prediction_col, trees=json.dumps(
        {"mean": mean, "edges": [e.tolist() for e in edges], "trees": trees}))


class BoostedTrees(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees; adds the predicted target to rows with a feature vector."""

    featuresCol = Param(Params._dummy(), "featuresCol", "feature vector", TypeConverters.toString)
    predictionCol = Param(Params._dummy(), "predictionCol", "predicted target", TypeConverters.toString)
    trees = Param(Params._dummy(), "trees", "mean target, bin edges and trees as JSON", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, featuresCol: str | None = None, predictionCol: str | None = None, trees: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        model = json.loads(self.getOrDefault(self.trees))
        edges = [np.array(e) for e in model["edges"]]
        packed = shared_bytes(edges)
        trees = []
        for tree in model["trees"]:
            depth = len(tree["leaf"]).bit_length() - 1
            of_level = [slice(2 ** i - 1, 2 ** (i + 1) - 1) for i in range(depth)]
            trees.append(([level_of(tree["feature"][s], tree["bin"][s], packed) for s in of_level], np.array(tree["leaf"])))

        @F.arrow_udf("double")
        def predicted(features: pa.Array) -> pa.Array:
            if not len(features):
                return pa.array([], pa.float64())
            codes = encode(_matrix(features), edges)
            return pa.array(model["mean"] + UNIT * sum(leaves[nodes_of(codes, levels)] for levels, leaves in trees))

        features = vector_to_array(self.getOrDefault(self.featuresCol))
        return dataset.withColumn(self.getOrDefault(self.predictionCol), predicted(features))
