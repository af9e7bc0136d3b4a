"""Boosted trees on invented rows: exact sums, packed features, and predictions equal to a plain fit."""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tillwise.config import Settings
from tillwise.operators import boosting as B

SMALL = Settings(max_iter=3, max_depth=2, max_bins=16, min_rows_per_leaf=5)


def plain_tree(x, residual, depth, settings):
    """Means of a tree that tries every value of every feature as a split."""
    mean = residual.sum() / (len(residual) + settings.l2_penalty)
    if not depth:
        return np.full(len(residual), mean)

    def gain(part):
        return part.sum() ** 2 / (len(part) + settings.l2_penalty)

    best, chosen = gain(residual) * (1 + 1e-12), None
    for column in x.T:
        for value in np.unique(column)[:-1]:
            left = column <= value
            if min(left.sum(), (~left).sum()) >= settings.min_rows_per_leaf:
                found = gain(residual[left]) + gain(residual[~left])
                if found > best:
                    best, chosen = found, left
    if chosen is None:
        return np.full(len(residual), mean)
    out = np.empty(len(residual))
    for side in (chosen, ~chosen):
        out[side] = plain_tree(x[side], residual[side], depth - 1, settings)
    return out


def test_equals_a_plain_fit_on_every_row(spark):
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.integers(0, 12, 400), rng.integers(0, 2, 400), rng.integers(0, 7, 400)]).astype(float)
    y = np.sin(x[:, 0]) + x[:, 1] * x[:, 2] + rng.normal(0, 0.1, 400)
    expected = np.full(400, y.mean())
    for _ in range(SMALL.max_iter):
        expected += SMALL.learning_rate * plain_tree(x, y - expected, SMALL.max_depth, SMALL)
    rows = spark.createDataFrame([(i, a.tolist(), float(b)) for i, (a, b) in enumerate(zip(x, y))],
                                 "id long, x array<double>, y double").withColumn("x", array_to_vector("x"))
    for parts in (1, 40):
        model = B.fit_trees(rows.repartition(parts), "x", "y", "p", SMALL)
        found = np.array([r["p"] for r in model.transform(rows).orderBy("id").collect()])
        assert np.abs(found - expected).max() < 10 * B.UNIT


def test_a_row_takes_few_bytes_in_memory():
    # As in the demand model: four continuous features, weekday, month, weekend and six countries.
    edges = [np.arange(254.0)] * 4 + [np.arange(6.0), np.arange(11.0), np.arange(1.0)] + [np.arange(1.0)] * 6
    assert len(B.shared_bytes(edges)) == 6


def test_sums_of_many_residuals_are_exact():
    rng = np.random.default_rng(5)
    codes = rng.integers(0, 256, (1, 100_000)).astype(np.uint8)
    residuals = rng.integers(-2 ** 21, 2 ** 21, 100_000).astype(np.int32)
    sums, counts = B.residual_sums(codes, residuals, [])[:, 0, 0]
    assert all(sums[v] == residuals[codes[0] == v].sum(dtype=np.int64) and counts[v] == (codes[0] == v).sum()
               for v in range(256))


def test_bins_hold_about_equal_shares_of_all_rows(spark):
    rows = spark.range(0, 60_000, 1, 3).select(F.array((F.col("id") * F.col("id")).cast("double")).alias("features"))
    edges = B.bin_edges(rows, 1, 20)[0]
    shares = np.bincount(np.searchsorted(edges, np.arange(60_000.0) ** 2))
    assert len(shares) == 20 and abs(shares - 3000).max() < 150


def test_levels_start_no_more_tasks_than_run_at_once(spark):
    sc = spark.sparkContext
    rows = spark.range(0, 4000, 1, 40).select(F.array(F.col("id") % 50.0).alias("x"), (F.col("id") % 7.0).alias("y"))
    sc.setJobGroup("few tasks", "fit")
    try:
        B.fit_trees(rows.withColumn("x", array_to_vector("x")), "x", "y", "p", SMALL)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    last_job = tracker.getJobInfo(max(tracker.getJobIdsForGroup("few tasks")))
    ran = [s.numTasks for s in map(tracker.getStageInfo, last_job.stageIds) if s and s.numCompletedTasks]
    assert ran and max(ran) <= sc.defaultParallelism < 40


def test_only_the_smaller_side_of_a_split_is_summed():
    rng = np.random.default_rng(7)
    codes, residuals = rng.integers(0, 50, (2, 5000)).astype(np.uint8), rng.integers(-999, 999, 5000).astype(np.int32)
    split = B.level_of(np.array([1]), np.array([9]), B.shared_bytes([np.arange(49.0)] * 2))
    summed = B.smaller_sides(np.bincount(B.nodes_of(codes, [split])))
    found = B.residual_sums(codes, residuals, [split], summed)
    assert found[1, 0].sum() == (codes[1] <= 9).sum() < 2500
    both = B.with_other_sides(found, B.residual_sums(codes, residuals, []), summed)
    assert (both == B.residual_sums(codes, residuals, [split])).all()


def test_features_may_be_an_array(spark):
    rows = spark.range(0, 400, 1, 2).select(F.array(F.col("id") % 50.0).alias("x"), (F.col("id") % 7.0).alias("y"))
    plain, vectors = (B.fit_trees(r, "x", "y", "p", SMALL) for r in (rows, rows.withColumn("x", array_to_vector("x"))))
    assert plain.getOrDefault("trees") == vectors.getOrDefault("trees")
