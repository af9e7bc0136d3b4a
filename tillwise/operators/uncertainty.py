"""How far the backtest's uplift would vary with another draw of products.

A bootstrap over SKUs: each resample draws as many SKUs as there are, with
replacement, and a SKU drawn k times counts all its rows k times. SKUs are
dealt into a fixed number of groups. How many draws fall to each group is
settled first, and every group then draws its share among its own SKUs, so the
whole is one exact draw, and no task or row ever holds all SKUs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions import columns as X
from tillwise.operators.backtest import backtest_summary

GROUPS = 64
_AT_ONCE = 4_000_000  # draws held by a task


def resampled_totals(rows: DataFrame, resamples: int, seed: int) -> tuple[DataFrame, int]:
    """``base`` and ``reco`` profit of every resample, and the number of SKUs."""
    skus = rows.groupBy("StockCode").agg(
        F.sum(X.exact("base_profit")).cast("double").alias("base"),
        F.sum(X.exact("reco_profit")).cast("double").alias("reco")).withColumn(
        "part", F.pmod(F.xxhash64("StockCode"), F.lit(GROUPS)).cast("int"))
    sizes = np.zeros(GROUPS, np.int64)
    for r in skus.groupBy("part").count().collect():
        sizes[r["part"]] = r["count"]
    n_skus = int(sizes.sum())
    shares = np.random.default_rng(seed).multinomial(n_skus, sizes / max(n_skus, 1), resamples)

    def draw(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        profits = group.sort_values("StockCode")[["base", "reco"]].fillna(0).to_numpy()
        rng = np.random.default_rng([seed, key[0]])
        even = np.full(len(profits), 1 / len(profits))
        step = max(1, _AT_ONCE // len(profits))
        totals = [rng.multinomial(shares[i:i + step, key[0]], even) @ profits for i in range(0, resamples, step)]
        return pd.DataFrame(np.concatenate(totals), columns=["base", "reco"]).assign(resample=range(resamples))

    drawn = skus.groupBy("part").applyInPandas(draw, "base double, reco double, resample int")
    return drawn.groupBy("resample").agg(
        *[F.sum(X.exact(c)).cast("double").alias(c) for c in ("base", "reco")]), n_skus


def uplift_interval(rows: DataFrame, resamples: int = 2000, seed: int = 42) -> DataFrame:
    """Total and relative uplift of backtest rows, each with the bounds that hold 95% of the resamples."""
    totals, n_skus = resampled_totals(rows, resamples, seed)
    measures = {"profit_uplift": F.col("reco") - F.col("base"),
                "uplift_pct_vs_baseline": X.relative_uplift("reco", "base")}
    bounds = totals.agg(*[F.percentile(m, F.array(F.lit(0.025), F.lit(0.975))).alias(f"b_{name}")
                          for name, m in measures.items()])
    stack = ", ".join(f"'{name}', {name}, b_{name}" for name in measures)
    # Both sides are a single row.
    return (backtest_summary(rows).crossJoin(bounds)
            .selectExpr(f"stack({len(measures)}, {stack}) as (measure, estimate, bounds)")
            .select("measure", F.lit(n_skus).cast("bigint").alias("n_skus"), "estimate",
                    F.col("bounds")[0].alias("lower"), F.col("bounds")[1].alias("upper")))
