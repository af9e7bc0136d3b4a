"""One price per series for the highest total profit that keeps total volume.

Choosing each series' best price alone often sells less. To win units back at
the least cost, every series offers steps from its most profitable price
towards more units, each with the profit it gives up per unit gained. Only
candidates on the upper hull of profit over units are worth a step, so a
series' steps get dearer. The cheapest steps of all series are taken until the
volume is reached; only the last one can overshoot, so the plan is within one
series' profit range of the best.

Steps are ordered across the cluster: they are dealt into price ranges, each
range adds up its own units, and only one sum per range meets in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise import schemas
from tillwise.operators.pricing import price_tradeoffs
from tillwise.session import checkpoint_root

_TOLERANCE = 5e-10  # relative; covers the rounding of long sums
_CANDIDATE = ["pred_qty", "pred_profit", "grid_idx", "candidate_price"]


def _loss_per_unit(before: Column, after: Column) -> Column:
    return (before["pred_profit"] - after["pred_profit"]) / (after["pred_qty"] - before["pred_qty"])


def _worth_a_step(offers: Column) -> Column:
    """The offers on the hull, by rising units, with the ``loss`` per unit at which each becomes the best."""
    def placed(offer: Column) -> Column:
        fewer = F.filter(offers, lambda o: o["pred_qty"] < offer["pred_qty"])
        more = F.filter(offers, lambda o: o["pred_qty"] > offer["pred_qty"])
        return F.struct(*[offer[c].alias(c) for c in _CANDIDATE],
                        F.array_max(F.transform(fewer, lambda o: _loss_per_unit(o, offer))).alias("loss"),
                        F.array_min(F.transform(more, lambda o: _loss_per_unit(offer, o))).alias("until"))

    return F.filter(F.transform(offers, placed),
                    lambda o: o["loss"].isNull() | o["until"].isNull() | (o["loss"] < o["until"]))


def series_offers(curves: DataFrame) -> DataFrame:
    """Per series its ``median`` candidate (closest to ``median_price``) and the ``offers`` worth a step.

    ``curves`` are profit curves with ``median_price``. The first offer is the most profitable one.
    """
    candidate = F.struct(*_CANDIDATE)
    distance = F.struct(F.abs(F.col("candidate_price") - F.col("median_price")).alias("distance"), "grid_idx")
    median = F.min_by(candidate, distance).over(Window.partitionBy(*schemas.SERIES_KEY))
    offers = price_tradeoffs(curves.withColumn("median", median)).groupBy(*schemas.SERIES_KEY).agg(
        F.any_value("median").alias("median"), F.sort_array(F.collect_list(candidate)).alias("offers"))
    return offers.withColumn("offers", _worth_a_step(F.col("offers")))


def _cheapest_steps(series: DataFrame, units: float) -> DataFrame:
    """Per series the number of steps it takes (``taken``) so that all gain at least ``units`` at the least loss."""
    # Rounding could make a later step look cheaper; it costs at least what the one before does.
    dearest = F.transform("offers", lambda o, i: F.struct(
        F.array_max(F.transform(F.slice("offers", 1, i + 1), lambda p: p["loss"])).alias("loss"),
        (o["pred_qty"] - F.get("offers", i - 1)["pred_qty"]).alias("gain")))
    order = ["loss", *schemas.SERIES_KEY, "step"]
    steps = (series.select(*schemas.SERIES_KEY, F.posexplode(dearest).alias("step", "s"))
             .filter(F.col("step") > 0).select(*schemas.SERIES_KEY, "step", "s.*")
             .repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint())
    sums = steps.groupBy("part").agg(F.sum("gain").alias("in_part"))
    # One row per partition.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("part", F.coalesce(F.sum("in_part").over(before), F.lit(0.0)).alias("start"))
    within = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    gained = F.col("start") + F.coalesce(F.sum("gain").over(within), F.lit(0.0))
    return (steps.join(F.broadcast(starts), "part").withColumn("gained", gained).filter(F.col("gained") < units)
            .groupBy(*schemas.SERIES_KEY).agg(F.max("step").alias("taken")))


def volume_keeping_plan(curves: DataFrame) -> DataFrame:
    """One candidate per series; together they sell at least what the median candidates would.

    Beside each pick stands the series' median candidate. Series without candidates have no row.
    """
    checkpoint_root(curves.sparkSession)
    series = series_offers(curves).checkpoint()
    best = F.col("offers")[0]
    total = series.agg(F.sum("median.pred_qty").alias("wanted"), F.sum(best["pred_qty"]).alias("sold"),
                       F.sum("median.pred_profit").alias("median_profit")).first()
    missing = (total["wanted"] or 0.0) * (1 - _TOLERANCE) - (total["sold"] or 0.0)
    picked = series.withColumn("pick", best)
    if missing > 0:
        picked = series.join(_cheapest_steps(series, missing), schemas.SERIES_KEY, "left").withColumn(
            "pick", F.get("offers", F.coalesce("taken", F.lit(0))))
        # The last step may overshoot, and then the median prices themselves can earn more.
        if picked.agg(F.sum("pick.pred_profit")).first()[0] < total["median_profit"]:
            picked = series.withColumn("pick", F.col("median"))
    return picked.select(
        *schemas.SERIES_KEY, "pick.grid_idx", "pick.candidate_price", "pick.pred_qty", "pick.pred_profit",
        F.col("median.grid_idx").alias("median_idx"), F.col("median.pred_qty").alias("median_qty"),
        F.col("median.pred_profit").alias("median_profit"))
