"""Distinct customers of each country over any period, from stored daily summaries.

Every country and day has a HyperLogLog sketch of its customers. Sketches are
also kept for aligned blocks of 2, 4, 8, ... days, so a period of any length is
the union of a few blocks instead of hundreds of days, and no line is read again.
With 2^14 registers an estimate is off by less than 1% on average, whatever the
period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REGISTERS_LOG2 = 14
LEVELS = 10  # the longest block has 512 days
PARTS = 8
PERIODS = (1, 28, 365)


def _day(date: Column) -> Column:
    return F.unix_date(date)


def customer_summaries(clean: DataFrame) -> DataFrame:
    """``Country``, ``level``, ``block`` (days since 1970, divided by 2^level), ``n_lines`` and ``customers``.

    Customers are dealt into parts, whose sketches are then united: a country
    with most of the lines is spread over tasks, and a sketch that is a union
    doesn't depend on the order of its rows.
    """
    part = F.pmod(F.xxhash64("CustomerID"), F.lit(PARTS))
    blocks = (clean.filter(F.col("date").isNotNull()).groupBy("Country", "date", part.alias("part"))
              .agg(F.count(F.lit(1)).alias("n_lines"), F.hll_sketch_agg("CustomerID", F.lit(REGISTERS_LOG2)).alias("customers"))
              .groupBy("Country", F.lit(0).alias("level"), _day(F.col("date")).alias("block"))
              .agg(F.sum("n_lines").alias("n_lines"), F.hll_union_agg("customers").alias("customers")))
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1)))
    return (blocks.select("Country", "block", "n_lines", "customers", levels.alias("level"))
            .groupBy("Country", "level", F.expr("shiftright(block, level)").alias("block"))
            .agg(F.sum("n_lines").alias("n_lines"), F.hll_union_agg("customers").alias("customers")))


def _blocks_of(first: Column, last: Column) -> Column:
    """The fewest aligned blocks that make up the days from first to last."""
    found = []
    for level in range(LEVELS):
        size = 1 << level
        start, end = F.ceil(first / size).cast("int"), F.floor((last + 1) / size).cast("int")  # end excluded
        longest = level == LEVELS - 1
        if longest:
            found.append(F.when(start < end, F.transform(F.sequence(start, end - 1), lambda b: _block(level, b))))
        else:
            found += [F.when((start < end) & (start % 2 != 0), F.array(_block(level, start))),
                      F.when((start < end) & (end % 2 != 0), F.array(_block(level, end - 1)))]
    return F.flatten(F.filter(F.array(*found), lambda b: b.isNotNull()))


def _block(level: int, number: Column) -> Column:
    return F.struct(F.lit(level).alias("level"), number.cast("int").alias("block"))


def distinct_customers(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """``periods`` (``Country``, ``first``, ``last`` and any others) with the estimated ``customers`` of each."""
    keyed = periods.withColumn("_period", F.struct(*periods.columns))
    wanted = keyed.select("Country", "_period", F.explode(_blocks_of(_day(F.col("first")), _day(F.col("last")))).alias("_b"))
    found = (wanted.select("Country", "_period", "_b.*").join(summaries, ["Country", "level", "block"])
             .groupBy("_period").agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers")))
    return keyed.join(found, "_period", "left").select(*periods.columns, F.coalesce("customers", F.lit(0)).alias("customers"))


def active_customers(summaries: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """Per country and day with sales: its lines, and the customers of the periods that end with it."""
    days = summaries.filter("level = 0").select("Country", F.date_from_unix_date("block").alias("date"), "n_lines")
    ending = days.select("Country", F.col("date").alias("last"), F.explode(F.array(*map(F.lit, periods))).alias("days"))
    counted = distinct_customers(summaries, ending.withColumn("first", F.expr("date_sub(last, days - 1)")))
    wide = counted.groupBy("Country", F.col("last").alias("date")).agg(*[
        F.max(F.when(F.col("days") == n, F.col("customers"))).alias(f"customers_{n}") for n in periods])
    return days.join(wide, ["Country", "date"]).select("Country", "date", "n_lines", *[f"customers_{n}" for n in periods])
