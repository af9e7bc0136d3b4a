"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.config import PRICE_FLOOR


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c: str | Column) -> Column:
    """Null out NaN and +/- infinity."""
    c = col(c)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, null where the ratio is undefined or infinite."""
    return finite_or_null(F.try_divide(col(num).cast("double"), col(den).cast("double")))


def exact(value: str | Column) -> Column:
    """A double as a decimal with ten places, whose sums don't depend on the order of the rows.

    Null outside the decimal's range, which ends at 10^18.
    """
    return col(value).try_cast("decimal(28,10)")


def day_of_week(date: str | Column) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(col(date)).cast("int")


def is_weekend(dow: str | Column) -> Column:
    return col(dow).isin(5, 6).cast("int")


def log_qty(qty: str | Column) -> Column:
    """ln(1 + qty)."""
    return F.log1p(col(qty).cast("double"))


def floored_price(price: str | Column) -> Column:
    """Price floored at 1e-6; a missing price stays missing."""
    p = col(price).cast("double")
    return F.when(p < F.lit(PRICE_FLOOR), F.lit(PRICE_FLOOR)).otherwise(p)


def log_price(price: str | Column) -> Column:
    """ln(max(price, 1e-6)); null stays null."""
    return F.ln(floored_price(price))


def qty_from_log(pred_log_qty: str | Column) -> Column:
    """exp(prediction) - 1, floored at 0 and not rounded."""
    q = F.expm1(col(pred_log_qty))
    return F.when(q < F.lit(0.0), F.lit(0.0)).otherwise(q)


def profit(price: str | Column, unit_cost: str | Column, qty: str | Column) -> Column:
    return (col(price) - col(unit_cost)) * col(qty)


def grid_bounds(hist_min: str | Column, hist_max: str | Column,
                lower_mult: float, upper_mult: float) -> tuple[Column, Column]:
    """Grid ends: lo = max(min * lower, 1e-6), hi = max(lo, max * upper)."""
    lo_raw = col(hist_min) * F.lit(lower_mult)
    lo = F.when(lo_raw < F.lit(PRICE_FLOOR), F.lit(PRICE_FLOOR)).otherwise(lo_raw)
    hi_raw = col(hist_max) * F.lit(upper_mult)
    hi = F.when(hi_raw < lo, lo).otherwise(hi_raw)
    return lo, hi


def grid_point(lo: Column, hi: Column, idx: Column, steps: int) -> Column:
    """Point idx of an evenly spaced grid of `steps` prices from lo to hi.

    Both ends are exact; interior points are lo + idx * ((hi - lo) / (steps - 1)).
    """
    if steps <= 1:
        return lo
    step = (hi - lo) / F.lit(float(steps - 1))
    return (F.when(idx == F.lit(steps - 1), hi)
            .otherwise(lo + idx.cast("double") * step))


def relative_uplift(reco_total: str | Column, base_total: str | Column) -> Column:
    """recommended / baseline - 1, null unless the baseline is positive."""
    base = col(base_total)
    return F.when(base > F.lit(0.0), col(reco_total) / base - F.lit(1.0))


def starts_with_upper_c(c: str | Column) -> Column:
    """True when the text starts with an upper-case C (lower-case c is not a cancellation)."""
    return col(c).startswith("C")


def micros_between(start: str | Column, end: str | Column) -> Column:
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def ntz_literal(value) -> Column:
    """A timestamp-without-zone literal with exactly this wall-clock time.

    Built from text so that no time zone (Python's or the session's) shifts it.
    """
    text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp_ntz(F.lit(text), F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS"))
