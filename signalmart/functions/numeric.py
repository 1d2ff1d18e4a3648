"""Numeric helpers that keep results exact and identical across engines.

Ranks turn last-bit noise into different labels, so equal inputs must give
bit-equal outputs: means are taken as an exact decimal sum divided by a
count, ratios cast both sides to double first, and rounding uses one explicit
half-away-from-zero rule.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

DOUBLE = "double"


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; null on a null part or a zero divisor."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast(DOUBLE), den.cast(DOUBLE))


def growth(current: Column | str, base: Column | str) -> Column:
    """Simple return ``current / base - 1``; null on a null part or a zero base."""
    return ratio(current, base) - F.lit(1.0)


def round_half_away(value: Column | str, places: int) -> Column:
    """Round a double half away from zero to ``places`` decimals.

    A small slack absorbs binary noise, so a value that is mathematically
    ``x.xx5`` but stored as ``x.xx4999…`` still rounds away from zero.
    """
    x = F.col(value) if isinstance(value, str) else value
    scale = float(10**places)
    rounded = F.signum(x) * F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5 + 1e-9)) / F.lit(scale)
    return (rounded + F.lit(0.0)).cast(DOUBLE)


def exact_mean(value: Column | str, window: WindowSpec | None = None) -> Column:
    """Mean of a decimal column: exact decimal sum, cast to double, divided by the count.

    Nulls are skipped; the mean is null when every value is null. With a
    window the mean runs over the window's frame.
    """
    x = F.col(value) if isinstance(value, str) else value
    total, count = F.sum(x), F.count(x)
    if window is not None:
        total, count = total.over(window), count.over(window)
    return F.try_divide(total.cast(DOUBLE), count.cast(DOUBLE))


def trailing_sum(value: Column | str, by: WindowSpec, rows: int) -> Column:
    """Sum over the current row and up to ``rows - 1`` earlier rows, 0 without a value; for decimals and integers.

    It is the difference of two running sums, which are exact for these types. Each row is
    then added twice, whatever the window's length, and not once per window that holds it.
    """
    x = F.col(value) if isinstance(value, str) else value

    def until(row: int) -> Column:
        return F.coalesce(F.sum(x).over(by.rowsBetween(Window.unboundedPreceding, row)), F.lit(0))

    return until(Window.currentRow) - until(-rows)


def trailing_mean(value: Column | str, by: WindowSpec, rows: int) -> Column:
    """:func:`exact_mean` of the same rows as :func:`trailing_sum`."""
    x = F.col(value) if isinstance(value, str) else value
    present = F.when(x.isNotNull(), F.lit(1))
    return F.try_divide(trailing_sum(x, by, rows).cast(DOUBLE), trailing_sum(present, by, rows).cast(DOUBLE))


def share(condition: Column) -> Column:
    """Fraction of rows for which ``condition`` is true (null counts as false)."""
    return F.avg(F.when(condition, F.lit(1.0)).otherwise(F.lit(0.0)))


def trailing_rows(partition: str, order: str, rows: int) -> WindowSpec:
    """The current row and up to ``rows - 1`` rows before it, per partition."""
    return Window.partitionBy(partition).orderBy(order).rowsBetween(-(rows - 1), Window.currentRow)
