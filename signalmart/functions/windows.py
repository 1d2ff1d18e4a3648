"""Window specifications of the two axes of the daily panel.

Time series: one ticker in trade-date order, where "n rows back" counts rows
so missing sessions are skipped. All ticker windows share one partitioning, so
Spark shuffles and sorts the panel once for all of them.
"""

from __future__ import annotations

from pyspark.sql import Window, WindowSpec


def by_ticker() -> WindowSpec:
    """One ticker's rows in trade-date order."""
    return Window.partitionBy("ticker").orderBy("trade_date")


def trailing(rows: int) -> WindowSpec:
    """The current row and up to ``rows - 1`` earlier rows of the same ticker."""
    return by_ticker().rowsBetween(-(rows - 1), Window.currentRow)
