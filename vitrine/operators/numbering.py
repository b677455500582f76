"""Numbering the rows of a whole table in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id: partition above, row within it below


def number_rows(df: DataFrame, *order: Column, name: str = "rank") -> DataFrame:
    """``df`` plus 1, 2, 3 and so on in this order. The rows are sorted by range
    over many tasks; each adds the number of rows in the ranges before its own, so
    no task holds the whole table, as it would with a window over all rows."""
    placed = df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("_part", F.shiftright("_at", _ROW_BITS))
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    within = F.col("_at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return placed.join(F.broadcast(first), "_part").withColumn(name, F.col("_before") + within + 1).drop("_at", "_part", "_before")
