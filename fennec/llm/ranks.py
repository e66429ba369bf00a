"""Running totals and seeded random places, without a task that holds a whole group."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def random_place(seed: int, *columns: str) -> Column:
    """A number in [0, 1) that depends on the seed and the values of ``columns`` only."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def source_key() -> Column:
    """The source as a group key that is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def running_total(df: DataFrame, rows: int, group: str, place: str, order: list, value: Column, name: str) -> DataFrame:
    """Add ``name``, the sum of ``value`` over the rows of the group that come before, and ``name_all``, over all.

    Rows are ordered by ``place``, a number in [0, 1) that is spread evenly
    within each group, then by ``order``.  A group is cut into about
    ``sqrt(rows)`` cells by place: one window runs within cells, one over the
    cells' totals, so that neither sorts more than a few times ``sqrt(rows)``
    rows together, however large the group is.  ``df`` is read twice.
    """
    cells = math.isqrt(max(rows, 1)) + 1
    df = df.withColumn("_cell", F.least(F.floor(F.col(place) * cells), F.lit(cells - 1))).withColumn("_value", value)
    total = F.col("_total")
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cell_totals = (df.groupBy(group, "_cell").agg(F.sum("_value").alias("_total"))
                   .select(group, "_cell", F.coalesce(F.sum(total).over(before), F.lit(0)).alias("_cells_before"),
                           F.sum(total).over(Window.partitionBy(group)).alias(f"{name}_all")))
    inside = (Window.partitionBy(group, "_cell").orderBy(place, *order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (df.withColumn(name, F.coalesce(F.sum("_value").over(inside), F.lit(0)))
            .join(cell_totals, [group, "_cell"])
            .withColumn(name, F.col(name) + F.col("_cells_before")).drop("_cell", "_value", "_cells_before"))
