"""Peaks of ordered series, found with windows and a greedy fold.

A series is rows ``(series, x, y)``.  Positions count rows in ``x`` order
within a series.  A peak is a run of equal ``y`` whose left and right
neighbouring runs are strictly lower; it sits at the run's middle position
(rounded down), so series ends never peak.  Peaks lower than ``height`` are
dropped; then, from the highest peak down (ties: lower position), any peak
fewer than ``distance`` positions from an already kept peak is removed.  A
removed peak removes nothing.

Each series is partitioned on its own; its length is bounded by the grid it
is built on (for example 0.001-degree coordinates), not by the input size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def find_peaks(series: DataFrame, key: str, x: str, y: str, height: dict, distance: dict) -> DataFrame:
    """Rows of ``series`` that are kept peaks, with their 0-based position ``pos``.

    ``height`` and ``distance`` map each series key to its minimum height and
    minimum spacing in positions.
    """
    by_x = Window.partitionBy(key).orderBy(x)
    pos = series.withColumn("pos", F.row_number().over(by_x) - 1)
    prev = F.lag(y).over(Window.partitionBy(key).orderBy("pos"))
    runs_marked = pos.withColumn("_new", F.when(prev.isNull() | (prev != F.col(y)), 1).otherwise(0))
    runs_marked = runs_marked.withColumn(
        "_run", F.sum("_new").over(Window.partitionBy(key).orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)))
    runs = runs_marked.groupBy(key, "_run").agg(F.min("pos").alias("_left"), F.max("pos").alias("_right"),
                                                F.first(y).alias("_value"))
    by_run = Window.partitionBy(key).orderBy("_run")
    runs = runs.withColumn("_before", F.lag("_value").over(by_run)).withColumn("_after", F.lead("_value").over(by_run))

    heights = F.lit(None).cast("double")
    spacing = F.lit(None).cast("int")
    for k in height:
        heights = F.when(F.col(key) == F.lit(k), F.lit(float(height[k]))).otherwise(heights)
    for k in distance:
        spacing = F.when(F.col(key) == F.lit(k), F.lit(int(distance[k]))).otherwise(spacing)

    candidates = runs.where((F.col("_before") < F.col("_value")) & (F.col("_after") < F.col("_value"))
                            & (F.col("_value") >= heights))
    candidates = candidates.select(key, F.floor((F.col("_left") + F.col("_right")) / 2).cast("int").alias("pos"),
                                   F.col("_value"), spacing.alias("_distance"))
    ordered = candidates.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct((-F.col("_value")).alias("neg"), F.col("pos")))).alias("_c"),
        F.first("_distance").alias("_distance"))

    def keep(acc, c):
        near = F.exists(acc, lambda k: F.abs(k - c["pos"]) < F.col("_distance"))
        return F.when(near, acc).otherwise(F.concat(acc, F.array(c["pos"])))

    kept = ordered.select(key, F.explode(F.aggregate("_c", F.array().cast("array<int>"), keep)).alias("pos"))
    return pos.join(kept, [key, "pos"], "inner")
