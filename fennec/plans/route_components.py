"""Principal components of route steps: hundreds of step columns reduced to a few per trip."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fennec.functions.arrays import split_number_steps
from fennec.plans.trip_model import step_array
from fennec.session import materialize
from fennec.sources import ingest, tables

VARIANCE_KEPT = 0.95


def _projector(places: np.ndarray, mean: np.ndarray, deviation: np.ndarray, axes: np.ndarray):
    """Scores of the standardised ``steps`` on the columns of ``axes``, and what they leave."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            steps = batch["steps"].flatten().to_numpy().reshape(batch.num_rows, -1)
            steps = (steps[:, places] - mean) / deviation
            scores = steps @ axes
            ends = np.arange(len(steps) + 1, dtype=np.int32) * axes.shape[1]
            yield pa.RecordBatch.from_arrays([
                batch["source"], batch["id"], pa.ListArray.from_arrays(pa.array(ends), pa.array(scores.ravel())),
                pa.array(np.square(steps - scores @ axes.T).sum(axis=1))], names=["source", "id", "scores", "residual"])
    return run


def step_components(rows: DataFrame, variance_kept: float = VARIANCE_KEPT) -> DataFrame:
    """Scores on the fewest components that hold ``variance_kept`` of the 'train' variance, and what they leave.

    ``rows`` has ``source``, ``id`` and equally long ``steps``.  ``residual``
    is the squared distance between a standardised row and its reconstruction.
    Where no column varies among 'train' rows, scores are empty and residuals 0.
    The components are those of the correlations between the columns, so only
    the last pass standardises rows.
    """
    train = rows.where("source = 'train'").select(array_to_vector("steps").alias("steps"))
    nothing = rows.select("source", "id", F.array().cast("array<double>").alias("scores"), F.lit(0.0).alias("residual"))
    if train.isEmpty():
        return nothing
    s = train.select(Summarizer.metrics("mean", "variance", "max", "min", "count").summary(F.col("steps")).alias("s")).first().s
    varied = np.flatnonzero(s["min"].toArray() < s["max"].toArray())
    if not len(varied):
        return nothing
    deviation = np.sqrt(s["variance"].toArray()[varied] * (s["count"] - 1) / s["count"])
    correlation = Correlation.corr(train, "steps").first()[0].toArray()[np.ix_(varied, varied)]
    axes, variance, _ = np.linalg.svd(correlation)
    kept = int(np.searchsorted(np.cumsum(variance) / variance.sum(), variance_kept)) + 1
    return rows.select("source", "id", "steps").mapInArrow(
        _projector(varied, s["mean"].toArray()[varied], deviation, axes[:, :kept]),
        "source string, id string, scores array<double>, residual double")


def route_step_components(spark: SparkSession, base: str) -> DataFrame:
    """Principal components of the route steps of completed ('train') and requested ('test') trips.

    A step has its distance, travel time and two coordinates.  The longest
    route of a completed trip sets the number of steps; missing ones are 0.
    """
    routes = tables.routes(spark, base)
    train, test = (tables.read_table(spark, base, name).select("id").distinct() for name in ("taxi_trips", "taxi_requests"))
    width = routes.join(train, "id", "left_semi").agg(F.max(F.size(split_number_steps("distance_per_step")))).first()[0] or 0
    ids = train.withColumn("source", F.lit("train")).union(test.withColumn("source", F.lit("test")))
    steps = ingest.parse_routes(routes).select("id", step_array(max(0, width)).alias("steps"))
    return step_components(materialize(ids.join(steps, "id").select("source", "id", "steps")))
