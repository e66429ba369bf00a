"""Seeded, partitioning-independent splits and folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fennec.operators.ordering import global_positions

_BUCKETS = 1_000_000


def seeded_unit(key: Column | str, seed: int = 0, tag: str = "split") -> Column:
    """A number in [0, 1) determined by the key and seed alone."""
    k = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(F.lit(f"{tag}:{seed}"), k.cast("string"))
    return F.pmod(h, F.lit(_BUCKETS)) / F.lit(float(_BUCKETS))


def holdout_split(df: DataFrame, key: str, test: float = 0.2, seed: int = 0, col: str = "split") -> DataFrame:
    """Tag each row 'train' or 'valid' by a hash of seed and key; reruns give the same split."""
    return df.withColumn(col, F.when(seeded_unit(key, seed) < F.lit(test), F.lit("valid")).otherwise(F.lit("train")))


def stratified_folds(df: DataFrame, label: str, key: str, k: int = 2, seed: int = 0, col: str = "fold") -> DataFrame:
    """Shuffled folds keeping class proportions: fold sizes within a class differ by at most one.

    Rows are ordered by (class, seeded hash, key) with a distributed sort; a
    row's rank inside its class is its global position minus the class's
    first position, and the fold is that rank modulo ``k``.
    """
    cls = F.coalesce(F.col(label).cast("string"), F.lit("\u0000null"))
    keyed = df.withColumn("_cls", cls).withColumn("_h", F.xxhash64(F.lit(f"fold:{seed}"), F.col(key).cast("string")))
    pos = global_positions(keyed, ["_cls", "_h", key], "_pos")
    starts = pos.groupBy("_cls").agg(F.min("_pos").alias("_start"))
    out = pos.join(F.broadcast(starts), "_cls").withColumn(col, F.pmod(F.col("_pos") - F.col("_start"), F.lit(k))
                                                           .cast("int"))
    return out.drop("_cls", "_h", "_pos", "_start")
