"""Order-dependent operators without a single-partition window.

A global position is computed the way a distributed sort numbers rows: range
partition and sort, tag rows with their partition and in-partition index,
materialise that once in the checkpoint folder (so every later use sees the
same numbering even after an executor loss), then add the sizes of all
earlier partitions.  Only one row per partition reaches the offsets step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fennec.session import materialize

_INDEX_BITS = 33


def global_positions(df: DataFrame, order_cols, pos_col: str = "pos") -> DataFrame:
    """``df`` with a 0-based position in the order of ``order_cols`` (which must make rows distinct)."""
    tagged = materialize(df.orderBy(*order_cols).withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), _INDEX_BITS)
    index = F.col("_mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), part == F.col("_part"))
            .withColumn(pos_col, F.col("_offset") + index).drop("_mid", "_part", "_offset"))


def dense_rank_encode(df: DataFrame, col: str, code_col: str, lookup_rows: int | None = None) -> DataFrame:
    """Replace ``col`` by its 0-based rank among the distinct values of ``col`` (no gaps)."""
    from fennec.operators.joins import lookup_join
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    codes = global_positions(values, [col], code_col)
    return lookup_join(df, codes, col, "left", lookup_rows)


def top_k(df: DataFrame, col: str, key: str, k: int = 4, rank_col: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``col`` (ties by ``key``), ranked from 1.

    ``orderBy`` + ``limit`` plans as a distributed top-k: each partition keeps
    its own k best rows, so only k rows per partition move.
    """
    best = df.orderBy(F.col(col).desc(), F.col(key).asc()).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(F.col(col).desc(), F.col(key).asc())))


def drop_top_k(df: DataFrame, col: str, key: str, k: int = 4) -> DataFrame:
    """All rows except the ``k`` largest by ``col``; the k keys are broadcast to an anti join."""
    best = df.orderBy(F.col(col).desc(), F.col(key).asc()).limit(k).select(key)
    return df.join(F.broadcast(best), key, "left_anti")


def contiguous_folds(df: DataFrame, order_cols, k: int = 5, fold_col: str = "fold") -> DataFrame:
    """Folds of consecutive rows in the given order; the first ``n mod k`` folds hold one more row."""
    n = df.count()
    base, extra = divmod(n, k)
    pos = global_positions(df, order_cols, "_pos")
    big = extra * (base + 1)
    fold = F.when(F.col("_pos") < big, F.floor(F.col("_pos") / (base + 1)))
    if base > 0:
        fold = fold.otherwise(F.lit(extra) + F.floor((F.col("_pos") - big) / base))
    return pos.withColumn(fold_col, fold.cast("int")).drop("_pos")
