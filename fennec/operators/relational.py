"""Small relational operators: projections, casts, fills, recodes, heads and set operations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def slice_and_rename(df: DataFrame, start: int, stop: int, names) -> DataFrame:
    """Columns ``start`` to ``stop`` (by position) under new names."""
    return df.select(*df.columns[start:stop]).toDF(*names)


def cast_columns(df: DataFrame, cols, to: str) -> DataFrame:
    """Cast columns; a value that does not convert fails the job instead of becoming null."""
    out = {}
    for c in cols:
        cast = F.col(c).try_cast(to)
        out[c] = F.when(F.col(c).isNotNull() & cast.isNull(),
                        F.raise_error(F.concat(F.lit(f"cannot cast {c}: "), F.col(c).cast("string")))).otherwise(cast)
    return df.withColumns(out)


def fill_missing(df: DataFrame, value=0, text_value: str | None = None) -> DataFrame:
    """Fill nulls in numeric columns with ``value`` and, when given, text columns with ``text_value``."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    out = df.fillna(value, subset=numeric) if numeric else df
    if text_value is not None:
        text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        out = out.fillna(text_value, subset=text) if text else out
    return out


def replace_values(df: DataFrame, cols, mapping: dict) -> DataFrame:
    """Whole-cell recode of text values (for example a trace mark ``T`` to ``0``)."""
    return df.replace(mapping, subset=list(cols))


def head_rows(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows in key order (a distributed top-n)."""
    return df.orderBy(key).limit(n)


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Union by column name without repeated rows."""
    return reduce(lambda a, b: a.unionByName(b), dfs).distinct()


def stack_columns(df: DataFrame, cols, out: str = "value", keep=()) -> DataFrame:
    """Stack several columns into one (one output row per input row and column)."""
    return df.select(*keep, F.explode(F.array(*[F.col(c) for c in cols])).alias(out))
