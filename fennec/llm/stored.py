"""Intermediate tables in the shared checkpoint folder, for results that several steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fennec.session import scratch_path

#: Rows up to which a small table may be sent to every executor; larger ones are joined by shuffle.
LOOKUP_ROWS = 500_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet, which outlives lost executors, and read it back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lookup(table: DataFrame) -> DataFrame:
    """``table``, marked for broadcast if its counted rows are few."""
    return table.hint("broadcast") if table.limit(LOOKUP_ROWS + 1).count() <= LOOKUP_ROWS else table
