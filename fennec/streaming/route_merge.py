"""Merging route deliveries into a route table keyed by trip id.

Each micro-batch is collapsed to one row per id and appended under its batch
id; readers take the row of the latest batch per id.  Every delivered row is
written once, however many batches came before.  A batch that is rerun after a
failure overwrites its own folder and leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fennec.session import scratch_path
from fennec.sources.tables import ROUTE_SCHEMA, one_per_key, stream_path, table_path

COLUMNS = [f.name for f in ROUTE_SCHEMA.fields]
BATCH = "batch"


def write_batch(batch: DataFrame, table: str, batch_id: int) -> None:
    """Store one row per id of a batch under its batch id."""
    one_per_key(batch.select(*COLUMNS)).write.mode("overwrite").parquet(f"{table}/{BATCH}={batch_id}")


def current_routes(spark: SparkSession, table: str) -> DataFrame:
    """One row per id, from the latest batch that delivered it."""
    schema = T.StructType([*ROUTE_SCHEMA.fields, T.StructField(BATCH, T.LongType())])
    rows = spark.read.schema(schema).parquet(table)
    return rows.groupBy("id").agg(F.max_by(F.struct(*COLUMNS), BATCH).alias("route")).select("route.*")


def run_route_upsert(spark: SparkSession, source: str, table: str, checkpoint: str,
                     files_per_trigger: int = 8) -> DataFrame:
    """Stream route deliveries at ``source`` into the table at ``table``; return its current rows."""
    spark.createDataFrame([], ROUTE_SCHEMA).write.mode("ignore").parquet(f"{table}/{BATCH}=-1")
    stream = spark.readStream.schema(ROUTE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(source)
    query = (stream.writeStream.foreachBatch(lambda batch, batch_id: write_batch(batch, table, batch_id))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return current_routes(spark, table)


def route_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The route table after merging every delivered route row, one row per trip id."""
    work = scratch_path(spark, "route-upsert")
    return run_route_upsert(spark, stream_path(spark, table_path(base, "trip_routes")), f"{work}/table", f"{work}/checkpoint")


ROUTE_UPSERT_SQL = "SELECT DISTINCT * FROM trip_routes"
