"""Audit of a prediction file against the trips that were asked for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fennec.sources.files import read_submission


def audit_submission(requests: DataFrame, path: str) -> DataFrame:
    """Ids at fault in the submission at ``path``, with their records in the file and the first fault that applies.

    Faults are 'missing' (requested, no record), 'extra' (not requested),
    'repeated' (more than one record) and 'invalid' (the duration is not a
    finite number of at least 0).
    """
    duration = F.when(F.col("trip_duration").rlike(r"^[-+.\deE]+$"), F.col("trip_duration").try_cast("double"))
    valid = F.coalesce((duration >= 0) & (duration < F.lit(float("inf"))), F.lit(False))
    records = (read_submission(requests.sparkSession, path, "id", "trip_duration")
               .groupBy("id").agg(F.count("*").alias("file_records"), F.bool_and(valid).alias("valid")))
    asked = requests.select("id").distinct().withColumn("asked", F.lit(True))
    fault = (F.when(F.col("file_records").isNull(), "missing").when(F.col("asked").isNull(), "extra")
             .when(F.col("file_records") > 1, "repeated").when(~F.col("valid"), "invalid"))
    return (asked.join(records, "id", "full_outer")
            .select("id", F.coalesce("file_records", F.lit(0)).alias("file_records"), fault.alias("fault"))
            .where("fault IS NOT NULL"))
