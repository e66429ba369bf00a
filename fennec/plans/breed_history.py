"""How earlier animals of the same breed fared, as features of shelter records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fennec.functions.datetime import epoch_seconds, parse_timestamp
from fennec.plans import shelter

OUTCOME_COLUMNS = {"adoption": "Adoption", "died": "Died", "euthanasia": "Euthanasia", "return_to_owner": "Return_to_owner", "transfer": "Transfer"}


def breed_outcome_history(spark: SparkSession, base: str) -> DataFrame:
    """Per record: how many animals of its breed left before it, and the share of each outcome among them.

    Records of one breed are counted day by day first and second by second
    only within a day, so no task sorts all records of a common breed.
    Records to classify have no outcome and are in no history.
    """
    moment = parse_timestamp("date_time")
    rows = shelter.shelter_records(spark, base).select(
        "source", "record_id", F.lower("breed").alias("breed"), F.to_date(moment).alias("day"), epoch_seconds(moment).alias("second"), "outcome_type")
    counted = {"breed_records": F.col("outcome_type").isNotNull(), **{c: F.col("outcome_type") == o for c, o in OUTCOME_COLUMNS.items()}}
    earlier_days = Window.partitionBy("breed").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier_today = Window.partitionBy("breed", "day").orderBy("second").rangeBetween(Window.unboundedPreceding, -1)
    days = (rows.groupBy("breed", "day").agg(*[F.count_if(hit).alias(f"{c}_before") for c, hit in counted.items()])
            .select("breed", "day", *[F.coalesce(F.sum(f"{c}_before").over(earlier_days), F.lit(0)).alias(f"{c}_before") for c in counted]))
    joined = (rows.withColumns({c: F.count_if(hit).over(earlier_today) for c, hit in counted.items()}).join(days, ["breed", "day"])
              .select("source", "record_id", *[(F.col(c) + F.col(f"{c}_before")).alias(c) for c in counted]))
    return joined.select("source", "record_id", "breed_records",
                         *[F.try_divide(F.col(c).cast("double"), F.col("breed_records")).alias(c) for c in OUTCOME_COLUMNS])


BREED_OUTCOME_HISTORY_SQL = """WITH r AS (
  SELECT 'train' AS source, animal_id AS record_id, lower(breed) AS breed, CAST(date_time AS TIMESTAMP) AS at FROM shelter_outcomes
  UNION ALL SELECT 'test', CAST(id AS VARCHAR), lower(breed), CAST(date_time AS TIMESTAMP) FROM shelter_intake)
SELECT source, record_id, count(h.animal_id) AS breed_records,
  avg(CAST(outcome_type = 'Adoption' AS INTEGER)) AS adoption, avg(CAST(outcome_type = 'Died' AS INTEGER)) AS died,
  avg(CAST(outcome_type = 'Euthanasia' AS INTEGER)) AS euthanasia, avg(CAST(outcome_type = 'Return_to_owner' AS INTEGER)) AS return_to_owner,
  avg(CAST(outcome_type = 'Transfer' AS INTEGER)) AS transfer
FROM r LEFT JOIN shelter_outcomes h ON lower(h.breed) = r.breed AND CAST(h.date_time AS TIMESTAMP) < r.at GROUP BY source, record_id"""
