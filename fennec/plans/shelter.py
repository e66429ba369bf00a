"""Shelter-record jobs: free-text fields to typed features, vocabularies and profiles.

Training records (``shelter_outcomes``, key ``animal_id``) and records to
classify (``shelter_intake``, key ``id``) are handled as one table tagged by
``source``; everything learned (vocabularies, category codes, scalers) is
fitted on the training records only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fennec.functions import text
from fennec.functions.datetime import calendar_part, parse_timestamp
from fennec.operators import encoding
from fennec.sources import tables

DESCRIPTION = ("name", "date_time", "animal_type", "sex_upon_outcome", "age_upon_outcome", "breed", "color")
OUTCOME_CLASSES = ("Adoption", "Died", "Euthanasia", "Return_to_owner", "Transfer")
BREED_MIN_COUNT = 10
COLOR_MIN_COUNT = 10

_RECORDS = """rec AS (SELECT 'train' AS source, animal_id AS record_id, name, date_time, animal_type, sex_upon_outcome,
                    age_upon_outcome, breed, color FROM shelter_outcomes
             UNION ALL SELECT 'test', CAST(id AS VARCHAR), name, date_time, animal_type, sex_upon_outcome,
                    age_upon_outcome, breed, color FROM shelter_intake)"""


def records(train: DataFrame, test: DataFrame) -> DataFrame:
    """Training and intake records as one table with ``source`` and text ``record_id``; intake has no outcome."""
    a = train.select(F.lit("train").alias("source"), F.col("animal_id").alias("record_id"), *DESCRIPTION,
                     "outcome_type")
    b = test.select(F.lit("test").alias("source"), F.col("id").cast("string").alias("record_id"), *DESCRIPTION)
    return a.unionByName(b, allowMissingColumns=True)


def shelter_records(spark: SparkSession, base: str) -> DataFrame:
    return records(tables.shelter_outcomes(spark, base), tables.shelter_intake(spark, base))


def shelter_missing_flags(spark: SparkSession, base: str) -> DataFrame:
    """1 where the record has no name (an empty name counts as present)."""
    return shelter_records(spark, base).select("source", "record_id", text.missing_flag("name").alias("name_missing"))


SHELTER_MISSING_FLAGS_SQL = f"WITH {_RECORDS} SELECT source, record_id, CAST(name IS NULL AS INTEGER) AS name_missing FROM rec"


def shelter_sex_status(spark: SparkSession, base: str) -> DataFrame:
    """Reproductive status (Spayed and Neutered as Fixed) and sex from the combined text."""
    status, sex = text.sex_status("sex_upon_outcome")
    return shelter_records(spark, base).select("source", "record_id", status.alias("status"), sex.alias("sex"))


_STATUS_SQL = """CASE WHEN sex_upon_outcome IS NULL OR sex_upon_outcome = 'Unknown' THEN 'Unknown'
       WHEN split_part(sex_upon_outcome, ' ', 1) IN ('Spayed', 'Neutered') THEN 'Fixed'
       ELSE split_part(sex_upon_outcome, ' ', 1) END"""
_SEX_SQL = """CASE WHEN sex_upon_outcome IS NULL OR sex_upon_outcome = 'Unknown' THEN 'Unknown'
       WHEN strpos(sex_upon_outcome, ' ') > 0 THEN substr(sex_upon_outcome, strpos(sex_upon_outcome, ' ') + 1)
       ELSE NULL END"""
SHELTER_SEX_STATUS_SQL = f"WITH {_RECORDS} SELECT source, record_id, {_STATUS_SQL} AS status, {_SEX_SQL} AS sex FROM rec"


def shelter_age_years(spark: SparkSession, base: str) -> DataFrame:
    """Age upon outcome in fractional years; -1 when missing or unreadable."""
    return shelter_records(spark, base).select("source", "record_id",
                                               text.age_in_years("age_upon_outcome").alias("age_years"))


_AGE_SQL = """coalesce(TRY_CAST(split_part(age_upon_outcome, ' ', 1) AS DOUBLE) /
  CASE split_part(age_upon_outcome, ' ', 2) WHEN 'year' THEN 1.0 WHEN 'years' THEN 1.0 WHEN 'month' THEN 12.0
       WHEN 'months' THEN 12.0 WHEN 'week' THEN 52.0 WHEN 'weeks' THEN 52.0 WHEN 'day' THEN 365.0
       WHEN 'days' THEN 365.0 END, -1.0)"""
SHELTER_AGE_YEARS_SQL = f"WITH {_RECORDS} SELECT source, record_id, {_AGE_SQL} AS age_years FROM rec"


def breed_keyword_flags(spark: SparkSession, base: str) -> DataFrame:
    """Mix and coat-length flags from substrings of the lower-cased breed."""
    flags = text.keyword_flags(F.lower(F.col("breed")))
    return shelter_records(spark, base).select("source", "record_id", *[v.alias(k) for k, v in flags.items()])


BREED_KEYWORD_FLAGS_SQL = f"""WITH {_RECORDS}
SELECT source, record_id, CAST(coalesce(contains(lower(breed), 'mix'), false) AS INTEGER) AS mix,
  CAST(coalesce(contains(lower(breed), 'shorthair'), false) AS INTEGER) AS shorthair,
  CAST(coalesce(contains(lower(breed), 'medium hair'), false) AS INTEGER) AS medium_hair,
  CAST(coalesce(contains(lower(breed), 'longhair'), false) AS INTEGER) AS longhair FROM rec"""


def breed_vocabulary_table(train: DataFrame, min_count: int = BREED_MIN_COUNT) -> DataFrame:
    """Breed terms seen ``min_count`` times as first or as second breed, trimmed and distinct."""
    parts = train.select(F.posexplode(text.breed_parts("breed")).alias("pos", "term")).where(F.col("pos") < 2)
    frequent = encoding.frequent_terms(parts, "term", min_count, by=("pos",))
    return frequent.select(F.trim("term").alias("term")).distinct()


def breed_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """The breed vocabulary learned on training records."""
    return breed_vocabulary_table(tables.shelter_outcomes(spark, base))


_BREED_PARTS = """string_split(trim(replace(replace(replace(replace(replace(replace(lower(breed), 'black/tan', 'black-tan'),
  'mix', ''), 'shorthair', ''), 'medium hair', ''), 'longhair', ''), '  ', ' ')), '/')"""
_BREED_VOCAB = f"""bp AS (SELECT {_BREED_PARTS} AS p FROM shelter_outcomes),
bv AS (SELECT DISTINCT trim(term) AS term FROM (
         SELECT p[1] AS term FROM bp WHERE p[1] IS NOT NULL GROUP BY 1 HAVING count(*) >= 10
         UNION ALL SELECT p[2] FROM bp WHERE len(p) >= 2 GROUP BY 1 HAVING count(*) >= 10))"""
BREED_VOCABULARY_SQL = f"WITH {_BREED_VOCAB} SELECT term FROM bv"


def breed_matches(spark: SparkSession, base: str) -> DataFrame:
    """Record and breed-term pairs where every word of the term occurs in the record's breed text."""
    recs = shelter_records(spark, base).select("source", "record_id", text.normalize_breed("breed").alias("_text"))
    pairs = encoding.term_matches(recs, "_text", breed_vocabulary(spark, base), "term")
    return recs.join(pairs, "_text").select("source", "record_id", "term")


BREED_MATCHES_SQL = f"""WITH {_RECORDS}, {_BREED_VOCAB},
x AS (SELECT source, record_id, replace(lower(breed), 'black/tan', 'black-tan') AS b FROM rec)
SELECT source, record_id, term FROM x, bv
WHERE b IS NOT NULL AND len(list_filter(string_split(term, ' '), lambda w: NOT contains(b, w))) = 0"""


def color_vocabulary_table(train: DataFrame, min_count: int = COLOR_MIN_COUNT) -> DataFrame:
    """Colour tokens (first four of each record, pooled) occurring ``min_count`` times."""
    tokens = train.select(F.explode(text.color_tokens("color")).alias("token")).where(F.col("token") != "")
    return encoding.frequent_terms(tokens, "token", min_count)


def color_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """The colour vocabulary learned on training records, with occurrences."""
    return color_vocabulary_table(tables.shelter_outcomes(spark, base))


_COLOR_VOCAB = """ct AS (SELECT unnest(string_split_regex(lower(color), '[/\\s]')[1:4]) AS token FROM shelter_outcomes),
cv AS (SELECT token, count(*) AS occurrences FROM ct WHERE token <> '' GROUP BY 1 HAVING count(*) >= 10)"""
COLOR_VOCABULARY_SQL = f"WITH {_COLOR_VOCAB} SELECT token, occurrences FROM cv"


def color_matches(spark: SparkSession, base: str) -> DataFrame:
    """Record and colour-token pairs where the token is a substring of the lower-cased colour."""
    recs = shelter_records(spark, base).select("source", "record_id", F.lower("color").alias("_text"))
    pairs = encoding.term_matches(recs, "_text", color_vocabulary(spark, base), "token", by_word=False)
    return recs.join(pairs, "_text").select("source", "record_id", "token")


COLOR_MATCHES_SQL = f"""WITH {_RECORDS}, {_COLOR_VOCAB}
SELECT source, record_id, token FROM rec, cv WHERE contains(lower(color), token)"""

SHELTER_PARTS = ("year", "month", "day", "hour", "weekday", "week")


def shelter_calendar_parts(spark: SparkSession, base: str) -> DataFrame:
    """Year, month, day, hour, weekday and Monday-based week of each outcome time."""
    recs = shelter_records(spark, base).withColumn("ts", parse_timestamp("date_time"))
    return recs.select("source", "record_id", *[calendar_part("ts", p).alias(p) for p in SHELTER_PARTS])


SHELTER_CALENDAR_PARTS_SQL = f"""WITH {_RECORDS}, p AS (SELECT *, strptime(date_time, '%Y-%m-%d %H:%M:%S') AS ts FROM rec)
SELECT source, record_id, year(ts)::INTEGER AS year, month(ts)::INTEGER AS month, day(ts)::INTEGER AS day,
  hour(ts)::INTEGER AS hour, isodow(ts)::INTEGER AS weekday, CAST(strftime(ts, '%W') AS INTEGER) AS week FROM p"""

CODED_COLUMNS = ("outcome_type", "animal_type", "status", "sex")


def coded_source(train: DataFrame) -> DataFrame:
    """Training records with the sex split applied (null sex becomes Unknown)."""
    status, sex = text.sex_status("sex_upon_outcome")
    return train.select("outcome_type", "animal_type", status.alias("status"),
                        F.coalesce(sex, F.lit("Unknown")).alias("sex"))


def fit_label_codes(train: DataFrame) -> dict[str, dict[str, int]]:
    src = coded_source(train)
    return {c: encoding.label_codes(src, c) for c in CODED_COLUMNS}


def shelter_label_codes(spark: SparkSession, base: str) -> DataFrame:
    """Codes 0 to n-1 per coded column, in sorted value order on training records."""
    src = coded_source(tables.shelter_outcomes(spark, base))
    parts = [F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in CODED_COLUMNS]
    values = src.select(F.inline(F.array(*parts))).where(F.col("value").isNotNull()).distinct()
    from pyspark.sql.window import Window
    return values.withColumn("code", (F.dense_rank().over(Window.partitionBy("column").orderBy("value")) - 1)
                             .cast("int"))


SHELTER_LABEL_CODES_SQL = f"""WITH s AS (SELECT outcome_type, animal_type, {_STATUS_SQL} AS status,
  coalesce({_SEX_SQL}, 'Unknown') AS sex FROM shelter_outcomes),
v AS (SELECT DISTINCT * FROM (SELECT 'outcome_type' AS "column", outcome_type AS value FROM s
      UNION ALL SELECT 'animal_type', animal_type FROM s UNION ALL SELECT 'status', status FROM s
      UNION ALL SELECT 'sex', sex FROM s) WHERE value IS NOT NULL)
SELECT "column", value, CAST(dense_rank() OVER (PARTITION BY "column" ORDER BY value COLLATE "C") - 1 AS INTEGER)
  AS code FROM v"""


def outcome_profile(spark: SparkSession, base: str) -> DataFrame:
    """Outcome counts and shares by animal type, sex status and whole-year age band."""
    from fennec.operators.profiling import long_values
    from pyspark.sql.window import Window
    train = tables.shelter_outcomes(spark, base)
    status, _ = text.sex_status("sex_upon_outcome")
    named = {"animal_type": F.col("animal_type"), "status": status,
             "age_band": F.floor(text.age_in_years("age_upon_outcome")).cast("bigint").cast("string")}
    long = long_values(train, named, "dimension", "value", keep=("outcome_type",))
    counts = long.groupBy("dimension", "value", "outcome_type").agg(F.count(F.lit(1)).alias("records"))
    share = F.col("records") / F.sum("records").over(Window.partitionBy("dimension", "value"))
    return counts.withColumn("share", share).select("dimension", "value", "outcome_type", "records", "share")


OUTCOME_PROFILE_SQL = f"""WITH l AS (
  SELECT 'animal_type' AS dimension, animal_type AS value, outcome_type FROM shelter_outcomes
  UNION ALL SELECT 'status', {_STATUS_SQL}, outcome_type FROM shelter_outcomes
  UNION ALL SELECT 'age_band', CAST(CAST(floor({_AGE_SQL}) AS BIGINT) AS VARCHAR), outcome_type FROM shelter_outcomes),
c AS (SELECT dimension, value, outcome_type, count(*) AS records FROM l GROUP BY ALL)
SELECT dimension, value, outcome_type, records, records / sum(records) OVER (PARTITION BY dimension, value) AS share
FROM c"""


def outcome_stratified_folds(spark: SparkSession, base: str, k: int = 2, seed: int = 0) -> DataFrame:
    """Two shuffled folds of training records; within each outcome class the sizes differ by at most one."""
    from fennec.operators.splits import stratified_folds
    train = tables.shelter_outcomes(spark, base).select("animal_id", "outcome_type")
    return stratified_folds(train, "outcome_type", "animal_id", k, seed).select("animal_id", "fold")
