"""The shelter-outcome recipe: model-ready records and four classifiers compared by log loss.

Vocabularies, category levels and the scaler are fitted on training records
only and applied to both tables.  The breed and colour terms of a record are a
list, found by a join with the vocabularies; models read them as sparse
indicators, so neither plan nor rows grow with the vocabularies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fennec.functions import text
from fennec.functions.datetime import calendar_part, parse_timestamp
from fennec.operators import encoding, evaluation, models, neighbours, splits
from fennec.plans import shelter as jobs
from fennec.session import materialize, scratch_path
from fennec.sources import tables

CLASSES = jobs.OUTCOME_CLASSES
PROB_COLUMNS = ("adoption", "died", "euthanasia", "return_to_owner", "transfer")
BOOSTED = dict(maxIter=20, maxDepth=4, stepSize=0.1, subsamplingRate=0.8, seed=0)


@dataclass
class ShelterTable:
    frame: DataFrame          # source, record_id, outcome_type, label (train only), one column per feature, breed_terms, color_terms
    features: list[str]
    breeds: list[str]         # vocabularies, sorted
    colors: list[str]
    classes: list[str]        # outcome names in code order


def build_shelter_table(train: DataFrame, test: DataFrame) -> ShelterTable:
    """Model-ready records of both tables: name, time, type, sex and age features, and the breed and colour terms they contain.

    Missing values give 0 (an unreadable age -1) and no terms.
    """
    recs = jobs.records(train, test)
    classes = encoding.sorted_levels(train, "outcome_type")
    type_codes = encoding.label_codes(train, "animal_type")
    status, sex = text.sex_status("sex_upon_outcome")
    prepared = recs.select("*", status.alias("status"), F.coalesce(sex, F.lit("Unknown")).alias("sex"),
                           parse_timestamp("date_time").alias("ts"))
    fit = prepared.where(F.col("source") == "train")
    status_levels = encoding.sorted_levels(fit, "status")
    sex_levels = encoding.sorted_levels(fit, "sex")
    breeds, colors = materialize(jobs.breed_vocabulary_table(train)), materialize(jobs.color_vocabulary_table(train))
    prepared = encoding.with_terms(prepared, text.normalize_breed("breed"), breeds, "term", "breed_terms")
    prepared = encoding.with_terms(prepared, F.lower("color"), colors, "token", "color_terms", by_word=False)
    cols = {
        "name_missing": text.missing_flag("name"),
        **{p: calendar_part("ts", p) for p in ("year", "month", "day", "hour", "weekday", "week")},
        "animal_type_code": encoding.apply_codes("animal_type", type_codes),
        **encoding.one_hot_columns("status", status_levels, "status_"),
        **encoding.one_hot_columns("sex", sex_levels, "sex_"),
        "age_years": text.age_in_years("age_upon_outcome"),
        **text.keyword_flags(F.lower(F.col("breed"))),
    }
    label = encoding.apply_codes("outcome_type", {c: i for i, c in enumerate(classes)}).cast("double")
    frame = prepared.select("source", "record_id", "outcome_type", label.alias("label"),
                            *[c.cast("double").alias(n) for n, c in cols.items()], "breed_terms", "color_terms")
    return ShelterTable(frame.fillna(0.0, subset=list(cols)), list(cols), encoding.sorted_levels(breeds, "term"),
                        encoding.sorted_levels(colors, "token"), classes)


def load_shelter_table(spark: SparkSession, base: str) -> ShelterTable:
    return build_shelter_table(tables.shelter_outcomes(spark, base), tables.shelter_intake(spark, base))


def shelter_feature_table(spark: SparkSession, base: str) -> DataFrame:
    """Model-ready shelter records of train and test, one row per record."""
    return load_shelter_table(spark, base).frame


@dataclass
class ShelterModelData:
    train: DataFrame   # record_id, label, features
    test: DataFrame
    features: list[str]   # names in vector order
    classes: list[str]


def model_data(table: ShelterTable) -> ShelterModelData:
    """Standardise non-binary columns with training statistics and assemble vectors, terms as sparse indicators.

    The features are written once, so the statistics passes and the two
    prepared tables read them instead of parsing the records again.
    """
    frame = materialize(table.frame)
    train = frame.where((F.col("source") == "train") & F.col("label").isNotNull())
    test = frame.where(F.col("source") == "test")
    stats = encoding.fit_standardizer(train, encoding.scalable_by_distinct(train, table.features))

    def prepare(df):
        cols = [encoding.standardized(c, *stats[c]).alias(c) if c in stats else F.col(c) for c in table.features]
        df = df.select("record_id", "label", *cols, "breed_terms", "color_terms").fillna(0.0, subset=table.features)
        flags = [(terms, vocabulary) for terms, vocabulary in (("breed_terms", table.breeds), ("color_terms", table.colors)) if vocabulary]
        for terms, vocabulary in flags:
            df = encoding.multi_hot(df, terms, vocabulary, f"{terms}_flags")
        return models.assemble(df, [*table.features, *[f"{terms}_flags" for terms, _ in flags]]).select("record_id", "label", "features")

    names = [*table.features, *[f"breed {t}" for t in table.breeds], *[f"color {t}" for t in table.colors]]
    return ShelterModelData(materialize(prepare(train)), materialize(prepare(test)), names, table.classes)


_MODEL_DATA: dict = {}


def load_model_data(spark: SparkSession, base: str) -> ShelterModelData:
    """Model inputs of the shelter tables under ``base``, reused within one application."""
    key = (spark.sparkContext.applicationId, base, tables.input_version(spark, base, "shelter_outcomes", "shelter_intake"))
    if key not in _MODEL_DATA:
        _MODEL_DATA[key] = model_data(load_shelter_table(spark, base))
    return _MODEL_DATA[key]


def probability_columns(df: DataFrame, classes: list[str], probs: str = "probs") -> list:
    """The five named probability columns from a probability array in class-code order."""
    out = []
    for name, col in zip(CLASSES, PROB_COLUMNS):
        out.append((F.get(F.col(probs), classes.index(name)) if name in classes else F.lit(0.0))
                   .cast("double").alias(col))
    return out


_BOOSTED_FITS: dict = {}


def boosted_folds(data: ShelterModelData, k: int = 2, params=BOOSTED):
    """Stratified folds; per fold a one-vs-rest boosted model trained on the other folds.

    The fits are kept for the life of the model inputs, so the intake
    predictions and the model comparison of one application share them.
    """
    key = (id(data), k, tuple(sorted(params.items())))
    if key in _BOOSTED_FITS:
        return _BOOSTED_FITS[key][:2]
    folded = materialize(splits.stratified_folds(data.train, "label", "record_id", k))
    n = len(data.classes)

    def run(f):
        return f, models.one_vs_rest_boosted(folded.where(F.col("fold") != f), n, params)

    fits = models.parallel(run, list(range(k)), workers=k)
    _BOOSTED_FITS[key] = (folded, fits, data)
    return folded, fits


def boosted_out_of_fold(data: ShelterModelData, folded, fits) -> DataFrame:
    n = len(data.classes)
    parts = [models.ovr_probabilities(m, folded.where(F.col("fold") == f), n).select("record_id", "label", "probs")
             for f, m in fits]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def predict_outcomes(data: ShelterModelData, params=BOOSTED) -> tuple[DataFrame, DataFrame]:
    """(intake probabilities averaged over fold models, out-of-fold training probabilities)."""
    folded, fits = boosted_folds(data, 2, params)
    n = len(data.classes)
    preds = [models.ovr_probabilities(m, data.test, n).select("record_id", "probs") for _, m in fits]
    union = preds[0]
    for p in preds[1:]:
        union = union.unionByName(p)
    averaged = evaluation.average_probabilities(union, "record_id", "probs", n)
    return averaged, boosted_out_of_fold(data, folded, fits)


def predict_shelter_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Five outcome probabilities for every intake record, averaged over two stratified fold models."""
    data = load_model_data(spark, base)
    averaged, _ = predict_outcomes(data)
    out = averaged.select(F.col("record_id").cast("bigint").alias("id"), *probability_columns(averaged, data.classes))
    out = materialize(out)
    out.write.mode("errorifexists").option("header", True).csv(scratch_path(spark, "shelter-submission"))
    return out


def outcome_calibration(spark: SparkSession, base: str, bins: int = 10) -> DataFrame:
    """Predicted against observed share per outcome and probability band, each record scored out of fold.

    Where the two shares differ, the probabilities of that band can't be taken at their word.
    """
    data = load_model_data(spark, base)
    oof = boosted_out_of_fold(data, *boosted_folds(data))
    names = F.array(*[F.lit(c) for c in data.classes])
    rows = oof.select("label", F.posexplode("probs").alias("code", "probability"))
    band = F.least(F.floor(F.col("probability") * bins), F.lit(bins - 1)).cast("int")
    return rows.groupBy(F.get(names, F.col("code")).alias("outcome"), band.alias("bin")).agg(
        F.count("*").alias("records"), F.avg("probability").alias("mean_probability"),
        F.avg((F.col("label") == F.col("code")).cast("double")).alias("observed_share"))


def validation_split(data: ShelterModelData):
    split = splits.holdout_split(data.train, "record_id", 0.2, 0)
    return split.where("split = 'train'"), split.where("split = 'valid'")


def network_probabilities(data: ShelterModelData) -> DataFrame:
    fit_part, valid = validation_split(data)
    model = models.network_classifier(fit_part, len(data.features), len(data.classes))
    return models.probability_array(model, valid).select("record_id", "label", "probs")


def forest_probabilities(data: ShelterModelData) -> DataFrame:
    fit_part, valid = validation_split(data)
    model = models.forest_classifier(fit_part, trees=10)
    return models.probability_array(model, valid).select("record_id", "label", "probs")


def neighbour_probabilities(data: ShelterModelData, k: int = 5, approximate: bool = False) -> DataFrame:
    """Outcome shares among the ``k`` nearest training records of each validation record."""
    fit_part, valid = validation_split(data)
    train = materialize(fit_part.select(F.col("record_id").alias("t"), "label", vector_to_array("features").alias("vec")))
    query = materialize(valid.select(F.col("record_id").alias("q"), vector_to_array("features").alias("vec")))
    if approximate:
        near = neighbours.approximate_neighbours(train, query, k, neighbours.default_bucket_length(len(data.features)))
    else:
        near = neighbours.exact_neighbours(train, query, k)
    shares = neighbours.class_shares(near, len(data.classes))
    return shares.join(valid.select(F.col("record_id").alias("q"), "label"), "q").withColumnRenamed("q", "record_id")


def _named(df: DataFrame, classes) -> DataFrame:
    return df.select(F.col("record_id").alias("animal_id"), *probability_columns(df, classes))


def outcome_network_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """Validation-record outcome probabilities from a feed-forward network with softmax output."""
    data = load_model_data(spark, base)
    return _named(network_probabilities(data), data.classes)


def outcome_forest_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """Validation-record outcome probabilities from a 10-tree entropy random forest."""
    data = load_model_data(spark, base)
    return _named(forest_probabilities(data), data.classes)


def outcome_neighbour_shares(spark: SparkSession, base: str) -> DataFrame:
    """Outcome shares among the five exact nearest training records of each validation record."""
    data = load_model_data(spark, base)
    return _named(neighbour_probabilities(data), data.classes)


def approximate_outcome_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """Outcome shares among up to five near training records found through LSH buckets."""
    data = load_model_data(spark, base)
    return _named(neighbour_probabilities(data, approximate=True), data.classes)


def compare_outcome_models(spark: SparkSession, base: str) -> DataFrame:
    """Validation log loss and rows scored of the boosted, network, forest and neighbour models."""
    data = load_model_data(spark, base)
    _, oof = predict_outcomes(data)
    scored = {"boosted": oof, "network": network_probabilities(data), "forest": forest_probabilities(data),
              "neighbours": neighbour_probabilities(data)}
    rows = []
    for name, df in scored.items():
        r = evaluation.log_loss(df, "probs", "label").first()
        rows.append((name, float(r["log_loss"]), int(r["rows_scored"])))
    return spark.createDataFrame(rows, "model string, log_loss double, rows_scored bigint")
