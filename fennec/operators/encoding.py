"""Fitted encoders and scalers: fit on training rows, apply to any table.

Fitted state that becomes columns of a model (sorted category levels, a mean
and deviation per column) is applied as literals in one projection.  State
that can be large (street frequencies, timestamp ranks, vocabularies) stays
in DataFrames and is joined.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fennec.operators.joins import lookup_join


def sorted_levels(df: DataFrame, col: str, always=()) -> list[str]:
    """Distinct non-null values of ``col`` plus ``always``, sorted as text (code point order).

    For categories whose levels become columns or codes of a model; values that
    grow with the data are encoded by joins (``frequency_encode``).
    """
    values = {r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().collect()}
    return sorted(values.union(always))


def one_hot_long(df: DataFrame, key: str, level_col: str, out_col: str, flag_col: str,
                 drop_first: bool = True, always=()) -> DataFrame:
    """One row per key and level with a 0/1 flag; the first sorted level is dropped when asked."""
    levels = sorted_levels(df, level_col, always)
    if drop_first:
        levels = levels[1:]
    if not levels:
        return df.select(F.col(key), F.lit(None).cast("string").alias(out_col),
                         F.lit(None).cast("int").alias(flag_col)).limit(0)
    lv = F.array(*[F.lit(v) for v in levels])
    return df.select(key, level_col, F.explode(lv).alias(out_col)).select(
        key, out_col, (F.col(level_col) == F.col(out_col)).cast("int").alias(flag_col))


def one_hot_columns(col: Column | str, levels, prefix: str, drop_first: bool = True) -> dict[str, Column]:
    """Wide 0/1 columns ``<prefix><level>`` for fitted ``levels`` (sanitised names)."""
    x = F.col(col) if isinstance(col, str) else col
    use = list(levels)[1:] if drop_first else list(levels)
    return {safe_name(prefix, v): F.coalesce((x == F.lit(v)).cast("int"), F.lit(0)) for v in use}


def safe_name(prefix: str, value) -> str:
    text = "".join(ch if ch.isalnum() else "_" for ch in str(value).strip().lower())
    return f"{prefix}{text}"


def label_codes(df: DataFrame, col: str) -> dict:
    """Codes 0 to n-1 for the distinct non-null values of ``col`` in sorted order."""
    return {v: i for i, v in enumerate(sorted_levels(df, col))}


def apply_codes(col: Column | str, codes: dict) -> Column:
    """Map values to fitted codes; unseen values give null."""
    x = F.col(col) if isinstance(col, str) else col
    if not codes:
        return F.lit(None).cast("int")
    mapping = F.create_map(*[item for k, v in codes.items() for item in (F.lit(k), F.lit(v))])
    return F.element_at(mapping, x).cast("int")


def frequency_encode(df: DataFrame, fit_on: DataFrame, col: str, out_col: str) -> DataFrame:
    """Replace ``col`` by how many rows of ``fit_on`` share its value; unseen or null gives 0."""
    counts = (fit_on.where(F.col(col).isNotNull()).groupBy(col)
              .agg(F.count(F.lit(1)).alias(out_col)))
    return lookup_join(df, counts, col, "left").withColumn(out_col, F.coalesce(F.col(out_col), F.lit(0)))


def frequent_terms(terms: DataFrame, term_col: str, min_count: int, by=()) -> DataFrame:
    """Terms occurring at least ``min_count`` times (per ``by`` group when given)."""
    return (terms.groupBy(*by, term_col).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") >= min_count))


def term_matches(texts: DataFrame, text_col: str, vocabulary: DataFrame, term_col: str,
                 by_word: bool = True) -> DataFrame:
    """Pairs of a distinct text and a vocabulary term that it contains, as (``text_col``, ``term_col``).

    A term matches when each of its space-separated words (with ``by_word``
    False: the whole term) is a substring of the text.  The pieces of a text
    that are as long as some word are joined to the words, so the cost follows
    the distinct texts and not their product with the vocabulary.  Null texts
    match nothing; an empty term matches every text.
    """
    words = F.array_distinct(F.split(term_col, " ")) if by_word else F.array(term_col)
    needed = vocabulary.select(term_col, F.size(words).alias("_needed"), F.explode(words).alias("_word"))
    lengths = [r[0] for r in needed.select(F.length("_word")).distinct().collect()]
    sizes = F.array(*[F.lit(n) for n in lengths]).cast("array<int>")
    sized = (texts.select(text_col).where(F.col(text_col).isNotNull()).distinct()
             .select(text_col, F.explode(sizes).alias("_size")).where(F.length(text_col) >= F.col("_size")))
    starts = F.sequence(F.lit(1), F.length(text_col) - F.col("_size") + 1)
    pieces = (sized.select(text_col, "_size", F.explode(starts).alias("_start"))
              .select(text_col, F.col(text_col).substr(F.col("_start"), F.col("_size")).alias("_word")).distinct())
    return (pieces.join(needed, "_word").groupBy(text_col, term_col, "_needed").agg(F.count("*").alias("_found"))
            .where(F.col("_found") == F.col("_needed")).select(text_col, term_col))


def with_terms(df: DataFrame, text: Column, vocabulary: DataFrame, term_col: str, out_col: str, by_word: bool = True) -> DataFrame:
    """Add ``out_col``, the sorted vocabulary terms that ``text`` contains (see ``term_matches``); a null text has none."""
    df = df.withColumn("_text", text)
    found = (term_matches(df, "_text", vocabulary, term_col, by_word).groupBy("_text")
             .agg(F.sort_array(F.collect_set(term_col)).alias(out_col)))
    return (lookup_join(df, found, "_text", "left")
            .withColumn(out_col, F.coalesce(out_col, F.array().cast("array<string>"))).drop("_text"))


def multi_hot(df: DataFrame, terms_col: str, vocabulary: list[str], out_col: str) -> DataFrame:
    """Add ``out_col``, a sparse vector with a 1 for each term of the record, in the order of ``vocabulary``.

    Terms outside the vocabulary are left out; an empty vocabulary gives a single 0.
    """
    model = CountVectorizerModel.from_vocabulary(vocabulary or [""], inputCol=terms_col, outputCol=out_col, binary=True)
    return model.transform(df)


def fit_standardizer(df: DataFrame, cols) -> dict[str, tuple[float | None, float | None]]:
    """Training mean and population deviation per column."""
    from fennec.operators.filters import mean_sd
    return mean_sd(df, cols)


def standardized(col: str, mean: float | None, sd: float | None) -> Column:
    """``(x - mean) / sd``; 0 when sd is 0; null stays null."""
    x = F.col(col).cast("double")
    if mean is None:
        return F.lit(None).cast("double")
    if not sd:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(mean)) / F.lit(sd)


def scalable_by_max(df: DataFrame, cols) -> list[str]:
    """Columns whose maximum is not 1 (binary 0/1 flags are left unscaled)."""
    row = df.agg(*[F.max(F.col(c).cast("double")).alias(c) for c in cols]).first()
    return [c for c in cols if row[c] != 1]


def fit_standardizer_by_max(df: DataFrame, cols) -> dict[str, tuple[float | None, float | None]]:
    """Training mean and population deviation of the columns whose maximum is not 1, in one pass.

    The same as ``fit_standardizer(df, scalable_by_max(df, cols))`` with one
    aggregation instead of two; binary 0/1 flags are left unscaled.
    """
    cols = list(cols)
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.max(F.col(c).cast("double")).alias(f"x{i}"), F.avg(c).alias(f"m{i}"),
                 F.stddev_pop(c).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(cols) if row[f"x{i}"] != 1}


def scalable_by_distinct(df: DataFrame, cols) -> list[str]:
    """Columns with a distinct count other than 2.

    Two plain aggregates instead of one distinct count per column: a column
    has exactly two distinct values when its minimum and maximum differ and
    no non-null value lies strictly between them.
    """
    cols = list(cols)
    ranges = df.agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(cols)],
                    *[F.max(c).alias(f"hi{i}") for i, c in enumerate(cols)]).first()
    between = []
    for i, c in enumerate(cols):
        lo, hi = ranges[f"lo{i}"], ranges[f"hi{i}"]
        if lo is None or lo == hi:
            between.append(F.lit(0).alias(f"b{i}"))
        else:
            x = F.col(c)
            between.append(F.count_if(x.isNotNull() & (x != F.lit(lo)) & (x != F.lit(hi))).alias(f"b{i}"))
    inner = df.agg(*between).first()
    return [c for i, c in enumerate(cols)
            if ranges[f"lo{i}"] is None or ranges[f"lo{i}"] == ranges[f"hi{i}"] or inner[f"b{i}"] > 0]
