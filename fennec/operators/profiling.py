"""Profiles: column statistics, frequencies, histograms and grouped summaries.

Each profile is one aggregate over the input.  Several groupings of the same
rows are computed in one scan by expanding every row into ``(name, value)``
pairs and grouping once, which Spark combines map-side before the shuffle.
Bin edges are fitted with a single-row aggregate and applied as literals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fennec.session import materialize


def _sketchable(df: DataFrame, c: str) -> Column:
    """The column in a type the HLL sketch accepts (integers, text); others as their text form."""
    kind = df.schema[c].dataType.simpleString()
    return F.col(c) if kind in ("int", "bigint", "string", "binary") else F.col(c).cast("string")


def column_profile(df: DataFrame, cols=None, approximate: bool = False, lg_k: int = 14) -> DataFrame:
    """Per column: Spark type name, distinct non-null values, nulls and row count.

    ``approximate`` replaces the exact distinct count with a mergeable HLL
    sketch of 2^lg_k registers (about 0.8% relative error at 14), whose
    memory does not grow with the input.
    """
    cols = list(cols or df.columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        distinct = (F.hll_sketch_estimate(F.hll_sketch_agg(_sketchable(df, c), lg_k)) if approximate
                    else F.count_distinct(F.col(c)))
        aggs += [distinct.alias(f"_d{i}"), F.count_if(F.col(c).isNull()).alias(f"_n{i}")]
    wide = df.agg(*aggs)
    name = "approx_distinct" if approximate else "distinct_values"
    rows = [F.struct(F.lit(c).alias("column"), F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                     F.col(f"_d{i}").cast("bigint").alias(name), F.col(f"_n{i}").cast("bigint").alias("null_values"),
                     F.col("_rows").cast("bigint").alias("row_count"))
            for i, c in enumerate(cols)]
    return wide.select(F.inline(F.array(*rows)))


def exact_quantiles(df: DataFrame, cols, probabilities) -> DataFrame:
    """Interpolated quantiles of numeric columns as (``column``, ``i``, ``quantile``), ``i`` numbering the probabilities.

    Values are counted and sorted across the cluster, and their ranks follow
    from the counts, so no task holds all values of a column.  Nulls are
    ignored; a column without values has no rows.
    """
    long = long_values(df, {c: F.col(c) for c in cols}, "column", "value", value_type="double")
    counts = long.where("value IS NOT NULL").groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    sorted_values = materialize(counts.orderBy("column", "value").withColumn("part", F.spark_partition_id()))
    by_column = Window.partitionBy("column")
    parts = sorted_values.groupBy("column", "part").agg(F.sum("n").alias("size")).select(
        "column", "part", (F.sum("size").over(by_column.orderBy("part")) - F.col("size")).alias("before"),
        F.sum("size").over(by_column).alias("total"))
    running = F.sum("n").over(Window.partitionBy("column", "part").orderBy("value"))
    ranked = sorted_values.withColumn("end", running).join(parts, ["column", "part"]).select(
        "column", "value", "total", (F.col("before") + F.col("end") - F.col("n")).alias("first"),
        (F.col("before") + F.col("end") - 1).alias("last"))

    def holds(rank: Column) -> Column:
        return rank.between(F.col("first"), F.col("last"))

    ranks = F.transform(F.array(*[F.lit(float(p)) for p in probabilities]),
                        lambda p, i: F.struct(i.alias("i"), (p * (F.col("total") - 1)).alias("rank")))
    hits = F.filter(ranks, lambda r: holds(F.floor(r["rank"])) | holds(F.ceil(r["rank"])))
    found = ranked.select("column", "value", "first", "last", F.inline(hits)).groupBy("column", "i", "rank").agg(
        F.max(F.when(holds(F.floor("rank")), F.col("value"))).alias("low"),
        F.max(F.when(holds(F.ceil("rank")), F.col("value"))).alias("high"))
    between = F.col("low") + (F.col("high") - F.col("low")) * (F.col("rank") - F.floor("rank"))
    return found.select("column", "i", F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(between)
                        .alias("quantile"))


def describe_numeric(df: DataFrame, cols) -> DataFrame:
    """Count, mean, sample sd, min, interpolated quartiles and max per numeric column."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"c{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"c{i}").cast("bigint").alias("count"),
                     F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("sd"), F.col(f"lo{i}").alias("min"),
                     F.col(f"hi{i}").alias("max"))
            for i, c in enumerate(cols)]
    quartiles = exact_quantiles(df, cols, (0.25, 0.5, 0.75)).groupBy("column").agg(
        *[F.max(F.when(F.col("i") == i, F.col("quantile"))).alias(q) for i, q in enumerate(("q25", "q50", "q75"))])
    return df.agg(*aggs).select(F.inline(F.array(*rows))).join(quartiles, "column", "left").select(
        "column", "count", "mean", "sd", "min", "q25", "q50", "q75", "max")


def long_values(df: DataFrame, named: dict[str, Column], name_col: str, value_col: str,
                keep=(), value_type: str | None = None) -> DataFrame:
    """Expand each row into one ``(name, value)`` row per entry of ``named``, keeping ``keep`` columns."""
    structs = []
    for name, col in named.items():
        v = col.cast(value_type) if value_type else col
        structs.append(F.struct(*[F.col(k) for k in keep], F.lit(name).alias(name_col), v.alias(value_col)))
    return df.select(F.inline(F.array(*structs)))


def value_counts(df: DataFrame, cols) -> DataFrame:
    """Frequency and share of each non-null value of each column, values as text."""
    named = {c: F.col(c).cast("string") for c in cols}
    long = long_values(df, named, "column", "value").where(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("trips"))
    total = F.sum("trips").over(Window.partitionBy("column"))
    return counts.withColumn("share", F.col("trips") / total)


def fit_range(df: DataFrame, cols) -> dict[str, tuple[float | None, float | None]]:
    """Minimum and maximum of each column over its non-null values."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.min(F.col(c).cast("double")).alias(f"lo{i}"), F.max(F.col(c).cast("double")).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(cols)}


def equal_width_bin(x: Column, lo: float, hi: float, bins: int) -> Column:
    """Bin of ``x`` among ``bins`` equal widths from ``lo`` to ``hi``; the maximum is in the last bin."""
    if lo is None or hi is None:
        return F.lit(None).cast("int")
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(0))
    width = (hi - lo) / bins
    raw = F.floor((x.cast("double") - F.lit(lo)) / F.lit(width))
    return F.when(x.isNotNull(), F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))).cast("int")


def histogram(df: DataFrame, col: str, bins: int = 100) -> DataFrame:
    """Equal-width histogram from min to max with every bin present (0 when empty)."""
    lo, hi = fit_range(df, [col])[col]
    counts = (df.select(equal_width_bin(F.col(col), lo, hi, bins).alias("bin"))
              .where(F.col("bin").isNotNull()).groupBy("bin").agg(F.count(F.lit(1)).alias("trips")))
    width = (hi - lo) / bins if lo is not None else None
    spark = df.sparkSession
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is not None:
        all_bins = all_bins.select("bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
                                   (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"))
    else:
        all_bins = all_bins.select("bin", F.lit(None).cast("double").alias("lower"),
                                   F.lit(None).cast("double").alias("upper"))
    return (all_bins.join(F.broadcast(counts), "bin", "left")
            .select("bin", "lower", "upper", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips")))


def grouped_distribution(df: DataFrame, by: str, bin_col: Column, count_name: str = "trips") -> DataFrame:
    """Rows per group and bin, with the share of the group's rows in each bin."""
    counts = (df.select(F.col(by), bin_col.alias("bin")).groupBy(by, "bin")
              .agg(F.count(F.lit(1)).alias(count_name)))
    return counts.withColumn("share", F.col(count_name) / F.sum(count_name).over(Window.partitionBy(by)))


def grouped_means(long: DataFrame, keys, value: str, count_name: str = "trips",
                  mean_name: str = "mean_duration") -> DataFrame:
    """Count and mean of ``value`` per key combination."""
    return long.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name), F.avg(value).alias(mean_name))


def binned_target_profile(df: DataFrame, measures, target: str, bins: int = 20) -> DataFrame:
    """Per measure and non-empty equal-width bin: rows and count, mean, min, max of ``target``."""
    ranges = fit_range(df, measures)
    named = {m: equal_width_bin(F.col(m), *ranges[m], bins) for m in measures}
    long = long_values(df, named, "measure", "bin", keep=(target,)).where(F.col("bin").isNotNull())
    return long.groupBy("measure", "bin").agg(
        F.count(F.lit(1)).alias("trips"), F.avg(target).alias("mean_duration"),
        F.min(target).alias("min_duration"), F.max(target).alias("max_duration"))


def quantile_curve(df: DataFrame, col: str, points: int = 101) -> DataFrame:
    """Interpolated quantiles at ``points`` evenly spaced probabilities from 0 to 1."""
    curve = exact_quantiles(df, [col], [i / (points - 1) for i in range(points)])
    return curve.select(F.col("i").alias("p"), F.col("quantile").alias("duration"))


def approximate_quantiles(df: DataFrame, col: str, points: int = 101, accuracy: int = 10000) -> DataFrame:
    """Quantiles of ``col`` within ``1/accuracy`` rank error, end points exact.

    Each returned value is an actual input value; the sketch merges map-side,
    so memory does not grow with the input.
    """
    probs = F.array(*[F.lit(i / (points - 1)) for i in range(points)])
    q = df.agg(F.percentile_approx(F.col(col), probs, accuracy).alias("q"),
               F.min(col).alias("lo"), F.max(col).alias("hi"))
    last = points - 1
    exploded = q.select("lo", "hi", F.posexplode("q").alias("p", "v"))
    value = F.when(F.col("p") == 0, F.col("lo")).when(F.col("p") == last, F.col("hi")).otherwise(F.col("v"))
    return exploded.select(F.col("p").cast("int").alias("p"), value.alias("duration"))
