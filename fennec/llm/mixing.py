"""A training mix in which every source has its target share of words.

Sources have weights; each source's target is its share of all words, but no
more than ``MOST_COPIES`` times what it has, and the excess goes to the others
by weight.  Within a source every distinct text has the same chance: a document
whose text occurs k times there is taken on average a k-th as often as one
whose text occurs once, up to ``MOST_COPIES`` times, scaled so that the source meets
its target.  The whole part of that rate gives certain copies, the rest is an
inclusion probability.  Pareto order sampling fills the rest: documents are
ranked by their random odds over their inclusion odds and taken in that order
until the source's target is met as nearly as whole documents allow.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fennec.llm.ranks import random_place, running_total, source_key
from fennec.llm.stored import lookup, stored

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
#: A text of more than one in so many rows is sent to every executor.
FREQUENT_TEXTS = 10_000
#: Log odds of ranks lie within twice this number.
RANK_SPREAD = 50


def word_count(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _share_out(df: DataFrame, group: list, total: Column, room: Column, weight: Column, tie: Column, name: str) -> DataFrame:
    """Add ``name``, each row's part of its group's ``total``: by weight, but no more than its ``room``.

    The water level is the highest mean of what is left per weight left, over
    the rows of a group sorted by how soon they are full.
    """
    full_order = Window.partitionBy(*group).orderBy(room / weight, tie)
    full_before = F.coalesce(F.sum(room).over(full_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum(weight).over(full_order.rowsBetween(0, Window.unboundedFollowing))
    return (df.withColumn("_level", (total - full_before) / weight_left)
            .withColumn(name, F.least(room, F.max("_level").over(Window.partitionBy(*group)) * weight)).drop("_level"))


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``); sources in code point order, null last, get the weights in turn."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    sizes = sizes.withColumn("_weight", weight).withColumn("_all", F.sum("source_size").over(Window.partitionBy()))
    return _share_out(sizes, [], F.col("_all"), F.col("source_size") * float(most), F.col("_weight"), F.col("source"), "target").drop(
        "_weight", "_all")


def _with_same_texts(df: DataFrame, repeated: DataFrame, rows: int) -> DataFrame:
    """Add ``same_texts``, how many documents of the source have the row's text.

    Texts that make up more than one in ``FREQUENT_TEXTS`` rows are fewer than that
    and always broadcast; their rows are spread over the join with the other repeated texts.
    """
    is_frequent = F.col("same_texts") * FREQUENT_TEXTS > rows
    frequent = repeated.where(is_frequent).withColumnRenamed("same_texts", "_frequent")
    others = repeated.where(~is_frequent).withColumn("_open", F.lit(True))
    df = df.join(F.broadcast(frequent), ["_source", "_text"], "left").withColumn("_open", F.col("_frequent").isNull())
    df = df.withColumn("_text", F.when(F.col("_open"), F.col("_text")).otherwise(F.xxhash64("_place")))
    return (df.join(lookup(others), ["_source", "_text", "_open"], "left")
            .withColumn("same_texts", F.coalesce("_frequent", "same_texts", F.lit(1))).drop("_text", "_open", "_frequent"))


def _keys(seed: int) -> list[Column]:
    return [source_key().alias("_source"), F.xxhash64("text").alias("_text"), random_place(seed, "doc_id", "text").alias("_place")]


@dataclass
class MixPlan:
    documents: DataFrame   # doc_id, source, size, _source, _place, same_texts
    repeated: DataFrame    # _source, _text, same_texts: texts that several documents of a source have
    rates: DataFrame       # per source and same_texts: source_size, target, certain copies, chance of one more, last rank taken
    rows: int


def plan_mix(docs: DataFrame, weights: tuple = WEIGHTS, most: int = MOST_COPIES, seed: int = 29) -> MixPlan:
    """How often documents are taken, by source and number of equal texts there."""
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), *_keys(seed)), "mix-sizes")
    rows = sized.count()
    repeated = stored(sized.groupBy("_source", "_text").agg(F.count("*").alias("same_texts")).where("same_texts > 1"), "mix-repeated")
    documents = stored(_with_same_texts(sized, repeated, rows), "mix-documents")

    groups = documents.groupBy("_source", "same_texts").agg(F.first("source").alias("source"), F.sum("size").alias("_size"))
    sources = groups.groupBy("_source").agg(F.first("source").alias("source"), F.sum("_size").alias("source_size"))
    groups = groups.drop("source").join(source_targets(sources, weights, most).drop("source"), "_source")
    weight = F.greatest("_size", F.lit(1)) / F.col("same_texts")
    groups = _share_out(groups, ["_source"], F.col("target"), F.col("_size") * float(most), weight, F.col("same_texts"), "_words")
    rate = F.when(F.col("_size") > 0, F.col("_words") / F.col("_size")).otherwise(0.0)
    certain = F.sum(F.col("_whole") * F.col("_size")).over(Window.partitionBy("_source"))
    groups = stored(groups.withColumn("_rate", rate).withColumn("_whole", F.floor(F.col("_rate") + 1e-9))
                    .withColumn("_chance", F.greatest(F.col("_rate") - F.col("_whole"), F.lit(0.0)))
                    .withColumn("_wanted", F.col("target") - certain).drop("_size", "_words", "_rate"), "mix-groups")

    ranked = (documents.join(lookup(groups), ["_source", "same_texts"]).where("_chance > 0")
              .select("_source", "doc_id", "size", "_wanted", _pareto_rank().alias("_rank")))
    ordered = running_total(ranked, rows * RANK_SPREAD ** 2, "_source", "_rank", ["doc_id"], F.col("size"), "_before")
    last = (ordered.where(F.col("_before") + F.col("size") / 2 <= F.col("_wanted"))
            .groupBy("_source").agg(F.max("_rank").alias("_last")))
    return MixPlan(documents, repeated, stored(groups.drop("_wanted").join(last, "_source", "left"), "mix-rates"), rows)


def _pareto_rank() -> Column:
    """Random odds over inclusion odds, as a logarithm brought into 0 to 1; the smallest are taken first.

    On this scale no stretch is crowded, whatever the inclusion odds.
    """
    def log_odds(p: Column) -> Column:
        return F.log(F.greatest(p, F.lit(1e-18))) - F.log(F.greatest(1 - p, F.lit(1e-18)))
    return 0.5 + (log_odds(F.col("_place")) - log_odds(F.col("_chance"))) / (4 * RANK_SPREAD)


def _copies() -> Column:
    once_more = F.coalesce((F.col("_chance") > 0) & (_pareto_rank() <= F.col("_last")), F.lit(False))
    return F.col("_whole") + once_more.cast("long")


def mix_report(docs: DataFrame, weights: tuple = WEIGHTS, most: int = MOST_COPIES, seed: int = 29) -> DataFrame:
    """Per document: doc_id, source, size in words, source_size, target, ``taken`` words (repeats counted) and same_texts.

    ``same_texts`` counts the source's documents with the same text, itself included.
    The same table gives the same mix.  Null and empty texts have size 0 and
    take no words; a null source is a source of its own; repeated rows (same
    doc_id and text) share their fate.  An empty table gives an empty result.
    """
    plan = plan_mix(docs, weights, most, seed)
    return (plan.documents.join(lookup(plan.rates), ["_source", "same_texts"])
            .select("doc_id", "source", "size", "source_size", "target", (F.col("size") * _copies()).alias("taken"), "same_texts"))


def mixed_documents(docs: DataFrame, weights: tuple = WEIGHTS, most: int = MOST_COPIES, seed: int = 29) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its columns unchanged.

    Null, empty and repeated rows are treated as in ``mix_report``.
    """
    plan = plan_mix(docs, weights, most, seed)
    rates = plan.rates.select("_source", "same_texts", "_whole", "_chance", "_last")
    return (_with_same_texts(docs.select(F.struct("*").alias("_doc"), *_keys(seed)), plan.repeated, plan.rows)
            .join(lookup(rates), ["_source", "same_texts"])
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), _copies().cast("int")))).select("_doc.*"))
