"""Chat logs collapsed to their longest snapshots, then rendered for training.

A logged conversation often appears again as the start of a longer one.  Each
turn gets a rolling hash of all turns up to it.  A conversation whose last hash
is that of an earlier turn in a longer conversation is a snapshot and goes; of
equal conversations the one with the smallest conv_id stays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rendering of a turn; ``{role}`` and ``{text}`` are filled in.
TURN_FORMAT = "<|{role}|>\n{text}\n<|end|>\n"
_BLOCK = 256
_KEYS = ("turns", "hash_a", "hash_b")


def _ordered_turns(conversations: DataFrame) -> DataFrame:
    """Distinct turns, with null roles and texts as empty ones."""
    empty = F.lit("")
    return conversations.select("conv_id", "turn", F.coalesce("role", empty).alias("role"),
                                F.coalesce("text", empty).alias("text")).distinct()


def _running(rows: DataFrame, place: str, order: list[str], combine: Callable, add: Callable, **values: Column) -> DataFrame:
    """Add, per turn, ``combine`` of each value over the turns of its conversation up to this one.

    Long conversations are combined in blocks of ``place`` first, so that no task orders a whole one.
    """
    rows = rows.withColumn("block", F.floor(F.coalesce(place, F.lit(-1)) / _BLOCK))
    inside = Window.partitionBy("conv_id", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy("conv_id", "block").agg(*[combine(value).alias(f"{name}_before") for name, value in values.items()])
              .select("conv_id", "block", *[F.coalesce(combine(f"{name}_before").over(before), F.lit(0)).alias(f"{name}_before") for name in values]))
    return (rows.withColumns({name: combine(value).over(inside) for name, value in values.items()}).join(blocks, ["conv_id", "block"])
            .withColumns({name: add(F.col(name), F.col(f"{name}_before")) for name in values})
            .drop("block", *[f"{name}_before" for name in values]))


def prefix_hashes(conversations: DataFrame) -> DataFrame:
    """Per turn: conv_id, and the number and two hashes of the turns up to it.

    A turn's hash depends on its position, role and text, not on the number it
    was logged under; a prefix combines its turns' hashes by exclusive or.
    """
    said = _ordered_turns(conversations).select("conv_id", "turn", F.xxhash64(F.lit(1), "role", "text").alias("a"),
                                                F.xxhash64(F.lit(2), "role", "text").alias("b"))
    placed = _running(said, "turn", ["turn", "a", "b"], F.sum, Column.__add__, turns=F.lit(1))
    hashed = _running(placed, "turns", ["turns"], F.bit_xor, Column.bitwiseXOR,
                      hash_a=F.xxhash64("turns", "a"), hash_b=F.xxhash64("turns", "b"))
    sizes = placed.groupBy("conv_id").agg(F.max("turns").alias("all_turns"))
    return hashed.join(sizes, "conv_id").select("conv_id", "all_turns", *_KEYS)


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """conv_id and turns of the conversations that no other one contains as its start, and how many equal ones there are."""
    prefixes = prefix_hashes(conversations.where("conv_id IS NOT NULL"))
    whole = (prefixes.where("turns = all_turns").groupBy(*_KEYS)
             .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")))
    longer = prefixes.where("turns < all_turns").select(*_KEYS).distinct()
    return whole.join(longer, list(_KEYS), "left_anti").select("conv_id", "turns", "copies")


def rendered_conversations(conversations: DataFrame, turn_format: str = TURN_FORMAT) -> DataFrame:
    """Maximal conversations with their turns rendered in order as one ``text``.

    Turns without a conv_id belong to no conversation and are left out.  A turn
    logged twice counts once; different texts under one turn number follow each
    other.  Null roles and texts are rendered as empty.  No turns, no rows.
    """
    kept = maximal_conversations(conversations)
    pieces = turn_format.replace("{role}", "\0role\0").replace("{text}", "\0text\0").split("\0")
    line = F.concat(*[F.col(p) if p in ("role", "text") else F.lit(p) for p in pieces if p])
    turns = _ordered_turns(conversations).join(kept, "conv_id")
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text", line.alias("line"))))
    return (turns.groupBy("conv_id", "turns", "copies").agg(ordered.alias("lines"))
            .select("conv_id", "turns", "copies", F.array_join(F.col("lines.line"), "").alias("text")))
