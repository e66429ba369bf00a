"""Training shards that each hold the same mixture of sources.

The rows of every source are shuffled by a seeded hash and ranked; the rank
divided by the source's rows is a row's place in its source.  Sorted by that
place, the sources interleave in proportion, and equal cuts give shards whose
row counts differ by one at most and whose share of each source is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fennec.llm.ranks import random_place, running_total, source_key
from fennec.llm.stored import stored


def interleaved_shards(docs: DataFrame, shards: int = 8, seed: int = 17) -> DataFrame:
    """Per document: doc_id, source, size (UTF-8 bytes plus 1), text_crc32, shard and slot (gapless from 0).

    A null text counts as no bytes, a null source as a source of its own.
    Repeated rows each get a slot.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(docs.select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), source_key().alias("_source"))
        .withColumn("_place", random_place(seed, "doc_id", "text_crc32")), "shard-rows")
    total = rows.count()
    ranked = running_total(rows, total, "_source", "_place", ["doc_id", "text_crc32"], F.lit(1), "_rank")
    ranked = stored(ranked.withColumn("_part", (F.col("_rank") + 0.5) / F.col("_rank_all")).withColumn("_all", F.lit(0))
                    .drop("_place", "_rank", "_rank_all"), "shard-ranks")
    placed = running_total(ranked, total, "_all", "_part", ["_source", "doc_id", "text_crc32"], F.lit(1), "_position")
    shard = F.expr(f"_position * {shards}L div {max(total, 1)}L")
    first = F.expr(f"(shard * {total}L + {shards - 1}L) div {shards}L")
    return (placed.withColumn("shard", shard).withColumn("slot", F.col("_position") - first)
            .select("doc_id", "source", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), "slot"))
