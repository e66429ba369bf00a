"""Importance resampling towards the word distribution of a target text collection.

The ``tokenizers`` library splits ASCII-lowered texts into words with offsets.
Windows of consecutive offsets give the features, which are counted by the CRC
of their bytes in two histograms: one of all documents, one of all target texts.
A document's weight is the mean gain of its features, the logarithm of how much
more frequent their buckets are in the target.  Seeded Gumbel noise turns the
weights into scores, so that the highest scores are a random sample drawn
without replacement in proportion to the exponentials of the weights.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import PreTokenizedString, Regex, pre_tokenizers

from fennec.llm.stored import stored
from fennec.operators.ordering import global_positions

BUCKETS = 10_000
#: Longest run of words that is a feature.
LONGEST_RUN = 1
#: Percentage of the eligible documents to draw, and the words a document needs to be one.
SHARE, LEAST_WORDS = 10, 20
SEED = 2024

_SPLIT = pre_tokenizers.Split(Regex(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "removed", invert=True)
_BETWEEN = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
#: Bytes that the splitter gets at once, as it slows down on long texts; the cuts are between words.
_PIECE = 1024


def word_offsets(data: bytes) -> Iterator[tuple[int, int]]:
    """Start and end byte of every word of an ASCII-lowered UTF-8 text."""
    start = 0
    while start < len(data):
        cut = _BETWEEN.search(data, start + _PIECE)
        end = cut.start() if cut else len(data)
        piece = PreTokenizedString(data[start:end].decode())
        _SPLIT.pre_tokenize(piece)
        for _, (a, b), _ in piece.get_splits(offset_referential="original", offset_type="byte"):
            yield start + a, start + b
        start = end


def feature_buckets(text: str | None, longest_run: int = LONGEST_RUN, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of each of its runs of up to ``longest_run`` words."""
    data = (text or "").encode().lower()
    words = [data[a:b] for a, b in word_offsets(data)]
    sums = [crc32(word) for word in words]
    found = [np.array(sums, np.int64)]
    for length in range(1, longest_run):
        # a longer run continues the checksum of the run that is one word shorter
        sums = [crc32(word, crc32(b" ", before)) for before, word in zip(sums, words[length:])]
        found.append(np.array(sums, np.int64))
    return len(words), np.concatenate(found) % buckets


def _featurizer(longest_run: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = np.min_scalar_type(buckets - 1)
        for batch in batches:
            found = [feature_buckets(text.as_py(), longest_run, buckets) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["text_key"], pa.array([n for n, _ in found], pa.int64()),
                pa.array([len(x) for _, x in found], pa.int64()), pa.array([x.astype(kind).tobytes() for _, x in found], pa.binary())],
                names=["doc_id", "text_key", "n_words", "n_features", "features"])
    return run


def _features(texts: DataFrame, longest_run: int, buckets: int) -> DataFrame:
    return texts.mapInArrow(_featurizer(longest_run, buckets), "doc_id long, text_key long, n_words long, n_features long, features binary")


def _histogram(features: DataFrame, buckets: int) -> np.ndarray:
    """Features per bucket; every task sends one sum per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch["features"]:
                total += np.bincount(np.frombuffer(packed.as_py(), np.min_scalar_type(buckets - 1)), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in features.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of its smoothed share in the target over that in the source, rounded down."""
    n, all_source, all_target = len(source), float(source.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (all_source + n) / ((s + 1.0) * (all_target + n))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def _weigher(gains: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = np.min_scalar_type(len(gains) - 1)
        for batch in batches:
            packed = [np.frombuffer(x.as_py(), kind) for x in batch["features"]]
            weight = [int(gains[x].sum()) // len(x) if len(x) else 0 for x in packed]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("doc_id", "text_key", "n_words", "n_features")), pa.array(weight, pa.int64())],
                                             names=["doc_id", "text_key", "n_words", "n_features", "weight"])
    return run


def _noise(seed: int) -> Column:
    """Gumbel noise in thousandths from the seed and the doc_id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    number = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / 4294967296.0)))


def importance_scores(docs: DataFrame, targets: DataFrame, longest_run: int = LONGEST_RUN, buckets: int = BUCKETS,
                      share: int = SHARE, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Per document: doc_id, text_key, n_words, n_features, weight, score and ``rank``, null unless the document is drawn.

    ``targets`` needs a ``text`` column only.  Null and empty texts have no
    feature, weigh 0 and are never drawn; repeated rows are documents of their
    own, with the same score.  Equal scores go to the smaller doc_id.  Empty
    tables count as collections without features.
    """
    own = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    features = stored(_features(own, longest_run, buckets), "word-features")
    wanted = _features(targets.select(F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("text_key"), "text"), longest_run, buckets)
    gains = bucket_gains(_histogram(features, buckets), _histogram(wanted, buckets))
    scored = stored(features.mapInArrow(_weigher(gains), "doc_id long, text_key long, n_words long, n_features long, weight long")
                    .withColumn("score", F.col("weight") + _noise(seed)), "importance-scores")
    eligible = scored.where(F.col("n_words") >= least_words)
    draws = eligible.count() * share // 100
    placed = global_positions(eligible, [F.desc("score"), "doc_id", "text_key"], "_place")
    rank = F.when(F.col("_place") < draws, F.col("_place") + 1)
    return (placed.withColumn("rank", rank).drop("_place")
            .union(scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))))


def resampled_documents(docs: DataFrame, targets: DataFrame, **settings) -> DataFrame:
    """The documents drawn, with their columns unchanged; of rows equal in doc_id and text all stay if one is drawn."""
    drawn = importance_scores(docs, targets, **settings).where("rank IS NOT NULL").select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    rows = docs.select(F.struct("*").alias("_doc"), F.col("doc_id").cast("long").alias("_own"), F.xxhash64("text").alias("_text"))
    return rows.join(drawn, F.col("_own").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_key")), "left_semi").select("_doc.*")
