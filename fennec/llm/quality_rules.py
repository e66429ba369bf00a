"""Quality rules, evaluated once per document and kept as a ledger of failure bits.

The ledger holds the measurements of every document and a bitmask of the rules
it fails.  A policy is a named choice of rules; applying one, or asking what
each of its rules removes on its own, only combines bits and reads no text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fennec.llm.exchange import runs
from fennec.llm.words import Words, mix, scan_words, segment_hashes, slices

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals")
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITALS = np.isin(np.arange(256), np.arange(65, 91))
_LETTERS = _CAPITALS | np.isin(np.arange(256), np.arange(97, 123))
_CONTINUATION = (np.arange(256) & 0xC0) == 0x80

#: Failure conditions over the measurements; a rule's place in this table is its bit, so new rules go last.
RULES = {
    "too_short": "n_words < 50",
    "repeats_itself": "100 * n_repeat_words > 50 * n_words",
    "symbols": "5 * n_symbols > n_words",
    "capitals": "2 * n_capitals > n_letters",
    "repeated_lines": "10 * n_dup_lines > 6 * n_lines",
    "word_length": "word_chars > 20 * n_words OR word_chars < 2 * n_words",
}
BASE_RULES = ("too_short", "repeats_itself")


@dataclass(frozen=True)
class Policy:
    """A version of the filter: the rules that reject a document."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(rule_bit(name) for name in self.rules)


def rule_bit(name: str) -> int:
    return 1 << list(RULES).index(name)


STANDARD = Policy("standard-1", tuple(RULES))


def _line_counts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its lines with a word, and those of them that equal an earlier line."""
    end = np.flatnonzero(words.data == 10)
    start = np.concatenate([[0], end[:-1] + 1])
    has_word = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[has_word], end[has_word]
    text = np.searchsorted(words.text_start, start, "right") - 1
    keys = mix(segment_hashes(words.data, start, end) ^ mix(text.astype(np.uint64)))
    order = np.argsort(keys)
    again = np.ones(len(keys), bool)
    again[runs(keys[order])] = False
    n = len(words.count)
    return np.bincount(text, minlength=n), np.bincount(text[order][again], minlength=n)


def _repeat_words(words: Words, size: int = 3) -> np.ndarray:
    """Per text, the words inside a window of ``size`` words that occurs twice or more in it."""
    first, hashes = words.windows(size)
    text = words.text
    keys = mix(hashes ^ mix(text[first].astype(np.uint64)))
    order = np.argsort(keys)
    lengths = np.diff(np.append(runs(keys[order]), len(keys)))
    hit = first[order][np.repeat(lengths > 1, lengths)]
    covered = np.zeros(len(words.hash) + size, bool)
    for k in range(size):
        covered[hit + k] = True
    return np.bincount(text[covered[:len(text)]], minlength=len(words.count))


def _count(table: np.ndarray, words: Words) -> np.ndarray:
    """Bytes of a class per text."""
    return np.diff(np.searchsorted(np.flatnonzero(table[words.data]), words.text_start))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        words = scan_words(part["text"])
        text = words.text
        n = len(words.count)
        word_bytes = np.bincount(text, words.end - words.start, minlength=n).astype(np.int64)
        lines, repeated = _line_counts(words)
        values = [words.count, word_bytes - _count(_CONTINUATION, words), _count(_SYMBOLS, words), repeated,
                  _repeat_words(words), lines, _count(_LETTERS, words), _count(_CAPITALS, words)]
        yield pa.RecordBatch.from_arrays([part["doc_id"], *[pa.array(v.astype(np.int64)) for v in values]],
                                         names=["doc_id", *MEASURES])


def rule_ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements and ``failed``, the bits of the rules that the document fails.

    A null or empty text has no words and fails ``too_short``; repeated rows are judged one by one.
    """
    schema = "doc_id long, " + ", ".join(f"{name} long" for name in MEASURES)
    measured = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_measure, schema)
    bits = [F.when(F.expr(condition), rule_bit(name)).otherwise(0) for name, condition in RULES.items()]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed.cast("long"))


def passes(policy: Policy) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that only this rule rejects."""
    failed = F.col("failed").bitwiseAND(F.lit(policy.mask))
    counts = ledger.agg(*[F.struct(
        F.lit(name).alias("rule"), F.count_if(failed.bitwiseAND(F.lit(rule_bit(name))) != 0).alias("failed"),
        F.count_if(failed == rule_bit(name)).alias("failed_alone")).alias(name) for name in policy.rules])
    return (counts.select(F.explode(F.array(*policy.rules)).alias("r"))
            .select(F.lit(policy.version).alias("policy"), "r.rule", "r.failed", "r.failed_alone"))


def judged_documents(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The ledger with ``base_failed`` (a base rule rejects the document), ``kept`` and the policy's version."""
    base = Policy("base", BASE_RULES)
    return (rule_ledger(docs).withColumn("base_failed", ~passes(base))
            .withColumn("kept", passes(base) & passes(policy)).withColumn("policy", F.lit(policy.version)))
