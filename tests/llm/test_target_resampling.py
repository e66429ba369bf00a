"""Importance resampling against a plain version, on texts made up for the test."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from fennec.llm.target_resampling import importance_scores, resampled_documents, word_offsets

WORDS = "the Red fox jumps over a lazy dog and then it runs far away from here Über café naïve 12 x1".split()


def text_of(i):
    return " ".join(WORDS[(i * k + k * k) % len(WORDS)] + ("," if k % 5 == 0 else "") for k in range(1, 12 + i % 30))


ROWS = [(i, text_of(i), "x") for i in range(120)] + [(200, None, "x"), (201, "", None), (202, "!!! --", "x"), (7, text_of(7), "x"),
                                                      (203, "long " * 9000, "x"), (None, text_of(3), "x")]
TARGET = [("the red fox jumps over the lazy dog",), (None,), ("a lazy dog",)]


def plain(rows, targets, longest, buckets, share, least):
    def features(text):
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [crc32(r.encode()) % buckets for r in runs]

    own, wanted = [features(t) for _, t, _ in rows], [features(t) for t, in targets]
    s, t = (Counter(b for _, found in part for b in found) for part in (own, wanted))
    all_s, all_t = sum(s.values()), sum(t.values())
    out = []
    for (doc, _, _), (n, found) in zip(rows, own):
        gains = [math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        out.append((doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n))
    best = sorted((r for r in out if r[4] >= least), key=lambda r: (-r[3], r[0] is not None, r[0]))
    drawn = Counter((r[0], r[3], i + 1) for i, r in enumerate(best[:share * len(best) // 100]))
    return sorted((r[:4] for r in out), key=str), drawn


@pytest.mark.parametrize("longest,buckets", [(1, 10_000), (3, 97)])
def test_scores_and_ranks_match_a_plain_version(spark, longest, buckets):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, bucket string")
    targets = spark.createDataFrame(TARGET, "text string")
    got = importance_scores(docs, targets, longest_run=longest, buckets=buckets, share=40).collect()
    expected, drawn = plain(ROWS, TARGET, longest, buckets, 40, 20)
    assert sorted(((r.doc_id, r.n_features, r.weight, r.score) for r in got), key=str) == expected
    assert Counter((r.doc_id, r.score, r["rank"]) for r in got if r["rank"]) == drawn


def test_drawn_documents_keep_their_columns(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, bucket string")
    kept = resampled_documents(docs, spark.createDataFrame(TARGET, "text string"), share=100)
    assert kept.columns == docs.columns
    assert kept.count() == sum(len(re.findall(r"\w+", t or "")) >= 20 for _, t, _ in ROWS)


def test_empty_tables(spark):
    docs, none = spark.createDataFrame(ROWS, "doc_id long, text string, bucket string"), spark.createDataFrame([], "text string")
    assert importance_scores(docs, none).count() == len(ROWS)
    assert importance_scores(docs.limit(0), none).count() == 0


def test_long_texts_are_cut_between_words():
    data = b"ab  cde," * 5000 + b"x" * 20000 + b" end"
    assert [data[a:b] for a, b in word_offsets(data)] == re.findall(rb"[a-z]+", data)
