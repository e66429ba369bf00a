"""Shards that keep the mixture, and mixes that meet their targets."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from fennec.llm.mixing import mix_report, mixed_documents
from fennec.llm.shards import interleaved_shards

SCHEMA = "doc_id long, text string, source string, size string, _place int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "wörd " * (i % 37 + 1), "big", "x", 1) for i in range(3000)]
    rows += [(i, "a b\tc" * (i % 11), f"s{i % 5}", None, 1) for i in range(3000, 5000)]
    rows += [(None, None, None, None, None), (7, "", None, "x", 1), (7, "", None, "x", 1), (None, "x " * 20000, "s1", "x", 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_every_shard_has_the_mixture(docs):
    rows = interleaved_shards(docs).collect()
    assert len(rows) == docs.count()
    counts = Counter(r.shard for r in rows)
    assert set(counts) == set(range(8)) and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    for source, n in Counter(r.source for r in rows).items():
        by_shard = Counter(r.shard for r in rows if r.source == source)
        assert all(abs(by_shard[s] - n / 8) <= 2 for s in range(8))
    assert {(r.size, r.text_crc32) for r in rows if r.source is None} == {(1, 0)}


def level_by_rounds(sizes, weights, most):
    """Targets by sharing the excess again and again."""
    total, full, targets = sum(sizes.values()), set(), {}
    while True:
        left = total - sum(most * sizes[s] for s in full)
        weight = sum(weights[s] for s in sizes if s not in full)
        targets = {s: most * sizes[s] if s in full else left * weights[s] / weight for s in sizes}
        over = {s for s in sizes if s not in full and targets[s] > most * sizes[s]}
        if not over:
            return targets
        full |= over


def test_targets_and_taken_words(docs):
    rows = mix_report(docs).collect()
    assert len(rows) == docs.count()
    sizes = {r.source: r.source_size for r in rows}
    names = sorted(s for s in sizes if s is not None) + [None]
    expected = level_by_rounds(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, 3)
    taken = Counter()
    for r in rows:
        assert r.target == pytest.approx(expected[r.source])
        assert r.taken in (0, r.size, 2 * r.size, 3 * r.size)
        taken[r.source] += r.taken
    for source in sizes:
        largest = max(r.size for r in rows if r.source == source)
        assert abs(taken[source] - expected[source]) <= largest / 2 + 1
    assert sorted(map(str, rows)) == sorted(map(str, mix_report(docs.repartition(3)).collect()))
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = mixed.groupBy("source").agg(F.sum(F.size(F.filter(F.split("text", r"\s+"), lambda w: w != ""))).alias("n")).collect()
    assert {r.source: r.n or 0 for r in words if r.n} == {s: n for s, n in taken.items() if n}


def test_inclusion_follows_the_odds(spark):
    """Documents whose text occurs k times are taken a k-th as often, and the targets still hold."""
    rows = [(i, f"one of its kind {i}", "a") for i in range(6000)]
    rows += [(10000 + i, f"in four places {i // 4}", "a") for i in range(6000)] + [(20000 + i, "everywhere the same text", "a") for i in range(6000)]
    rows += [(30000 + i, f"the other source {i}", "b") for i in range(30000)]
    taken = mix_report(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1, 7)).collect()
    mine = [r for r in taken if r.source == "a"]
    assert abs(sum(r.taken for r in mine) - mine[0].target) <= 4
    rate = {k: sum(r.taken / r.size for r in mine if r.same_texts == k) / 6000 for k in (1, 4, 6000)}
    assert 0.1 < rate[1] < 1 and rate[4] == pytest.approx(rate[1] / 4, rel=0.15) and rate[6000] < 0.005


def test_certain_copies_where_odds_reach_one(spark):
    rows = [(i, f"text {i}", "a") for i in range(500)] + [(1000 + i, "text x", "a") for i in range(500)]
    rows += [(5000 + i, f"more {i}", "b") for i in range(1500)]
    taken = mix_report(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(4, 1)).collect()
    # of the 4,000 words wanted, the single texts give 3 times their 1,000 and the repeated one the rest
    assert {(r.same_texts, r.taken // r.size) for r in taken if r.source == "a"} == {(1, 3), (500, 1)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert interleaved_shards(docs).count() == mix_report(docs).count() == mixed_documents(docs).count() == 0
