"""Ranked search against scoring every document, on texts made up for the test."""

import math
import random
import re
from collections import Counter

import pytest

from fennec.llm import ranked_search
from fennec.llm.ranked_search import ranked_documents

random.seed(8)
WORDS = [f"w{int(random.expovariate(0.05))}" for _ in range(3000)] + ["Ünder", "The", "x9"] * 20
ROWS = [(i, " ".join(random.choices(WORDS, k=random.randint(0, 60))), i) for i in range(700)]
ROWS += [(1000 + i, ROWS[5][1], 1) for i in range(15)] + [(900, None, 1), (901, "", 1), (902, "?!", 1), (5, ROWS[5][1], 1), (903, "w1 " * 20000, 1)]
ITEMS = [(i, " ".join(random.choices(WORDS, k=15))) for i in range(12)] + [(20, ROWS[5][1]), (21, None), (22, "unheard of"), (23, "THE the w1"), (None, "w1"),
                                                                             (0, "x9")]


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(rows, items, k):
    counts = [(d, Counter(terms(text))) for d, text, *_ in rows]
    held = Counter(t for _, c in counts for t in c)
    documents, length = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    asked = {}
    for i, text in items:
        asked.setdefault(i, set()).update(terms(text))
    out = []
    for i, own in asked.items():
        scores = []
        for d, c in counts:
            m = 10 + 90 * sum(c.values()) * documents // length
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in own if c[t])
            if score > 0 and i is not None:
                scores.append((-score, d))
        out += [(i, rank + 1, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:k])]
    return sorted(out)


@pytest.mark.parametrize("group_rows,block,round_terms", [(2048, 128, 4096), (100, 4, 60)])
def test_search_matches_scoring_every_document(spark, monkeypatch, group_rows, block, round_terms):
    monkeypatch.setattr(ranked_search, "GROUP_ROWS", group_rows)
    monkeypatch.setattr(ranked_search, "BLOCK", block)
    monkeypatch.setattr(ranked_search, "ROUND_TERMS", round_terms)
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, score long")
    got = ranked_documents(docs, spark.createDataFrame(ITEMS, "item_id long, text string")).collect()
    assert sorted(tuple(r) for r in got) == plain(ROWS, ITEMS, 10)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame(ROWS, "doc_id long, text string, score long"), spark.createDataFrame(ITEMS, "item_id long, text string")
    assert ranked_documents(docs.limit(0), items).count() == 0
    assert ranked_documents(docs, items.limit(0)).count() == 0
