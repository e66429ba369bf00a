"""Phrase and proximity matches against plain searches, on texts made up for the test."""

import random
import re

import pytest

from fennec.llm.positional_index import contamination_report, matching_passages, positional_index, without_passages

random.seed(4)
WORDS = "a b c d e f g Ünder x9 The".split()
ITEMS = [(str(i), " ".join(random.choice(WORDS) for _ in range(14))) for i in range(12)]
ITEMS += [("short", "c D"), ("none", "--"), (None, "a b c"), ("null", None), ("3", "x9 x9 x9 x9 x9")]


def document(i):
    words = [random.choice(WORDS) for _ in range(random.randint(0, 40))]
    if i % 3 == 0:
        words += ITEMS[i % 12][1].upper().replace("Ü", "ü").replace("ü", "Ü").split()[: random.randint(1, 14)]
    return random.choice([" ", ", ", "\n"]).join(words)


ROWS = [(i, document(i), i) for i in range(150)] + [(200, None, 1), (201, "", 1), (202, ITEMS[0][1], 1), (202, ITEMS[1][1], 1),
                                                     (None, ITEMS[2][1], 1), (203, "q " * 3000 + ITEMS[3][1] + " q" * 3000, 1)]


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, size):
    words, hit, items = terms(text), set(), set()
    for name, item in ITEMS:
        own = terms(item)
        n = min(size, len(own))
        for window in {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if own and name else ():
            for at in range(len(words) - n + 1):
                if tuple(words[at:at + n]) == window:
                    hit.update(range(at, at + n))
                    items.add(name)
    return len(words), len(hit), sorted(items)


@pytest.mark.parametrize("size", [10, 3])
def test_report_matches_a_plain_search(spark, size):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, row long").repartition(3)
    got = contamination_report(docs, spark.createDataFrame(ITEMS, "item_id string, text string"), size)
    expected = sorted(((d, *plain(text, size)) for d, text, _ in ROWS), key=str)
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got.collect()), key=str) == expected


def test_proximity_finds_changed_passages(spark):
    item = "one two three four five six seven eight nine ten"
    texts = {1: item, 2: "one two three four or five six seven eight nine ten", 3: "one two three four six five seven eight nine ten",
             4: "one two three four", 5: "ten nine eight seven six five four three two one"}
    index = positional_index(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    numbers = {r.row: r.doc_id for r in index.selectExpr("explode(arrays_zip(rows, doc_ids)) d").selectExpr("d.rows row", "d.doc_ids doc_id").collect()}
    found = matching_passages(index, spark.createDataFrame([(7, item)], "item_id long, text string"), slack=1).collect()
    assert {numbers[r.row] for r in found if r.exact} == {1}
    assert {numbers[r.row] for r in found} == {1, 2, 3}
    assert {(r.start, r.end) for r in found if r.exact} == {(0, 10)}


def test_clean_documents_stay(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, row long")
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    dirty = {d for d, text, _ in ROWS if plain(text, 10)[1]}
    kept = without_passages(docs, items)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(d) for d, _, _ in ROWS if d not in dirty)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame(ROWS, "doc_id long, text string, row long"), spark.createDataFrame(ITEMS, "item_id string, text string")
    assert contamination_report(docs.limit(0), items).count() == 0
    assert contamination_report(docs, items.limit(0)).where("n_hit > 0").count() == 0
