"""Repeated passages: comparison with a plain per-document version."""

import random
import re

from fennec.llm.passages import without_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(rows, window=13):
    first = {}
    for doc_id, text in rows:
        words = WORD.findall(text or "")
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            first[key] = min(first.get(key, float("inf")), float("inf") if doc_id is None else doc_id)
    out = []
    for doc_id, text in rows:
        words = WORD.findall(text or "")
        lost = set()
        for i in range(len(words) - window + 1):
            if doc_id is not None and first[tuple(words[i:i + window])] < doc_id:
                lost.update(range(i, i + window))
        out.append((doc_id, len(words), len(lost), " ".join(w for i, w in enumerate(words) if i not in lost)))
    return out


def order(rows):
    return sorted(rows, key=str)


def test_matches_plain_version(spark):
    pick = random.Random(3)
    pool = [[pick.choice("añ bc, d ef g h").strip() or "x" for _ in range(40)] for _ in range(4)]
    rows = [(None, "x y"), (50, None), (51, ""), (52, "  \t\n "), (53, "word"), (None, " ".join(pool[0]))]
    for i in range(40):
        words = [str(pick.randrange(10**6)) for _ in range(pick.randrange(30))]
        passage = pick.choice(pool)
        words[3:3] = passage[pick.randrange(20):]
        rows.append((i // 2 * 2, pick.choice([" ", "\n", " \t "]).join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = [tuple(r) for r in without_repeated_passages(docs).collect()]
    assert order(got) == order(plain(rows))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, repeats int")
    assert without_repeated_passages(docs).collect() == []
