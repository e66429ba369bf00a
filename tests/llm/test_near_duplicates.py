"""Components against all pairs of plain shingle sets."""

import random
import re
from itertools import combinations

from fennec.llm.near_duplicates import near_duplicate_groups, without_near_duplicates

SCHEMA = "doc_id long, text string, node string, team int"
FOLD = {i: i + 32 for i in range(65, 91)}


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain(rows):
    sets = [shingles(text) for _, text in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            root[find(j)] = find(i)
    ids = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            ids[find(i)] = min(ids.get(find(i), doc_id), doc_id)
    return sorted(((doc_id, len(sets[i]), ids.get(find(i))) for i, (doc_id, _) in enumerate(rows)), key=str)


def texts(pick):
    """Unrelated texts, chains of edited copies, and texts around one shared passage."""
    words = [f"w{i}" for i in range(3000)]
    passage = [pick.choice(words) for _ in range(60)]
    out = []
    for size in [3, 5, 6, 8, 12, 20, 45, 70, 90, 130, 250, 500, 1100]:
        for _ in range(3):
            text = [pick.choice(words) for _ in range(size)]
            for _ in range(6):
                out.append(" ".join(text))
                text = list(text)
                for _ in range(pick.randrange(1 + size // 25)):
                    at = pick.randrange(len(text))
                    text[at:at + pick.randrange(2)] = [pick.choice(words)]
                if pick.random() < 0.4:
                    text += [pick.choice(words) for _ in range(pick.randrange(1 + size // 4))]
    for _ in range(60):
        out.append(" ".join(passage + [pick.choice(words) for _ in range(pick.randrange(40))]))
    return out


def test_matches_all_pairs(spark):
    pick = random.Random(11)
    rows = [(3 * i + 1, t) for i, t in enumerate(texts(pick))]
    pick.shuffle(rows)
    rows += [(0, None), (2, " \n "), (5, "A b"), (6, "a  B"), (8, ""), (9, "long " * 5000), (None, rows[0][1]), rows[1], (rows[2][0], "other text")]
    docs = spark.createDataFrame([(*r, None, 0) for r in rows], SCHEMA).repartition(4)
    assert sorted(map(tuple, near_duplicate_groups(docs).collect()), key=str) == plain(rows)


def test_one_document_stays(spark):
    text = " ".join(map(str, range(100)))
    rows = [(4, text), (7, text + " x"), (7, text), (9, "other"), (9, "other"), (None, text), (11, None)]
    docs = spark.createDataFrame([(*r, "n", 1) for r in rows], SCHEMA)
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [11, 4, 9]
    assert without_near_duplicates(docs.limit(0)).count() == 0


def test_different_texts_under_one_id_stay(spark):
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in "abc"]
    rows = [(5, texts[0]), (5, texts[1]), (6, texts[1] + " x"), (6, texts[2]), (6, texts[2]), (7, ""), (7, None), (7, "")]
    docs = spark.createDataFrame([(*r, "n", 1) for r in rows], SCHEMA)
    kept = [(r.doc_id, r.text) for r in without_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([(5, texts[0]), (5, texts[1]), (6, texts[2]), (7, ""), (7, None)], key=str)


def test_copies_without_an_id_go(spark):
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in "abc"]
    rows = [(3, texts[0]), (None, texts[0]), (None, texts[0] + " x"), (None, texts[1]), (None, texts[1]), (None, texts[1] + " x"),
            (None, texts[2]), (None, ""), (None, ""), (None, None)]
    docs = spark.createDataFrame([(*r, "n", 1) for r in rows], SCHEMA)
    kept = [(r.doc_id, (r.text or "").removesuffix(" x")) for r in without_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([(3, texts[0]), (None, texts[1]), (None, texts[2]), (None, ""), (None, ""), (None, "")], key=str)
