"""Measurements against a plain version, policies and ablations from the ledger."""

import random
import re
from collections import Counter

from fennec.llm.quality_rules import STANDARD, Policy, ablation, judged_documents, rule_bit, rule_ledger

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures_match_plain_version(spark):
    pick = random.Random(1)
    texts = [None, "", " \n\t", "ein", "#| a\n#| a\n\n#| a ", "a b c a b c", "😀é " * 60, "x" * 30000]
    texts += ["".join(pick.choice(["a ", "b ", "é\n", "c\t", "#", "a b c\n", "  "]) for _ in range(pick.randrange(120)))
              for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, failed int")
    rows = judged_documents(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n_words, *_, repeated = expected = plain(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (n_words < 50 or 100 * repeated > 50 * n_words)
        assert not (r.base_failed and r.kept)


def test_policies_and_ablation(spark):
    # Made-up texts: clean prose, the same in capitals, and a short one.
    clean = " ".join(f"word{i} and" for i in range(60))
    rows = [(1, clean), (2, clean.upper()), (3, "WORD"), (None, clean)]
    ledger = rule_ledger(spark.createDataFrame(rows, "doc_id long, text string")).cache()
    counts = {r.rule: (r.failed, r.failed_alone) for r in ablation(ledger, STANDARD).collect()}
    assert counts["capitals"] == (2, 1) and counts["too_short"] == (1, 0)
    only_short = Policy("short", ("too_short",))
    assert only_short.mask == rule_bit("too_short")
    assert ablation(ledger, only_short).collect()[0].failed_alone == 1


def test_empty_table(spark):
    assert judged_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
