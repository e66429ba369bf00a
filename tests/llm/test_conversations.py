"""Snapshots of longer conversations go, against a plain version. All turns are made up for the test."""

import random

from fennec.llm.conversations import rendered_conversations

SCHEMA = "conv_id long, turn long, role string, text string, turns int"


def test_matches_plain_version(spark):
    pick = random.Random(5)
    conversations = {}
    for i in range(120):
        base = list(conversations.get(pick.randrange(i), []) if i and pick.random() < 0.6 else [])
        if base and pick.random() < 0.5:
            base = base[:pick.randrange(1, len(base) + 1)]
        base += [(("user", "assistant")[k % 2], pick.choice("abc")) for k in range(pick.randrange(0 if base else 1, 4))]
        conversations[i] = base
    conversations[500] = [("user", "hi"), *[("assistant", str(k)) for k in range(700)]]
    conversations[504] = conversations[500][:600]
    # every seventh conversation was logged under other numbers
    rows = [(c, k if c % 7 else 3 * k + 5, role, text, 0) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rows += [rows[0], (None, 0, "user", "x", 0), (900, None, None, None, 0)]
    conversations[900] = [("", "")]
    kept = {c for c, a in conversations.items()
            if not any(b[:len(a)] == a and (len(b) > len(a) or d < c) for d, b in conversations.items() if d != c and c != 900)}
    got = {r.conv_id: r for r in rendered_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    assert set(got) == kept
    for c in kept:
        assert got[c].turns == len(conversations[c])
        assert got[c].text == "".join(f"<|{role}|>\n{text}\n<|end|>\n" for role, text in conversations[c])


def test_empty_table(spark):
    assert rendered_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
