"""Spans of secrets against Python's own matches; weak parts need company. All credentials here are made up."""

import hashlib
import random
import re

from fennec.llm.credentials import redacted_documents, secret_report

BASE = {
    "assign": (re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
SCHEMA = "doc_id long, text string, spans string"


def plain(text):
    spans = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, (pattern, group, least)) in enumerate(BASE.items())
             for m in pattern.finditer(text or "") if len(m.group(group)) >= least]
    return [s for *_, s in sorted(spans)]


def test_strong_spans_match_python(spark):
    pick = random.Random(8)
    bits = ["password = ", "Token:'", "secret=token:abcdef ", "api_key\"=\"", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "😀", "é ", "\n",
            "hunter22", "x", "=", "deadbeef", "a b ", "AKIAAKIA"]
    texts = [None, "", "secret: abc", "\n".join(["password=" + "a" * 9] * 400)]
    texts += ["".join(pick.choice(bits) for _ in range(pick.randrange(25))) for _ in range(300)]
    rows = {r.doc_id: r for r in secret_report(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        expected = plain(text)
        assert [s for s in rows[i].spans.split(",") if s.split(":")[0] in BASE] == expected, text
        assert rows[i].base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert (rows[i].n_assign, rows[i].n_access, rows[i].n_hex) == tuple(sum(s.startswith(k) for s in expected) for k in BASE)


def test_weak_parts_need_a_complement(spark):
    opaque = "Zx81-kPq_77aBcDeFgH2z"
    cases = {
        f"see {opaque} there": "",
        "login: maria": "",
        f"login: maria then {opaque}": "login:0:12,opaque:18:39",
        f"login: maria {'x ' * 200}{opaque}": "",
        f"login: maria at https://db.example/x with {opaque}": "login:0:12,endpoint:16:36,opaque:42:63",
    }
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(cases)], SCHEMA)
    got = {r.doc_id: r.spans for r in secret_report(docs).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())
    texts = {r.doc_id: r.text for r in redacted_documents(docs).collect()}
    assert texts[0] == list(cases)[0] and texts[2] == "[login] then [opaque]"
    assert redacted_documents(docs).columns == docs.columns


def test_long_parts_reach_what_stands_next_to_them(spark):
    token, short, endpoint = "Zx81" * 90, "Zx81-kPq_77aBcDeFgH2z", "https://db.example/" + "x" * 331
    cases = {
        f"{token} login: maria": "opaque:0:360,login:361:373",
        f"login: maria {token}": "login:0:12,opaque:13:373",
        f"{endpoint} login: maria {short}": "endpoint:0:350,login:351:363,opaque:364:385",
        f"{token}{' ' * 200}login: maria": "opaque:0:360,login:560:572",
        f"{token}{' ' * 201}login: maria": "",
        f"{token}-{'0123456789abcdef' * 2} login: maria": "opaque:0:393,hex:361:393,login:394:406",
    }
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(cases)], SCHEMA)
    got = {r.doc_id: r.spans for r in secret_report(docs).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())
    texts = {r.doc_id: r.text for r in redacted_documents(docs).collect()}
    assert texts[0] == "[opaque] [login]" and texts[2] == "[endpoint] [login] [opaque]"


def test_overlaps_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "é password=0123456789abcdef01234567 end", None), (2, None, None)], SCHEMA)
    assert [r.text for r in redacted_documents(docs).orderBy("doc_id").collect()] == ["é [assign] end", None]
    assert secret_report(docs.limit(0)).count() == redacted_documents(docs.limit(0)).count() == 0
