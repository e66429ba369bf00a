"""Secrets in texts, alone or in parts that only together give access.

Some finds speak for themselves: assigned passwords, access keys, long hex
strings.  Others (a login, an opaque token, an endpoint) are everywhere and
harmless alone.  They are reported only where a complementary part stands
within ``SCOPE`` code points: an interval join links the parts of each text.
Everything is a Spark expression; equal texts are examined once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fennec.llm.stored import stored

#: Code points between parts that belong together, from the end of one to the start of the next.
SCOPE = 200

# Kinds in the order of the report: pattern, group that must be long enough (0: the match), its least length.
STRONG = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
WEAK = {
    "login": (r"""(?i:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.@-]{3,}""", 0, 6),
    "opaque": (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}", 0, 20),
    "endpoint": (r"""(?:https?|ftp|jdbc:[a-z]+|amqps?|redis|mongodb|postgres(?:ql)?|mysql)://[^\x20\x09-\x0D"'<>]+""", 0, 10),
}
KINDS = {**STRONG, **WEAK}
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret", "login": "identifier", "opaque": "secret", "endpoint": "endpoint"}
_TEXT_KEY = ("text_a", "text_b")


def _text_key() -> list[Column]:
    """Two hashes that stand for a text; null counts as empty."""
    text = F.coalesce("text", F.lit(""))
    return [F.xxhash64(F.lit(i), text).alias(name) for i, name in enumerate(_TEXT_KEY)]


def _matches(kind: str) -> Column:
    """The matches of a kind: length of the text since the last one, their own length, and whether they are long enough."""
    pattern, group, least = KINDS[kind]
    text, regex = F.col("text"), F.lit(pattern)
    gaps = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, regex, F.lit(0))
    tested = F.regexp_extract_all(text, regex, F.lit(group)) if group else found
    rows = F.zip_with(F.slice(gaps, 1, F.size(found)), F.arrays_zip(found.alias("whole"), tested.alias("part")), lambda gap, m: F.struct(
        F.lit(kind).alias("kind"), F.length(gap).alias("gap"), F.length(m["whole"]).alias("length"),
        (F.length(m["part"]) >= least).alias("good")))
    return F.when(text.rlike(pattern), rows)


def credential_parts(docs: DataFrame) -> DataFrame:
    """Every match in every distinct text: its key, kind, start and end (code points, end exclusive)."""
    found = docs.where("text IS NOT NULL").select(*_text_key(), F.explode(F.array(*map(_matches, KINDS))).alias("rows"))
    rows = found.select(*_TEXT_KEY, F.posexplode("rows").alias("turn", "m")).select(*_TEXT_KEY, "turn", "m.*").distinct()
    so_far = Window.partitionBy(*_TEXT_KEY, "kind").orderBy("turn")
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    return rows.withColumn("end", end).withColumn("start", F.col("end") - F.col("length")).where("good").select(*_TEXT_KEY, "kind", "start", "end")


def _role(kind: Column) -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair]), kind)


def _cells(margin: int = 0) -> Column:
    """The cells of ``SCOPE`` code points that a part lies in, and ``margin`` more on each side."""
    return F.explode(F.sequence(F.floor(F.col("start") / SCOPE) - margin, F.floor(F.col("end") / SCOPE) + margin))


def linked_credentials(docs: DataFrame) -> DataFrame:
    """Per distinct text with secrets: its key and ``spans``, an array of (start, place of the kind, kind, end) in order."""
    parts = stored(credential_parts(docs), "credential-parts").withColumn("role", _role(F.col("kind")))
    strong = F.col("kind").isin(*STRONG)
    weak = parts.where(~strong).withColumn("cell", _cells(1))
    other = parts.select(*_TEXT_KEY, _cells().alias("cell"), F.col("kind").alias("k"), F.col("role").alias("r"), F.col("start").alias("s"), F.col("end").alias("e"))
    near = weak.join(other, [*_TEXT_KEY, "cell"]).where((F.col("start") - F.col("e") <= SCOPE) & (F.col("s") - F.col("end") <= SCOPE))
    has = {role: F.bool_or(F.col("r") == role) for role in ("identifier", "secret", "endpoint")}
    # a strong find far inside a long part leaves too much of it readable to stand for it
    covered = F.bool_or(F.col("k").isin(*STRONG) & (F.col("s") < F.col("end")) & (F.col("start") < F.col("e"))
                        & (F.abs(F.col("start") - F.col("s")) <= SCOPE))
    linked = (near.groupBy(*_TEXT_KEY, "kind", "role", "start", "end").agg(covered.alias("covered"), *[c.alias(n) for n, c in has.items()])
              .where("NOT covered").where(
                  F.when(F.col("role") == "identifier", F.col("secret"))
                  .when(F.col("role") == "secret", F.col("identifier") | F.col("endpoint"))
                  .otherwise(F.col("identifier") & F.col("secret"))))
    columns = [*_TEXT_KEY, "kind", "start", "end"]
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    return (parts.where(strong).select(*columns).union(linked.select(*columns)).groupBy(*_TEXT_KEY)
            .agg(F.array_sort(F.collect_list(F.struct("start", place.alias("place"), "kind", "end"))).alias("spans")))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, counts of the strong kinds, a digest of their spans, and all ``spans`` as ``kind:start:end``.

    Null and empty texts have no spans.  Repeated rows each get their report.
    """
    found = docs.select("doc_id", *_text_key()).join(linked_credentials(docs), list(_TEXT_KEY), "left")
    spans = F.coalesce("spans", F.array().cast("array<struct<start:bigint,place:bigint,kind:string,end:bigint>>"))
    found = found.withColumn("spans", spans)
    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in STRONG]
    strong = F.filter("spans", lambda s: s["kind"].isin(*STRONG))
    return found.select("doc_id", *counts, F.sha2(_written(strong), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))


def redacted_documents(docs: DataFrame) -> DataFrame:
    """The documents with every reported span replaced by its kind in brackets; other columns and clean texts stay."""
    found = docs.select(F.struct("*").alias("doc"), *_text_key()).join(linked_credentials(docs), list(_TEXT_KEY), "left")
    text = F.col("doc.text")

    def cut(state: Column, span: Column) -> Column:
        new = span["start"] >= state["at"]
        before = F.substring(text, (state["at"] + 1).cast("int"), F.greatest(span["start"] - state["at"], F.lit(0)).cast("int"))
        return F.struct(F.when(new, F.concat(state["out"], before, F.lit("["), span["kind"], F.lit("]"))).otherwise(state["out"]).alias("out"),
                        F.greatest(state["at"], span["end"]).alias("at"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))
    clean = F.aggregate("spans", start, cut, lambda s: F.concat(s["out"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text))))
    return found.select(F.when(F.col("spans").isNull(), text).otherwise(clean).alias("_text"), "doc").select(
        *[F.col("_text").alias("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])
