"""Language identification in two steps: first the family, then the language within it.

Texts are described by how often each hashed byte trigram around their letters
occurs, in lower case.  Linear support vector machines, one for each pair of classes, tell the
families apart, and others the closely related languages of one family.  They
are fitted on a bounded sample of labelled rows and applied to whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fennec.llm.ranks import random_place
from fennec.llm.words import slices

UNKNOWN = "und"
#: Families by language code; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en is nl no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "be bg cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
}
#: Labelled rows per language that the classifiers are fitted on, about.
SAMPLE_ROWS = 800
FEATURES = 4096

_ASCII_LETTER = np.isin(np.arange(256), np.arange(97, 123))
#: Bytes of lower-case text; those that belong to no letter become spaces.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128][~_ASCII_LETTER[:128]] = 32


def family_of(language: str) -> str:
    return next((name for name, codes in FAMILIES.items() if language in codes.split()), language)


@dataclass(frozen=True)
class Duel:
    """A linear classifier between two classes; a positive score speaks for ``first``."""

    first: str
    second: str
    weights: np.ndarray
    intercept: float


@dataclass(frozen=True)
class LanguageModel:
    languages: dict[str, list[str]]      # by family
    family_duels: list[Duel]
    language_duels: dict[str, list[Duel]]


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature of every byte position (``FEATURES`` where there is no letter), each text's start, whether it has a letter."""
    values = [b" " + (x or "").lower().encode() + b" \n" for x in texts.to_pylist()]
    start = np.cumsum([0, *map(len, values)])[:-1]
    raw = np.frombuffer(b"".join(values), np.uint8)
    data = _FOLD[raw].astype(np.uint32)
    before, after = np.roll(data, 1), np.roll(data, -1)
    hashed = ((before << np.uint32(16) | data << np.uint32(8) | after) * np.uint32(2654435761)) >> np.uint32(20)
    hashed[data == 32] = FEATURES
    lettered = np.add.reduceat(_ASCII_LETTER[_FOLD[raw]], start, dtype=np.int64) > 0
    for i in np.flatnonzero(~lettered).tolist():
        lettered[i] = any(c.isalpha() for c in values[i].decode())
    return hashed, start, lettered


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        hashed, start, lettered = _trigrams(part["text"])
        rows = [np.bincount(x, minlength=FEATURES + 1)[:FEATURES] for x in np.split(hashed, start[1:])]
        rows = [(x / max(x.sum(), 1)).astype(np.float16).tobytes() for x in rows]
        table = pa.RecordBatch.from_arrays([part["lang"], pa.array(rows, pa.binary())], names=["lang", "features"])
        yield table.filter(pa.array(lettered))


def _support_vector_machine(x: np.ndarray, side: np.ndarray, penalty: float = 1e-3, steps: int = 150) -> np.ndarray:
    """Weights of a linear classifier with squared hinge loss, by accelerated gradient steps; ``side`` is 1 or -1."""
    each = 0.5 / np.where(side > 0, (side > 0).sum(), (side < 0).sum())
    probe = np.ones(x.shape[1], np.float32)
    for _ in range(10):
        probe = x.T @ (each * (x @ probe)).astype(np.float32)
        largest = np.linalg.norm(probe)
        probe /= largest
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        miss = np.maximum(1 - side * (x @ ahead), 0)
        slope = penalty * ahead - 2 * (x.T @ (each * miss * side).astype(np.float32))
        new = ahead - slope / (2.2 * largest + penalty)
        ahead, weights = new + step / (step + 3) * (new - weights), new
    return weights


def _duels(x: np.ndarray, label: np.ndarray) -> list[Duel]:
    out = []
    for first, second in combinations(sorted(set(label.tolist())), 2):
        here = np.flatnonzero((label == first) | (label == second))
        side = np.where(label[here] == first, 1.0, -1.0)
        rows = np.ones((len(here), FEATURES + 1), np.float32)
        rows[:, :-1] = x[here]
        scale = np.append(rows[:, :-1].std(axis=0) + 1e-5, 1).astype(np.float32)
        rows /= scale
        rows /= 8
        weights = _support_vector_machine(rows, side) / scale / 8
        out.append(Duel(first, second, np.append(weights[:-1], 0).astype(np.float32), float(weights[-1])))
    return out


def fit_language_model(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, seed: int = 5) -> LanguageModel:
    """Fit on about ``sample_rows`` rows per language of ``labelled`` (doc_id, text, lang); null labels are left out.

    Features of the sample, 8 kB a row, are fitted in the driver process.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for language, n in counts.items():
        share = F.when(F.col("lang") == language, min(1.0, sample_rows / n)).otherwise(share)
    sample = labelled.where(random_place(seed, "doc_id") < share).select("text", "lang")
    rows = sample.mapInArrow(_features, "lang string, features binary").collect()
    label = np.array([r.lang for r in rows], object)
    x = np.frombuffer(b"".join(r.features for r in rows), np.float16).reshape(-1, FEATURES)
    del rows
    languages: dict[str, list[str]] = {}
    for name in sorted(set(label.tolist())):
        languages.setdefault(family_of(name), []).append(name)
    family = np.array([family_of(name) for name in label], object)
    return LanguageModel(languages, _duels(x, family), {name: _duels(x[family == name], label[family == name]) for name in languages})


def _winner(classes: list[str], duels: list[Duel], scores: dict[int, np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the class that wins most duels, and its smallest margin in them."""
    votes, margin = np.zeros((len(classes), n)), np.full((len(classes), n), np.inf)
    for duel in duels:
        score = scores[id(duel)]
        for name, own in ((duel.first, score), (duel.second, -score)):
            k = classes.index(name)
            votes[k] += (own > 0) + 1e-6 * np.tanh(own)
            margin[k] = np.minimum(margin[k], own)
    best = votes.argmax(axis=0)
    return best, margin[best, np.arange(n)]


def _predict(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    hashed, start, lettered = _trigrams(texts)
    n = len(start)
    seen = np.maximum(np.add.reduceat(hashed < FEATURES, start, dtype=np.int64), 1)
    duels = [*model.family_duels, *(d for group in model.language_duels.values() for d in group)]
    scores = {id(d): np.add.reduceat(d.weights[hashed], start, dtype=np.float64) / seen + d.intercept for d in duels}
    language, margin = np.full(n, UNKNOWN, object), np.zeros(n)
    families = list(model.languages)
    if families:
        family, family_margin = _winner(families, model.family_duels, scores, n)
        for k, name in enumerate(families):
            members = model.languages[name]
            best, own = _winner(members, model.language_duels[name], scores, n)
            here = (family == k) & lettered
            language[here] = np.array(members, object)[best[here]]
            margin[here] = np.minimum(own, family_margin)[here]
    score = np.where(language == UNKNOWN, 0.0, 1 / (1 + np.exp(-np.clip(3 * margin, -30, 30))))
    return pa.StructArray.from_arrays([pa.array(language, pa.string()), pa.array(score)], ["lang_pred", "score"])


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang_pred`` and ``score`` (0 to 1), from the text alone.

    Null texts and texts without a letter get ``und`` and score 0, as does
    every text if the model has learned no language.
    """
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = slices([pa.RecordBatch.from_arrays([batch], names=["text"])])
            yield pa.concat_arrays([_predict(model, part["text"]) for part in parts])

    return F.arrow_udf(predict, "lang_pred string, score double").asNondeterministic()(text)


def held_out() -> Column:
    """Documents kept for testing: a quarter, by the checksum of the doc_id; rows without one are not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identified_documents(docs: DataFrame) -> DataFrame:
    """Predict every document's language with a model fitted on those that are not held out."""
    model = fit_language_model(docs.where(~held_out() & F.col("doc_id").isNotNull()))
    return (docs.select("doc_id", held_out().alias("held_out"), language_of(F.col("text"), model).alias("p"))
            .select("doc_id", "held_out", "p.lang_pred", "p.score"))


def known_language_documents(docs: DataFrame) -> DataFrame:
    """Documents whose language is identified, with that language as their ``lang``; those with ``und`` go.

    If no language could be learned from the labels, only texts without a
    letter go, and ``lang`` stays as it is.
    """
    model = fit_language_model(docs.where(~held_out() & F.col("doc_id").isNotNull()))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = docs.select(F.struct("*").alias("doc"), language_of(F.col("text"), model).alias("p")).where(F.col("p.lang_pred") != UNKNOWN)
    return judged.select(*[F.col("p.lang_pred").alias(c) if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns])
