"""Language identification by the nearest of several centroids per language.

A text becomes a vector of letter n-gram weights: the bytes of its lower-cased
letters, words bounded by blanks, are hashed by threes into ``BUCKETS``
counts, damped by a square root, weighted by inverse document frequency and
scaled to length one.  Each language has a few centroids, found by spherical
k-means over its labelled texts, because prose, tables and upper-case junk of
one language lie apart.  The nearest centroid by cosine decides.

Whether a text is in a known language at all is told by its typical n-grams, as
cosines of narrow texts and of related languages overlap: an n-gram weighs the
bits by which it is more frequent in the language than by chance, and a text
whose mean weight is, for every language, far below that of labelled texts of
its length is rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import free_memory, stored, then_free

UNKNOWN = "und"
#: Texts judged at a time.
AT_ONCE = 128
BUCKETS = 1 << 13
#: Texts are taken apart in pieces of so many bytes, so that a long one needs little memory.
PIECE = 1 << 20
#: Labelled texts are judged by n-gram weights learned from the other folds; so many of like length set a floor.
FOLDS, LIKE = 4, 50
_LOWER = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed three-byte window occurs in the letters of a text."""
    data = b" " + b" ".join(text.lower().encode("utf-8", "replace").translate(_LOWER).split()) + b" "
    counts = np.zeros(BUCKETS, np.float32)
    for at in range(0, len(data) - 2, PIECE):
        x = np.frombuffer(data[at:at + PIECE + 2], np.uint8).astype(np.uint32)
        codes = (x[:-2] << 16 | x[1:-1] << 8 | x[2:]) * np.uint32(2654435761) >> np.uint32(32 - 13)
        counts += np.bincount(codes, minlength=BUCKETS)
    return counts


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def _length_class(counts: np.ndarray) -> np.ndarray:
    """Texts whose n-gram counts share a power of two are compared with each other."""
    return np.log2(np.maximum(counts.sum(axis=-1), 1)).astype(int).clip(0, 31)


def _typical(counts: np.ndarray) -> np.ndarray:
    """By how many bits each n-gram is more frequent in these texts, all of equal weight, than by chance."""
    share = 1 / np.maximum(counts.sum(axis=1), 1) @ counts + 8 / BUCKETS
    return np.log2(share / share.sum() * BUCKETS).astype(np.float32)


def _mean_weight(counts: np.ndarray, typical: np.ndarray) -> np.ndarray:
    return (counts @ typical.T).T / np.maximum(counts.sum(axis=1), 1)


def _floors(counts: np.ndarray, beginnings: np.ndarray, folds: np.ndarray) -> np.ndarray:
    """By length class, the least mean weight at which a text still counts as this language.

    It is a third of what 99 in 100 labelled texts of like length reach, and
    their beginnings stand for short texts.
    """
    classes, weights = [], []
    for fold in np.unique(folds):
        typical = _typical(counts[folds != fold])
        for texts in (counts[folds == fold], beginnings[folds == fold]):
            texts = texts[texts.any(axis=1)]
            classes.append(_length_class(texts))
            weights.append(_mean_weight(texts, typical))
    length, weight = np.concatenate(classes), np.concatenate(weights)
    floors = np.zeros(32)
    for k in range(32):
        away = np.abs(length - k)
        like = away <= np.sort(away)[:LIKE][-1]
        floors[k] = np.quantile(weight[like], 0.01, method="higher")
    return np.minimum(floors, floors / 3)


@dataclass(frozen=True)
class LanguageModel:
    """``languages``, ``typical`` and ``floors`` have an entry for each centroid."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    typical: np.ndarray
    floors: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine with its centroid and whether the text is like any learned language, for each text."""
        if not texts:
            return [], np.zeros(0), np.zeros(0, bool)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        counts = np.stack([ngram_counts(t) for t in texts])
        cosines = _unit(np.sqrt(counts) * self.idf) @ self.centroids.T
        best = cosines.argmax(axis=1)
        each = np.arange(len(texts))
        near = (_mean_weight(counts, self.typical) >= self.floors[:, _length_class(counts)]).any(axis=0)
        return [self.languages[i] for i in best], cosines[each, best].clip(0, 1), near


def _sample(docs: DataFrame, per_language: int) -> DataFrame:
    """Up to ``per_language`` labelled texts of each language, those with the smallest hash of doc_id."""
    keyed = docs.where("lang is not null and text is not null").withColumn("pick", F.xxhash64("doc_id"))
    ranked = keyed.select("lang", "pick").withColumn(
        "place", F.row_number().over(Window.partitionBy("lang").orderBy("pick")))
    bounds = ranked.where(F.col("place") <= per_language).groupBy("lang").agg(F.max("pick").alias("bound"))
    return keyed.join(F.broadcast(bounds), "lang").where("pick <= bound").select("lang", "text")


def train(spark: SparkSession, docs: DataFrame, per_language: int = 1000, centroids: int = 4,
          rounds: int = 10) -> LanguageModel:
    """Fit the centroids on ``text`` and ``lang`` of the given rows.

    ``per_language`` bounds how many labelled texts of a language are used.
    Rows without a text or label teach nothing; if none is left, the model
    knows no language.
    """
    @F.pandas_udf("counts binary, beginning binary, fold int")
    def packed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in then_free(batches):
            for at in range(0, len(batch), AT_ONCE):
                texts = batch.iloc[at:at + AT_ONCE]
                sums = [crc32(t.encode("utf-8", "replace")) for t in texts]
                yield pd.DataFrame({"counts": [ngram_counts(t).tobytes() for t in texts],
                                    "beginning": [ngram_counts(t[:4 << n % 7]).tobytes() for t, n in zip(texts, sums)],
                                    "fold": [n // 7 % FOLDS for n in sums]})

    sample = stored(spark, _sample(docs, per_language).where(F.col("text").rlike(r"\p{L}"))
                    .select("lang", packed("text").alias("packed")).select("lang", "packed.*"), "language-sample")

    def matrix(packed_rows: Iterable[bytes]) -> np.ndarray:
        return np.stack([np.frombuffer(r, np.float32) for r in packed_rows])

    def document_frequency(rows: pd.DataFrame) -> pd.DataFrame:
        seen = sum((np.frombuffer(c, np.float32) > 0).astype(np.int64) for c in rows["counts"])
        return pd.DataFrame({"n": [len(rows)], "seen": [seen.tobytes()]})

    frequency = sample.groupBy("lang").applyInPandas(document_frequency, "n long, seen binary").collect()
    if not frequency:
        nothing = np.zeros((0, BUCKETS), np.float32)
        return LanguageModel(np.ones(BUCKETS, np.float32), [], nothing, nothing, np.zeros((0, 32)))
    total = sum(r.n for r in frequency)
    seen = sum(np.frombuffer(r.seen, np.int64) for r in frequency)
    idf = np.log((1 + total) / (1 + seen)).astype(np.float32) + 0.1

    def cluster(rows: pd.DataFrame) -> pd.DataFrame:
        free_memory()
        counts = matrix(rows.pop("counts"))
        floors = _floors(counts, matrix(rows.pop("beginning")), rows["fold"].to_numpy())
        typical = _typical(counts)
        vectors = np.sqrt(counts, out=counts)
        vectors *= idf
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
        middle = vectors[:1]
        while len(middle) < min(centroids, len(vectors)):
            middle = np.concatenate([middle, vectors[[(vectors @ middle.T).max(axis=1).argmin()]]])
        for _ in range(rounds):
            nearest = (vectors @ middle.T).argmax(axis=1)
            middle = _unit(np.stack([vectors[nearest == k].sum(axis=0) if (nearest == k).any() else middle[k]
                                     for k in range(len(middle))]))
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": [m.astype(np.float32).tobytes() for m in middle],
                             "typical": typical.tobytes(), "floors": floors.tobytes()})

    rows = sorted(sample.groupBy("lang").applyInPandas(
        cluster, "lang string, centroid binary, typical binary, floors binary").collect())
    return LanguageModel(idf, [r.lang for r in rows], matrix([r.centroid for r in rows]), matrix([r.typical for r in rows]),
                         np.stack([np.frombuffer(r.floors) for r in rows]))


def identify(spark: SparkSession, docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents with ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_rejected`` added.

    Only ``text`` is looked at.  A NULL text or one without a letter is
    ``und`` with score 0, and rejected.  If the model knows no language, every
    other text is ``und`` with score 0 too, but not rejected, as there is
    nothing to hold it against.  A column that already has one of the three
    names is replaced.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double, near boolean")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in then_free(batches):  # holds up to some thousand whole texts, so only a few at a time become strings
            for at in range(0, len(batch), AT_ONCE):
                langs, scores, near = shared.value.predict(batch.slice(at, AT_ONCE).to_pylist())
                yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(near)],
                                                 ["lang", "score", "near"])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    names = ("lang_pred", "lang_score", "lang_rejected")
    found = docs.drop(*names).withColumn("_judged", judge(F.coalesce("text", F.lit(""))))
    return found.withColumns({
        "lang_pred": F.when(has_letter, F.col("_judged.lang")).otherwise(UNKNOWN),
        "lang_score": F.when(has_letter, F.col("_judged.score")).otherwise(0.0),
        "lang_rejected": ~(has_letter & F.col("_judged.near")),
    }).drop("_judged")
