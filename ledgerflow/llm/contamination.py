"""Benchmark passages in training documents, found with an FM-index per shard of documents.

Words are runs of digits, letters and non-ASCII characters, A-Z lower-cased.
Every ``width`` consecutive words of a benchmark item are a phrase; a shorter
item is one phrase.  Each batch of documents is a shard.  Of its words only
stretches in which all neighbours are also neighbours in some phrase can hold
one; an FM-index over those stretches is searched backwards for all phrases,
and the occurrences are located and merged into spans of each document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from ledgerflow.llm.fm_index import FMIndex
from ledgerflow.llm.storage import stored, then_free

_WORD = re.compile(rb"[^ ]+")
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Benchmark text sent to the workers at once; a larger benchmark is searched for part by part.
PHRASE_BYTES = 16 << 20
#: Words of documents in one index.
SHARD_WORDS = 1 << 21
FOUND = "n_words long, hits array<struct<first:int,last:int>>, items array<long>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


class Phrases:
    """The phrases of some benchmark items, in numbered words."""

    def __init__(self, items: list[tuple[int, str]], width: int):
        self.number: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[int]] = {}
        for item, text in items:
            words = [self.number.setdefault(w, len(self.number) + 1) for w in words_of(text)]
            for i in range(max(1, len(words) - width + 1) if words else 0):
                owners.setdefault(tuple(words[i:i + width]), set()).add(item)
        self.owners = [sorted(o) for o in owners.values()]
        self.lengths = np.array([len(p) for p in owners], np.int64)
        self.words = np.array([p + (0,) * (width - len(p)) for p in owners], np.int64).reshape(-1, width)
        self.base = len(self.number) + 1
        pairs = self.words[:, :-1] * self.base + self.words[:, 1:]
        self.pairs = np.unique(pairs[self.words[:, 1:] > 0])
        self.shortest = int(self.lengths.min(initial=width))

    def find(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position, phrase) of every occurrence; ``numbers`` has 0 for other words and between documents."""
        none = np.zeros(0, np.int64)
        if not len(self.lengths) or not len(numbers):
            return none, none
        pair = numbers[:-1] * self.base + numbers[1:]
        both = np.flatnonzero((numbers[:-1] > 0) & (numbers[1:] > 0))
        place = np.searchsorted(self.pairs, pair[both]) if len(self.pairs) else none
        joined = np.zeros(len(numbers), bool)  # to the word before it
        if len(self.pairs):
            joined[both[self.pairs[np.minimum(place, len(self.pairs) - 1)] == pair[both]] + 1] = True
        starts = np.flatnonzero(~joined & (numbers > 0))
        stretch = np.diff(np.append(np.flatnonzero(~joined), len(numbers)))[numbers[~joined] > 0]
        long = stretch >= self.shortest
        starts, stretch = starts[long], stretch[long]
        if not len(starts):
            return none, none
        at = np.cumsum(stretch + 1) - stretch - 1  # where each stretch begins in the indexed sequence
        sequence = np.zeros(int((stretch + 1).sum()), np.int64)
        inside = np.ones(len(sequence), bool)
        inside[at + stretch] = False
        origin = np.repeat(starts - at, stretch + 1) + np.arange(len(sequence))
        sequence[inside] = numbers[origin[inside]]
        index = FMIndex(sequence)
        low, high = index.search(self.words, self.lengths)
        count = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(count)), count)
        rows = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        return origin[index.locate(rows)], phrase


def _merged(first: np.ndarray, last: np.ndarray) -> list[dict]:
    """Sorted spans of words [first, last) with overlapping and touching ones joined."""
    out: list[dict] = []
    for a, b in sorted(zip(first.tolist(), last.tolist())):
        if out and a <= out[-1]["last"]:
            out[-1]["last"] = max(out[-1]["last"], b)
        else:
            out.append({"first": a, "last": b})
    return out


def _search(texts: list[str | None], phrases: Phrases) -> pd.DataFrame:
    numbers = [np.fromiter(map(phrases.number.get, words, repeat(0)), np.int64, len(words))
               for words in map(words_of, texts)]
    sizes = np.array([len(n) for n in numbers], np.int64)
    begins = np.cumsum(sizes + 1) - sizes - 1
    position, phrase = phrases.find(np.concatenate([x for n in numbers for x in (n, [0])]).astype(np.int64))
    doc = np.searchsorted(begins, position, side="right") - 1
    order = np.argsort(doc, kind="stable")
    hits: list[list] = [[] for _ in texts]
    items: list[list] = [[] for _ in texts]
    cuts = np.flatnonzero(np.diff(doc[order])) + 1
    for rows in np.split(order, cuts) if len(order) else ():
        d = int(doc[rows[0]])
        first = position[rows] - begins[d]
        hits[d] = _merged(first, first + phrases.lengths[phrase[rows]])
        items[d] = sorted({item for p in np.unique(phrase[rows]) for item in phrases.owners[p]})
    return pd.DataFrame({"n_words": sizes, "hits": hits, "items": items})


def _shards(texts: list[str | None]) -> list[list[str | None]]:
    """A batch cut so that no shard holds much more than ``SHARD_WORDS`` words."""
    out, size = [[]], 0
    for text in texts:
        if size > 5 * SHARD_WORDS:  # bytes, at about five to a word
            out.append([])
            size = 0
        out[-1].append(text)
        size += len(text or "")
    return [s for s in out if s]


def find_passages(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """The documents with ``n_words``, ``hits`` and ``items`` added.

    ``hits`` are the merged spans of words [first, last) inside any phrase and
    ``items`` the item_ids whose phrases occur.  NULL texts have no words, and
    items without words or item_id no phrases; repeated items count once.
    Columns that already have one of the three names are replaced.
    """
    known = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PHRASE_BYTES
    found = docs.drop("n_words", "hits", "items")
    for part in range(parts):
        rows = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        found = found.withColumn(f"_found{part}", _searcher(spark, Phrases([tuple(r) for r in rows], width))("text"))
        if part + 1 < parts:  # one part of the benchmark at a time in the workers' memory
            found = stored(spark, found, "passages")
    columns = [f"_found{part}" for part in range(parts)]
    hits, items = (F.flatten(F.array(*[F.col(c)[name] for c in columns])) for name in ("hits", "items"))
    return found.withColumns({
        "n_words": F.col("_found0.n_words"), "items": F.array_sort(F.array_distinct(items)),
        "hits": F.col("_found0.hits") if parts == 1 else _joined(hits)}).drop(*columns)


def _searcher(spark: SparkSession, phrases: Phrases):
    shared = spark.sparkContext.broadcast(phrases)

    @F.pandas_udf(FOUND)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in then_free(batches):
            for shard in _shards(texts.tolist()):
                yield _search(shard, shared.value)

    return search


@F.pandas_udf(ArrayType(StructType([StructField("first", IntegerType()), StructField("last", IntegerType())])))
def _joined(hits: pd.Series) -> pd.Series:
    return hits.map(lambda spans: _merged(np.array([s["first"] for s in spans]), np.array([s["last"] for s in spans])))


@F.pandas_udf(StringType())
def _without(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    def cut(text: str | None, spans) -> str | None:
        if text is None or not len(spans):
            return text
        data = text.encode("utf-8", "surrogatepass")
        words = [m.span() for m in _WORD.finditer(data.translate(_FOLD))]
        kept, at = [], 0
        for span in spans:
            kept.append(data[at:words[span["first"]][0]])
            at = words[span["last"] - 1][1]
        return b"".join([*kept, data[at:]]).decode("utf-8", "surrogatepass")

    for texts, hits in then_free(batches):
        yield pd.Series([cut(t, h) for t, h in zip(texts, hits)], dtype=object)


def remove_passages(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """The documents with every benchmark passage cut out of ``text``; other columns stay as they are."""
    found = find_passages(spark, docs, benchmark, width)
    return found.withColumn("text", _without("text", "hits")).select(*docs.columns)
