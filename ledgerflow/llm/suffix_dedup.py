"""Repeated passages across documents, found by a distributed merge sort of suffixes.

A byte is repeated when it lies in a string of ``LENGTH`` bytes that also
starts in a document with a smaller doc_id.

Not every suffix has to be sorted.  In each window of ``LENGTH`` bytes the
place whose next ``SEED`` bytes hash lowest is its anchor; equal windows have
equal anchors, and neighbouring windows mostly share one.

1. Tasks exchange the hashes at the anchors.  An anchor whose hash no other
   document has is dropped, which is the bulk of the text.
2. Each part of the corpus sorts the suffixes at its remaining anchors and
   sends them as front-coded runs, with the few bytes before each anchor.  Of
   equal suffixes in one part only that of the smallest doc_id is sent; the
   others are known to repeat it.
3. The runs of a bucket are combined by a loser tree that knows how much each
   suffix shares with the one before.  Suffixes that share ``SEED`` bytes are
   neighbours then, and their windows are compared in full.

The documents are shuffled once, by parts, and all steps read that shuffle.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from ledgerflow.llm.lcp_merge import front_code, merge_runs, order_of, pack
from ledgerflow.llm.storage import free_memory, then_free

LENGTH = 50
SEED = 16
_WINDOW = LENGTH - SEED + 1  # places an anchor can have in a window
#: Parts of the corpus per shuffle partition; a task holds one at a time.
PARTS = 4
#: Texts are searched for anchors in pieces of so many bytes, so that a long one needs little memory.
PIECE = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(63)


def _anchors(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, anchor, first window, end of windows) for each run of windows with one anchor.

    The low six bits of a value carry its distance from the window's start, so
    the least value is also the leftmost of equal ones.
    """
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)).astype(np.uint64)
    hashed = (words[:-8] * _MIX) ^ (words[8:] + _MIX)
    hashed = (hashed ^ hashed >> np.uint64(29)) * _MIX
    least, width = hashed & ~_LOW, 1
    while width < _WINDOW:
        step = min(width, _WINDOW - width)
        least = np.minimum(least[:-step], least[step:] + np.uint64(step))
        width += step
    anchor = np.arange(len(least)) + (least & _LOW).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
    return hashed[anchor[first]], anchor[first], first, np.append(first[1:], len(least))


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of a whole text; none if it is shorter than ``LENGTH``."""
    pieces = []
    for at in range(0, len(data) - LENGTH + 1, PIECE):
        hashed, *places = _anchors(data[at:at + PIECE + LENGTH - 1])
        pieces.append((hashed, *(p + at for p in places)))
    return tuple(map(np.concatenate, zip(*pieces))) if pieces else (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)


def _buckets(hashed: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each hash and 32 more of its bits, which tell the hashes of a bucket apart."""
    return ((hashed >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64), hashed.astype(np.uint32)


def _numbered(part: pd.DataFrame) -> pd.DataFrame:
    """A part's rows in an order that does not depend on how they arrived."""
    return part.sort_values(["doc_id", "text"]).reset_index(drop=True)


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _texts(part: pd.DataFrame) -> Iterator[tuple[int, int, bytes]]:
    """(row, doc_id, text) of the documents that have an id."""
    return ((row, int(doc), _bytes(text)) for row, (doc, text) in enumerate(zip(part["doc_id"], part["text"]))
            if not pd.isna(doc))


def _seeds(buckets: int):
    """Per part and bucket, the distinct anchor hashes and whether several documents have each."""
    def seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in then_free(batches):
            for part, docs in batch.groupby("_part"):
                found = [np.unique(anchors(t)[0]) for _, _, t in _texts(docs)]
                values, count = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
                bucket, rest = _buckets(values, buckets)
                order = np.argsort(bucket, kind="stable")
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
                rest, several = rest[order], count[order] > 1
                full = np.flatnonzero(np.diff(cuts))
                yield pd.DataFrame({
                    "bucket": full, "part": part,
                    "seeds": [rest[cuts[b]:cuts[b + 1]].tobytes() for b in full],
                    "several": [np.packbits(several[cuts[b]:cuts[b + 1]]).tobytes() for b in full]})

    return seeds


def _shared_seeds(rows: pd.DataFrame) -> pd.DataFrame:
    """For each part, those of its hashes in this bucket that more than one document has."""
    seeds = [np.frombuffer(s, np.uint32) for s in rows["seeds"]]
    several = [np.unpackbits(np.frombuffer(x, np.uint8), count=len(s)) for x, s in zip(rows["several"], seeds)]
    values, at = np.unique(np.concatenate(seeds), return_inverse=True)
    shared = np.bincount(at, np.concatenate(several) + 1, len(values))[at] > 1
    ends = np.cumsum([len(s) for s in seeds])
    kept = [s[shared[end - len(s):end]] for s, end in zip(seeds, ends)]
    out = pd.DataFrame({"part": rows["part"].to_numpy(), "bucket": rows["bucket"].to_numpy(), "seeds": [k.tobytes() for k in kept]})
    return out[[len(k) > 0 for k in kept]]


def _sorted_runs(buckets: int):
    """A part's suffixes at shared anchors as one front-coded run per bucket."""
    def runs(docs: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
        free_memory()
        known = [np.frombuffer(s, np.uint32).astype(np.uint64) + (np.uint64(b) << np.uint64(32))
                 for b, s in zip(shared["bucket"], shared["seeds"])]
        known = np.unique(np.concatenate(known)) if known else np.zeros(0, np.uint64)
        first_with: dict[tuple[bytes, bytes], int] = {}
        suffixes: list[list] = [[] for _ in range(buckets)]
        repeats = [array("q") for _ in range(buckets)]
        for row, doc, text in _texts(_numbered(docs)) if len(known) else ():
            hashed, anchor, first, end = anchors(text)
            bucket, rest = _buckets(hashed, buckets)
            key = rest.astype(np.uint64) + (bucket.astype(np.uint64) << np.uint64(32))
            there = known[np.minimum(np.searchsorted(known, key), len(known) - 1)] == key
            for b, a, i, j in zip(*(x[there].tolist() for x in (bucket, anchor, first, end))):
                stop = j + LENGTH - 1
                suffix, before = text[a:stop], text[i:a]
                if first_with.setdefault((suffix, before), doc) < doc:
                    repeats[b].extend((row, i, stop))
                else:
                    suffixes[b].append((suffix, before, doc, row, i))
        out = []
        for b, found in enumerate(suffixes):
            if found or repeats[b]:
                found = [found[i] for i in order_of([f[0] for f in found])]
                shared_bytes, sizes, rests = front_code([f[0] for f in found])
                out.append((b, docs["_part"].iloc[0], shared_bytes, sizes, rests, bytes(len(f[1]) for f in found),
                            b"".join(f[1] for f in found), pack([x for f in found for x in f[2:]]), repeats[b].tobytes()))
        return pd.DataFrame(out, columns=RUN.replace(",", "").split()[::2])

    return runs


RUN = ("bucket long, part int, shared binary, sizes binary, rests binary, "
       "before_sizes binary, befores binary, places binary, repeats binary")


def repeated_windows(group: list[tuple[int, bytes, int]]) -> Iterator[tuple[int, int, int]]:
    """(member, from, to) of bytes in windows that a smaller document has.

    ``group`` lists (doc_id, context, member); every window of each context counts.
    """
    whole: dict[bytes, int] = {}
    for doc, context, _ in group:
        whole[context] = min(doc, whole.get(context, doc))
    first: dict[bytes, int] = {}
    if len(whole) > 1:
        for context, doc in whole.items():
            for i in range(len(context) - LENGTH + 1):
                window = context[i:i + LENGTH]
                if first.setdefault(window, doc) > doc:
                    first[window] = doc
    for doc, context, member in group:
        if whole[context] < doc:
            yield member, 0, len(context)
        elif len(whole) > 1:
            start = None
            for i in range(len(context) - LENGTH + 1):
                if first[context[i:i + LENGTH]] < doc:
                    if start is not None and i > start[1]:
                        yield member, *start
                        start = None
                    start = (i if start is None else start[0], i + LENGTH)
            if start is not None:
                yield member, *start


def _merged_repeats(runs: pd.DataFrame) -> pd.DataFrame:
    """Merge a bucket's runs and give, per part, (row, from, to) of the repeated bytes."""
    found = [array("q", r) for r in runs["repeats"]]
    places = [np.frombuffer(p, np.int64).reshape(-1, 3).tolist() for p in runs["places"]]
    before = [iter(_split(b, s)) for b, s in zip(runs["befores"], runs["before_sizes"])]
    taken = [iter(p) for p in places]
    group: list[tuple[int, bytes, int]] = []
    members: list[tuple[int, int, int]] = []

    def close() -> None:
        if len(group) > 1:
            for member, start, stop in repeated_windows(group):
                run, row, at = members[member]
                found[run].extend((row, at + start, at + stop))
        group.clear()
        members.clear()

    for shared, suffix, run in merge_runs(list(zip(runs["shared"], runs["sizes"], runs["rests"]))):
        if shared < SEED:
            close()
        doc, row, at = next(taken[run])
        group.append((doc, next(before[run]) + suffix, len(members)))
        members.append((run, row, at))
    close()
    return pd.DataFrame({"part": runs["part"].to_numpy(), "repeats": [f.tobytes() for f in found]})


def _split(data: bytes, sizes: bytes) -> Iterator[bytes]:
    at = 0
    for size in sizes:
        yield data[at:at + size]
        at += size


def _spans(rows: np.ndarray) -> dict[int, list[tuple[int, int]]]:
    """Per row, its sorted spans with overlapping and touching ones joined."""
    out: dict[int, list[tuple[int, int]]] = {}
    for row, start, stop in rows[np.lexsort((rows[:, 1], rows[:, 0]))].tolist():
        spans = out.setdefault(row, [])
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(stop, spans[-1][1]))
        else:
            spans.append((start, stop))
    return out


def _kept(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    starts, stops = [0, *(stop for _, stop in spans)], [*(start for start, _ in spans), len(data)]
    return b"".join(data[i:j] for i, j in zip(starts, stops))


def _whole_characters(data: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans without the characters that they cover only in part."""
    def next_start(at: int) -> int:
        while at < len(data) and data[at] & 0xC0 == 0x80:
            at += 1
        return at

    def last_start(at: int) -> int:
        while at < len(data) and data[at] & 0xC0 == 0x80:
            at -= 1
        return at

    return [(i, max(i, last_start(stop))) for start, stop in spans for i in [next_start(start)]]


def _with_spans(spark: SparkSession, docs: DataFrame, finish, added: list[StructField]) -> DataFrame:
    """Find all repeats and let ``finish`` add columns to each part's rows, given each row's spans."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = PARTS * buckets
    names = [f.name for f in added]
    dealt = docs.drop("_part", *names).withColumn(
        "_part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int")).repartition(buckets, "_part")
    shared = (dealt.mapInPandas(_seeds(buckets), "bucket long, part int, seeds binary, several binary")
              .groupBy("bucket").applyInPandas(_shared_seeds, "part int, bucket long, seeds binary"))
    runs = dealt.groupBy("_part").cogroup(shared.groupBy("part")).applyInPandas(_sorted_runs(buckets), RUN)
    repeats = runs.groupBy("bucket").applyInPandas(_merged_repeats, "part int, repeats binary")

    def apply(part: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        free_memory()
        spans = _spans(np.frombuffer(b"".join(found["repeats"]), np.int64).reshape(-1, 3))
        rows = _numbered(part).drop(columns="_part")
        return finish(rows, [spans.get(row, []) for row in range(len(rows))])

    schema = StructType([*(f for f in dealt.schema if f.name != "_part"), *added])
    return dealt.groupBy("_part").cogroup(repeats.groupBy("part")).applyInPandas(apply, schema)


def find_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with ``repeats`` and ``kept`` added.

    ``repeats`` lists the maximal spans (start, stop) of repeated bytes of the
    UTF-8 text, and ``kept`` has the other bytes.  NULL texts are empty.  Rows
    with equal doc_id do not repeat each other, and a row without one neither
    repeats nor is repeated.  Columns that already have one of the names are
    replaced.
    """
    def finish(rows: pd.DataFrame, spans: list[list[tuple[int, int]]]) -> pd.DataFrame:
        rows["repeats"] = [[{"start": i, "stop": j} for i, j in s] for s in spans]
        rows["kept"] = [_kept(_bytes(t), s) for t, s in zip(rows["text"], spans)]
        return rows

    span = StructType([StructField("start", LongType()), StructField("stop", LongType())])
    return _with_spans(spark, docs, finish, [StructField("repeats", ArrayType(span)), StructField("kept", BinaryType())])


def remove_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut out of ``text``, as far as they cover whole characters.

    A text that repeats earlier ones throughout becomes empty; NULL stays NULL.
    """
    def finish(rows: pd.DataFrame, spans: list[list[tuple[int, int]]]) -> pd.DataFrame:
        texts = []
        for text, found in zip(rows["text"], spans):
            if text is not None and found:
                data = _bytes(text)
                text = _kept(data, _whole_characters(data, found)).decode("utf-8", "surrogatepass")
            texts.append(text)
        rows["text"] = texts
        return rows

    return _with_spans(spark, docs, finish, []).select(*docs.columns)
