"""Near-duplicate documents by SimHash, searched through tables of distances to pivots.

A fingerprint has 64 bits; a bit is set when more than half of the document's
word shingles have it set in their XXH64.  Two documents are near copies when
their fingerprints differ in at most ``max_bits`` bits.

Search.  Equal fingerprints are merged first, so exact copies cost one row.
Fingerprints are cut into ``2 * max_bits`` blocks; near ones agree in at least
``max_bits`` of them, which names the buckets where they meet.  Inside a
bucket every fingerprint has its Hamming distances to a fixed set of pivots.
By the triangle inequality two fingerprints are at least as far apart as any
of those distances differ, so pairs with a coordinate difference over
``max_bits`` are discarded and only the survivors are compared bit by bit.
A bucket reports one link per fingerprint, never all its pairs.  Buckets with
more than ``DENSE`` fingerprints are dealt out again on their remaining bits,
which leaves at most a few thousand different fingerprints in each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.storage import stored, then_free

SEED = 42
DENSE = 4096
PIVOTS = np.random.default_rng(SEED).integers(0, 2**64, 16, dtype=np.uint64)
SHINGLES_AT_ONCE = 1 << 16
PAIRS_AT_ONCE = 1 << 21


def simhash(text: str | None, width: int = 3) -> int:
    """The fingerprint of one text as an unsigned integer.

    A-Z are lower-cased and words end at ASCII white space.  Repeated shingles
    count each time; a text of fewer than ``width`` words is one shingle and
    one without words (or NULL) has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    flat = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(flat, np.uint8) == 32)
    n = max(1, len(words) - width + 1)
    starts = np.concatenate(([0], gaps + 1))[:n]
    ends = np.concatenate((gaps, [len(flat)]))[-n:]
    ones = np.zeros(64, np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        part = slice(at, at + SHINGLES_AT_ONCE)
        hashes = np.array([xxh64_intdigest(flat[i:j], SEED)
                           for i, j in zip(starts[part].tolist(), ends[part].tolist())], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint's 64 bits as a long, for every row."""
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in then_free(batches):
            yield pd.Series(np.array([simhash(t, width) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", of("text").alias("fp"))


def _blocks(bits: list[int], parts: int) -> list[int]:
    """The given bit positions cut into ``parts`` runs, each as a mask."""
    return [sum(1 << int(b) for b in run) for run in np.array_split(bits, parts)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def bucket_masks(max_bits: int) -> list[int]:
    """Masks such that fingerprints within ``max_bits`` agree under at least one."""
    blocks = _blocks(list(range(64)), 2 * max_bits)
    return [sum(chosen) for chosen in combinations(blocks, max_bits)]


def finer_masks(mask: int, max_bits: int) -> list[int]:
    """The same inside a bucket of ``mask``, leaving only about 12 bits free."""
    free = [b for b in range(64) if not mask >> b & 1]
    parts = max_bits + 5
    return [mask | sum(chosen) for chosen in combinations(_blocks(free, parts), parts - max_bits)]


def _smallest_linked(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0 to n-1, the smallest node reachable over the links."""
    label = np.arange(n)
    while len(left):
        least = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], least)
        np.minimum.at(new, label[right], least)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    return label


def links_in_buckets(bucket: np.ndarray, fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers (member, smallest linked member) of near fingerprints in the same bucket.

    ``bucket`` numbers the bucket of each row; rows may come in any order.
    """
    table = np.bitwise_count(fps[:, None] ^ PIVOTS[None, :]).astype(np.int16)
    order = np.lexsort((table[:, 0], bucket))
    bucket, fps, table = bucket[order], fps[order], table[order]
    kept: list[tuple[np.ndarray, np.ndarray]] = []
    found = 0
    left, step = np.arange(len(fps)), 1
    while True:
        left = left[left + step < len(fps)]
        right = left + step
        near = (bucket[left] == bucket[right]) & (table[right, 0] - table[left, 0] <= max_bits)
        left, right = left[near], right[near]
        if not len(left):
            break
        survives = np.abs(table[right] - table[left]).max(axis=1) <= max_bits
        a, b = left[survives], right[survives]
        true = np.bitwise_count(fps[a] ^ fps[b]) <= max_bits
        kept.append((a[true], b[true]))
        found += int(true.sum())
        if found > PAIRS_AT_ONCE:
            kept, found = [_forest(len(fps), kept)], 0
        step += 1
    members, roots = _forest(len(fps), kept)
    return order[members], order[roots]


def _forest(n: int, pairs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    if not pairs:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    root = _smallest_linked(n, np.concatenate([a for a, _ in pairs]), np.concatenate([b for _, b in pairs]))
    members = np.flatnonzero(root != np.arange(n))
    return members, root[members]


def _search(keyed: DataFrame, max_bits: int, dense: int) -> DataFrame:
    """Links of all buckets of (mask_no, key, node, fp); ``b`` is NULL for members of dense buckets."""
    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        passing = None

        def links(rows: pd.DataFrame) -> pd.DataFrame:
            bucket = rows.groupby(["mask_no", "key"], sort=False).ngroup().to_numpy()
            a, b = links_in_buckets(bucket, rows["fp"].to_numpy().view(np.uint64), max_bits)
            node = rows["node"].to_numpy()
            return pd.DataFrame({"a": node[a], "b": pd.array(node[b], "Int64"), "fp": 0, "mask_no": 0})

        def left_over(rows: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"a": rows["node"], "b": pd.array([pd.NA] * len(rows), "Int64"),
                                 "fp": rows["fp"], "mask_no": rows["mask_no"]})

        for rows in batches:
            if not len(rows):
                continue
            rows = rows if held is None else pd.concat([held, rows], ignore_index=True)
            is_last = ((rows["mask_no"] == rows["mask_no"].iloc[-1]) & (rows["key"] == rows["key"].iloc[-1]))
            last, done = rows[is_last], rows[~is_last]
            if passing is not None and len(done):
                still = (done["mask_no"] == passing[0]) & (done["key"] == passing[1])
                yield left_over(done[still])
                done = done[~still]
            sizes = done.groupby(["mask_no", "key"])["fp"].transform("size") if len(done) else None
            if sizes is not None:
                yield left_over(done[sizes > dense])
                yield links(done[sizes <= dense])
            name = (last["mask_no"].iloc[0], last["key"].iloc[0])
            if name == passing or len(last) > dense:
                yield left_over(last)
                passing, held = name, None
            else:
                passing, held = None, last
        if held is not None:
            yield links(held)

    return (keyed.repartition("mask_no", "key").sortWithinPartitions("mask_no", "key")
            .mapInPandas(sweep, "a long, b long, fp long, mask_no int"))


def near_links(spark: SparkSession, nodes: DataFrame, max_bits: int = 3, dense: int = DENSE) -> DataFrame:
    """Links (a, b) that join all near fingerprints of ``nodes`` (node, fp), each fp once."""
    masks = bucket_masks(max_bits)
    keys = F.array(*[F.col("fp").bitwiseAND(F.lit(_signed(m))) for m in masks])
    keyed = nodes.select("node", "fp", F.posexplode(keys).alias("mask_no", "key"))
    first = stored(spark, _search(keyed, max_bits, dense), "near-links")
    links = first.where("b is not null").select("a", "b")
    crowded = first.where("b is null")
    for (i,) in crowded.select("mask_no").distinct().collect():
        options = F.array(*[F.struct(F.lit(i * 1000 + j).alias("mask_no"),
                                     F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("key"))
                            for j, m in enumerate(finer_masks(masks[i], max_bits))])
        again = crowded.where(F.col("mask_no") == i).select(F.col("a").alias("node"), "fp", F.inline(options))
        links = links.union(_search(again, max_bits, 1 << 62).select("a", "b"))
    return links


def near_duplicates(spark: SparkSession, docs: DataFrame, width: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id``, the smallest doc_id reachable over near links.

    NULL and empty texts share fingerprint zero and are linked like any other.
    An empty table gives an empty result, repeated rows stay repeated, and
    columns other than ``doc_id`` and ``text`` are not looked at.
    """
    prints = stored(spark, fingerprints(docs, width), "fingerprints")
    nodes = stored(spark, prints.where("doc_id is not null").groupBy("fp").agg(F.min("doc_id").alias("node")), "distinct")
    groups = connected_components(spark, near_links(spark, nodes, max_bits))
    labels = stored(spark, nodes.join(groups, "node", "left")
                    .select("fp", F.coalesce("component", "node").alias("component_id")), "groups")
    return prints.join(labels, "fp", "left").select("doc_id", "fp", "component_id")


def one_per_group(spark: SparkSession, docs: DataFrame, width: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents with only the smallest doc_id of each group of near copies kept."""
    found = near_duplicates(spark, docs, width, max_bits)
    dropped = stored(spark, found.where("component_id < doc_id").select("doc_id"), "near-copies")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
