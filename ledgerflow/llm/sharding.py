"""Documents dealt to shards by vector bin packing, equal texts together.

Bytes, tokens and rows are balanced jointly: the largest items come first and
each goes to the shard whose remaining room has the greatest dot product with
it, among those where it still fits.  The packing sees a table of bounded size
whatever the corpus: ordinary texts are pooled by hash into ``POOLS`` cells per
shard, and only texts whose copies hold more than a small part of a shard stand
alone, of which there can be but a fixed number.  Only a text whose copies
exceed a whole shard is spread over several.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored

#: Cells of pooled texts per shard; the part of a shard over which a text stands alone; pieces of such a text.
POOLS, ALONE, PIECES = 512, 64, 64
SIZES = ("size", "tokens", "rows")


def _sums() -> list:
    return [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")]


def pack(items: np.ndarray, capacity: np.ndarray, room: np.ndarray, law: list[int]) -> list[int]:
    """The bin of each item; ``items`` and ``room`` have a column per dimension, ``room`` is used up.

    ``law`` lists the dimensions in which a bin can be full.  An item that fits
    no bin goes where most room is left.
    """
    share = items / np.maximum(capacity, 1)
    bins = [0] * len(items)
    for i in np.argsort(-share.max(axis=1), kind="stable"):
        left = (room - share[i])[:, law].min(axis=1)
        bins[i] = int((np.where(left >= 0, room @ share[i], -np.inf) if left.max() >= 0 else left).argmax())
        room[bins[i]] -= share[i]
    return bins


def deal(spark: SparkSession, docs: DataFrame, shards: int = 8, law: tuple[str, ...] = SIZES) -> DataFrame:
    """``doc_id size text_crc32 shard slot`` for every row; slots count from 0 without gaps.

    ``law`` names the sizes that have to be even.  Equal texts share a shard
    unless, in one of these sizes, they exceed an even part of the corpus; the
    other sizes are evened out as far as that allows.
    ``size`` is the text's UTF-8 bytes plus one.  NULL and empty texts are
    equal.  Repeated rows get a slot each, other columns are not looked at, and
    an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    sized = stored(spark, docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        (F.length(text) - F.length(F.translate(text, " \n", "")) + 1).cast("long").alias("tokens"),
        F.xxhash64(text).alias("copy_of")), "sizes")
    total = np.array([sized.agg(*_sums()).first()[n] or 0 for n in SIZES], float)
    capacity = total / shards

    large = " or ".join(f"{n} > {float(c / ALONE)!r}" for n, c in zip(SIZES, capacity))
    common = sized.groupBy("copy_of").agg(*_sums()).where(large).select("copy_of").collect()
    alone = spark.createDataFrame([(r.copy_of, i) for i, r in enumerate(sorted(common))], "copy_of long, alone int")
    cells = sized.join(F.broadcast(alone), "copy_of", "left").withColumn("cell", F.coalesce(
        shards * POOLS + F.col("alone") * PIECES + F.pmod(F.xxhash64("doc_id"), F.lit(PIECES)),
        F.pmod("copy_of", F.lit(shards * POOLS))))
    counted = sorted(cells.groupBy("cell").agg(F.first("alone").alias("alone"), *_sums()).collect())

    groups: dict[tuple, list[int]] = {}
    for i, r in enumerate(counted):
        groups.setdefault((r.alone, None) if r.alone is not None else (None, r.cell), []).append(i)
    sizes = np.array([[r[n] for n in SIZES] for r in counted], float).reshape(-1, len(SIZES))
    ruled = [SIZES.index(n) for n in law]
    items: list[list[int]] = []
    for members in groups.values():
        fits = len(members) == 1 or (sizes[members].sum(axis=0) <= capacity)[ruled].all()
        items += [members] if fits else [[i] for i in members]
    bins = pack(np.array([sizes[m].sum(axis=0) for m in items]).reshape(-1, len(SIZES)), capacity,
                np.ones((shards, len(SIZES))), ruled)
    shard_of = {i: b for members, b in zip(items, bins) for i in members}
    used, places = [0] * shards, []
    for i, r in enumerate(counted):
        places.append((r.cell, shard_of[i], used[shard_of[i]]))
        used[shard_of[i]] += r.rows
    placed = cells.join(F.broadcast(spark.createDataFrame(places, "cell long, shard int, first_slot long")), "cell")
    within = Window.partitionBy("cell").orderBy("doc_id", "text_crc32")
    return placed.select("doc_id", "size", "text_crc32", "shard",
                         (F.col("first_slot") + F.row_number().over(within) - 1).alias("slot"))
