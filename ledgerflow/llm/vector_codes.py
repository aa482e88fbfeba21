"""Vectors compressed to a short code: for each part of a vector, its nearest codebook entry.

The codebooks come from rounds of k-means in whole numbers.  Most parts keep
their entry from one round to the next, so each part carries bounds on its
distances (the adaptive bounds of Drake and Hamerly): an upper bound for its
own entry, lower bounds in ascending order for the few next nearest, and one
outer bound for all others.  Bounds move with the entries.  A part is looked at
only where they leave a doubt, and is then compared in exact integers, first
with the few entries, and with all only if the outer bound fails too.  How many
bounds are kept follows how many the round before needed.

Each round reads the table of the round before and writes the next one, in the
shared folder; one further row per task holds the sums for the new codebooks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.session import scratch_dir
from ledgerflow.sources.hadoop import delete_own

#: One part in so many may need more entries than are kept for it.
RARE = 100


def _up(distance: np.ndarray) -> np.ndarray:
    return np.nextafter(distance.astype(np.float32), np.float32(np.inf))


def _down(distance: np.ndarray) -> np.ndarray:
    return np.nextafter(distance.astype(np.float32), np.float32(-np.inf))


def _squared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact squared distances along the last axis."""
    gap = x - y
    return np.einsum("...i,...i->...", gap, gap)


@dataclass
class Bounds:
    """What is known of one part position of many vectors.

    ``near`` holds each part's own entry and the next nearest ones, ``upper``
    the bound for its own, ``lower`` those for the others and, last, for all
    entries that ``near`` does not name.
    """

    near: np.ndarray
    upper: np.ndarray
    lower: np.ndarray

    def reassign(self, x: np.ndarray, book: np.ndarray, drift: np.ndarray) -> np.ndarray:
        """Find the nearest entries (ties to the lower index) after each entry moved by ``drift``.

        Returns how many parts needed 0, 1, ... of their lower bounds.
        """
        near, upper, lower = self.near, self.upper, self.lower
        kept = near.shape[1] - 1
        upper[:] = _up(upper + drift[near[:, 0]])
        lower[:, :kept] = _down(lower[:, :kept] - drift[near[:, 1:]])
        lower[:, kept] = _down(lower[:, kept] - drift.max())
        lower[:] = np.minimum.accumulate(lower[:, ::-1], axis=1)[:, ::-1]

        unsure = np.flatnonzero(upper >= lower[:, 0])
        known = np.isfinite(upper[unsure])
        upper[unsure[known]] = _up(np.sqrt(_squared(x[unsure[known]], book[near[unsure[known], 0]])))
        needed = (upper[unsure, None] >= lower[unsure]).sum(1)
        used = np.bincount(needed, minlength=kept + 2)
        used[0] += len(x) - len(unsure)

        some = unsure[(needed > 0) & (needed <= kept)]
        if len(some):
            ids = near[some]
            distance = _squared(x[some, None], book[ids])
            order = np.lexsort((ids, distance), axis=-1)
            distance = np.sqrt(np.take_along_axis(distance, order, 1))
            near[some] = np.take_along_axis(ids, order, 1)
            upper[some] = _up(distance[:, 0])
            lower[some, :kept] = np.minimum(_down(distance[:, 1:]), lower[some, kept, None])

        every = unsure[needed > kept]
        if len(every):
            distance = np.stack([_squared(x[every], entry) for entry in book], axis=1)
            order = np.argsort(distance, axis=1, kind="stable")
            distance = np.sqrt(np.take_along_axis(distance, order, 1))
            near[every] = order[:, :kept + 1]
            upper[every] = _up(distance[:, 0])
            lower[every, :kept] = _down(distance[:, 1:kept + 1])
            lower[every, kept] = _down(distance[:, kept + 1]) if len(book) > kept + 1 else np.inf
        return used


def _integers(column: pa.Array, size: int, scale: int) -> np.ndarray:
    """The vectors of a batch as rows of integers, ``size`` components each."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(flat) != len(column) * size or (np.diff(column.offsets.to_numpy()) != size).any():
        raise ValueError(f"a vector does not have {size} components")
    x = np.floor(flat * scale)
    if len(x) and np.abs(x).max() > math.isqrt(2**62 // size) // 2:
        raise ValueError("a component is too large for squared distances in 64 bits")
    return x.astype(np.int64).reshape(len(column), size)


def _lists(rows: np.ndarray) -> pa.Array:
    """A matrix as an Arrow column of lists."""
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def _assign(table: DataFrame, books: np.ndarray, drift: np.ndarray, kept: int, scale: int) -> DataFrame:
    """Every vector with its nearest entries and bounds, and one row of ``sums`` per task.

    The sums count the parts of each entry, add up their components, and count
    how many lower bounds were needed.
    """
    parts, entries, width = books.shape
    own = [T.StructField(name, table.schema[name].dataType) for name in ("row", "vector")]
    schema = T.StructType([*own, T.StructField("near", T.ArrayType(T.ShortType())),
                           T.StructField("bounds", T.ArrayType(T.FloatType())),
                           T.StructField("error", T.LongType()), T.StructField("sums", T.ArrayType(T.LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
        used, types = np.zeros(kept + 2, np.int64), None
        for batch in batches:
            n = batch.num_rows
            x = _integers(batch.column("vector"), parts * width, scale).reshape(n, parts, width)
            if "near" in batch.schema.names:
                near = batch.column("near").flatten().to_numpy().reshape(n, parts, -1)[:, :, :kept + 1].copy()
                bounds = batch.column("bounds").flatten().to_numpy().reshape(n, parts, -1)[:, :, :kept + 2].copy()
            else:
                near = np.zeros((n, parts, kept + 1), np.int16)
                bounds = np.zeros((n, parts, kept + 2), np.float32)
                bounds[:, :, 0] = np.inf
            error = np.zeros(n, np.int64)
            for p in range(parts):
                state = Bounds(near[:, p], bounds[:, p, 0], bounds[:, p, 1:])
                used += state.reassign(x[:, p], books[p], drift[p])
                mine = near[:, p, 0]
                counts[p] += np.bincount(mine, minlength=entries)
                np.add.at(sums[p], mine, x[:, p])
                error += _squared(x[:, p], books[p][mine])
            done = [batch.column("row"), batch.column("vector"), _lists(near.reshape(n, -1)),
                    _lists(bounds.reshape(n, -1)), pa.array(error), pa.nulls(n, pa.list_(pa.int64()))]
            types = pa.schema([(f.name, a.type) for f, a in zip(schema, done)])
            yield pa.RecordBatch.from_arrays(done, schema=types)
        if types:
            total = pa.array([np.concatenate([counts.ravel(), sums.ravel(), used])], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*(pa.nulls(1, f.type) for f in list(types)[:-1]), total], schema=types)

    return table.mapInArrow(run, schema)


def _summed(assigned: DataFrame) -> np.ndarray:
    """The tasks' sums added up; as many numbers as the codebooks have components."""
    each = assigned.where(F.col("sums").isNotNull()).select(F.posexplode("sums"))
    return np.array([r.total for r in each.groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()])


def _moved(books: np.ndarray, summed: np.ndarray) -> np.ndarray:
    """Each entry at the mean of its parts, rounded down; entries without parts stay."""
    counts = summed[:books[:, :, 0].size].reshape(books.shape[:2] + (1,))
    sums = summed[counts.size:counts.size + books.size].reshape(books.shape)
    return np.where(counts > 0, sums // np.maximum(counts, 1), books)


def _worth_keeping(used: np.ndarray, fewest: int) -> int:
    """How many bounds to keep, so that only rare parts need more than those."""
    beyond = used[::-1].cumsum()[::-1]  # parts that needed at least so many
    return next((b for b in range(fewest, len(used) - 2) if beyond[b + 1] * RARE <= used.sum()), len(used) - 2)


def compress(spark: SparkSession, vectors: DataFrame, id_column: str, vector_column: str, parts: int = 8,
             entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """The vectors with ``code`` and ``error`` added, and the codebooks by part, entry and component.

    Components become ``floor(scale * x)`` and each vector is cut into ``parts``
    equal parts.  ``code`` names each part's nearest codebook entry in two
    hexadecimal digits; ``error`` is the sum of the squared distances.  The
    codebooks start from the vectors of smallest id (of equal ids the smaller
    vector comes first) and are fitted to all vectors in ``rounds`` rounds.

    Rows whose vector is NULL, empty or holds a NULL or non-finite component are
    left out.  Vectors of different lengths, or of one that ``parts`` does not
    divide, raise an error.  With fewer vectors than entries there are as many
    entries as vectors; a table without vectors gives no rows and empty
    codebooks.  Columns that already have one of the new names are replaced.
    """
    if not 0 < entries <= 256:
        raise ValueError("a part's code has two hexadecimal digits, so there can be 1 to 256 entries")
    vector = F.col(vector_column).cast("array<double>")
    whole = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    table = vectors.where(whole).select(F.struct("*").alias("row"), vector.alias("vector"))
    first = np.array([r.vector for r in table.orderBy(f"row.{id_column}", "vector").limit(entries).collect()])
    size = first.shape[1] if len(first) else parts
    if size % parts:
        raise ValueError(f"{parts} equal parts cannot be cut from {size} components")
    books = np.floor(first.reshape(-1, parts, size // parts) * scale).astype(np.int64).swapaxes(0, 1)
    drift = np.zeros(books.shape[:2])
    kept, fewest = min(max(entries // 4, 1), max(books.shape[1] - 1, 0)), max(entries // 8, 1)

    path = None
    for fitted in range(rounds + 1 if len(first) else 0):
        before, path = path, scratch_dir(spark, "vector-codes")
        assigned = _assign(table, books, drift, kept, scale)
        assigned.write.parquet(path)
        if before:
            delete_own(spark, before)
        assigned = spark.read.schema(assigned.schema).parquet(path)
        table = assigned.where(F.col("sums").isNull()).drop("sums", "error")
        if fitted < rounds:
            summed = _summed(assigned)
            moved = _moved(books, summed)
            drift, books = np.sqrt(_squared(moved, books)), moved
            kept = _worth_keeping(summed[-kept - 2:], min(fewest, kept))
    if path is None:
        assigned = table.select("row", F.array().cast("array<smallint>").alias("near"), F.lit(0).cast("long").alias("error"),
                                F.lit(None).alias("sums"))
    nearest = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda p: F.get("near", p * (kept + 1)))
    code = F.array_join(F.transform(nearest, lambda e: F.lower(F.lpad(F.hex(e), 2, "0"))), "")
    done = assigned.where(F.col("sums").isNull()).select(
        *[F.col("row")[c].alias(c) for c in vectors.columns if c not in ("code", "error")], code.alias("code"), "error")
    return done, books
