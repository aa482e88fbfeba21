"""Vector codes against plain k-means in Python's whole numbers."""

import math
import random

import pytest

from ledgerflow.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, error string, row int, sums int"


def plain(rows, parts, entries, rounds, scale=4096):
    """Codes, errors and codebooks from comparing every part with every entry."""
    ints = [[math.floor(scale * x) for x in r[1]] for r in rows]
    width = len(ints[0]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for v in ints]
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0], rows[i][1]))
    books = [[cut[i][p] for i in order[:entries]] for p in range(parts)]

    def gap(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    def nearest():
        return [[min(range(len(books[p])), key=lambda e: (gap(v[p], books[p][e]), e)) for p in range(parts)] for v in cut]

    for _ in range(rounds):
        found = nearest()
        for p in range(parts):
            for e in range(len(books[p])):
                mine = [v[p] for v, f in zip(cut, found) if f[p] == e]
                if mine:
                    books[p][e] = [sum(c) // len(mine) for c in zip(*mine)]
    found = nearest()
    errors = [sum(gap(v[p], books[p][f[p]]) for p in range(parts)) for v, f in zip(cut, found)]
    return ["".join(f"{e:02x}" for e in f) for f in found], errors, books


@pytest.mark.parametrize("n,parts,entries,size", [(400, 4, 16, 12), (300, 2, 40, 8), (9, 4, 16, 8), (1, 1, 16, 3), (60, 2, 1, 4)])
def test_matches_plain_kmeans(spark, n, parts, entries, size):
    rng = random.Random(n)
    middles = [[rng.gauss(0, 0.3) for _ in range(size)] for _ in range(5)]
    # Multiples of 1/64 are exact in 32 bits and make many distances equal.
    rows = [(i // 2 if i < 20 else i, [round(64 * (x + rng.gauss(0, 0.1))) / 64 for x in rng.choice(middles)],
             None, "clash", 5, None) for i in range(n)]
    rows += rows[3:6]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got, books = vector_codes.compress(spark, table, "vec_id", "embedding", parts, entries, rounds=6)
    codes, errors, expected = plain(rows, parts, entries, 6)
    assert books.tolist() == expected
    assert (sorted((r.vec_id, r.embedding, r.code, r.error, r.row) for r in got.collect())
            == sorted((r[0], r[1], c, e, 5) for r, c, e in zip(rows, codes, errors)))


def test_rows_without_a_whole_vector_are_left_out(spark):
    rows = [(1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("-inf"), 1.0]), (5, []), (6, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got, _ = vector_codes.compress(spark, table, "vec_id", "embedding", parts=2)
    assert [(r.vec_id, r.code, r.error) for r in got.collect()] == [(6, "0000", 0)]
    none, books = vector_codes.compress(spark, table.where("vec_id < 6"), "vec_id", "embedding", parts=2)
    assert none.collect() == [] and books.size == 0
    with pytest.raises(ValueError):
        vector_codes.compress(spark, table, "vec_id", "embedding", parts=3)
