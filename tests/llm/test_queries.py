"""Queries over the odd tables (nulls, repeated rows and keys) against brute-force versions."""

import hashlib
import os

import pytest

from ledgerflow.llm import queries
from ledgerflow.sources.landing import read_table
from tests.llm import test_divergence, test_personal, test_vector_codes


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def hex_digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def by_text(rows):
    return sorted(rows, key=repr)


def test_source_differences(spark, odd):
    docs = [tuple(r) for r in read_table(spark, odd, "documents").select("text", "lang", "source").collect()]
    assert sorted(map(tuple, queries.source_differences(spark, odd).collect())) == test_divergence.plain(docs, 10, 10)


def test_compressed_vectors(spark, odd):
    rows = [tuple(r) for r in read_table(spark, odd, "embeddings").select("vec_id", "embedding", "label").collect()]
    rows = [r for r in rows if r[1] is not None and all(x is not None and abs(x) < float("inf") for x in r[1])]
    codes, errors, books = test_vector_codes.plain(rows, 8, 16, 6)
    per_label = {}
    for r, e in zip(rows, errors):
        per_label[r[2]] = per_label.get(r[2], 0) + e
    digest = hex_digest(",".join(str(x) for part in books for entry in part for x in entry))
    expected = [(r[0], c, e, per_label[r[2]], digest) for r, c, e in zip(rows, codes, errors)]
    assert by_text(map(tuple, queries.compressed_vectors(spark, odd).collect())) == by_text(expected)


def test_personal_data(spark, odd):
    expected = []
    for r in read_table(spark, odd, "documents").select("doc_id", "text").collect():
        spans = test_personal.plain(r.text or "")
        counts = [sum(s[0] == kind for s in spans) for kind in ("email", "ip", "card", "phone")]
        expected.append((r.doc_id, *counts, hex_digest(",".join(f"{k}:{a}:{b}" for k, a, b in spans))))
    got = queries.personal_data(spark, odd)
    assert by_text(tuple(r)[:6] for r in got.collect()) == by_text(expected)
