"""The source audit against sums over the plain vocabulary."""

import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerflow.llm import divergence

SCHEMA = "text string, lang string, source string, value string, block int"


def plain(rows, min_docs, top):
    """Every pair and term compared one by one."""
    words = [(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), l or "", s or "")
             for t, l, s, *_ in rows]
    out = []
    for lang in {l for _, l, _ in words}:
        mine = [(w, s) for w, l, s in words if l == lang]
        docs = Counter(t for w, _ in mine for t in set(w))
        kept = {t for t, n in docs.items() if n >= min_docs}
        counts = defaultdict(Counter)
        for w, s in mine:
            counts[s].update(t for t in w if t in kept)
        share = {s: {t: 1 + 1_000_000_000 * (c[t] + 2) // (c.total() + 2 * len(kept)) for t in kept} for s, c in counts.items()}
        whole = sum(counts.values(), Counter())
        typical = {t: 1 + 1_000_000_000 * (whole[t] + 2) // (whole.total() + 2 * len(kept)) for t in kept}
        gap = lambda p, q: (p - q) ** 2 // (p + q)
        for s in share:
            pairs = [(-sum(gap(share[s][t], share[o][t]) for t in kept), o.encode(), o) for o in share if o != s]
            terms = [(-gap(share[s][t], typical[t]), t.encode(), t) for t in kept if counts[s][t] and share[s][t] > typical[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item, -value, i + 1) for i, (value, _, item) in enumerate(found)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: sources with their own favourites, ties, nulls, empty, foreign and very long ones."""
    rng = random.Random(1)
    words = [a + b for a in ("STONE", "river", "é", "Ünder", "水", "ss") for b in ("s", "ly", "water", "Í", "")]
    rows = [(" ".join(rng.choice(words[i % 4:]) for _ in range(rng.randrange(30))) + "_x1y.", rng.choice(["en", "fr"]),
             f"src{i % 4}", "clash", 1) for i in range(120)]
    rows += [(None, "en", None, None, None), ("", "en", "empty", None, None), ("rare", "xx", "a", None, None),
             ("rare", "xx", "b", None, None), ("alone", None, None, None, None), ("word " * 50_000, "fr", "src1", None, None)]
    return rows + rows[:9]


@pytest.mark.parametrize("block,held", [(20_000, 400_000), (3, 5)])
def test_matches_plain_sums(spark, monkeypatch, rows, block, held):
    monkeypatch.setattr(divergence, "BLOCK", block)
    monkeypatch.setattr(divergence, "HELD", held)
    table = spark.createDataFrame(rows, SCHEMA)
    got = divergence.audit(spark, table, min_docs=5, top=4)
    assert sorted(map(tuple, got.collect())) == plain(rows, 5, 4)


def test_empty_table(spark):
    assert divergence.audit(spark, spark.createDataFrame([], SCHEMA)).collect() == []
