"""Approximate profiles against exact answers computed by DuckDB over the same tables."""

import math
import os

import pytest

from ledgerflow.plans import profiles
from ledgerflow.plans.layers import LAYERS_CTE, sql_of, CLEAN_SQL
from tests.oracle import duck

LINES = (f"SELECT 'revenue' AS ledger, {sql_of(CLEAN_SQL, 'funding_source')} AS fs, "
         f"{sql_of(CLEAN_SQL, 'item')} AS item FROM revenue_lines UNION ALL "
         f"SELECT 'expense', {sql_of(CLEAN_SQL, 'funding_source')}, {sql_of(CLEAN_SQL, 'item')} "
         "FROM expense_lines")


def key(ledger, fs):
    return (ledger, fs)


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_distinct_items_within_six_percent(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    exact = {key(r[0], r[1]): r[2] for r in duck(root).execute(
        f"SELECT ledger, fs, COUNT(DISTINCT item) FROM ({LINES}) GROUP BY ALL").fetchall()}
    got = {key(r.ledger, r.funding_source): r.estimated_items
           for r in profiles.approx_distinct_items(spark, root).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.06 * n, (k, got[k], n)


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_quantiles_by_rank(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    values = {}
    for ledger, fs, amount in duck(root).execute(
            f"WITH {LAYERS_CTE} SELECT ledger, funding_source, CAST(amount AS DOUBLE) FROM silver "
            "WHERE amount IS NOT NULL").fetchall():
        values.setdefault(key(ledger, fs), []).append(amount)
    got = {key(r.ledger, r.funding_source): (r.p50, r.p90, r.p99)
           for r in profiles.approx_amount_quantiles(spark, root).collect()}
    assert set(got) == set(values)
    for k, vals in values.items():
        vals.sort()
        n = len(vals)
        slack = max(1, 0.01 * n)
        for q, v in zip((0.5, 0.9, 0.99), got[k]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (k, q, v)


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_heavy_sources(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    counts = duck(root).execute(
        f"SELECT ledger, fs, COUNT(*) FROM ({LINES}) WHERE fs IS NOT NULL GROUP BY ALL").fetchall()
    totals = {}
    for ledger, _, n in counts:
        totals[ledger] = totals.get(ledger, 0) + n
    got = {key(r.ledger, r.funding_source): r.estimated_lines
           for r in profiles.approx_heavy_sources(spark, root).collect()}
    for ledger, fs, n in counts:
        big_n = totals[ledger]
        if n >= 0.01 * big_n:
            assert key(ledger, fs) in got
        if n < 0.009 * big_n:
            assert key(ledger, fs) not in got
        if key(ledger, fs) in got:
            assert abs(got[key(ledger, fs)] - n) <= 0.001 * big_n
