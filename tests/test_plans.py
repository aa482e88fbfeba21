"""Physical plan properties the jobs rely on to scale."""

import re
from collections import Counter
from decimal import Decimal

import pytest

from ledgerflow.operators.cleaning import silver_rows
from ledgerflow.plans import layers, profiles, reports
from ledgerflow.session import scratch_dir


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_totals_read_only_needed_columns(spark, small_root):
    text = plan(reports.revenue_by_source(spark, small_root))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert scan and all("extra" not in line for line in scan)


def test_silver_shuffle_hashes_whole_rows(spark, small_root):
    text = plan(reports.revenue_by_source(spark, small_root))
    shuffle = [line for line in text.splitlines() if "Exchange hashpartitioning" in line and "item" in line]
    assert shuffle, "the distinct must shuffle on the whole row, item included"
    assert "partial_sum" in text


def test_stored_silver_holds_no_rows_before_its_only_shuffle(spark, small_root, monkeypatch):
    output, written = scratch_dir(spark, "silver-plan"), []
    layers.run_bronze_layer(spark, small_root, output)
    monkeypatch.setattr(layers, "write_layer", lambda rows, *place: written.append(plan(rows)))
    layers.run_silver_layer(spark, output)
    assert len(written) == 2
    for text in written:
        after, before = text.split("Exchange")
        assert "Sort" in after and not re.search("Aggregate|Sort|Window", before)


@pytest.mark.parametrize("shuffle_first", [False, True])
def test_silver_keeps_one_copy_with_nulls_and_drops_empty_rows(spark, shuffle_first):
    schema = "ledger string, export_id long, funding_source string, item string, amount decimal(18,2)"
    one = Decimal("1.00")
    rows = [("revenue", 1, None, "a", None), ("revenue", 1, "a", None, None), ("revenue", 2, "a", None, None),
            ("expense", None, None, None, one), ("expense", None, "s", "a", one), ("expense", None, "s", "a", one + one)]
    empty = [("revenue", 1, None, None, None), ("expense", None, None, None, None)]
    found = silver_rows(spark.createDataFrame(rows * 3 + empty * 2, schema), shuffle_first).collect()
    assert Counter(map(tuple, found)) == Counter(rows)


def test_top_lines_limit_before_shuffle(spark, small_root):
    text = plan(profiles.largest_lines_per_source(spark, small_root))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_lines_are_not_gathered_by_source(spark, small_root):
    from ledgerflow.operators.catalog import with_catalog
    from ledgerflow.sources.landing import read_all_lines, read_catalog
    text = plan(with_catalog(read_all_lines(spark, small_root), read_catalog(spark, small_root)))
    assert "BroadcastHashJoin" in text and "hashpartitioning" not in text


def test_unusual_amounts_work_out_silver_once(spark, small_root):
    """Fences and result read the stored lines instead of the ledgers."""
    from ledgerflow.plans.classification import unusual_amounts
    files = unusual_amounts(spark, small_root).inputFiles()
    assert files and not any("_lines.parquet" in name for name in files)
