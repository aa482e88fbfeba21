"""Snapshots, their verification, and the refresh that depends on it."""

import os

import pytest

from ledgerflow.plans.layers import run_bronze_layer, run_gold_layer, run_silver_layer


@pytest.fixture(scope="module")
def output(spark, small_root, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("layers"))
    run_bronze_layer(spark, small_root, out)
    run_silver_layer(spark, out)
    run_gold_layer(spark, out)
    return out


def verdicts(df):
    return {r.table_name: r.ok for r in df.collect()}


def _rewrite(spark, path, change):
    df = spark.read.parquet(path)
    changed = change(df).checkpoint()
    changed.write.mode("overwrite").parquet(path)


def test_missing_input_fails_before_writing(spark, tmp_path):
    out = tmp_path / "out"
    with pytest.raises(FileNotFoundError):
        run_bronze_layer(spark, str(tmp_path / "no-landing"), str(out))
    assert not out.exists()


def test_refresh_quarantine(spark, small_root, tmp_path):
    from ledgerflow.plans.quarantine_tables import read_quarantine, write_quarantine
    from ledgerflow.sources.landing import read_all_lines
    from ledgerflow.operators.cleaning import rejected_amounts
    out = str(tmp_path / "q")
    write_quarantine(spark, small_root, out)
    rejects = read_quarantine(spark, out, "amount_rejects")
    assert rejects.count() == rejected_amounts(read_all_lines(spark, small_root)).count() > 0
    assert read_quarantine(spark, out, "unknown_sources").count() > 0
    assert read_quarantine(spark, out, "line_count_mismatch").count() > 0


def test_bronze_counts_rejects_while_writing(spark, small_root, tmp_path):
    from ledgerflow.operators.cleaning import rejected_amounts
    from ledgerflow.sources.landing import read_lines
    counts = run_bronze_layer(spark, small_root, str(tmp_path / "out"))
    for ledger in ("revenue", "expense"):
        lines = read_lines(spark, small_root, ledger)
        assert counts[ledger] == {"lines": lines.count(), "rejected_amounts": rejected_amounts(lines).count()}
