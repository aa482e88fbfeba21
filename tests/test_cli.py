"""The command line, run in-process against the test session."""

from ledgerflow.__main__ import main


def test_run_writes_parquet(spark, small_root, tmp_path):
    target = str(tmp_path / "rve")
    assert main(["run", "headline_totals", small_root, target]) == 0
    assert spark.read.parquet(target).count() == 1
