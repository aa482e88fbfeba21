"""Landing readers and stored layers."""

import pytest
from pyspark.sql import functions as F

from ledgerflow.sources.landing import read_all_lines
from ledgerflow.sources.layers import (append_batch, batches_of, current_batches, read_layer, replace_batches,
                                       unused_batches, write_layer)


def test_lines_keep_column_pruning(spark, small_root):
    plan = read_all_lines(spark, small_root).select("amount")._jdf.queryExecution().executedPlan().toString()
    assert "extra" not in plan and "item" not in plan


def test_lines_carry_ledger(spark, small_root):
    ledgers = {r.ledger for r in read_all_lines(spark, small_root).select("ledger").distinct().collect()}
    assert ledgers == {"revenue", "expense"}


def test_layer_overwrite_leaves_nothing_old(spark, tmp_path):
    out = str(tmp_path)
    first = spark.createDataFrame([("revenue", 1, "a"), ("revenue", 2, "b")], "ledger string, export_id long, x string")
    write_layer(first, out, "silver", "revenue")
    second = spark.createDataFrame([("revenue", 3, "c")], "ledger string, export_id long, x string")
    write_layer(second, out, "silver", "revenue")
    assert [tuple(r) for r in read_layer(spark, out, "silver", "revenue").collect()] == [("revenue", 3, "c")]
    write_layer(second, out, "silver", "revenue")
    assert read_layer(spark, out, "silver", "revenue").count() == 1


def test_failed_write_keeps_the_old_table(spark, tmp_path):
    out, schema = str(tmp_path), "export_id long, x string"
    write_layer(spark.createDataFrame([(1, "a")], schema), out, "silver", "revenue")
    broken = spark.range(8, numPartitions=8).select("id", F.when(F.col("id") < 7, "b").otherwise(F.raise_error(F.lit("stop"))))
    with pytest.raises(Exception):
        write_layer(broken.toDF("export_id", "x"), out, "silver", "revenue")
    assert [tuple(r) for r in read_layer(spark, out, "silver", "revenue", with_ledger=False).collect()] == [(1, "a")]
    assert len(unused_batches(spark, out, "silver", "revenue")) == 1


def test_batches_are_added_once_and_replaced_alone(spark, tmp_path):
    out, schema = str(tmp_path), "export_id long"
    rows = lambda: sorted(r.export_id for r in read_layer(spark, out, "bronze", "expense").collect())
    write_layer(spark.createDataFrame([(1,)], schema), out, "bronze", "expense")
    for _ in range(2):
        append_batch(spark.createDataFrame([(2,), (3,)], schema), out, "bronze", "expense", "new")
    assert rows() == [1, 2, 3]
    new = batches_of("new", current_batches(spark, out, "bronze", "expense"))
    replace_batches(spark.createDataFrame([(3,)], schema), out, "bronze", "expense", new)
    assert rows() == [1, 3] and unused_batches(spark, out, "bronze", "expense") == []


def test_unwritten_layer_fails(spark, tmp_path):
    with pytest.raises(Exception):
        read_layer(spark, str(tmp_path), "silver", "expense").count()


def test_unknown_ledger(spark, small_root):
    from ledgerflow.ledgers import spec
    with pytest.raises(ValueError):
        spec("budget")
