"""Tables that do not depend on each other are worked on at the same time."""

import threading

import pytest

from ledgerflow.plans import layers
from ledgerflow.session import scratch_dir, side_by_side


def test_first_failure_is_raised_after_all_have_ended(spark):
    ended = []

    def fail():
        raise ValueError("made up for the test")

    with pytest.raises(ValueError):
        side_by_side(spark, [fail, lambda: ended.append(spark.range(3).count())])
    assert ended == [3]



def test_both_silver_tables_are_written_at_once(spark, small_root, monkeypatch):
    output = scratch_dir(spark, "silver-test")
    layers.run_bronze_layer(spark, small_root, output)
    both, write = threading.Barrier(2, timeout=60), layers.write_layer
    monkeypatch.setattr(layers, "write_layer", lambda *a: (both.wait(), write(*a)))
    layers.run_silver_layer(spark, output)
    assert all(layers.read_layer(spark, output, "silver", ledger).count() for ledger in layers.LEDGERS)
