"""Landed CSV files joining the stored layers, and repeated exports leaving them."""

import csv
import io
import os
import re

import pytest
from pyspark.sql import functions as F

from ledgerflow.ledgers import LEDGERS
from ledgerflow.operators.cleaning import bronze_rows, silver_rows
from ledgerflow.operators.totals import gold_totals
from ledgerflow.plans import new_files
from ledgerflow.plans.layers import landed_files_load, run_bronze_layer, run_gold_layer, run_silver_layer
from ledgerflow.sources.landing import read_all_lines, read_exports
from ledgerflow.sources.layers import read_layers


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def plain_lines(file):
    """The file's lines by Python's own CSV reader, or None if it is unfit."""
    try:
        text = file.content.decode("utf-8-sig" if file.encoding == "UTF-8" else "latin-1")
    except UnicodeDecodeError:
        return None
    header, *lines = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    header = [h.strip("".join(map(chr, range(33)))) for h in header]
    amount = r"Arrecadado até (0[1-9]|[12]\d|3[01])/(0[1-9]|1[0-2])/\d{4}" if file.ledger == "revenue" else "Liquidado"
    patterns = ["Fonte de Recursos", "Receita" if file.ledger == "revenue" else "Despesa", amount]
    places = [[i for i, h in enumerate(header) if re.fullmatch(p, h)] for p in patterns]
    if any(len(p) != 1 for p in places):
        return None
    return [(file.ledger, file.export_id, *[(line[i] or None) if i < len(line) else None for [i] in places], None) for line in lines]


@pytest.fixture(params=["sf0.001", "odd"])
def root(data_dir, request):
    return os.path.join(data_dir, request.param)


def stored(spark, root, output):
    run_bronze_layer(spark, root, output)
    run_silver_layer(spark, output)
    run_gold_layer(spark, output)


def check_layers(spark, output, lines):
    bronze = bronze_rows(lines)
    silver = silver_rows(bronze)
    for layer, expected in (("bronze", bronze), ("silver", silver), ("gold", gold_totals(silver))):
        assert bag(read_layers(spark, output, layer, LEDGERS)) == bag(expected), layer


def test_withdrawn_exports_stay_out(spark, small_root, tmp_path):
    output = str(tmp_path / "out")
    stored(spark, small_root, output)
    exports, lines = read_exports(spark, small_root), read_all_lines(spark, small_root)
    first = new_files.withdraw_repeated_exports(spark, exports, lines, output).collect()
    gone = [r.export_id for r in new_files.duplicate_deliveries(exports, lines).collect()]
    assert gone and sum(r.removed_rows for r in first) > 0
    assert all(r.total_before == r.total_after for r in first if not r.removed_rows)
    left = lines.where(~F.col("export_id").isin(gone))
    check_layers(spark, output, left)
    again = new_files.withdraw_repeated_exports(spark, exports, lines, output).collect()
    assert all(r.removed_rows == 0 and r.total_before == r.total_after for r in again)
    run_bronze_layer(spark, small_root, output)
    check_layers(spark, output, left)
