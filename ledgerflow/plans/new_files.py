"""Adding newly landed files to the stored layers, and taking repeated exports out again.

``load_new_files`` adds a batch of new exports to bronze and silver without
touching the rows of earlier ones: silver rows carry their export, so those of
new exports cannot repeat old ones.  What a batch holds is recorded under
``<output>/deliveries`` before any layer changes.  A run that stops half way
leaves that record open; the next run first completes it, skipping the tables
that already have the batch, and then looks for further files.

``withdraw`` rewrites only the batches that hold a withdrawn export.  The
exports are put on record first, so a stopped run is completed by another one,
and no later load brings them back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.ledgers import LEDGERS
from ledgerflow.operators.cleaning import bronze_rows, silver_rows
from ledgerflow.operators.exports import duplicate_deliveries
from ledgerflow.plans.layers import run_gold_layer
from ledgerflow.session import join, shared_root
from ledgerflow.sources import hadoop
from ledgerflow.sources.csv_exports import file_lines, require_fit
from ledgerflow.sources.layers import append_batch, batches_of, current_batches, read_layer, read_layers, replace_batches
from ledgerflow.sources.withdrawn import read_withdrawn, record_withdrawn, without_withdrawn

#: What gold has one row for.
KEYS = ("ledger", "funding_source")


def deliveries_path(output: str) -> str:
    return join(output, "deliveries")


def _deliveries(spark: SparkSession, output: str) -> dict[str, bool]:
    """The recorded batches of new files, and whether all layers have them."""
    folder = deliveries_path(output)
    names = [name for name in hadoop.list_dirs(spark, folder) if hadoop.exists(spark, join(folder, name, "_SUCCESS"))]
    return {name.removeprefix("batch="): hadoop.exists(spark, join(folder, name, "_LOADED")) for name in names}


def _exports_of(spark: SparkSession, output: str, batches: list[str]) -> DataFrame:
    schema = "ledger string, export_id long, file_name string"
    paths = [join(deliveries_path(output), f"batch={batch}") for batch in batches]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _new_files(spark: SparkSession, files: DataFrame, output: str) -> DataFrame:
    """The files whose export is neither in bronze, nor withdrawn, nor on record as loaded."""
    stored = set(current_batches(spark, output, "bronze", LEDGERS[0]))
    loaded = [batch for batch in _deliveries(spark, output) if batches_of(batch, list(stored))]
    known = read_layers(spark, output, "bronze", LEDGERS).select("ledger", "export_id").union(
        _exports_of(spark, output, loaded).select("ledger", "export_id")).distinct()
    return without_withdrawn(spark, output, files.join(known, ["ledger", "export_id"], "left_anti"))


def _add(spark: SparkSession, files: DataFrame, output: str, batch: str) -> None:
    """Bring the recorded batch into every layer that lacks it."""
    mine = files.join(_exports_of(spark, output, [batch]), ["ledger", "export_id"], "left_semi")
    for ledger in LEDGERS:
        lines = file_lines(mine.where(F.col("ledger") == ledger))
        append_batch(bronze_rows(lines), output, "bronze", ledger, batch)
    for ledger in LEDGERS:
        own = batches_of(batch, current_batches(spark, output, "bronze", ledger))
        append_batch(silver_rows(read_layer(spark, output, "bronze", ledger, batches=own)), output, "silver", ledger, batch)
    run_gold_layer(spark, output)
    hadoop.touch(spark, join(deliveries_path(output), f"batch={batch}", "_LOADED"))


def load_new_files(spark: SparkSession, files: DataFrame, output: str) -> list[str]:
    """Add all files that the layers lack; return the batches added, none if nothing is new.

    ``files`` holds delivered CSV files (see :mod:`ledgerflow.sources.csv_exports`),
    those loaded earlier included.  An unfit new file stops the load before
    anything is written.  The layers must have been stored before.
    """
    added = [batch for batch, loaded in _deliveries(spark, output).items() if not loaded]
    for batch in added:
        _add(spark, files, output, batch)
    new = _new_files(spark, files, output)
    if not new.isEmpty():
        require_fit(new)
        batch = uuid.uuid4().hex[:16]
        (new.select("ledger", "export_id", "file_name").write.mode("errorifexists")
         .parquet(join(deliveries_path(output), f"batch={batch}")))
        _add(spark, files, output, batch)
        added.append(batch)
    return added


def _gold(spark: SparkSession, output: str) -> DataFrame:
    """Gold as it is now; later changes do not reach it."""
    shared_root(spark)
    return read_layers(spark, output, "gold", LEDGERS).checkpoint()


def _with_totals(rows: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Each source's row with its total before and after, NULL where gold lacks it."""
    for name, gold in (("total_before", before), ("total_after", after)):
        side = gold.select(*[F.col(k).alias(f"_{k}") for k in KEYS], F.col("total").alias(name))
        rows = rows.join(side, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in KEYS], "left").drop(*[f"_{k}" for k in KEYS])
    return rows


def refresh_with_new_files(spark: SparkSession, files: DataFrame, output: str) -> DataFrame:
    """Load the new files and show, per source they name, its new silver rows and its total before and after."""
    before = _gold(spark, output)
    added = load_new_files(spark, files, output)
    frames = []
    for ledger in LEDGERS:
        own = [b for batch in added for b in batches_of(batch, current_batches(spark, output, "silver", ledger))]
        rows = read_layer(spark, output, "silver", ledger, batches=own or None)
        frames.append(rows if own else rows.limit(0))
    counts = frames[0].unionByName(frames[1]).groupBy(*KEYS).agg(F.count("*").alias("added_rows"))
    return _with_totals(counts, before, read_layers(spark, output, "gold", LEDGERS))


def withdraw(spark: SparkSession, repeated: DataFrame, output: str) -> DataFrame:
    """Take exports back out of every layer; show, per source of gold, the silver rows removed and its totals.

    ``repeated`` names exports (``ledger``, ``export_id``) and the delivery that
    each repeats (``duplicate_of``).
    """
    before = _gold(spark, output)
    record_withdrawn(spark, output, repeated)
    gone = read_withdrawn(spark, output)
    removed = (read_layers(spark, output, "silver", LEDGERS).join(gone, ["ledger", "export_id"], "left_semi")
               .groupBy(*KEYS).agg(F.count("*").alias("removed_rows")).checkpoint())
    changed = False
    for layer in ("bronze", "silver"):
        for ledger in LEDGERS:
            affected = _batches_with(spark, output, layer, ledger, gone)
            if affected:
                rows = read_layer(spark, output, layer, ledger, batches=affected)
                replace_batches(without_withdrawn(spark, output, rows), output, layer, ledger, affected)
                changed = True
    if changed or not removed.isEmpty():
        run_gold_layer(spark, output)
    side = removed.select(*[F.col(k).alias(f"_{k}") for k in KEYS], "removed_rows")
    rows = before.select(*KEYS).join(side, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in KEYS], "left").select(
        *KEYS, F.coalesce("removed_rows", F.lit(0).cast("long")).alias("removed_rows"))
    return _with_totals(rows, before, read_layers(spark, output, "gold", LEDGERS))


def _batches_with(spark: SparkSession, output: str, layer: str, ledger: str, exports: DataFrame) -> list[str]:
    """The table's batches that hold rows of the exports."""
    rows = read_layer(spark, output, layer, ledger, with_ledger=False)
    batch = F.regexp_extract("_metadata.file_path", "/batch=([^/]+)/[^/]+$", 1)
    found = (rows.select("export_id", batch.alias("batch"))
             .join(exports.where(F.col("ledger") == ledger), "export_id", "left_semi").select("batch").distinct())
    return [r.batch for r in found.collect()]


def withdraw_repeated_exports(spark: SparkSession, exports: DataFrame, lines: DataFrame, output: str) -> DataFrame:
    """Withdraw every export that repeats an earlier delivery of its entity and ledger line for line."""
    return withdraw(spark, duplicate_deliveries(exports, lines), output)
