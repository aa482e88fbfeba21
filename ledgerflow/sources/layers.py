"""Stored layer tables (bronze, silver, gold) as Parquet batches.

A layer table lives at ``<output>/<layer>/<ledger>``.  Each write puts its rows
into a folder of their own, ``batch=<id>``, and then adds a small file under
``_versions`` that names the batches the table now consists of.  That file
appears in one rename, so readers see the table before the write or after it:
a write that stops half way leaves the previous version as it was.  Batches are
never changed, so new rows are added without touching the old ones.

Replacing a table, or some of its batches, deletes the replaced batches that the
same run wrote.  Those of earlier runs stay until ``unused_batches`` is asked for
them and whoever looks after the storage removes them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import join
from ledgerflow.sources import hadoop

LAYERS = ("bronze", "silver", "gold")
#: Folders of batches that this process wrote.
_written: set[str] = set()


def layer_path(output: str, layer: str, ledger: str) -> str:
    return join(output, layer, ledger)


def _versions(spark: SparkSession, path: str) -> list[str]:
    return hadoop.list_files(spark, join(path, "_versions"), ".json")


def current_batches(spark: SparkSession, output: str, layer: str, ledger: str) -> list[str]:
    """The ids of the batches that make up the table now; none if it was never written."""
    versions = _versions(spark, layer_path(output, layer, ledger))
    return json.loads(hadoop.read_text(spark, versions[-1])) if versions else []


def unused_batches(spark: SparkSession, output: str, layer: str, ledger: str) -> list[str]:
    """The folders of batches that are no longer part of the table, or never became part of it."""
    path = layer_path(output, layer, ledger)
    used = set(current_batches(spark, output, layer, ledger))
    return [join(path, name) for name in hadoop.list_dirs(spark, path)
            if name.startswith("batch=") and name.removeprefix("batch=") not in used]


def _commit(spark: SparkSession, output: str, layer: str, ledger: str, batches: list[str]) -> None:
    """Make the batches the table's content, then delete what they replace as far as this run wrote it."""
    path = layer_path(output, layer, ledger)
    before = current_batches(spark, output, layer, ledger)
    number = len(_versions(spark, path)) + 1
    pending = join(path, "_versions", f"{uuid.uuid4().hex}.pending")
    hadoop.touch(spark, pending, json.dumps(batches))
    hadoop.replace_file(spark, pending, join(path, "_versions", f"{number:09d}.json"))
    for batch in set(before) - set(batches):
        folder = join(path, f"batch={batch}")
        if folder in _written:
            hadoop.delete_own(spark, folder)


def _write_batch(df: DataFrame, output: str, layer: str, ledger: str, batch: str, compression: str) -> None:
    path = join(layer_path(output, layer, ledger), f"batch={batch}")
    df.drop("ledger").write.mode("errorifexists").option("compression", compression).parquet(path)
    _written.add(path)


def write_layer(df: DataFrame, output: str, layer: str, ledger: str, compression: str = "zstd") -> str:
    """Replace the stored table ``layer/ledger`` with ``df`` (a ``ledger`` column is left out)."""
    replace_batches(df, output, layer, ledger, current_batches(df.sparkSession, output, layer, ledger), compression)
    return layer_path(output, layer, ledger)


def replace_batches(df: DataFrame, output: str, layer: str, ledger: str, replaced: list[str],
                    compression: str = "zstd") -> None:
    """Put ``df`` in the place of some of the table's batches; the others stay as they are."""
    spark, batch = df.sparkSession, uuid.uuid4().hex[:16]
    _write_batch(df, output, layer, ledger, batch, compression)
    kept = [b for b in current_batches(spark, output, layer, ledger) if b not in replaced]
    _commit(spark, output, layer, ledger, [*kept, batch])


def append_batch(df: DataFrame, output: str, layer: str, ledger: str, batch: str, compression: str = "zstd") -> None:
    """Add ``df`` to the table as a batch whose id starts with ``batch``, unless the table has one already."""
    spark = df.sparkSession
    batches = current_batches(spark, output, layer, ledger)
    if not batches_of(batch, batches):
        own = f"{batch}-{uuid.uuid4().hex[:8]}"  # a stopped write may have left a folder for this batch
        _write_batch(df, output, layer, ledger, own, compression)
        _commit(spark, output, layer, ledger, [*batches, own])


def batches_of(batch: str, batches: list[str]) -> list[str]:
    """Those of the table's batches that ``append_batch`` added under this id."""
    return [b for b in batches if b.startswith(f"{batch}-")]


def read_layer(spark: SparkSession, output: str, layer: str, ledger: str,
               with_ledger: bool = True, batches: list[str] | None = None) -> DataFrame:
    """Read a stored layer table back with its types: all of it, or some of its batches."""
    path = layer_path(output, layer, ledger)
    batches = current_batches(spark, output, layer, ledger) if batches is None else batches
    if not batches:
        raise FileNotFoundError(f"layer table {path} was never written")
    df = spark.read.parquet(*[join(path, f"batch={batch}") for batch in batches])
    if with_ledger:
        df = df.select(F.lit(ledger).alias("ledger"), *df.columns)
    return df


def read_layers(spark: SparkSession, output: str, layer: str, ledgers) -> DataFrame:
    frames = [read_layer(spark, output, layer, ledger) for ledger in ledgers]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
