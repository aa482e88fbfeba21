"""Exports taken back out of the layers: a table beside them, ``<output>/withdrawn``.

Each row names an export and the earlier delivery that it repeats.  Every load
into the layers leaves these exports out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.session import join
from ledgerflow.sources import hadoop

SCHEMA = "ledger string, export_id long, duplicate_of long"


def withdrawn_path(output: str) -> str:
    return join(output, "withdrawn")


def read_withdrawn(spark: SparkSession, output: str) -> DataFrame:
    if not hadoop.exists(spark, withdrawn_path(output)):
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(SCHEMA).parquet(withdrawn_path(output))


def record_withdrawn(spark: SparkSession, output: str, found: DataFrame) -> None:
    """Add the exports that are not on record yet."""
    new = found.select("ledger", "export_id", "duplicate_of").join(
        read_withdrawn(spark, output), ["ledger", "export_id"], "left_anti")
    if not new.isEmpty():
        new.write.mode("append").parquet(withdrawn_path(output))


def without_withdrawn(spark: SparkSession, output: str, rows: DataFrame) -> DataFrame:
    """The rows, with ``ledger`` and ``export_id``, whose export was not withdrawn."""
    if not hadoop.exists(spark, withdrawn_path(output)):
        return rows
    return rows.join(read_withdrawn(spark, output), ["ledger", "export_id"], "left_anti")
