"""The landing tables, as delivered.

``budget_exports`` has one row per delivered export file; ``revenue_lines``
and ``expense_lines`` have one row per data line of those files, kept as the
raw text the CSV held.  ``funding_sources`` is the catalog and
``served_totals`` the current content of the serving tables.  Each is one
Parquet table under a landing root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.ledgers import LEDGERS, spec
from ledgerflow.session import join

RAW_TEXT_COLUMNS = ("funding_source", "item", "amount", "extra")


def table_path(root: str, name: str) -> str:
    return join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_exports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "budget_exports")


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "funding_sources")


def read_served(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "served_totals")


def read_lines(spark: SparkSession, root: str, ledger: str) -> DataFrame:
    """One ledger's raw lines with a leading ``ledger`` column."""
    lines = read_table(spark, root, spec(ledger).lines_table)
    return lines.select(F.lit(ledger).alias("ledger"), *lines.columns)


def read_all_lines(spark: SparkSession, root: str, ledgers=LEDGERS) -> DataFrame:
    """Both ledgers' raw lines in one frame, told apart by ``ledger``."""
    frames = [read_lines(spark, root, ledger) for ledger in ledgers]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out
