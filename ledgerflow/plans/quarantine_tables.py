"""Quarantine: lines and exports held back for a person to look at.

Bronze keeps every delivered line, so nothing is lost; the quarantine
tables are copies that name what needs attention, written next to the
layers under ``<output>/quarantine/``:

* ``lines``, partitioned by ``reason``: ``amount_rejects`` holds lines whose
  amount text is present but unreadable (their bronze amount is NULL),
  ``unknown_sources`` lines whose funding source is given but matches no
  catalog entry;
* ``line_count_mismatch``: exports whose declared line count is missing or
  differs from the lines delivered.

Each table is rewritten whole on every run.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.text import clean_text, strip_controls
from ledgerflow.operators import exports as ex
from ledgerflow.operators.catalog import with_catalog
from ledgerflow.functions.amounts import parse_amount
from ledgerflow.session import join, side_by_side
from ledgerflow.sources.landing import read_all_lines, read_catalog, read_exports

LINE_REASONS = ("amount_rejects", "unknown_sources")


def quarantine_path(output: str, name: str) -> str:
    return join(output, "quarantine", name)


def unknown_source_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines whose cleaned source is given but matches no catalog entry."""
    given = lines.where(clean_text("funding_source").isNotNull())
    matched = with_catalog(given, catalog)
    return matched.where(F.col("source_code").isNull()).drop("source_code", "category")


def held_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every line that needs attention, once per reason, in one pass over the lines.

    Nearly all lines have a readable amount and a known source, so these are
    asked first: only the others are looked at for being given at all.
    """
    matched = with_catalog(lines, catalog)
    rejected = parse_amount("amount").isNull() & (strip_controls("amount") != "")
    unknown = F.col("source_code").isNull() & (strip_controls("funding_source") != "")
    reasons = F.array_compact(F.array(F.when(rejected, F.lit("amount_rejects")),
                                      F.when(unknown, F.lit("unknown_sources"))))
    return matched.where(rejected | unknown).select(*lines.columns, F.explode(reasons).alias("reason"))


def write_quarantine(spark: SparkSession, root: str, output: str, lines: DataFrame | None = None) -> None:
    """Rewrite the quarantine tables: held lines by reason, and short exports.

    The held lines come from one scan of the lines, partitioned by reason;
    the line-count check reads only the export ids.  ``lines`` replaces the
    raw lines under ``root`` when they were delivered another way.
    """
    lines = read_all_lines(spark, root) if lines is None else lines
    held = (held_lines(lines, read_catalog(spark, root)).write.mode("overwrite").partitionBy("reason")
            .option("compression", "zstd"))
    short = ex.line_count_mismatch(read_exports(spark, root), lines).write.mode("overwrite")
    side_by_side(spark, [partial(held.parquet, quarantine_path(output, "lines")),
                         partial(short.parquet, quarantine_path(output, "line_count_mismatch"))])


def read_quarantine(spark: SparkSession, output: str, name: str) -> DataFrame:
    """One quarantine table: a reason for held lines, or ``line_count_mismatch``."""
    if name in LINE_REASONS:
        held = spark.read.parquet(quarantine_path(output, "lines"))
        return held.where(F.col("reason") == name).drop("reason")
    return spark.read.parquet(quarantine_path(output, name))
