"""Profiles of the ledgers: amounts that fail to parse, sketches of items,
amounts and heavy sources, the largest lines per source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import amount_as_double, nan_to_null as nan_null
from ledgerflow.functions.amounts import normalize_number as normalize, parse_amount as parse
from ledgerflow.functions.text import clean_text
from ledgerflow.operators import sketches
from ledgerflow.plans.layers import (AMOUNT_SQL, LAYERS_CTE, NORMALIZED_SQL, NUMERAL_SQL,
                                     silver, sql_of)
from ledgerflow.sources.landing import read_all_lines


def _cleaned(spark: SparkSession, root: str) -> DataFrame:
    return read_all_lines(spark, root).select(
        "ledger", clean_text("funding_source").alias("funding_source"),
        clean_text("item").alias("item"))


def _amount_texts(spark: SparkSession, root: str) -> DataFrame:
    return read_all_lines(spark, root).select(F.col("amount").alias("amount_text")).distinct()


def normalize_number(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct amount text rewritten as plain numeral text."""
    return _amount_texts(spark, root).select("amount_text", normalize("amount_text").alias("normalized"))


def parse_amount(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct amount text read as an exact two-place decimal."""
    return _amount_texts(spark, root).select("amount_text", parse("amount_text").alias("amount"))


def nan_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct amount text read as DOUBLE, with NaN replaced by NULL."""
    return _amount_texts(spark, root).select(
        "amount_text", nan_null(amount_as_double("amount_text")).alias("value"))




def approx_distinct_items(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct items per ledger and funding source."""
    return sketches.distinct_items(_cleaned(spark, root))


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of amounts per source."""
    return sketches.amount_quantiles(silver(spark, root))


def approx_heavy_sources(spark: SparkSession, root: str) -> DataFrame:
    """Sources holding at least one percent of a ledger's lines."""
    return sketches.heavy_sources(_cleaned(spark, root))


def largest_lines_per_source(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The ``n`` largest silver lines of each ledger and funding source.

    The window keeps only rank <= n, which Spark turns into a per-partition
    group limit ahead of the shuffle: each map task forwards at most n rows
    per source, so a source holding most of the lines stays cheap.
    """
    valued = silver(spark, root).where(F.col("amount").isNotNull())
    w = Window.partitionBy("ledger", "funding_source").orderBy(
        F.col("amount").desc(), F.col("item").asc_nulls_last(), F.col("export_id").asc())
    ranked = valued.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)
    return ranked.select("ledger", "funding_source", F.col("position").cast("int"),
                         "export_id", "item", "amount")


# Reference SQL (DuckDB) for the exact queries above.
_AMOUNT_TEXTS_SQL = ("SELECT amount AS amount_text FROM revenue_lines UNION "
                     "SELECT amount FROM expense_lines")
NORMALIZE_NUMBER_SQL = (
    f"SELECT amount_text, translate(amount_text, ',.', '.') AS normalized FROM ({_AMOUNT_TEXTS_SQL})")
PARSE_AMOUNT_SQL = (
    f"SELECT amount_text, {sql_of(AMOUNT_SQL, 'amount_text')} AS amount FROM ({_AMOUNT_TEXTS_SQL})")
_DOUBLE_SQL = (
    "CASE WHEN regexp_full_match(" + sql_of(NORMALIZED_SQL, "amount_text") + ", " + NUMERAL_SQL + ") "
    "OR regexp_full_match(lower(" + sql_of(NORMALIZED_SQL, "amount_text") + "), '[+-]?(nan|inf|infinity)') "
    "THEN TRY_CAST(" + sql_of(NORMALIZED_SQL, "amount_text") + " AS DOUBLE) END")
NAN_TO_NULL_SQL = (
    f"SELECT amount_text, CASE WHEN isnan(v) THEN NULL ELSE v END AS value FROM "
    f"(SELECT amount_text, {_DOUBLE_SQL} AS v FROM ({_AMOUNT_TEXTS_SQL}))")
LARGEST_LINES_PER_SOURCE_SQL = (
    f"WITH {LAYERS_CTE} SELECT ledger, funding_source, CAST(position AS INTEGER) AS position, export_id, "
    "item, amount FROM (SELECT *, row_number() OVER (PARTITION BY ledger, funding_source ORDER BY "
    "amount DESC, item ASC NULLS LAST, export_id) AS position FROM silver WHERE amount IS NOT NULL) "
    "WHERE position <= 3")
