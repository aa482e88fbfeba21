"""Queries that hold lines and exports back for review (see
:mod:`ledgerflow.plans.quarantine_tables`) and report what they held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import is_dot_decimal, parse_plain_decimal
from ledgerflow.functions.text import clean_text
from ledgerflow.ledgers import TOTAL_TYPE
from ledgerflow.operators import exports as ex
from ledgerflow.operators.cleaning import bronze_rows, rejected_amounts
from ledgerflow.plans.catalog import CATALOG_CTE, CODE_KEY_SQL
from ledgerflow.plans.exports import LINES_SQL
from ledgerflow.plans.layers import AMOUNT_SQL, CLEAN_SQL, LAYERS_CTE, sql_of
from ledgerflow.plans.quarantine_tables import quarantine_path, read_quarantine, unknown_source_lines
from ledgerflow.session import scratch_dir
from ledgerflow.sources.landing import read_all_lines, read_catalog, read_exports


def amount_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine the lines with unreadable amounts and return them as delivered."""
    output = scratch_dir(spark, "quarantine")
    held = rejected_amounts(read_all_lines(spark, root)).withColumn("reason", F.lit("amount_rejects"))
    held.write.partitionBy("reason").parquet(quarantine_path(output, "lines"))
    return read_quarantine(spark, output, "amount_rejects").select(
        "ledger", "export_id", "funding_source", "item", F.col("amount").alias("amount_text"))


def unknown_funding_sources(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine lines with unknown sources; count them per ledger and cleaned source text."""
    output = scratch_dir(spark, "quarantine")
    held = unknown_source_lines(read_all_lines(spark, root), read_catalog(spark, root))
    held.withColumn("reason", F.lit("unknown_sources")).write.partitionBy("reason").parquet(
        quarantine_path(output, "lines"))
    return (read_quarantine(spark, output, "unknown_sources")
            .groupBy("ledger", clean_text("funding_source").alias("funding_source"))
            .agg(F.count(F.lit(1)).alias("lines")))


def line_count_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Flag exports whose declared line count is missing or wrong, before bronze."""
    output = scratch_dir(spark, "quarantine")
    flagged = ex.line_count_mismatch(read_exports(spark, root), read_all_lines(spark, root))
    flagged.write.parquet(quarantine_path(output, "line_count_mismatch"))
    return read_quarantine(spark, output, "line_count_mismatch")


def decimal_dot_impact(spark: SparkSession, root: str) -> DataFrame:
    """How far amounts typed with a dot as decimal mark distort each source's gold total.

    ``lines`` counts such lines, ``total`` is the gold total as it is, and
    ``corrected_total`` the one with their dots read as decimal marks.  Repeats
    are removed under either reading, in one shuffle: only a line whose two
    readings differ enters it twice.
    """
    lines = read_all_lines(spark, root).withColumns({
        "_dotted": is_dot_decimal("amount"), "_corrected": parse_plain_decimal(clean_text("amount"))})
    read = bronze_rows(lines, "_dotted", "_corrected")
    corrected = F.when(F.col("_dotted"), F.col("_corrected")).otherwise(F.col("amount"))
    same = corrected.eqNullSafe(F.col("amount"))

    def reading(amount, as_is, as_corrected, dotted):
        return F.struct(amount.alias("amount"), as_is.alias("as_is"), as_corrected.alias("as_corrected"),
                        dotted.cast("long").alias("dotted"))

    yes, no = F.lit(True), F.lit(False)
    once = F.array(reading(F.col("amount"), yes, yes, F.col("_dotted")))
    twice = F.array(reading(F.col("amount"), yes, no, F.col("_dotted")), reading(corrected, no, yes, no))
    readings = read.select("ledger", "export_id", "funding_source", "item",
                           F.inline(F.when(same, once).otherwise(twice)))
    distinct = readings.groupBy("ledger", "export_id", "funding_source", "item", "amount").agg(
        F.max("as_is").alias("as_is"), F.max("as_corrected").alias("as_corrected"), F.sum("dotted").alias("dotted"))
    return distinct.groupBy("ledger", "funding_source").agg(
        F.sum("dotted").alias("lines"),
        F.sum(F.when(F.col("as_is"), F.col("amount"))).cast(TOTAL_TYPE).alias("total"),
        F.sum(F.when(F.col("as_corrected"), F.col("amount"))).cast(TOTAL_TYPE).alias("corrected_total"),
    ).where(F.col("lines") > 0)


# Reference SQL (DuckDB) for the queries above.
AMOUNT_REJECTS_SQL = (
    "SELECT ledger, export_id, funding_source, item, amount AS amount_text FROM ("
    "SELECT 'revenue' AS ledger, * FROM revenue_lines UNION ALL SELECT 'expense', * FROM expense_lines) "
    f"WHERE {sql_of(CLEAN_SQL, 'amount')} IS NOT NULL AND {sql_of(AMOUNT_SQL, 'amount')} IS NULL")
UNKNOWN_FUNDING_SOURCES_SQL = (
    f"WITH {CATALOG_CTE}, l AS (SELECT 'revenue' AS ledger, {sql_of(CLEAN_SQL, 'funding_source')} AS fs "
    f"FROM revenue_lines UNION ALL SELECT 'expense', {sql_of(CLEAN_SQL, 'funding_source')} FROM expense_lines) "
    "SELECT ledger, fs AS funding_source, COUNT(*) AS lines FROM l LEFT JOIN cat ON "
    + sql_of(CODE_KEY_SQL, "l.fs") + " = cat.code_key WHERE fs IS NOT NULL AND cat.code_key IS NULL "
    "GROUP BY ALL")
LINE_COUNT_MISMATCH_SQL = (
    f"WITH l AS ({LINES_SQL}), c AS (SELECT ledger, export_id, COUNT(*) AS actual FROM l GROUP BY ALL) "
    "SELECT e.export_id, e.ledger, e.line_count AS declared, coalesce(c.actual, 0) AS actual "
    "FROM budget_exports e LEFT JOIN c ON e.ledger = c.ledger AND e.export_id = c.export_id "
    "WHERE e.line_count IS NULL OR e.line_count <> coalesce(c.actual, 0)")
_DOTTED_SQL = f"coalesce(regexp_full_match({sql_of(CLEAN_SQL, 'amount')}, '[+-]?[0-9]+[.][0-9]{{1,2}}'), false)"
DECIMAL_DOT_IMPACT_SQL = (
    f"WITH {LAYERS_CTE}, l AS (SELECT ledger, export_id, {sql_of(CLEAN_SQL, 'funding_source')} AS funding_source, "
    f"{sql_of(CLEAN_SQL, 'item')} AS item, {_DOTTED_SQL} AS dotted, CASE WHEN {_DOTTED_SQL} THEN "
    f"TRY_CAST({sql_of(CLEAN_SQL, 'amount')} AS DECIMAL(18,2)) ELSE {sql_of(AMOUNT_SQL, 'amount')} END AS amount "
    f"FROM ({LINES_SQL})), "
    "n AS (SELECT ledger, funding_source, COUNT(*) AS lines FROM l WHERE dotted GROUP BY ALL), "
    "c AS (SELECT ledger, funding_source, CAST(SUM(amount) AS DECIMAL(28,2)) AS corrected_total FROM "
    "(SELECT DISTINCT ledger, export_id, funding_source, item, amount FROM l) GROUP BY ALL) "
    "SELECT n.ledger, n.funding_source, n.lines, gold.total, c.corrected_total FROM n "
    "LEFT JOIN gold ON n.ledger = gold.ledger AND n.funding_source IS NOT DISTINCT FROM gold.funding_source "
    "LEFT JOIN c ON n.ledger = c.ledger AND n.funding_source IS NOT DISTINCT FROM c.funding_source")
