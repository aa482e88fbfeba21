"""Jobs that read ledger source texts against the funding-source catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.encoding import repair_mojibake as repair
from ledgerflow.operators import catalog as cat
from ledgerflow.plans.layers import LAYERS_CTE, silver, sql_of
from ledgerflow.sources.landing import read_all_lines, read_catalog


def canonical_funding_source(spark: SparkSession, root: str) -> DataFrame:
    """Every raw funding-source spelling mapped to its catalog code."""
    texts = read_all_lines(spark, root).select(F.col("funding_source").alias("raw_text"))
    return cat.canonical_sources(texts, read_catalog(spark, root))




def totals_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Each ledger's total by funding-source category."""
    return cat.category_totals(silver(spark, root), read_catalog(spark, root))


def category_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Ledger totals with subtotals by category and catalog source."""
    return cat.category_rollup(silver(spark, root), read_catalog(spark, root))


def canonical_source_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals per ledger and catalog source, with the spelling variants merged.

    Gold totals (one per source text) are matched to the catalog by code and
    added up per code; texts that match no entry form the NULL code.
    ``spellings`` counts the distinct source texts merged into each row.
    """
    return cat.code_totals(silver(spark, root), read_catalog(spark, root))


def canonical_revenue_vs_expense(spark: SparkSession, root: str) -> DataFrame:
    """Revenue against expense per catalog source code rather than per raw text."""
    return cat.code_revenue_vs_expense(silver(spark, root), read_catalog(spark, root))


def repair_mojibake(spark: SparkSession, root: str) -> DataFrame:
    """Text that was UTF-8 read as Latin-1, with its repaired form."""
    lines = read_all_lines(spark, root)
    texts = (lines.select(F.lit("funding_source").alias("column"), F.col("funding_source").alias("raw_text"))
             .unionByName(lines.select(F.lit("item").alias("column"), F.col("item").alias("raw_text")))
             .where(F.col("raw_text").isNotNull())
             .distinct())
    return (texts.select("column", "raw_text", repair("raw_text").alias("repaired"))
            .where(F.col("repaired").isNotNull() & (F.col("repaired") != F.col("raw_text"))))


# Reference SQL (DuckDB) for the queries above.
CODE_DIGITS_SQL = (r"regexp_extract(regexp_replace(X, '^[\x00-\x20\xa0]+|[\x00-\x20\xa0]+$', '', 'g'), "
                    r"'^[0-9]+')")
CODE_KEY_SQL = ("CASE WHEN " + CODE_DIGITS_SQL + " = '' THEN NULL ELSE coalesce(nullif(ltrim("
                 + CODE_DIGITS_SQL + ", '0'), ''), '0') END")
CATALOG_CTE = ("cat AS (SELECT coalesce(nullif(ltrim(regexp_extract(source_code, '^[0-9]+'), '0'), ''), "
                "'0') AS code_key, source_code, category FROM funding_sources)")
_GOLD_CAT_CTE = (f"{LAYERS_CTE}, {CATALOG_CTE}, gc AS (SELECT g.ledger, g.funding_source, g.total, "
                 "cat.category, cat.source_code FROM gold g LEFT JOIN cat ON "
                 + sql_of(CODE_KEY_SQL, "g.funding_source") + " = cat.code_key)")

CANONICAL_FUNDING_SOURCE_SQL = (
    f"WITH {CATALOG_CTE}, t AS (SELECT funding_source AS raw_text FROM revenue_lines UNION "
    "SELECT funding_source FROM expense_lines) SELECT t.raw_text, cat.source_code FROM t LEFT JOIN cat ON "
    + sql_of(CODE_KEY_SQL, "t.raw_text") + " = cat.code_key WHERE t.raw_text IS NOT NULL")
TOTALS_BY_CATEGORY_SQL = (
    f"WITH {_GOLD_CAT_CTE} SELECT ledger, category, CAST(SUM(total) AS DECIMAL(28,2)) AS total "
    "FROM gc GROUP BY ledger, category")
CATEGORY_ROLLUP_SQL = (
    f"WITH {_GOLD_CAT_CTE} "
    "SELECT ledger, 2 AS level, category, source_code, CAST(SUM(total) AS DECIMAL(28,2)) AS total "
    "FROM gc GROUP BY ledger, category, source_code UNION ALL "
    "SELECT ledger, 1, category, NULL, CAST(SUM(total) AS DECIMAL(28,2)) FROM gc GROUP BY ledger, category "
    "UNION ALL SELECT ledger, 0, NULL, NULL, CAST(SUM(total) AS DECIMAL(28,2)) FROM gc GROUP BY ledger")
CANONICAL_SOURCE_TOTALS_SQL = (
    f"WITH {_GOLD_CAT_CTE} SELECT gc.ledger, gc.source_code, f.name, gc.category, "
    "COUNT(*) AS spellings, CAST(SUM(gc.total) AS DECIMAL(28,2)) AS total FROM gc "
    "LEFT JOIN funding_sources f ON gc.source_code = f.source_code "
    "GROUP BY gc.ledger, gc.source_code, f.name, gc.category")
CANONICAL_REVENUE_VS_EXPENSE_SQL = (
    f"WITH {_GOLD_CAT_CTE}, c AS (SELECT gc.ledger, gc.source_code, f.name, gc.category, "
    "SUM(gc.total) AS total FROM gc LEFT JOIN funding_sources f ON gc.source_code = f.source_code "
    "GROUP BY ALL) "
    "SELECT source_code, name, category, "
    "CAST(MAX(total) FILTER (WHERE ledger = 'revenue') AS DECIMAL(28,2)) AS revenue, "
    "CAST(MAX(total) FILTER (WHERE ledger = 'expense') AS DECIMAL(28,2)) AS expense, "
    "CAST(coalesce(MAX(total) FILTER (WHERE ledger = 'revenue'), 0) - "
    "coalesce(MAX(total) FILTER (WHERE ledger = 'expense'), 0) AS DECIMAL(29,2)) AS balance "
    "FROM c GROUP BY source_code, name, category")
