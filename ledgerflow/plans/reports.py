"""Totals and comparisons by funding source, straight from the landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.ledgers import EXPENSE, REVENUE
from ledgerflow.operators import totals as t
from ledgerflow.plans.layers import LAYERS_CTE, ORDERED_GOLD_SQL, gold, silver


def _by_source(spark: SparkSession, root: str, ledger: str) -> DataFrame:
    return gold(spark, root, [ledger]).select("funding_source", "total")


def revenue_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Collected revenue per funding source over the silver revenue ledger."""
    return _by_source(spark, root, REVENUE)


def expense_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Liquidated expense per funding source over the silver expense ledger."""
    return _by_source(spark, root, EXPENSE)


def sort_totals(spark: SparkSession, root: str) -> DataFrame:
    """Both ledgers' gold totals, numbered largest first, nothing cut off."""
    return t.sort_totals(gold(spark, root))


def top_sources(spark: SparkSession, root: str) -> DataFrame:
    """The ten funding sources with the largest totals in each ledger."""
    return t.top_totals(gold(spark, root), 10)


def source_share(spark: SparkSession, root: str) -> DataFrame:
    """Each funding source's share of its ledger's total."""
    return t.source_share(gold(spark, root))


def pareto_sources(spark: SparkSession, root: str) -> DataFrame:
    """The fewest largest sources that together reach 80% of each ledger's positive total."""
    return t.pareto(gold(spark, root), 0.8)


def headline_totals(spark: SparkSession, root: str) -> DataFrame:
    """Overall revenue, expense and balance."""
    return t.headline(silver(spark, root))


def revenue_vs_expense(spark: SparkSession, root: str) -> DataFrame:
    """Revenue against expense per funding source."""
    return t.revenue_vs_expense(gold(spark, root))


def item_totals_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Each funding source's total drilled down to its items."""
    return t.item_totals(silver(spark, root))


def reversal_totals_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Negative amounts (reversals and deductions) per funding source."""
    return t.reversal_totals(silver(spark, root))


# Reference SQL (DuckDB) for the queries above.
REVENUE_BY_SOURCE_SQL = f"WITH {LAYERS_CTE} SELECT funding_source, total FROM gold WHERE ledger = 'revenue'"
EXPENSE_BY_SOURCE_SQL = f"WITH {LAYERS_CTE} SELECT funding_source, total FROM gold WHERE ledger = 'expense'"
SORT_TOTALS_SQL = f"WITH {LAYERS_CTE} {ORDERED_GOLD_SQL}"
TOP_SOURCES_SQL = (
    f"WITH {LAYERS_CTE} SELECT * FROM (SELECT ledger, CAST(row_number() OVER (PARTITION BY ledger "
    "ORDER BY total DESC, funding_source ASC NULLS LAST) AS INTEGER) AS position, funding_source, total "
    "FROM gold WHERE total IS NOT NULL) WHERE position <= 10")
SOURCE_SHARE_SQL = (
    f"WITH {LAYERS_CTE}, s AS (SELECT ledger, SUM(total) AS ledger_total FROM gold GROUP BY ledger) "
    "SELECT g.ledger, g.funding_source, g.total, CASE WHEN s.ledger_total <> 0 THEN "
    "CAST(g.total AS DOUBLE) / CAST(s.ledger_total AS DOUBLE) END AS share "
    "FROM gold g LEFT JOIN s ON g.ledger = s.ledger")
PARETO_SOURCES_SQL = (
    f"WITH {LAYERS_CTE}, p AS (SELECT * FROM gold WHERE total > 0), "
    "s AS (SELECT ledger, SUM(total) AS pos_total FROM p GROUP BY ledger), "
    "r AS (SELECT p.ledger, CAST(row_number() OVER w AS INTEGER) AS position, p.funding_source, p.total, "
    "CAST(SUM(p.total) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) "
    "/ CAST(s.pos_total AS DOUBLE) AS cumulative_share FROM p JOIN s ON p.ledger = s.ledger "
    "WINDOW w AS (PARTITION BY p.ledger ORDER BY p.total DESC, p.funding_source ASC NULLS LAST)), "
    "b AS (SELECT *, coalesce(lag(cumulative_share) OVER (PARTITION BY ledger ORDER BY position), 0) "
    "AS before FROM r) "
    "SELECT ledger, position, funding_source, total, cumulative_share FROM b WHERE before < 0.8")
HEADLINE_TOTALS_SQL = (
    f"WITH {LAYERS_CTE}, h AS (SELECT "
    "CAST(SUM(amount) FILTER (WHERE ledger = 'revenue') AS DECIMAL(38,2)) AS revenue, "
    "CAST(SUM(amount) FILTER (WHERE ledger = 'expense') AS DECIMAL(38,2)) AS expense FROM silver) "
    "SELECT revenue, expense, CAST(coalesce(revenue, 0) - coalesce(expense, 0) AS DECIMAL(38,2)) "
    "AS balance FROM h")
REVENUE_VS_EXPENSE_SQL = (
    f"WITH {LAYERS_CTE}, r AS (SELECT * FROM gold WHERE ledger = 'revenue'), "
    "e AS (SELECT * FROM gold WHERE ledger = 'expense') "
    "SELECT coalesce(r.funding_source, e.funding_source) AS funding_source, r.total AS revenue, "
    "e.total AS expense, CAST(coalesce(r.total, 0) - coalesce(e.total, 0) AS DECIMAL(29,2)) AS balance "
    "FROM r FULL JOIN e ON r.funding_source IS NOT DISTINCT FROM e.funding_source")
ITEM_TOTALS_BY_SOURCE_SQL = (
    f"WITH {LAYERS_CTE} SELECT ledger, funding_source, item, COUNT(*) AS lines, "
    "CAST(SUM(amount) AS DECIMAL(28,2)) AS total FROM silver GROUP BY ledger, funding_source, item")
REVERSAL_TOTALS_BY_SOURCE_SQL = (
    f"WITH {LAYERS_CTE} SELECT ledger, funding_source, COUNT(*) AS reversals, "
    "CAST(SUM(amount) AS DECIMAL(28,2)) AS total FROM silver WHERE amount < 0 "
    "GROUP BY ledger, funding_source")
