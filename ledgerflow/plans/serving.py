"""Publishing to the serving tables and auditing them.

The serving tables hold what the dashboard reads: one table per ledger,
``maiores_receitas`` and ``maiores_despesas``, with the columns
``Fonte de Recursos`` and ``Total Arrecadado``/``Total Liquidado``.  They are
append-only: a load adds the gold rows that the table does not hold yet,
comparing every column with NULL equal to NULL, and never updates or
deletes.  Rerunning a load therefore adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import publish
from ledgerflow.plans.layers import LAYERS_CTE, gold
from ledgerflow.sources.landing import read_served


def new_rows(spark: SparkSession, root: str) -> DataFrame:
    """Gold rows that the serving tables do not hold yet."""
    return publish.new_rows(gold(spark, root), read_served(spark, root))


def serving_table_audit(spark: SparkSession, root: str) -> DataFrame:
    """Sources that the append-only serving tables hold more than once."""
    return publish.serving_audit(read_served(spark, root))


def merge_serving_totals_rows(spark: SparkSession, root: str) -> DataFrame:
    """The serving rows after an upsert of gold (computed, not stored)."""
    return publish.merge_totals(gold(spark, root), read_served(spark, root))


# Reference SQL (DuckDB) for the queries above.
NEW_ROWS_SQL = (
    f"WITH {LAYERS_CTE} SELECT DISTINCT g.ledger, g.funding_source, g.total FROM gold g WHERE NOT EXISTS "
    "(SELECT 1 FROM served_totals s WHERE s.ledger = g.ledger AND s.funding_source IS NOT DISTINCT FROM "
    "g.funding_source AND s.total IS NOT DISTINCT FROM g.total)")
SERVED_AFTER_LOAD_SQL = (
    f"SELECT ledger, funding_source, total FROM served_totals UNION ALL ({NEW_ROWS_SQL})")
SERVED_AFTER_MERGE_SQL = (
    f"WITH {LAYERS_CTE} SELECT s.ledger, s.funding_source, s.total FROM served_totals s WHERE NOT EXISTS "
    "(SELECT 1 FROM gold g WHERE g.ledger = s.ledger AND g.funding_source IS NOT DISTINCT FROM "
    "s.funding_source) UNION ALL SELECT ledger, funding_source, total FROM gold")
SERVING_TABLE_AUDIT_SQL = (
    "SELECT ledger, funding_source, COUNT(*) AS rows, COUNT(DISTINCT total) AS distinct_totals, "
    "MIN(total) AS min_total, MAX(total) AS max_total FROM served_totals GROUP BY ledger, funding_source "
    "HAVING COUNT(*) > 1")
