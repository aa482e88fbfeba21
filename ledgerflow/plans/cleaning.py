"""The single refinement steps, each applied to both raw ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.ledgers import AMOUNT_TYPE, EXPENSE, TOTAL_TYPE
from ledgerflow.operators import cleaning
from ledgerflow.plans.layers import AMOUNT_SQL, sql_of
from ledgerflow.sources.landing import read_all_lines, read_lines


def project_amount(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines with the parsed amount in place of the amount text; nothing else cleaned."""
    return cleaning.project_amount(read_all_lines(spark, root))


def drop_unnamed(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines without the unnamed trailing column."""
    return cleaning.drop_unnamed(read_all_lines(spark, root))


def drop_empty_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines without the wholly empty ones (export_id is not considered)."""
    return cleaning.drop_empty_rows(read_all_lines(spark, root),
                                    ["funding_source", "item", "amount", "extra"])


def dedup_rows(spark: SparkSession, root: str) -> DataFrame:
    """One copy of each distinct raw line per ledger."""
    return cleaning.dedup_rows(read_all_lines(spark, root))


def cast_if_present(spark: SparkSession, root: str) -> DataFrame:
    """Expense lines with ``amount`` cast to decimal; the listed ``total`` is absent and ignored."""
    lines = read_lines(spark, root, EXPENSE).drop("ledger")
    return cleaning.cast_if_present(lines, {"amount": AMOUNT_TYPE, "total": TOTAL_TYPE})


# Reference SQL (DuckDB) for the queries above.
_LINES_SQL = ("SELECT 'revenue' AS ledger, * FROM revenue_lines "
              "UNION ALL SELECT 'expense' AS ledger, * FROM expense_lines")
PROJECT_AMOUNT_SQL = (f"SELECT ledger, export_id, funding_source, item, {sql_of(AMOUNT_SQL, 'amount')} "
                      f"AS amount, extra FROM ({_LINES_SQL})")
DROP_UNNAMED_SQL = f"SELECT ledger, export_id, funding_source, item, amount FROM ({_LINES_SQL})"
DROP_EMPTY_ROWS_SQL = (f"SELECT * FROM ({_LINES_SQL}) WHERE NOT (funding_source IS NULL AND item IS NULL "
                       "AND amount IS NULL AND extra IS NULL)")
DEDUP_ROWS_SQL = f"SELECT DISTINCT * FROM ({_LINES_SQL})"
CAST_IF_PRESENT_SQL = (
    r"SELECT export_id, funding_source, item, CASE WHEN regexp_full_match(regexp_replace(amount, "
    r"'^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') "
    r"THEN TRY_CAST(regexp_replace(amount, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(18,2)) END "
    r"AS amount, extra FROM expense_lines")
