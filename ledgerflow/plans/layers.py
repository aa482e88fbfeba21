"""The bronze, silver and gold layers.

``bronze``, ``silver`` and ``gold`` build each layer as one lazy plan
straight from the landing tables; analyses use them so Catalyst sees the
whole pipeline at once and reads only the needed columns.  ``run_bronze_layer``, ``run_silver_layer``
and ``run_gold_layer`` are the stored pipeline: each writes its layer and
the next one reads it back, as a daily refresh does.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.text import clean_text

from ledgerflow.ledgers import LEDGERS, spec
from ledgerflow.operators.cleaning import bronze_rows, silver_rows
from ledgerflow.operators.totals import gold_totals, sort_totals
from ledgerflow.plans.quarantine_tables import write_quarantine
from ledgerflow.session import join, scratch_dir, side_by_side
from ledgerflow.sources import hadoop
from ledgerflow.sources.csv_exports import LINES_SCHEMA, UnfitFiles, file_lines, require_fit
from ledgerflow.sources.landing import read_all_lines, read_table, table_path
from ledgerflow.sources.layers import read_layer, read_layers, write_layer
from ledgerflow.sources.withdrawn import without_withdrawn
from ledgerflow.sources.reports import read_report_csv, report_lines, write_report_csv

log = logging.getLogger(__name__)


def bronze(spark: SparkSession, root: str, ledgers=LEDGERS) -> DataFrame:
    return bronze_rows(read_all_lines(spark, root, ledgers))


def silver(spark: SparkSession, root: str, ledgers=LEDGERS) -> DataFrame:
    return silver_rows(bronze(spark, root, ledgers))


def gold(spark: SparkSession, root: str, ledgers=LEDGERS) -> DataFrame:
    return gold_totals(silver(spark, root, ledgers))


def gold_folder(output: str) -> str:
    return join(output, "gold")


def run_bronze_layer(spark: SparkSession, root: str, output: str,
                     quarantine: bool = False) -> dict[str, dict[str, int]]:
    """Raw ledgers to one bronze table per ledger.

    Both inputs must exist before either table is written, so a missing
    export never leaves one ledger refreshed and the other stale.  Exports
    that were withdrawn from this output are left out.  With
    ``quarantine``, lines and exports that need attention are also copied
    to the quarantine tables (see :mod:`ledgerflow.plans.quarantine_tables`).
    Returns, per ledger, the lines written and how many of their amounts
    could not be read, counted in the same pass as the write.
    """
    for ledger in LEDGERS:
        path = table_path(root, spec(ledger).lines_table)
        if not hadoop.exists(spark, path):
            raise FileNotFoundError(f"{ledger} input not found: {path}")
    if quarantine:
        write_quarantine(spark, root, output)

    def write(ledger: str) -> dict[str, int]:
        lines = without_withdrawn(spark, output, read_all_lines(spark, root, [ledger]))
        rows = bronze_rows(lines.withColumn("_given", clean_text("amount").isNotNull()), "_given")
        obs = Observation(f"bronze_{ledger}")
        observed = rows.observe(obs, F.count(F.lit(1)).alias("lines"),
                                F.count_if(F.col("_given") & F.col("amount").isNull()).alias("rejected_amounts"))
        write_layer(observed.drop("_given"), output, "bronze", ledger)
        log.info("bronze %s: %s", ledger, obs.get)
        return dict(obs.get)

    return dict(zip(LEDGERS, side_by_side(spark, (partial(write, ledger) for ledger in LEDGERS))))


def run_bronze_from_files(spark: SparkSession, files: DataFrame, output: str,
                          quarantine_root: str | None = None) -> None:
    """Delivered CSV files (see :mod:`ledgerflow.sources.csv_exports`) to one bronze table per ledger.

    Every file's header must name its columns; otherwise the run fails before
    it writes anything and names all unfit files, rather than guess which
    column holds the amounts.  ``quarantine_root``, the folder of the catalog
    and delivery records, asks for the quarantine tables too; the files are
    then taken apart once, and all tables are written from the stored lines.
    """
    require_fit(files)
    if quarantine_root:
        path = scratch_dir(spark, "file-lines")
        file_lines(files).write.parquet(path)
        stored = spark.read.schema(LINES_SCHEMA).parquet(path)
        write_quarantine(spark, quarantine_root, output, stored)
    for ledger in LEDGERS:
        if quarantine_root:
            lines = without_withdrawn(spark, output, stored.where(F.col("ledger") == ledger))
        else:
            lines = file_lines(without_withdrawn(spark, output, files.where(F.col("ledger") == ledger)))
        write_layer(bronze_rows(lines), output, "bronze", ledger)


def run_silver_layer(spark: SparkSession, output: str) -> None:
    """Stored bronze to one silver table per ledger."""
    side_by_side(spark, (partial(write_layer, silver_rows(read_layer(spark, output, "bronze", ledger), shuffle_first=True),
                                 output, "silver", ledger)
                         for ledger in LEDGERS))


def run_gold_layer(spark: SparkSession, output: str) -> DataFrame:
    """Stored silver to gold tables and one ordered CSV report per ledger; returns the ordered totals."""
    side_by_side(spark, (partial(write_layer, gold_totals(read_layer(spark, output, "silver", ledger)), output, "gold", ledger)
                         for ledger in LEDGERS))
    ordered = sort_totals(read_layers(spark, output, "gold", LEDGERS))
    for ledger in LEDGERS:
        write_report_csv(spark, ordered.where(F.col("ledger") == ledger), gold_folder(output), ledger)
    return ordered


def bronze_layer(spark: SparkSession, root: str) -> DataFrame:
    """Run the bronze layer into a fresh output folder and read both tables back."""
    output = scratch_dir(spark, "bronze")
    run_bronze_layer(spark, root, output)
    return read_layers(spark, output, "bronze", LEDGERS)


def landed_files_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the landed CSV files into bronze, all if their headers allow it, else those that are fit."""
    output = scratch_dir(spark, "landed")
    files = read_table(spark, root, "landed_files")
    try:
        run_bronze_from_files(spark, files, output)
    except UnfitFiles as error:
        log.warning("%s; loading the others", error)
        run_bronze_from_files(spark, files.where(~F.col("export_id").isin(list(error.faults))), output)
    return read_layers(spark, output, "bronze", LEDGERS)


def silver_layer(spark: SparkSession, root: str) -> DataFrame:
    """Run bronze and silver into a fresh output folder and read silver back."""
    output = scratch_dir(spark, "silver")
    run_bronze_layer(spark, root, output)
    run_silver_layer(spark, output)
    return read_layers(spark, output, "silver", LEDGERS)


def gold_layer(spark: SparkSession, root: str) -> DataFrame:
    """Run bronze, silver and gold (tables and reports) and return the ordered totals."""
    output = scratch_dir(spark, "gold")
    run_bronze_layer(spark, root, output)
    run_silver_layer(spark, output)
    return run_gold_layer(spark, output)


def layer_scan(spark: SparkSession, root: str) -> DataFrame:
    """Store the silver tables, then read them back with their types."""
    output = scratch_dir(spark, "layer-scan")
    run_bronze_layer(spark, root, output)
    run_silver_layer(spark, output)
    return read_layers(spark, output, "silver", LEDGERS)


def _reports_into(spark: SparkSession, root: str) -> str:
    output = scratch_dir(spark, "reports")
    run_bronze_layer(spark, root, output)
    run_silver_layer(spark, output)
    run_gold_layer(spark, output)
    return gold_folder(output)


def report_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write both gold reports and return their text lines, numbered from 1."""
    folder = _reports_into(spark, root)
    frames = [report_lines(spark, folder, ledger) for ledger in LEDGERS]
    return frames[0].unionByName(frames[1])


def report_scan(spark: SparkSession, root: str) -> DataFrame:
    """Write both gold reports and read them back with explicit types."""
    folder = _reports_into(spark, root)
    frames = [read_report_csv(spark, folder, ledger) for ledger in LEDGERS]
    return frames[0].unionByName(frames[1])


# Reference SQL (DuckDB dialect) for the layers, over views named after the
# landing tables.  The query modules build their own reference SQL on these
# common table expressions; tests compare every query with its SQL.
STRIP_SQL = r"regexp_replace(X, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
CLEAN_SQL = "nullif(" + STRIP_SQL + ", '')"
NORMALIZED_SQL = "translate(" + STRIP_SQL + ", ',.', '.')"
NUMERAL_SQL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"
AMOUNT_SQL = ("CASE WHEN regexp_full_match(" + NORMALIZED_SQL + ", " + NUMERAL_SQL + ") "
              "THEN TRY_CAST(" + NORMALIZED_SQL + " AS DECIMAL(18,2)) END")


def sql_of(template: str, column: str) -> str:
    """Apply one of the column templates above to a column name."""
    return template.replace("X", column)


def _bronze_select(ledger: str, table: str) -> str:
    return (f"SELECT '{ledger}' AS ledger, export_id, "
            f"{sql_of(CLEAN_SQL, 'funding_source')} AS funding_source, "
            f"{sql_of(CLEAN_SQL, 'item')} AS item, "
            f"{sql_of(AMOUNT_SQL, 'amount')} AS amount FROM {table}")


BRONZE_SQL = (_bronze_select("revenue", "revenue_lines") + " UNION ALL "
              + _bronze_select("expense", "expense_lines"))
SILVER_SQL = ("SELECT DISTINCT * FROM bronze "
              "WHERE NOT (funding_source IS NULL AND item IS NULL AND amount IS NULL)")
GOLD_SQL = ("SELECT ledger, funding_source, CAST(SUM(amount) AS DECIMAL(28,2)) AS total "
            "FROM silver GROUP BY ledger, funding_source")
LAYERS_CTE = f"bronze AS ({BRONZE_SQL}), silver AS ({SILVER_SQL}), gold AS ({GOLD_SQL})"
ORDERED_GOLD_SQL = (
    "SELECT ledger, CAST(row_number() OVER (PARTITION BY ledger ORDER BY total DESC NULLS LAST, "
    "funding_source ASC NULLS LAST) AS INTEGER) AS position, funding_source, total FROM gold")

BRONZE_LAYER_SQL = f"WITH {LAYERS_CTE} SELECT * FROM bronze"
SILVER_LAYER_SQL = f"WITH {LAYERS_CTE} SELECT * FROM silver"
GOLD_LAYER_SQL = f"WITH {LAYERS_CTE} {ORDERED_GOLD_SQL}"
LAYER_SCAN_SQL = SILVER_LAYER_SQL
REPORT_SCAN_SQL = f"WITH {LAYERS_CTE} SELECT ledger, funding_source, total FROM gold"
_REPORT_FIELD_SQL = ("CASE WHEN funding_source IS NULL THEN '' WHEN funding_source LIKE '%,%' OR "
                     "funding_source LIKE '%\"%' THEN '\"' || replace(funding_source, '\"', '\"\"') || '\"' "
                     "ELSE funding_source END")
REPORT_CSV_SQL = (
    f"WITH {LAYERS_CTE}, o AS ({ORDERED_GOLD_SQL}) "
    "SELECT CASE ledger WHEN 'revenue' THEN 'maiores_receitas.csv' ELSE 'maiores_despesas.csv' END "
    "AS file_name, CAST(position + 1 AS INTEGER) AS line_no, "
    f"{_REPORT_FIELD_SQL} || ',' || coalesce(CAST(total AS VARCHAR), '') AS line FROM o "
    "UNION ALL SELECT 'maiores_receitas.csv', 1, 'Fonte de Recursos,Total Arrecadado' "
    "UNION ALL SELECT 'maiores_despesas.csv', 1, 'Fonte de Recursos,Total Liquidado'")
