"""Row-level refinement: bronze and silver.

Bronze keeps every delivered line, with text cleaned and the amount parsed
to an exact decimal; the unnamed trailing column is dropped.  Silver keeps
one copy of each distinct bronze row (NULL equal to NULL) and drops rows
with no source, item or amount.  Deduplication uses the whole row after
parsing, so ``1.234,56`` and ``1234,56`` on the same export are duplicates,
and two identical real lines of one export collapse into one.  The same line
under two export ids stays twice.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import parse_amount, parse_plain_decimal
from ledgerflow.functions.text import clean_text

SILVER_COLUMNS = ("ledger", "export_id", "funding_source", "item", "amount")
UNNAMED_COLUMN = re.compile(r"^(_c[0-9]+|extra)$")


def project_amount(lines: DataFrame, source: str = "amount", target: str = "amount") -> DataFrame:
    """Put the parsed amount under ``target`` in place of the raw ``source`` text.

    Other columns keep their place and value.
    """
    cols = [parse_amount(F.col(source)).alias(target) if c == source else F.col(c)
            for c in lines.columns]
    return lines.select(*cols)


def drop_unnamed(lines: DataFrame) -> DataFrame:
    """Drop the unnamed trailing column (``extra``, or Spark's ``_c<n>``) whatever it holds.

    A frame without such a column passes through unchanged.
    """
    return lines.drop(*[c for c in lines.columns if UNNAMED_COLUMN.match(c)])


def drop_empty_rows(df: DataFrame, columns=None) -> DataFrame:
    """Drop rows in which every listed column (default: all) is NULL."""
    cols = list(columns) if columns is not None else df.columns
    return df.na.drop(how="all", subset=cols)


def cast_if_present(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the listed columns that exist; listed columns that are absent are ignored.

    Text columns are read as plain numerals ('.' as decimal mark); text
    that is not one becomes NULL rather than failing the job.
    """
    present = {name: t for name, t in types.items() if name in df.columns}
    string_cols = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    return df.withColumns({
        name: (parse_plain_decimal(F.col(name), t) if name in string_cols and t.startswith("decimal")
               else F.col(name).try_cast(t))
        for name, t in present.items()
    })


def dedup_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct row, NULL equal to NULL."""
    return df.distinct()


def bronze_rows(lines: DataFrame, *kept: str) -> DataFrame:
    """Raw lines to bronze: cleaned text, parsed amount, unnamed column dropped.

    Every line stays, including repeated and wholly empty ones.  Further
    columns named in ``kept`` pass through unchanged.
    """
    return lines.select(
        "ledger", "export_id",
        clean_text("funding_source").alias("funding_source"),
        clean_text("item").alias("item"),
        parse_amount("amount").alias("amount"),
        *kept,
    )


def silver_rows(bronze: DataFrame, shuffle_first: bool = False) -> DataFrame:
    """Bronze to silver: distinct rows without source, item and amount all NULL.

    The distinct is an aggregation on the whole row that also records
    whether the row holds a value; rows without one are dropped after it.
    Written this way, the cleaned and parsed columns are computed once, next
    to the map-side part of the aggregation, instead of once more for a
    filter that Catalyst would move ahead of them.  The distinct hashes whole
    rows, so a funding source that holds a large share of the lines still
    spreads over every shuffle partition.

    ``shuffle_first`` suits stored bronze rows, which need no cleaning again.
    Hardly any row is repeated, so the map-side part of the aggregation holds
    nearly all the rows that its task reads, and spills them.  Instead, rows are
    shuffled at once, and copies are then found next to each other by sorting.
    """
    has_value = (F.col("funding_source").isNotNull() | F.col("item").isNotNull()
                 | F.col("amount").isNotNull())
    if shuffle_first:
        # Left to itself, the window would sort the rows before the shuffle too.  An export has one ledger, so
        # hashing without it still brings copies together; where it is a constant, Spark drops it from the window.
        shuffled = bronze.where(has_value).repartition("export_id", "amount", "item", "funding_source")
        copies = Window.partitionBy("export_id", "amount", "item", "funding_source", "ledger").orderBy("export_id")
        return (shuffled.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") == 1)
                .select(*SILVER_COLUMNS))
    grouped = bronze.groupBy(*SILVER_COLUMNS).agg(F.max(has_value).alias("_has_value"))
    return grouped.where(F.col("_has_value")).select(*SILVER_COLUMNS)


def rejected_amounts(lines: DataFrame) -> DataFrame:
    """Lines whose amount text is present but cannot be read as an amount."""
    return lines.where(clean_text("amount").isNotNull() & parse_amount("amount").isNull())
