"""Snapshot comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows present in exactly one snapshot, compared on all columns with NULL equal to NULL.

    ``change`` is ``added`` for rows only in ``after`` and ``removed`` for rows
    only in ``before``.  Each side is tagged and the union is grouped on
    the whole row: one shuffle, no join, and duplicates inside a snapshot do
    not multiply.
    """
    cols = before.columns
    tagged = (before.select(*cols, F.lit(1).alias("in_before"), F.lit(0).alias("in_after"))
              .unionByName(after.select(*cols, F.lit(0).alias("in_before"), F.lit(1).alias("in_after"))))
    seen = tagged.groupBy(*cols).agg(F.max("in_before").alias("b"), F.max("in_after").alias("a"))
    change = F.when(F.col("a") == 1, F.lit("added")).otherwise(F.lit("removed"))
    return seen.where(F.col("a") != F.col("b")).select(change.alias("change"), *cols)
