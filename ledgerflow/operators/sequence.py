"""Preceding rows and running positions within a key, without gathering a key in one task.

A window partitioned by a key sends every row of the key to one task; a key
holding a third of the rows would make that task a third of the job.  Here
rows are range-partitioned on ``(key, order)`` and stored once with the number
of their slice, so a big key spans several slices and every later step sees
the same ones.  Each slice is worked on by itself and then corrected by what
the slices before it hold, of which there is one row per slice and key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import scratch_dir


def _sliced(df: DataFrame, key: str, order: list[Column], slices: int | None) -> DataFrame:
    """The rows with ``_slice``, written once so that the slices cannot move between uses."""
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = df.repartitionByRange(n, F.col(key), *order).withColumn("_slice", F.spark_partition_id())
    path = scratch_dir(spark, "slices")
    numbered.write.parquet(path)
    return spark.read.schema(numbered.schema).parquet(path)


def _with_carried(rows: DataFrame, carried: DataFrame, key: str) -> DataFrame:
    """Join what earlier slices hold (``_slice``, key, ...) to each slice's rows."""
    carried = carried.withColumnsRenamed({"_slice": "_carried_slice", key: "_carried_key"})
    same = (F.col("_slice") == F.col("_carried_slice")) & F.col(key).eqNullSafe(F.col("_carried_key"))
    return rows.join(carried, same, "left").drop("_carried_slice", "_carried_key")


def with_previous(df: DataFrame, key: str, order: str, columns: list[str],
                  slices: int | None = None) -> DataFrame:
    """Add ``previous_<c>`` for each of ``columns``: its value on the preceding row by
    ``order`` within ``key`` (NULL on a key's first row).  ``order`` must be unique within
    a key."""
    sliced = _sliced(df, key, [F.col(order)], slices)
    local = Window.partitionBy("_slice", key).orderBy(order)
    last = F.max_by(F.struct(*columns), F.col(order))
    across = Window.partitionBy(key).orderBy("_slice")
    carried = (sliced.groupBy("_slice", key).agg(last.alias("_last"))
               .select("_slice", key, F.lag("_last").over(across).alias("_carried")))
    rows = sliced.withColumns({f"previous_{c}": F.lag(c).over(local) for c in columns}
                              | {"_first_in_slice": F.row_number().over(local) == 1})
    joined = _with_carried(rows, carried, key).withColumns({
        f"previous_{c}": F.when(F.col("_first_in_slice"), F.col(f"_carried.{c}")).otherwise(F.col(f"previous_{c}"))
        for c in columns})
    return joined.drop("_slice", "_first_in_slice", "_carried")


def with_position(df: DataFrame, key: str, order: list[Column], amount: str,
                  slices: int | None = None) -> DataFrame:
    """Add ``position`` (from 1) and ``running``, the sum of ``amount`` up to the row, by
    ``order`` within ``key``.  The order must not leave ties."""
    sliced = _sliced(df, key, order, slices)
    local = Window.partitionBy("_slice", key).orderBy(*order)
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (sliced.groupBy("_slice", key).agg(F.count("*").alias("_n"), F.sum(amount).alias("_sum"))
               .select("_slice", key, F.sum("_n").over(earlier).alias("_rows_before"),
                       F.sum("_sum").over(earlier).alias("_sum_before")))
    rows = sliced.withColumns({"_place": F.row_number().over(local),
                               "_sum": F.sum(amount).over(local.rowsBetween(Window.unboundedPreceding, 0))})
    zero = F.lit(0)
    return _with_carried(rows, carried, key).withColumns({
        "position": (F.col("_place") + F.coalesce("_rows_before", zero)).cast("int"),
        "running": (F.coalesce("_sum", zero) + F.coalesce("_sum_before", zero)).cast("decimal(38,2)"),
    }).drop("_slice", "_place", "_sum", "_rows_before", "_sum_before")
