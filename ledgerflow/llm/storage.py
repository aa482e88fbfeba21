"""Intermediate tables in the shared folder, so that lost executors cost no rework, and memory of Python workers."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.session import scratch_dir


def stored(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back.

    Later steps read the files instead of computing ``df`` again, and Spark
    knows their size when it chooses a join.
    """
    path = scratch_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_memory() -> None:
    """Hand the memory that this Python worker no longer uses back to the machine.

    Spark keeps idle workers for later tasks, and several steps in a row would
    otherwise each leave some that hold on to what their largest batch took.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some systems have it
    if trim:
        trim(0)


def then_free(batches: Iterable) -> Iterator:
    """The batches, and ``free_memory`` after the last one."""
    yield from batches
    free_memory()
