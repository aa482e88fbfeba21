"""Incremental bronze ingest: append only exports that are not in the store yet.

The store is a folder on shared storage with two parts per run (batch):

* ``lines/batch=<id>``   -- bronze rows of the exports this batch ingests;
* ``exports/batch=<id>`` -- the ledger and export ids of those exports.

A batch counts once its export list has committed (Spark's ``_SUCCESS``
marker), and it is written after its lines.  A run that stops before that
point leaves lines nobody reads: the next run does not see those exports as
ingested, takes them again under a new batch id, and the orphaned files stay
invisible.  Each export's lines are therefore committed all or none, and
reruns neither lose nor repeat lines.  The set of exports a run takes is
checkpointed first, so its lines and its export list describe the same set.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerflow.operators.cleaning import bronze_rows
from ledgerflow.session import join, shared_root
from ledgerflow.sources import hadoop

BRONZE_SCHEMA = T.StructType([
    T.StructField("ledger", T.StringType()),
    T.StructField("export_id", T.LongType()),
    T.StructField("funding_source", T.StringType()),
    T.StructField("item", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
])
EXPORTS_SCHEMA = T.StructType([T.StructField("ledger", T.StringType()),
                               T.StructField("export_id", T.LongType())])


def committed_batches(spark: SparkSession, store: str) -> list[str]:
    folder = join(store, "exports")
    return [name.split("=", 1)[1] for name in hadoop.list_dirs(spark, folder)
            if name.startswith("batch=") and hadoop.exists(spark, join(folder, name, "_SUCCESS"))]


def _read_parts(spark: SparkSession, store: str, part: str, schema: T.StructType) -> DataFrame:
    paths = [join(store, part, f"batch={b}") for b in committed_batches(spark, store)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def ingested_exports(spark: SparkSession, store: str) -> DataFrame:
    return _read_parts(spark, store, "exports", EXPORTS_SCHEMA)


def read_bronze_store(spark: SparkSession, store: str) -> DataFrame:
    """Bronze rows of every committed batch."""
    return _read_parts(spark, store, "lines", BRONZE_SCHEMA)


def ingest_new_exports(spark: SparkSession, exports: DataFrame, lines: DataFrame, store: str,
                       stop_after_lines: bool = False) -> str:
    """Ingest every export in ``exports`` that the store lacks; return the batch id.

    ``lines`` holds raw lines with a ``ledger`` column.  ``stop_after_lines``
    ends the run before the commit, as a stopped job would.
    """
    shared_root(spark)
    batch = uuid.uuid4().hex[:16]
    todo = (exports.select("ledger", "export_id")
            .join(ingested_exports(spark, store), ["ledger", "export_id"], "left_anti")
            .distinct()
            .checkpoint(eager=True))
    rows = bronze_rows(lines.join(todo, ["ledger", "export_id"], "left_semi"))
    rows.write.mode("errorifexists").parquet(join(store, "lines", f"batch={batch}"))
    if stop_after_lines:
        return batch
    todo.coalesce(1).write.mode("errorifexists").parquet(join(store, "exports", f"batch={batch}"))
    return batch
