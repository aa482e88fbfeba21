"""Streaming sources: export files landing in a folder.

Lines land as Parquet files under ``<landing>/<ledger>/``, each export's lines
together in one file, and export records (rows of ``budget_exports``) under
``<landing>/exports/``.  The export id is a column of the files or the name of
a folder, ``export_id=<id>``.  The file source picks files up oldest first and
whole, so a batch always holds whole exports.

A micro-batch takes files up to ``BATCH_BYTES``, however many they are: every
batch has a fixed cost, and exports are many and small.  ``max_files`` limits
their number instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.ledgers import LEDGERS
from ledgerflow.session import join
from ledgerflow.sources import hadoop

LINE_SCHEMA = T.StructType([
    T.StructField("funding_source", T.StringType()),
    T.StructField("item", T.StringType()),
    T.StructField("amount", T.StringType()),
    T.StructField("extra", T.StringType()),
    T.StructField("export_id", T.LongType()),
])
EXPORT_SCHEMA = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("ledger", T.StringType()),
    T.StructField("entity_code", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("amount_header", T.StringType()),
    T.StructField("encoding", T.StringType()),
    T.StructField("exported_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("line_count", T.IntegerType()),
])


#: Files are read however old they are; by default one dated a week before the newest is skipped.
ANY_AGE = "36500d"
#: Bytes of files that a micro-batch takes from each folder; a larger file is a batch by itself.
BATCH_BYTES = 1 << 30


def _files(spark: SparkSession, folder: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    """The files of a folder as a stream; the folder is created if nothing has landed in it yet."""
    hadoop.mkdirs(spark, folder)
    limit = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*limit).option("maxFileAge", ANY_AGE).parquet(folder)


def line_stream(spark: SparkSession, landing: str, ledgers=LEDGERS, max_files: int | None = None) -> DataFrame:
    """Raw lines of both ledgers as one stream, with a ``ledger`` column.

    A ledger folder that nothing has landed in yet is created empty, so the
    stream can start before the first file of each ledger arrives.
    """
    frames = []
    for ledger in ledgers:
        s = _files(spark, join(landing, ledger), LINE_SCHEMA, max_files)
        frames.append(s.select(F.lit(ledger).alias("ledger"), "export_id", "funding_source",
                               "item", "amount", "extra"))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def export_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Export records as a stream."""
    return _files(spark, join(landing, "exports"), EXPORT_SCHEMA, max_files)
