"""Streaming jobs.

Every job writes through a checkpoint folder, so a stopped job restarts
where it left off: the file sink and the per-batch tables below are keyed
by batch id and rewritten whole when a batch is replayed, which makes the
output exactly-once.

* :func:`start_bronze_ingest` appends bronze rows to a Parquet sink.
* :func:`start_source_totals` keeps per-source totals over silver rows.  The
  rows of each batch are stored under its id, so a line repeated in a later
  file of its export counts once; each batch's per-source sums are folded into
  the totals of the batch before it and published under its batch id.
* :func:`start_daily_arrivals` counts exports and lines per ledger and
  arrival day, a tumbling one-day window on ``received_at``.
* :func:`start_on_time_totals` totals each export day, counting files that
  land more than two days after the day ends apart as late.

The last two keep one small row per export, filled by its record and by its
lines in whichever order they land, and publish the complete table after each
batch.  These rows lie in files under the output, rewritten by each batch, so
that a batch costs as much as its data and not as many state stores as the
session has shuffle partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.amounts import parse_amount
from ledgerflow.ledgers import TOTAL_TYPE
from ledgerflow.operators.cleaning import bronze_rows, silver_rows
from ledgerflow.session import join
from ledgerflow.sources import hadoop


def read_latest(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The most recent complete table published under ``folder``."""
    ids = sorted((int(n.split("=", 1)[1]) for n in hadoop.list_dirs(spark, folder) if n.startswith("batch_id=")), reverse=True)
    for batch_id in ids:
        path = join(folder, f"batch_id={batch_id}")
        if hadoop.exists(spark, join(path, "_SUCCESS")):
            return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def start_bronze_ingest(lines: DataFrame, sink: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    writer = (bronze_rows(lines).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(sink)


TOTALS_SCHEMA = "ledger string, funding_source string, amount_sum decimal(38,2), amounts bigint"


def _uncounted(rows: DataFrame, out: str, batch_id: int) -> DataFrame:
    """The batch's silver rows that no earlier batch held.

    Rows and export ids are stored per batch.  Only those earlier batches are
    read again that hold lines of the same exports, usually none.
    """
    spark = rows.sparkSession
    stored, ids = join(out, "rows"), join(out, "exports")
    rows.write.mode("overwrite").parquet(join(stored, f"batch_id={batch_id}"))
    rows = spark.read.schema(rows.schema).parquet(join(stored, f"batch_id={batch_id}"))
    rows.select("ledger", "export_id").distinct().write.mode("overwrite").parquet(join(ids, f"batch_id={batch_id}"))
    known = spark.read.schema("ledger string, export_id long, batch_id long").parquet(ids)
    mine = known.where(F.col("batch_id") == batch_id).drop("batch_id")
    shared = known.where(F.col("batch_id") < batch_id).join(mine, ["ledger", "export_id"], "left_semi")
    earlier = [join(stored, f"batch_id={r.batch_id}") for r in shared.select("batch_id").distinct().collect()]
    if not earlier:
        return rows
    return rows.subtract(spark.read.schema(rows.schema).parquet(*earlier))


def start_source_totals(lines: DataFrame, out: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Per-source totals over silver rows, republished after each batch.

    What the stream has to remember, the rows counted so far, lies in files
    under ``out`` and takes no memory.
    """
    totals = join(out, "totals")

    def fold(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = (_uncounted(silver_rows(batch), out, batch_id).groupBy("ledger", "funding_source")
                 .agg(F.sum("amount").cast("decimal(38,2)").alias("amount_sum"),
                      F.count("amount").alias("amounts")))
        prev = (spark.read.schema(TOTALS_SCHEMA).parquet(join(totals, f"batch_id={batch_id - 1}"))
                if batch_id else spark.createDataFrame([], TOTALS_SCHEMA))
        merged = (prev.unionByName(fresh).groupBy("ledger", "funding_source")
                  .agg(F.sum("amount_sum").cast("decimal(38,2)").alias("amount_sum"),
                       F.sum("amounts").alias("amounts")))
        merged.write.mode("overwrite").parquet(join(totals, f"batch_id={batch_id}"))

    writer = bronze_rows(lines).writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_source_totals(spark: SparkSession, out: str) -> DataFrame:
    latest = read_latest(spark, join(out, "totals"), TOTALS_SCHEMA)
    return latest.select("ledger", "funding_source",
                         F.when(F.col("amounts") > 0, F.col("amount_sum")).cast(TOTAL_TYPE).alias("total"))


PER_EXPORT_SCHEMA = ("ledger string, export_id bigint, exported_at timestamp_ntz, received_at timestamp_ntz, "
                     "n bigint, v decimal(38,2)")


def _export_parts(exports: DataFrame, lines: DataFrame) -> DataFrame:
    """What each record and each line adds to the row of its export."""
    no_time, no_amount = F.lit(None).cast("timestamp_ntz"), F.lit(None).cast("decimal(38,2)")
    records = exports.select("ledger", "export_id", "exported_at", "received_at",
                             F.lit(0).cast("long").alias("n"), no_amount.alias("v"))
    counted = lines.select("ledger", "export_id", no_time.alias("exported_at"), no_time.alias("received_at"),
                           F.lit(1).cast("long").alias("n"), parse_amount("amount").cast("decimal(38,2)").alias("v"))
    return records.unionByName(counted)


def _per_export(parts: DataFrame) -> DataFrame:
    """One row per export: its record's dates and how much its lines hold, whichever landed so far."""
    return parts.groupBy("ledger", "export_id").agg(
        F.max("exported_at").alias("exported_at"), F.max("received_at").alias("received_at"),
        F.sum("n").alias("n"), F.sum("v").cast("decimal(38,2)").alias("v"))


def _publish_complete(parts: DataFrame, summarise, out: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Fold each batch into the exports known before it and publish their summary, both under its batch id."""
    known, written = join(out, "exports"), set()

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = join(known, f"batch_id={batch_id}")
        if batch_id:
            earlier = spark.read.schema(PER_EXPORT_SCHEMA).parquet(join(known, f"batch_id={batch_id - 1}"))
            batch = batch.unionByName(earlier)
        _per_export(batch).write.mode("overwrite").parquet(folder)
        written.add(batch_id)
        found = spark.read.schema(PER_EXPORT_SCHEMA).parquet(folder)
        summarise(found).write.mode("overwrite").parquet(join(out, f"batch_id={batch_id}"))
        if batch_id - 2 in written:  # a replay of this batch needs the one before it, and none earlier
            hadoop.delete_own(spark, join(known, f"batch_id={batch_id - 2}"))
            written.remove(batch_id - 2)

    writer = parts.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


ARRIVALS_SCHEMA = "ledger string, window_start timestamp_ntz, exports bigint, lines bigint"
ON_TIME_SCHEMA = ("ledger string, day date, on_time_exports bigint, late_exports bigint, "
                  "lines bigint, total decimal(28,2)")


def start_daily_arrivals(exports: DataFrame, lines: DataFrame, out: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Exports and lines landing per ledger and arrival day.

    Lines whose export record has not landed yet are kept and counted once it has.
    """
    def by_day(found: DataFrame) -> DataFrame:
        day = F.date_trunc("day", F.col("received_at")).cast("timestamp_ntz")
        return (found.where(F.col("received_at").isNotNull()).groupBy("ledger", day.alias("window_start"))
                .agg(F.count("*").alias("exports"), F.sum("n").alias("lines")))

    return _publish_complete(_export_parts(exports, lines), by_day, out, checkpoint, available_now)


def start_on_time_totals(exports: DataFrame, lines: DataFrame, out: str, checkpoint: str,
                         grace_days: int = 2, available_now: bool = True) -> StreamingQuery:
    """Daily totals by export day; files landing after the day's grace period count apart.

    An export is late when it lands after ``day + 1 + grace_days`` at 00:00,
    that is more than ``grace_days`` days after its day ends.  Lateness is a
    property of each file, so the result does not depend on batch
    boundaries; a day's on-time figures are final once files landing after
    its close are all that can still arrive.
    """
    def by_day(found: DataFrame) -> DataFrame:
        day = F.to_date("exported_at")
        late = F.col("received_at") > F.date_add(day, 1 + grace_days).cast("timestamp_ntz")
        dated = found.where(F.col("exported_at").isNotNull()).select("ledger", day.alias("day"), late.alias("late"), "n", "v")
        return dated.groupBy("ledger", "day").agg(
            F.count_if(~F.col("late")).alias("on_time_exports"), F.count_if("late").alias("late_exports"),
            F.coalesce(F.sum(F.when(~F.col("late"), F.col("n"))), F.lit(0)).cast("long").alias("lines"),
            F.sum(F.when(~F.col("late"), F.col("v"))).cast(TOTAL_TYPE).alias("total"))

    return _publish_complete(_export_parts(exports, lines), by_day, out, checkpoint, available_now)
