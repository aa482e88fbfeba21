"""Year-end forecasts per funding source from the exports received so far.

Each export reports amounts to date: revenue collected up to the date in
its amount header, expense liquidated up to the day it was exported.  For
every entity, ledger, year and source, the to-date totals of its exports
are points (day of year, amount); a line through the origin fitted by
least squares gives a daily run rate, and the run rate times the days of
the year is the entity's year-end forecast.  Per source, the forecasts and
the latest to-date totals of all entities are added up.

Every step is an aggregation of sums (``sum(t*y)``, ``sum(t*t)``), so the
fit is distributed and combines map-side like any total.  Re-sent copies
of an export are counted once: one export stands for each entity, ledger
and as-of date (the earliest received).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.headers import revenue_as_of
from ledgerflow.ledgers import REVENUE, TOTAL_TYPE
from ledgerflow.operators.exports import micros_since_epoch
from ledgerflow.plans.exports import gold_totals_by_export
from ledgerflow.plans.layers import silver
from ledgerflow.sources.landing import read_exports


def export_dates(exports: DataFrame) -> DataFrame:
    """The as-of date each export reports to, and the one export kept per entity and date."""
    as_of = F.coalesce(
        F.when(F.col("ledger") == REVENUE, revenue_as_of("amount_header")),
        F.to_date("exported_at"), F.to_date("received_at"))
    dated = exports.select("export_id", "ledger", "entity_code", "received_at", as_of.alias("as_of"))
    first = dated.groupBy("ledger", "entity_code", "as_of").agg(
        F.min(F.struct(micros_since_epoch(F.col("received_at")).alias("t"), F.col("export_id").alias("id")))
        .alias("pick"))
    return first.select("ledger", "entity_code", "as_of", F.col("pick.id").alias("export_id"))


def forecast(silver_rows: DataFrame, exports: DataFrame) -> DataFrame:
    points = (gold_totals_by_export(silver_rows).where(F.col("total").isNotNull())
              .join(export_dates(exports), ["ledger", "export_id"]))
    year = F.year("as_of")
    days_in_year = F.dayofyear(F.last_day(F.make_date(year, F.lit(12), F.lit(1))))
    t = F.dayofyear("as_of").cast("double")
    y = F.col("total").cast("double")
    per_entity = (points.select("ledger", "entity_code", "funding_source", year.alias("year"),
                                days_in_year.alias("days"), "as_of", t.alias("t"), y.alias("y"),
                                "total")
                  .groupBy("ledger", "year", "entity_code", "funding_source")
                  .agg(F.sum(F.col("t") * F.col("y")).alias("ty"), F.sum(F.col("t") * F.col("t")).alias("tt"),
                       F.max("days").alias("days"), F.max_by("total", "as_of").alias("to_date"),
                       F.max("as_of").alias("as_of"), F.count(F.lit(1)).alias("exports")))
    per_entity = per_entity.withColumn("forecast", F.col("ty") / F.col("tt") * F.col("days"))
    return (per_entity.groupBy("ledger", "year", "funding_source").agg(
                F.sum("to_date").cast(TOTAL_TYPE).alias("to_date"),
                F.sum("forecast").cast(TOTAL_TYPE).alias("forecast"),
                F.countDistinct("entity_code").alias("entities"),
                F.sum("exports").alias("exports_used"),
                F.max("as_of").alias("latest_as_of")))


def forecast_source_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per ledger, year and funding source: total to date and the year-end forecast."""
    return forecast(silver(spark, root), read_exports(spark, root))
