"""How totals and balances moved from day to day.

Silver is summed per export and source first, so the joins and windows see a
few rows per export, never lines.  The windows run over days, of which a source
or entity has one row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.ledgers import EXPENSE, REVENUE, TOTAL_TYPE
from ledgerflow.operators.exports import micros_since_epoch
from ledgerflow.operators.totals import totals_by
from ledgerflow.plans.exports import gold_totals_by_export
from ledgerflow.plans.layers import LAYERS_CTE, silver
from ledgerflow.sources.landing import read_exports


def standing_rank() -> Column:
    """Greatest for the export that counts among several: the latest, then the first received."""
    return F.struct("exported_at", (-micros_since_epoch(F.col("received_at"))).alias("received_first"),
                    (-F.col("export_id")).alias("smaller_id"), "export_id")


def totals_history(spark: SparkSession, root: str) -> DataFrame:
    """Each funding source's gold total as it stood on any day, by day of receipt.

    One row per run of days with the same total; the run still in force has no
    ``valid_to``.  A NULL total, meaning no readable amount yet, differs from 0.
    """
    received = read_exports(spark, root).select("export_id", F.to_date("received_at").alias("day"))
    per_day = totals_by(gold_totals_by_export(silver(spark, root)).join(received, "export_id"),
                        ["ledger", "funding_source", "day"], "total")
    days = Window.partitionBy("ledger", "funding_source").orderBy("day")
    running = per_day.withColumn(
        "total", F.sum("total").over(days.rowsBetween(Window.unboundedPreceding, 0)).cast(TOTAL_TYPE))
    starts = running.withColumns({"_first": F.row_number().over(days) == 1, "_before": F.lag("total").over(days)}).where(
        F.col("_first") | ~F.col("total").eqNullSafe(F.col("_before")))
    return starts.select("ledger", "funding_source", F.col("day").alias("valid_from"),
                         F.lead("day").over(days).alias("valid_to"), "total")


def entity_balance_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Each entity's revenue against its expense on every day it exported either ledger.

    Exports hold the year's totals to date, so on each day one export per ledger
    stands: the latest of that calendar year so far, the first received among
    equals.  A side without such an export is NULL and counts as 0 in the balance.
    """
    exports = read_exports(spark, root).where(F.col("exported_at").isNotNull())
    standing = exports.groupBy("entity_code", "ledger", F.to_date("exported_at").alias("day")).agg(
        F.max(standing_rank())["export_id"].alias("export_id"))
    totals = totals_by(silver(spark, root), ["ledger", "export_id"])
    # Wrapped in a struct, the NULL total of a standing export differs from having no export.
    found = standing.join(totals, ["ledger", "export_id"], "left").withColumn("side", F.struct("total"))
    sides = found.groupBy("entity_code", "day").agg(*[
        F.max(F.when(F.col("ledger") == ledger, F.col("side"))).alias(ledger) for ledger in (REVENUE, EXPENSE)])
    so_far = Window.partitionBy("entity_code", F.year("day")).orderBy("day")
    latest = sides.select("entity_code", "day", *[
        F.last(ledger, ignorenulls=True).over(so_far)["total"].alias(ledger) for ledger in (REVENUE, EXPENSE)])
    zero = F.lit(0).cast(TOTAL_TYPE)
    return latest.withColumn(
        "balance", (F.coalesce(REVENUE, zero) - F.coalesce(EXPENSE, zero)).cast("decimal(29,2)"))


def monthly_amounts(spark: SparkSession, root: str) -> DataFrame:
    """What each entity collected and spent in each month, from totals to date at irregular times.

    A year's total starts from 0 and is taken to change evenly from one export
    to the next, so each such stretch is dealt to its months by their days.  Of
    several exports on a day the latest counts, the first received among equals.
    """
    exports = read_exports(spark, root).where(F.col("exported_at").isNotNull())
    day = F.to_date("exported_at")
    counted = exports.groupBy("ledger", "entity_code", day.alias("day")).agg(F.max(standing_rank())["export_id"].alias("export_id"))
    totals = totals_by(silver(spark, root), ["ledger", "export_id"])
    year = Window.partitionBy("ledger", "entity_code", F.year("day")).orderBy("day")
    amount = F.coalesce("total", F.lit(0).cast(TOTAL_TYPE))
    stretches = (counted.join(totals, ["ledger", "export_id"], "left").withColumn("total", amount)
                 .withColumns({"after": F.coalesce(F.lag("day").over(year), F.date_sub(F.trunc("day", "year"), 1)),
                               "change": F.col("total") - F.coalesce(F.lag("total").over(year), F.lit(0))}))
    months = F.sequence(F.trunc(F.date_add("after", 1), "month"), F.trunc("day", "month"), F.expr("INTERVAL 1 MONTH"))
    days = F.date_diff(F.least("day", F.last_day("month")), F.greatest("after", F.date_sub("month", 1)))
    share = F.col("change").cast("double") * days / F.date_diff("day", "after")
    return (stretches.withColumn("month", F.explode(months))
            .groupBy("ledger", "entity_code", "month").agg(F.sum(share).alias("amount")))


# Reference SQL (DuckDB) for the queries above.
TOTALS_HISTORY_SQL = (
    f"WITH {LAYERS_CTE}, d AS (SELECT s.ledger, s.funding_source, CAST(e.received_at AS DATE) AS day, s.amount "
    "FROM silver s JOIN budget_exports e ON s.export_id = e.export_id), "
    "k AS (SELECT DISTINCT ledger, funding_source, day FROM d), "
    "t AS (SELECT k.ledger, k.funding_source, k.day, CAST(SUM(d.amount) AS DECIMAL(28,2)) AS total FROM k JOIN d "
    "ON k.ledger = d.ledger AND k.funding_source IS NOT DISTINCT FROM d.funding_source AND d.day <= k.day "
    "GROUP BY ALL), "
    "c AS (SELECT *, row_number() OVER w AS n, lag(total) OVER w AS before FROM t "
    "WINDOW w AS (PARTITION BY ledger, funding_source ORDER BY day)) "
    "SELECT ledger, funding_source, day AS valid_from, lead(day) OVER (PARTITION BY ledger, funding_source "
    "ORDER BY day) AS valid_to, total FROM c WHERE n = 1 OR total IS DISTINCT FROM before")


def _standing_sql(ledger: str) -> str:
    return (f"(SELECT t.total FROM budget_exports e LEFT JOIN t ON t.ledger = e.ledger AND t.export_id = e.export_id "
            f"WHERE e.ledger = '{ledger}' AND e.entity_code = k.entity_code AND CAST(e.exported_at AS DATE) <= k.day "
            "AND year(e.exported_at) = year(k.day) ORDER BY e.exported_at DESC, e.received_at, e.export_id LIMIT 1)")


ENTITY_BALANCE_OVER_TIME_SQL = (
    f"WITH {LAYERS_CTE}, t AS (SELECT ledger, export_id, CAST(SUM(amount) AS DECIMAL(28,2)) AS total FROM silver "
    "GROUP BY ALL), k AS (SELECT DISTINCT entity_code, CAST(exported_at AS DATE) AS day FROM budget_exports "
    "WHERE exported_at IS NOT NULL), "
    f"b AS (SELECT entity_code, day, {_standing_sql(REVENUE)} AS revenue, {_standing_sql(EXPENSE)} AS expense FROM k) "
    "SELECT *, CAST(coalesce(revenue, 0) - coalesce(expense, 0) AS DECIMAL(29,2)) AS balance FROM b")

MONTHLY_AMOUNTS_SQL = (
    f"WITH {LAYERS_CTE}, t AS (SELECT export_id, SUM(amount) AS total FROM silver GROUP BY export_id), "
    "c AS (SELECT ledger, entity_code, CAST(exported_at AS DATE) AS day, coalesce(total, 0) AS total "
    "FROM budget_exports LEFT JOIN t USING (export_id) WHERE exported_at IS NOT NULL QUALIFY row_number() OVER "
    "(PARTITION BY ledger, entity_code, CAST(exported_at AS DATE) ORDER BY exported_at DESC, received_at, export_id) = 1), "
    "s AS (SELECT *, coalesce(lag(day) OVER w, CAST(date_trunc('year', day) AS DATE) - 1) AS after, "
    "total - coalesce(lag(total) OVER w, 0) AS change FROM c "
    "WINDOW w AS (PARTITION BY ledger, entity_code, year(day) ORDER BY day)), "
    "d AS (SELECT ledger, entity_code, CAST(unnest(generate_series(after + 1, day, INTERVAL 1 DAY)) AS DATE) AS one, "
    "CAST(change AS DOUBLE) / (day - after) AS step FROM s) "
    "SELECT ledger, entity_code, CAST(date_trunc('month', one) AS DATE) AS month, SUM(step) AS amount FROM d GROUP BY ALL")
