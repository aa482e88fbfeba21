"""Totals by funding source and the reports built on them (gold).

Every total is a plain ``groupBy().agg(sum)``: Spark adds up each partition
before the shuffle, so a funding source that holds a large share of the
lines costs one partial sum per map task, not a hot partition.  Sums of
``decimal(18,2)`` amounts are exact ``decimal(28,2)``; a group whose amounts
are all NULL has a NULL total.  NULL keys form a group of their own.

Ranking works on gold rows, one per funding source, never on lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.ledgers import EXPENSE, REVENUE, TOTAL_TYPE
from ledgerflow.operators.sequence import with_position


def totals_by(df: DataFrame, keys, amount: str = "amount", total: str = "total") -> DataFrame:
    """Sum of non-NULL amounts per key as ``decimal(28,2)``; NULL when none."""
    return df.groupBy(*keys).agg(F.sum(amount).cast(TOTAL_TYPE).alias(total))


def gold_totals(silver: DataFrame) -> DataFrame:
    """Per ledger and funding source, the total of its silver amounts."""
    return totals_by(silver, ["ledger", "funding_source"])


def _gold_order():
    return [F.col("total").desc_nulls_last(), F.col("funding_source").asc_nulls_last()]


def sort_totals(gold: DataFrame) -> DataFrame:
    """Number gold rows 1.. per ledger, largest total first; nothing is cut off.

    Ties are broken by funding source, NULL last, so the order is stable.
    """
    ranked = with_position(gold.select("ledger", "funding_source", "total"), "ledger", _gold_order(), "total")
    return ranked.select("ledger", "position", "funding_source", "total")


def top_totals(gold: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of :func:`sort_totals` that have a total.

    The limit on the rank lets each task drop all but its own first ``n`` rows
    before they are shuffled.
    """
    place = F.row_number().over(Window.partitionBy("ledger").orderBy(*_gold_order()))
    ranked = gold.where(F.col("total").isNotNull()).withColumn("position", place)
    return ranked.where(F.col("position") <= n).select("ledger", "position", "funding_source", "total")


def source_share(gold: DataFrame) -> DataFrame:
    """Each source's share of the sum of its ledger's non-NULL totals, as DOUBLE."""
    ledger_sum = gold.groupBy("ledger").agg(F.sum("total").alias("ledger_total"))
    share = (F.col("total").cast("double") / F.col("ledger_total").cast("double"))
    return (gold.join(ledger_sum, "ledger", "left")
            .select("ledger", "funding_source", "total",
                    F.when(F.col("ledger_total") != 0, share).alias("share")))


def pareto(gold: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The fewest largest positive totals that reach ``threshold`` of the positive sum."""
    positive = gold.where(F.col("total") > 0)
    ledger_sum = positive.groupBy("ledger").agg(F.sum("total").alias("positive_total"))
    ranked = with_position(positive.select("ledger", "funding_source", "total"), "ledger", _gold_order(), "total")
    share = F.col("running").cast("double") / F.col("positive_total").cast("double")
    # Keep rows up to and including the first that reaches the threshold:
    # the share reached before this row is still below it.
    before = (F.col("running") - F.col("total")).cast("double") / F.col("positive_total").cast("double")
    return (ranked.join(ledger_sum, "ledger").where(before < threshold)
            .select("ledger", "position", "funding_source", "total", share.alias("cumulative_share")))


def headline(silver: DataFrame) -> DataFrame:
    """One row: overall revenue, expense and balance, NULL totals taken as 0 in the balance."""
    rev = F.sum(F.when(F.col("ledger") == REVENUE, F.col("amount")))
    exp = F.sum(F.when(F.col("ledger") == EXPENSE, F.col("amount")))
    out = silver.agg(rev.cast("decimal(38,2)").alias("revenue"),
                     exp.cast("decimal(38,2)").alias("expense"))
    zero = F.lit(0).cast("decimal(38,2)")
    return out.withColumn(
        "balance",
        (F.coalesce("revenue", zero) - F.coalesce("expense", zero)).cast("decimal(38,2)"))


def revenue_vs_expense(gold: DataFrame) -> DataFrame:
    """Revenue against expense per funding source, matched NULL-safely.

    One row per source in either ledger; a missing side is NULL, and the
    balance takes NULL as 0.  A single conditional aggregation replaces the
    full outer join: one shuffle on the source key and no join at all.
    """
    zero = F.lit(0).cast(TOTAL_TYPE)
    out = gold.groupBy("funding_source").agg(
        F.max(F.when(F.col("ledger") == REVENUE, F.col("total"))).alias("revenue"),
        F.max(F.when(F.col("ledger") == EXPENSE, F.col("total"))).alias("expense"),
    )
    return out.withColumn(
        "balance", (F.coalesce("revenue", zero) - F.coalesce("expense", zero)).cast("decimal(29,2)"))


def reversal_totals(silver: DataFrame) -> DataFrame:
    """Per ledger and source, the count and sum of negative amounts."""
    negative = silver.where(F.col("amount") < 0)
    return negative.groupBy("ledger", "funding_source").agg(
        F.count(F.lit(1)).alias("reversals"),
        F.sum("amount").cast(TOTAL_TYPE).alias("total"))


def item_totals(silver: DataFrame) -> DataFrame:
    """Per ledger, source and item: silver lines and their total."""
    return silver.groupBy("ledger", "funding_source", "item").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("amount").cast(TOTAL_TYPE).alias("total"))
