"""Approximate profiles of the ledgers, built on Spark's mergeable sketches.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna style
quantile summary behind ``percentile_approx`` are partial aggregates: each
map task builds a small sketch per group and only the sketches shuffle, so
a funding source holding a third of the lines costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch; six standard
# deviations stay inside a 6 percent error.
DISTINCT_RSD = 0.01
# Quantile accuracy: the rank error is at most n / QUANTILE_ACCURACY, a tenth
# of the one-percent rank tolerance the profile promises.
QUANTILE_ACCURACY = 1_000
QUANTILES = (0.5, 0.9, 0.99)


def distinct_items(cleaned: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL items per ledger and source."""
    return cleaned.groupBy("ledger", "funding_source").agg(
        F.approx_count_distinct("item", rsd).cast("double").alias("estimated_items"))


def amount_quantiles(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of amounts per ledger and source."""
    valued = silver.where(F.col("amount").isNotNull())
    q = valued.groupBy("ledger", "funding_source").agg(
        F.percentile_approx(F.col("amount").cast("double"), list(QUANTILES), accuracy).alias("q"))
    return q.select("ledger", "funding_source",
                    *[F.col("q")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))])


def heavy_sources(cleaned: DataFrame, share: float = 0.01) -> DataFrame:
    """Sources holding at least ``share`` of a ledger's lines with a source.

    Counting lines per source is itself a combinable aggregate, cheaper than
    any sketch while the number of distinct source texts stays moderate, and
    its counts are exact, well inside any stated error.
    """
    given = cleaned.where(F.col("funding_source").isNotNull())
    counts = given.groupBy("ledger", "funding_source").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("ledger").agg(F.sum("n").alias("total_lines"))
    return (counts.join(totals, "ledger")
            .where(F.col("n") >= F.lit(share) * F.col("total_lines"))
            .select("ledger", "funding_source", F.col("n").cast("double").alias("estimated_lines")))
