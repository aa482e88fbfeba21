"""Totals and unusual amounts along the budget classification, such as ``3.3.90.30``, that items start with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.ledgers import TOTAL_TYPE
from ledgerflow.operators.sequence import with_position
from ledgerflow.plans.layers import LAYERS_CTE, silver
from ledgerflow.session import scratch_dir


def classification(item: str) -> Column:
    """The groups of digits, joined by single dots, that a text starts with; NULL when it has none."""
    start = F.substring_index(F.regexp_extract(item, r"^[0-9][0-9.]*", 0), "..", 1)
    return F.nullif(F.rtrim(start, F.lit(".")), F.lit(""))


def classification_totals(spark: SparkSession, root: str) -> DataFrame:
    """Silver lines and their total per ledger at every level of the classification.

    A line counts under its own code and under each broader one.  Lines are
    summed per full code before those are unfolded into their levels.  Items
    without a code form level 0, which with level 1 adds up to the ledger.
    """
    full = silver(spark, root).groupBy("ledger", classification("item").alias("full")).agg(
        F.count("*").alias("lines"), F.sum("amount").cast(TOTAL_TYPE).alias("total"))
    groups = F.split("full", r"\.")
    levels = F.when(F.col("full").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(1), F.size(groups)))
    unfolded = full.withColumn("level", F.explode(levels))
    code = F.when(F.col("level") > 0, F.array_join(F.slice(groups, 1, F.col("level")), "."))
    return unfolded.groupBy("ledger", code.alias("code"), "level").agg(
        F.sum("lines").alias("lines"), F.sum("total").cast(TOTAL_TYPE).alias("total"))


def unusual_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Silver lines whose amount lies far above what is usual for their classification.

    The fence is the usual one for outliers, one and a half times the middle
    half of the amounts above it, on a logarithmic scale, since amounts grow by
    factors.  Equal amounts of a code are counted together and then ranked in
    slices, so a code may hold any share of the lines.  The lines are worked out
    once and stored, since the fences and the result both need them.
    """
    lines = (silver(spark, root).withColumn("code", classification("item"))
             .where(F.col("code").isNotNull() & (F.col("amount") > 0))
             .withColumn("_group", F.concat_ws(":", "ledger", "code")))
    path = scratch_dir(spark, "classified")
    lines.write.parquet(path)
    lines = spark.read.schema(lines.schema).parquet(path)
    amounts = lines.groupBy("_group", "amount").agg(F.count("*").alias("n"))
    ranked = with_position(amounts, "_group", [F.col("amount")], "n")
    sizes = ranked.groupBy("_group").agg(F.sum("n").alias("size"))

    def quartile(i: int) -> Column:
        return F.min(F.when(F.col("running") * 4 >= F.col("size") * i, F.col("amount"))).cast("double").alias(f"_q{i}")

    usual = ranked.join(sizes, "_group").groupBy("_group").agg(*map(quartile, (1, 2, 3)))
    amount = F.col("amount").cast("double")
    return lines.join(usual, "_group").where(amount / F.col("_q3") > F.pow(F.col("_q3") / F.col("_q1"), 1.5)).select(
        "ledger", "code", "export_id", "funding_source", "item", "amount", (amount / F.col("_q2")).alias("times_usual"))


# Reference SQL (DuckDB) for the queries above.
CLASSIFICATION_TOTALS_SQL = (
    f"WITH {LAYERS_CTE}, p AS (SELECT ledger, amount, string_split(nullif(regexp_extract(item, "
    r"'^[0-9]+(\.[0-9]+)*'), ''), '.') AS parts FROM silver), "
    "u AS (SELECT ledger, amount, parts, unnest(CASE WHEN parts IS NULL THEN [0] ELSE range(1, len(parts) + 1) END) "
    "AS level FROM p) "
    "SELECT ledger, CASE WHEN level > 0 THEN array_to_string(parts[1:level], '.') END AS code, "
    "CAST(level AS INTEGER) AS level, COUNT(*) AS lines, CAST(SUM(amount) AS DECIMAL(28,2)) AS total "
    "FROM u GROUP BY ALL")

UNUSUAL_AMOUNTS_SQL = (
    f"WITH {LAYERS_CTE}, p AS (SELECT *, nullif(regexp_extract(item, '^[0-9]+(\\.[0-9]+)*'), '') AS code FROM silver), "
    "o AS (SELECT *, row_number() OVER (PARTITION BY ledger, code ORDER BY amount) AS place, "
    "COUNT(*) OVER (PARTITION BY ledger, code) AS n FROM p WHERE code IS NOT NULL AND amount > 0), "
    "q AS (SELECT ledger, code, " + ", ".join(
        f"CAST(MAX(amount) FILTER (WHERE place = (n * {i} + 3) // 4) AS DOUBLE) AS q{i}" for i in (1, 2, 3))
    + " FROM o GROUP BY ledger, code) "
    "SELECT ledger, code, export_id, funding_source, item, amount, CAST(amount AS DOUBLE) / q2 AS times_usual "
    "FROM o JOIN q USING (ledger, code) WHERE CAST(amount AS DOUBLE) / q3 > pow(q3 / q1, 1.5)")
