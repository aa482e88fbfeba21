"""Matching ledger source texts to the funding-source catalog.

The catalog (``funding_sources``) has one row per source code and does not
grow with the ledgers; joins against it are left to Spark, which plans a
broadcast from the table's measured size and falls back to a shuffle join
when the side is too large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.codes import catalog_code, source_code_key
from ledgerflow.functions.text import clean_text
from ledgerflow.ledgers import TOTAL_TYPE
from ledgerflow.operators.totals import gold_totals


def keyed_catalog(catalog: DataFrame) -> DataFrame:
    return catalog.select(catalog_code("source_code").alias("code_key"),
                          "source_code", "category")


def with_catalog(df: DataFrame, catalog: DataFrame, text_col: str = "funding_source") -> DataFrame:
    """Add ``source_code`` and ``category`` of the catalog entry a text refers to.

    Rows are matched by the code their text starts with.  Only the catalog
    moves while it is small enough to broadcast, so no source text, however
    common, gathers its lines in one task.
    """
    keyed = df.withColumn("code_key", source_code_key(text_col))
    return keyed.join(keyed_catalog(catalog), "code_key", "left").drop("code_key")


def canonical_sources(texts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every distinct non-NULL raw source text with its catalog code (or NULL)."""
    distinct = texts.where(F.col("raw_text").isNotNull()).distinct()
    return with_catalog(distinct, catalog, "raw_text").select("raw_text", "source_code")


def unknown_sources(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines per ledger and cleaned source text that is given but matches no catalog entry.

    Lines are counted per cleaned text first, so only one row per distinct
    text meets the catalog.
    """
    counted = (lines.select("ledger", clean_text("funding_source").alias("funding_source"))
               .where(F.col("funding_source").isNotNull())
               .groupBy("ledger", "funding_source").agg(F.count(F.lit(1)).alias("lines")))
    matched = with_catalog(counted, catalog)
    return (matched.where(F.col("source_code").isNull())
            .select("ledger", "funding_source", "lines"))


def category_totals(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per ledger and catalog category, the total of silver amounts.

    Silver is summed per source text first (the gold totals), then the far
    smaller gold rows are matched to the catalog and summed per category.
    """
    gold = with_catalog(gold_totals(silver), catalog)
    return gold.groupBy("ledger", "category").agg(F.sum("total").cast(TOTAL_TYPE).alias("total"))


def category_rollup(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Totals at three levels per ledger: category and source code (2), category (1), ledger (0)."""
    gold = with_catalog(gold_totals(silver), catalog)
    rolled = gold.rollup("ledger", "category", "source_code").agg(
        F.sum("total").cast(TOTAL_TYPE).alias("total"),
        F.grouping_id().alias("gid"))
    level = (F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1)
             .when(F.col("gid") == 3, 0))
    return (rolled.where(F.col("gid") != 7)
            .select("ledger", level.cast("int").alias("level"), "category", "source_code", "total"))


def code_totals(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per ledger and catalog code: the catalog's name and category, the number of
    source texts merged, and their total."""
    gold = with_catalog(gold_totals(silver), catalog)
    names = catalog.select("source_code", "name")
    per_code = gold.groupBy("ledger", "source_code", "category").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("total").cast(TOTAL_TYPE).alias("total"))
    return (per_code.join(names, "source_code", "left")
            .select("ledger", "source_code", "name", "category", "spellings", "total"))


def code_revenue_vs_expense(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Revenue against expense per catalog code, spelling variants merged.

    Texts that match no catalog entry form the NULL code.  A side without
    the code, or with only NULL totals, is NULL; the balance takes NULL as 0.
    """
    per_code = code_totals(silver, catalog)
    zero = F.lit(0).cast(TOTAL_TYPE)
    wide = per_code.groupBy("source_code", "name", "category").agg(
        F.max(F.when(F.col("ledger") == "revenue", F.col("total"))).alias("revenue"),
        F.max(F.when(F.col("ledger") == "expense", F.col("total"))).alias("expense"))
    return wide.withColumn(
        "balance", (F.coalesce("revenue", zero) - F.coalesce("expense", zero)).cast("decimal(29,2)"))
