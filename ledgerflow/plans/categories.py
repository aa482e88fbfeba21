"""Predicting the category of lines whose funding source is missing or unknown."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.catalog import with_catalog
from ledgerflow.operators.classify import fit_categories, predict_categories
from ledgerflow.plans.layers import silver
from ledgerflow.session import scratch_dir
from ledgerflow.sources.landing import read_catalog


def categorised_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows with the category of their catalog entry (NULL when none)."""
    return with_catalog(silver(spark, root), read_catalog(spark, root)).drop("source_code")


def impute_source_category(spark: SparkSession, root: str) -> DataFrame:
    """Categories predicted for silver lines whose source matches no catalog entry.

    Silver is worked out and stored once; training makes many passes over its
    labelled rows, and the prediction reads the others.
    """
    path = scratch_dir(spark, "categorised")
    categorised_silver(spark, root).select("ledger", "export_id", "item", "amount", "category").write.parquet(path)
    rows = spark.read.parquet(path)
    model = fit_categories(rows.where(F.col("category").isNotNull()).select("ledger", "item", "amount", "category"))
    unknown = rows.where(F.col("category").isNull()).select("ledger", "export_id", "item", "amount")
    return predict_categories(model, unknown).select(
        "ledger", "export_id", "item", "amount", "predicted_category")
