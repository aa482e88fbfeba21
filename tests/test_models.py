"""Category imputation (held-out accuracy) and the year-end forecast (brute force)."""

import datetime
import os
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.operators.classify import fit_categories, predict_categories
from ledgerflow.plans.categories import categorised_silver, impute_source_category
from ledgerflow.plans.forecast import forecast


def test_held_out_accuracy(spark, data_dir):
    rows = categorised_silver(spark, os.path.join(data_dir, "sf0.01"))
    labelled = rows.where(F.col("category").isNotNull() & F.col("item").isNotNull())
    train, test = labelled.randomSplit([0.8, 0.2], seed=11)
    model = fit_categories(train.select("ledger", "item", "amount", "category"))
    scored = predict_categories(model, test)
    accuracy = scored.select(F.avg((F.col("predicted_category") == F.col("category")).cast("double"))).first()[0]
    assert accuracy >= 0.7


def test_predicts_every_uncategorised_row(spark, small_root):
    rows = categorised_silver(spark, small_root)
    out = impute_source_category(spark, small_root)
    assert out.count() == rows.where(F.col("category").isNull()).count()
    categories = {r.category for r in rows.select("category").distinct().collect()} - {None}
    assert {r.predicted_category for r in out.select("predicted_category").distinct().collect()} <= categories


def test_forecast_run_rate(spark):
    silver = spark.createDataFrame(
        [("revenue", 1, "A", "x", Decimal("100.00")), ("revenue", 2, "A", "x", Decimal("200.00")),
         ("revenue", 2, "A", "y", None)],
        "ledger string, export_id long, funding_source string, item string, amount decimal(18,2)")
    exports = spark.createDataFrame(
        [(1, "revenue", "E", "Arrecadado até 31/01/2024", datetime.datetime(2024, 2, 1), datetime.datetime(2024, 2, 1)),
         (2, "revenue", "E", "Arrecadado até 28/02/2024", datetime.datetime(2024, 2, 29), datetime.datetime(2024, 3, 1)),
         # A re-sent copy of the second export is not a second point.
         (3, "revenue", "E", "Arrecadado até 28/02/2024", datetime.datetime(2024, 2, 29), datetime.datetime(2024, 3, 5))],
        "export_id long, ledger string, entity_code string, amount_header string, exported_at timestamp_ntz, "
        "received_at timestamp_ntz")
    row = forecast(silver, exports).first()
    rate = (31 * 100 + 59 * 200) / (31 ** 2 + 59 ** 2)
    assert (row.ledger, row.year, row.funding_source, row.to_date, row.exports_used) == (
        "revenue", 2024, "A", Decimal("200.00"), 2)
    assert abs(float(row.forecast) - rate * 366) < 0.01
    assert str(row.latest_as_of) == "2024-02-28"


def test_items_are_folded_once(spark):
    """Folding an item is costly, so the plan holds it once although several tokens use it."""
    from ledgerflow.operators.classify import ACCENTED, with_tokens
    lines = spark.createDataFrame([("expense", "3.1 - Água - Obras", 5.0)], "ledger string, item string, amount double")
    plan = with_tokens(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(ACCENTED) == 1
