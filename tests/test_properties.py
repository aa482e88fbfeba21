"""Properties checked on generated rows."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import parse_amount
from ledgerflow.operators.cleaning import silver_rows
from ledgerflow.operators.totals import gold_totals

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

amounts = st.decimals(min_value=Decimal("-9999999999999999.99"), max_value=Decimal("9999999999999999.99"),
                      places=2, allow_nan=False, allow_infinity=False)


def locale_format(d: Decimal) -> str:
    """``1.234.567,89`` style, as the ledgers write amounts."""
    text = f"{abs(d):,.2f}".replace(",", "_").replace(".", ",").replace("_", ".")
    return ("-" if d < 0 else "") + text


@SETTINGS
@given(st.lists(amounts, min_size=1, max_size=60))
def test_format_then_parse_returns_amount(spark, values):
    df = spark.createDataFrame([(locale_format(v), v) for v in values], "text string, value decimal(18,2)")
    bad = df.where(~parse_amount("text").eqNullSafe(F.col("value"))).count()
    assert bad == 0


texts = st.one_of(st.none(), st.sampled_from(["a", " a", "b", "Ç", ""]))
rows = st.lists(st.tuples(st.sampled_from(["revenue", "expense"]), st.integers(1, 3), texts, texts,
                          st.one_of(st.none(), amounts)), min_size=0, max_size=40)
SCHEMA = "ledger string, export_id bigint, funding_source string, item string, amount decimal(18,2)"


@SETTINGS
@given(rows)
def test_silver_is_idempotent(spark, data):
    bronze = spark.createDataFrame(data, SCHEMA)
    once = silver_rows(bronze)
    twice = silver_rows(once)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


@SETTINGS
@given(rows)
def test_group_totals_add_up(spark, data):
    silver = silver_rows(spark.createDataFrame(data, SCHEMA))
    by_ledger = {r.ledger: r.s for r in silver.groupBy("ledger").agg(F.sum("amount").alias("s")).collect()}
    by_gold = {r.ledger: r.s for r in gold_totals(silver).groupBy("ledger").agg(F.sum("total").alias("s")).collect()}
    assert by_ledger == by_gold
