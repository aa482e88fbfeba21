"""Column functions on small rows built here, odd rows included."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import amount_as_double, nan_to_null, normalize_number, parse_amount
from ledgerflow.functions.codes import source_code_key
from ledgerflow.functions.encoding import repair_mojibake
from ledgerflow.functions.text import clean_text


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_clean_text(spark):
    values = ["  a b  ", "\t\x00x\x1f\n", "", "   ", None, " y ", "ok"]
    assert one_column(spark, values, clean_text) == ["a b", "x", None, None, None, " y ", "ok"]


AMOUNTS = [
    ("1.234,56", Decimal("1234.56")),
    ("-1.234,56", Decimal("-1234.56")),
    ("1.234.567.890,12", Decimal("1234567890.12")),
    ("1234,5", Decimal("1234.50")),
    ("1.234", Decimal("1234.00")),
    ("12.34", Decimal("1234.00")),
    (",5", Decimal("0.50")),
    (" 7,50 ", Decimal("7.50")),
    (" 7,50\t", Decimal("7.50")),
    ("1,005", Decimal("1.01")),
    ("-0,005", Decimal("-0.01")),
    ("1e3", Decimal("1000.00")),
    ("+5", Decimal("5.00")),
    ("1,2,3", None), ("R$ 10,00", None), ("(10,00)", None), ("10,00-", None), ("", None),
    (None, None), ("NaN", None), ("Infinity", None), ("10f", None), ("n/d", None), ("-", None),
    ("99.999.999.999.999.999,99", None), ("9.999.999.999.999.999,99", Decimal("9999999999999999.99")),
    ("١٢", None), ("1 000,00", None),
]


@pytest.mark.parametrize("text,value", AMOUNTS)
def test_parse_amount(spark, text, value):
    assert one_column(spark, [text], parse_amount) == [value]


def test_normalize_number(spark):
    values = ["1.234,56", "1234.56", "1,2,3", "R$ 1.000,00", None]
    assert one_column(spark, values, normalize_number) == ["1234.56", "123456", "1.2.3", "R$ 1000.00", None]


def test_nan_to_null(spark):
    got = one_column(spark, ["NaN", "1,0", None, "Infinity", "abc", " -Infinity "],
                     lambda c: nan_to_null(amount_as_double(c)))
    assert got == [None, 1.0, None, float("inf"), None, float("-inf")]


def test_source_code_key(spark):
    values = ["0100 - Recursos", "100-Recursos", "  100 - x", "abc", None, "000 - zero",
              "  ", "007", "100 - 200"]
    assert one_column(spark, values, source_code_key) == ["100", "100", "100", None, None, "0",
                                                          None, "7", "100"]


def test_padded_and_zero_source_codes(spark):
    values = [" \t 00100", "\x001 ", "\xa0 08", "0", "00a", "a1", "", "\n7", "12\n3", "-1"]
    assert one_column(spark, values, source_code_key) == ["100", "1", "8", "0", "0", None, None, "7", "12", None]


def test_amount_text_is_rewritten_once(spark):
    """The separators are most of the cost of reading an amount."""
    plan = spark.createDataFrame([], "a string").select(parse_amount("a").alias("n"))._jdf.queryExecution().analyzed().toString()
    assert plan.count("translate(") == 1


def _python_repair(text):
    if any(ord(ch) > 0xFF for ch in text):
        return None
    try:
        fixed = bytes(ord(ch) for ch in text).decode("utf-8")
    except UnicodeDecodeError:
        return None
    return fixed if fixed != text else None


def test_repair_mojibake_matches_python(spark):
    # Mis-encoded and correct spellings, made up for the test.
    samples = ["Recursos OrdinÃ¡rios", "Recursos Ordinários", "ASCII only", "EducaÃ§Ã£o",
               "Ã", "Ã§Ã", "Saúde", "naïve", "â‚¬", "â\u0082¬", "中文",
               "ð\u009f\u0098\u0080", "í \u0080"]
    got = one_column(spark, samples, repair_mojibake)
    assert got == [_python_repair(s) for s in samples]
    again = one_column(spark, [g for g in got if g], repair_mojibake)
    assert again == [None] * len(again)


def test_mojibake_of_any_length_and_ending(spark):
    long = "Ã§" * 50_000
    rows = [("ação\u0085",), (long,), ("x" * 100_000,)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(repair_mojibake("t")).collect()]
    assert got == [None, "ç" * 50_000, None]
