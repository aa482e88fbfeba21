"""The distributed preceding-row operator against a plain window."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerflow.operators.sequence import with_position, with_previous


def plain(df):
    w = Window.partitionBy("k").orderBy("t")
    return df.withColumn("previous_t", F.lag("t").over(w)).withColumn("previous_v", F.lag("v").over(w))


def bag(df):
    return sorted(map(tuple, df.select("k", "t", "v", "previous_t", "previous_v").collect()), key=repr)


def test_hot_key_spans_slices(spark):
    # One key holds most rows, so it is cut into several slices.
    rows = [("hot", t, f"v{t}") for t in range(200)] + [("a", 1, "x"), ("a", 5, "y"), (None, 3, "n"), (None, 4, "m")]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    got = with_previous(df, "k", "t", ["t", "v"], slices=6)
    assert bag(got) == bag(plain(df))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 10_000)),
                min_size=0, max_size=80, unique_by=lambda r: (r[0], r[1])),
       st.integers(1, 9))
def test_matches_window(spark, rows, slices):
    df = spark.createDataFrame([(k, t, f"v{t}") for k, t in rows], "k string, t int, v string")
    assert bag(with_previous(df, "k", "t", ["t", "v"], slices=slices)) == bag(plain(df))


def test_positions_and_running_sums(spark):
    rows = [("hot" if i % 5 else "b", i * 7919 % 1000, i) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, t int, v long")
    order = [F.col("t").desc(), F.col("v").asc()]
    w = Window.partitionBy("k").orderBy(*order)
    expected = df.select("k", "t", "v", F.row_number().over(w), F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    got = with_position(df, "k", order, "v", slices=7).select("k", "t", "v", "position", F.col("running").cast("long"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_many_rows_when_later_steps_drop_columns(spark):
    """With this many rows the sampled slice bounds would differ between two computations."""
    df = spark.range(400_000).select((F.col("id") % 3).cast("string").alias("k"), (F.col("id") * 7 % 400_009).cast("int").alias("t"),
                                     F.col("id").cast("string").alias("v"))
    gaps = with_previous(df, "k", "t", ["t"], slices=16).select("k", (F.col("t") - F.col("previous_t")).alias("gap"))
    w = Window.partitionBy("k").orderBy("t")
    plain_gaps = df.select("k", (F.col("t") - F.lag("t").over(w)).alias("gap"))
    total = lambda g: sorted(map(tuple, g.groupBy("k").agg(F.count("gap"), F.sum("gap"), F.max("gap")).collect()))
    assert total(gaps) == total(plain_gaps)
