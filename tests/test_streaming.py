"""Streaming jobs and incremental ingest on small export files built here."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.cleaning import bronze_rows, silver_rows
from ledgerflow.operators.totals import gold_totals
from ledgerflow.plans.incremental import ingest_new_exports, read_bronze_store
from ledgerflow.streaming import jobs
from ledgerflow.streaming.sources import EXPORT_SCHEMA, LINE_SCHEMA, export_stream, line_stream

# Lines of three small exports, made up for the test: a repeated line, an empty
# line, a bad amount and a NULL source.
EXPORTS = {
    ("revenue", 1): [("001 - A", "x", "1.000,00", None), ("001 - A", "x", "1.000,00", None),
                     (None, None, None, None), (" 002 - B ", "y", "n/d", "note")],
    ("revenue", 2): [("001 - A", "x", "1.000,00", None), (None, "z", "5,5", None)],
    ("expense", 3): [("001 - A", "w", "-2,00", None), ("003 - C", "v", "10", "")],
}


def land(spark, folder, keys):
    for ledger, export_id in keys:
        rows = [(*r, export_id) for r in EXPORTS[(ledger, export_id)]]
        df = spark.createDataFrame(rows, LINE_SCHEMA).drop("export_id")
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, ledger, f"export_id={export_id}"))


def all_lines(spark):
    rows = [(ledger, export_id, *r) for (ledger, export_id), lines in EXPORTS.items() for r in lines]
    return spark.createDataFrame(rows, "ledger string, export_id long, funding_source string, item string, "
                                       "amount string, extra string")


def bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def folders(tmp_path):
    return {name: str(tmp_path / name) for name in ("landing", "out", "checkpoint")}


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_bronze_ingest_resumes_without_repeats(spark, folders):
    land(spark, folders["landing"], [("revenue", 1), ("expense", 3)])
    run(jobs.start_bronze_ingest(line_stream(spark, folders["landing"], max_files=1),
                                 folders["out"], folders["checkpoint"]))
    land(spark, folders["landing"], [("revenue", 2)])
    run(jobs.start_bronze_ingest(line_stream(spark, folders["landing"], max_files=1),
                                 folders["out"], folders["checkpoint"]))
    got = spark.read.parquet(folders["out"]).select("ledger", "export_id", "funding_source", "item", "amount")
    assert bag(got) == bag(bronze_rows(all_lines(spark)))


def test_source_totals_match_gold(spark, folders):
    land(spark, folders["landing"], [("revenue", 1)])
    run(jobs.start_source_totals(line_stream(spark, folders["landing"], max_files=1),
                                 folders["out"], folders["checkpoint"]))
    land(spark, folders["landing"], [("revenue", 2), ("expense", 3)])
    run(jobs.start_source_totals(line_stream(spark, folders["landing"], max_files=1),
                                 folders["out"], folders["checkpoint"]))
    expected = gold_totals(silver_rows(bronze_rows(all_lines(spark))))
    assert bag(jobs.read_source_totals(spark, folders["out"])) == bag(expected)
    totals = {(r.ledger, r.funding_source): r.total for r in expected.collect()}
    assert totals[("revenue", "001 - A")] == Decimal("2000.00")
    assert totals[("revenue", "002 - B")] is None


def test_incremental_ingest_after_a_stop(spark, tmp_path):
    store = str(tmp_path / "store")
    exports = spark.createDataFrame([(ledger, export_id) for ledger, export_id in EXPORTS],
                                    "ledger string, export_id long")
    lines = all_lines(spark)
    ingest_new_exports(spark, exports.where(F.col("export_id") == 1), lines, store)
    ingest_new_exports(spark, exports, lines, store, stop_after_lines=True)
    assert bag(read_bronze_store(spark, store)) == bag(bronze_rows(lines.where(F.col("export_id") == 1)))
    ingest_new_exports(spark, exports, lines, store)
    ingest_new_exports(spark, exports, lines, store)
    assert bag(read_bronze_store(spark, store)) == bag(bronze_rows(lines))


def land_exports(spark, folder, rows):
    df = spark.createDataFrame(rows, EXPORT_SCHEMA)
    df.coalesce(1).write.mode("append").parquet(os.path.join(folder, "exports"))
    return df


def export_row(export_id, ledger, exported, received):
    import datetime as dt
    parse = dt.datetime.fromisoformat
    return (export_id, ledger, "E", f"f{export_id}.csv", "Liquidado", "ISO-8859-1",
            parse(exported) if exported else None, parse(received), 0)


# Export records made up for the test: one on time, one landing a day late (still on
# time), one landing after the two-day grace period, one without an export date.
EXPORT_ROWS = [
    export_row(1, "revenue", "2024-03-01 10:00:00", "2024-03-01 11:00:00"),
    export_row(2, "revenue", "2024-03-01 12:00:00", "2024-03-03 23:59:59"),
    export_row(3, "expense", "2024-03-01 08:00:00", "2024-03-04 00:00:01"),
    export_row(4, "revenue", None, "2024-03-02 09:00:00"),
]


def test_daily_arrivals_and_on_time_totals(spark, folders):
    """The records of two exports land only after the streams have read their lines."""
    land(spark, folders["landing"], [("revenue", 1), ("revenue", 2), ("expense", 3)])
    for part in (EXPORT_ROWS[:2], EXPORT_ROWS[2:]):
        land_exports(spark, folders["landing"], part)
        for name, start in (("arrivals", jobs.start_daily_arrivals), ("on_time", jobs.start_on_time_totals)):
            run(start(export_stream(spark, folders["landing"]), line_stream(spark, folders["landing"]),
                      f"{folders['out']}/{name}", f"{folders['checkpoint']}/{name}"))
    arrivals = {(r.ledger, str(r.window_start)): (r.exports, r.lines)
                for r in jobs.read_latest(spark, folders["out"] + "/arrivals", jobs.ARRIVALS_SCHEMA).collect()}
    assert arrivals == {("revenue", "2024-03-01 00:00:00"): (1, 4), ("revenue", "2024-03-03 00:00:00"): (1, 2),
                        ("expense", "2024-03-04 00:00:00"): (1, 2), ("revenue", "2024-03-02 00:00:00"): (1, 0)}
    days = {(r.ledger, str(r.day)): (r.on_time_exports, r.late_exports, r.lines, r.total)
            for r in jobs.read_latest(spark, folders["out"] + "/on_time", jobs.ON_TIME_SCHEMA).collect()}
    assert days == {("revenue", "2024-03-01"): (2, 0, 6, Decimal("3005.50")),
                    ("expense", "2024-03-01"): (0, 1, 0, None)}


def test_old_files_and_exports_split_over_batches(spark, folders):
    """A file dated 30 days back still counts, and a line repeated in it counts once for its export."""
    import time
    land(spark, folders["landing"], [("revenue", 1)])
    start = lambda: run(jobs.start_source_totals(line_stream(spark, folders["landing"], max_files=1),
                                                 folders["out"], folders["checkpoint"]))
    start()
    again = os.path.join(folders["landing"], "revenue", "export_id=1", "again.parquet")
    extra = [("001 - A", "x", "1.000,00", None), ("001 - A", "new", "7,00", None)]
    spark.createDataFrame(extra, "funding_source string, item string, amount string, extra string").toPandas().to_parquet(again)
    then = time.time() - 30 * 86400
    os.utime(again, (then, then))
    start()
    totals = {(r.ledger, r.funding_source): r.total for r in jobs.read_source_totals(spark, folders["out"]).collect()}
    assert totals[("revenue", "001 - A")] == Decimal("1007.00")


def land_many(spark, folder, n=40):
    rows = [(f"00{i % 3} - A", "x", "1,00", None, i) for i in range(n)]
    spark.createDataFrame(rows, LINE_SCHEMA).write.partitionBy("export_id").parquet(os.path.join(folder, "revenue"))


def batches(checkpoint):
    return [name for name in os.listdir(os.path.join(checkpoint, "commits")) if not name.startswith(".")]


def test_many_small_files_make_one_batch(spark, folders):
    """Batches are cut by bytes, so 40 landed exports cost one batch."""
    land_many(spark, folders["landing"])
    run(jobs.start_bronze_ingest(line_stream(spark, folders["landing"]), folders["out"], folders["checkpoint"]))
    assert batches(folders["checkpoint"]) == ["0"]
    assert spark.read.parquet(folders["out"]).count() == 40


def test_arrivals_of_many_exports_make_one_batch(spark, folders):
    land_many(spark, folders["landing"])
    rows = [export_row(i, "revenue", "2024-03-01 10:00:00", "2024-03-01 11:00:00") for i in range(40)]
    spark.createDataFrame(rows, EXPORT_SCHEMA).repartition(40).write.parquet(os.path.join(folders["landing"], "exports"))
    run(jobs.start_daily_arrivals(export_stream(spark, folders["landing"]), line_stream(spark, folders["landing"]),
                                  folders["out"], folders["checkpoint"]))
    assert batches(folders["checkpoint"]) == ["0"]
    day, = jobs.read_latest(spark, folders["out"], jobs.ARRIVALS_SCHEMA).collect()
    assert (day.exports, day.lines) == (40, 40)


def test_on_time_totals_of_many_exports_make_one_batch(spark, folders):
    land_many(spark, folders["landing"])
    rows = [export_row(i, "revenue", "2024-03-01 10:00:00", f"2024-03-0{1 + i % 5} 11:00:00") for i in range(40)]
    spark.createDataFrame(rows, EXPORT_SCHEMA).repartition(40).write.parquet(os.path.join(folders["landing"], "exports"))
    run(jobs.start_on_time_totals(export_stream(spark, folders["landing"]), line_stream(spark, folders["landing"]),
                                  folders["out"], folders["checkpoint"]))
    assert batches(folders["checkpoint"]) == ["0"]
    day, = jobs.read_latest(spark, folders["out"], jobs.ON_TIME_SCHEMA).collect()
    assert (day.on_time_exports, day.late_exports, day.lines, day.total) == (24, 16, 24, 24)


def test_source_totals_keep_no_rows_in_memory(spark, folders):
    land_many(spark, folders["landing"])
    query = jobs.start_source_totals(line_stream(spark, folders["landing"]), folders["out"], folders["checkpoint"])
    run(query)
    assert batches(folders["checkpoint"]) == ["0"]
    assert not query.lastProgress["stateOperators"]
    assert sum(r.total for r in jobs.read_source_totals(spark, folders["out"]).collect()) == 40


@pytest.mark.parametrize("start, schema", [(jobs.start_daily_arrivals, jobs.ARRIVALS_SCHEMA),
                                           (jobs.start_on_time_totals, jobs.ON_TIME_SCHEMA)],
                         ids=["arrivals", "on_time"])
def test_exports_are_kept_in_files_not_state_stores(spark, folders, start, schema):
    """Records and lines of the same exports land in several batches and meet in the rows kept between them."""
    land_many(spark, folders["landing"])
    rows = [export_row(i, "revenue", "2024-03-01 10:00:00", "2024-03-01 11:00:00") for i in range(40)]
    for part in range(3):
        (spark.createDataFrame(rows[part::3], EXPORT_SCHEMA).coalesce(1).write.mode("append")
         .parquet(os.path.join(folders["landing"], "exports")))
        query = start(export_stream(spark, folders["landing"]), line_stream(spark, folders["landing"], max_files=20),
                      folders["out"], folders["checkpoint"])
        run(query)
        assert not query.lastProgress["stateOperators"]
    found = jobs.read_latest(spark, folders["out"], schema).collect()
    assert [(r[2], r.lines) for r in found] == [(40, 40)]
