"""Operators over delivered exports (``budget_exports``) and their lines.

Export metadata is one row per delivered file, far smaller than the lines.
Per-export line statistics are computed with aggregations keyed by
``export_id`` so that Spark combines them map-side before any shuffle; a
single export that holds a large share of the lines therefore never lands
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import parse_amount
from ledgerflow.functions.fingerprint import exact_long_sum, row_digest
from ledgerflow.functions.headers import header_is_valid, revenue_as_of
from ledgerflow.functions.text import clean_text
from ledgerflow.ledgers import REVENUE, TOTAL_TYPE
from ledgerflow.sources.landing import RAW_TEXT_COLUMNS

def micros_since_epoch(ts: Column) -> Column:
    """Microseconds since 1970 of a zone-free timestamp, independent of the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts)


def latest_exports(exports: DataFrame) -> DataFrame:
    """The export that stands for each entity and ledger.

    Greatest ``exported_at`` wins (NULL ranks lowest), then the earliest
    ``received_at``, then the smaller ``export_id``; a re-sent copy therefore
    never replaces the first delivery of the same file.  A ``max`` over an
    ordering struct keeps this a partial aggregation.
    """
    rank = F.struct(
        F.col("exported_at").isNotNull().alias("has_date"),
        F.col("exported_at").alias("exported"),
        (-micros_since_epoch(F.col("received_at"))).alias("received_first"),
        (-F.col("export_id")).alias("smaller_id"),
        F.col("export_id").alias("export_id"),
        F.col("exported_at").alias("exported_at"),
    )
    best = exports.groupBy("ledger", "entity_code").agg(F.max(rank).alias("best"))
    return best.select("ledger", "entity_code", "best.export_id", "best.exported_at")


def late_deliveries(exports: DataFrame, hours: int = 24) -> DataFrame:
    """Exports that landed more than ``hours`` after they were produced."""
    late = exports.where(F.col("exported_at").isNotNull()
                         & (F.col("received_at") > F.col("exported_at") + F.expr(f"INTERVAL {hours} HOURS")))
    return late.select("export_id", "ledger", "entity_code",
                       F.timestamp_diff("SECOND", F.col("exported_at"), F.col("received_at"))
                       .alias("delay_seconds"))


def header_check(exports: DataFrame) -> DataFrame:
    """Whether each export's amount column can be identified from its header."""
    return exports.select("export_id", "ledger", "amount_header",
                          header_is_valid("ledger", "amount_header").alias("ok"))


def revenue_as_of_dates(exports: DataFrame) -> DataFrame:
    """The collected-to-date date of each revenue export, NULL when the header is not valid."""
    return (exports.where(F.col("ledger") == REVENUE)
            .select("export_id", "entity_code", revenue_as_of("amount_header").alias("as_of")))


def line_counts(lines: DataFrame) -> DataFrame:
    """Lines per ledger and export, repeats and empty lines included."""
    return lines.groupBy("ledger", "export_id").agg(F.count(F.lit(1)).alias("actual"))


def line_count_mismatch(exports: DataFrame, lines: DataFrame) -> DataFrame:
    """Exports whose declared line count is missing or differs from the lines delivered."""
    counts = line_counts(lines)
    joined = exports.join(counts, ["ledger", "export_id"], "left")
    actual = F.coalesce(F.col("actual"), F.lit(0).cast("long"))
    return (joined.where(F.col("line_count").isNull() | (F.col("line_count") != actual))
            .select("export_id", "ledger", F.col("line_count").alias("declared"),
                    actual.alias("actual")))


def quality_report(exports: DataFrame, lines: DataFrame) -> DataFrame:
    """Per export: lines, empty, repeated, missing-source and bad-amount lines, and total.

    Lines are first counted per distinct raw row of an export (a partial
    aggregation), then the per-row flags are summed per export.
    """
    per_row = lines.groupBy("ledger", "export_id", *RAW_TEXT_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"))
    cleaned_amount = clean_text("amount")
    value = parse_amount("amount")
    empty = F.coalesce(*[F.col(c) for c in RAW_TEXT_COLUMNS]).isNull()

    def count_if(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("n")).otherwise(F.lit(0)))

    stats = per_row.groupBy("ledger", "export_id").agg(
        F.sum("n").alias("lines"),
        count_if(empty).alias("empty_lines"),
        F.sum(F.col("n") - 1).alias("repeated_lines"),
        count_if(clean_text("funding_source").isNull()).alias("null_source_lines"),
        count_if(cleaned_amount.isNull()).alias("missing_amount_lines"),
        count_if(cleaned_amount.isNotNull() & value.isNull()).alias("bad_amount_lines"),
        F.sum(value * F.col("n")).cast(TOTAL_TYPE).alias("total"),
    )
    zero = F.lit(0).cast("long")
    joined = exports.select("export_id", "ledger").join(stats, ["ledger", "export_id"], "left")
    return joined.select(
        "export_id", "ledger",
        *[F.coalesce(F.col(c).cast("long"), zero).alias(c) for c in
          ("lines", "empty_lines", "repeated_lines", "null_source_lines",
           "missing_amount_lines", "bad_amount_lines")],
        "total")


def line_signatures(lines: DataFrame) -> DataFrame:
    """An order-free signature of each export's lines, as a multiset.

    Two independent row hashes are summed per export together with the line
    count; equal multisets give equal signatures, and different ones collide
    with negligible probability (two 60/64-bit sums must agree at once).
    """
    raw = lines.select(*RAW_TEXT_COLUMNS)
    md5_digest = row_digest(raw)
    xx_digest = F.xxhash64(*[F.coalesce(F.concat(F.lit("v"), F.col(c)), F.lit("N"))
                             for c in RAW_TEXT_COLUMNS])
    return lines.groupBy("ledger", "export_id").agg(
        F.count(F.lit(1)).alias("line_total"),
        exact_long_sum(md5_digest).alias("md5_sum"),
        exact_long_sum(xx_digest).alias("xx_sum"),
    )


def duplicate_deliveries(exports: DataFrame, lines: DataFrame) -> DataFrame:
    """Exports that repeat an earlier delivery of the same entity and ledger line for line.

    Exports are grouped by entity, ledger and line signature; within a group
    every export but the first received (``received_at``, then smaller id)
    is a duplicate of that first one.  Exports without lines match each other.
    """
    sig = line_signatures(lines)
    zero = F.lit(0).cast("decimal(38,0)")
    keyed = (exports.select("export_id", "ledger", "entity_code", "received_at")
             .join(sig, ["ledger", "export_id"], "left")
             .select("export_id", "ledger", "entity_code", "received_at",
                     F.coalesce("line_total", F.lit(0).cast("long")).alias("line_total"),
                     F.coalesce("md5_sum", zero).alias("md5_sum"),
                     F.coalesce("xx_sum", zero).alias("xx_sum")))
    group = ["ledger", "entity_code", "line_total", "md5_sum", "xx_sum"]
    first = keyed.groupBy(*group).agg(
        F.min(F.struct(micros_since_epoch(F.col("received_at")).alias("t"), F.col("export_id").alias("id")))
        .alias("first"))
    return (keyed.join(first, group)
            .where(F.col("export_id") != F.col("first.id"))
            .select("export_id", "ledger", F.col("first.id").alias("duplicate_of")))
