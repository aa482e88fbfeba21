"""How far the sources of each language differ in their words, and by which words.

Terms are runs of letters; a language's vocabulary holds the terms found in
enough of its documents.  A source's share of a term is smoothed and scaled to
a billion, and two shares differ by ``(p - q)**2 // (p + q)``, all in whole
numbers.

Comparing every two sources term by term would repeat the same sum for the many
terms that occur equally often.  The vocabulary is therefore ordered by how
often each source has a term, so that equal counts lie together, and each
source becomes a column of runs.  Two columns are compared once per stretch in
which neither changes, and the difference is multiplied by the stretch's length.
The ordered vocabulary is cut into blocks whose sums Spark adds up.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored

#: Every byte that is not part of a term becomes a blank, and A-Z lower case.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()
#: Terms that a task counts before it hands the counts on.
HELD = 400_000
#: Rows of the ordered vocabulary in a block.
BLOCK = 20_000
#: What all smoothed shares of a source add up to, about.
SCALE = 1_000_000_000


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms with their occurrences and documents, per language and source."""
    words, docs = defaultdict(Counter), defaultdict(Counter)

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in words.items():
            terms = list(found)
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                pa.array(terms, pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64()),
                pa.array(map(docs[lang, source].__getitem__, terms), pa.int64())], ["lang", "source", "term", "n", "docs"])
        words.clear()
        docs.clear()

    for batch in batches:
        columns = [batch.column("lang").to_pylist(), batch.column("source").to_pylist(),
                   batch.column("text").cast(pa.binary()).to_pylist()]
        for lang, source, text in zip(*columns):
            terms = text.translate(_LETTERS).split()
            words[lang, source].update(terms)
            docs[lang, source].update(set(terms))
        if sum(map(len, words.values())) > HELD:
            yield from rows()
    yield from rows()


def _gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """How far shares differ."""
    return (p - q) ** 2 // (p + q)


def _runs(column: np.ndarray) -> np.ndarray:
    """Where the runs of equal values start."""
    return np.flatnonzero(np.concatenate([[True], column[1:] != column[:-1]])) if len(column) else np.zeros(0, int)


def _compared(block: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """The differences of all pairs of sources of a language over one block of its ordered vocabulary."""
    n, width = len(block), block["terms"].to_numpy(np.int64)
    whole = {s.source: s.total + 2 * s.vocabulary for s in sources.itertuples()}
    shares = {name: np.full(n, 1 + SCALE * 2 // size if n else 0) for name, size in whole.items()}
    for at, counts in enumerate(block["counts"]):
        for found in counts:
            shares[found["source"]][at] = 1 + SCALE * (found["n"] + 2) // whole[found["source"]]
    starts = {name: _runs(column) for name, column in shares.items()}
    ends = np.concatenate([[0], width.cumsum()])
    out = []
    for a, b in combinations(shares, 2):
        both = np.union1d(starts[a], starts[b])  # neither column changes between two of these
        length = np.diff(ends[np.append(both, n)])
        value = int((_gap(shares[a][both], shares[b][both]) * length).sum())
        out += [(a, b, value), (b, a, value)]
    return pd.DataFrame(out, columns=["source", "item", "value"]).assign(lang=sources["lang"].iloc[0])


def audit(spark: SparkSession, docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare the sources of each language: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Part ``pair`` sets a source against each other source of its language
    (``item``).  Part ``term`` names up to ``top`` terms that a source uses more
    than its language does.  Ranks start from 1 with the greatest value; of
    equal values the smaller item comes first.

    A NULL text, language or source counts as empty text.  A language without
    any term in ``min_docs`` documents has pairs of value 0 and no terms.  Other
    columns are not looked at; repeated rows are documents of their own.
    """
    own = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counted = own.mapInArrow(_counted, "lang string, source string, term string, n long, docs long")
    per_source = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    counts = F.collect_list(F.struct("source", "n"))  # at most one for each source
    terms = stored(spark, per_source.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.array_sort(counts).alias("counts"))
        .where(F.col("docs") >= min_docs).drop("docs"), "terms")

    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    uses = terms.select("lang", "term", F.col("n").alias("lang_n"), F.inline("counts"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    zero = F.lit(0).cast("long")
    sources = stored(spark, own.select("lang", "source").distinct().join(langs, "lang", "left")
                     .join(totals, ["lang", "source"], "left")
                     .withColumns({c: F.coalesce(c, zero) for c in ("terms", "lang_total", "total")}), "sources")
    return _pairs(spark, terms, sources).unionByName(_terms(uses, sources, top))


def _ranked(found: DataFrame, part: str) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return found.select("lang", "source", F.lit(part).alias("part"), "item", "value", place.alias("rank"))


def _pairs(spark: SparkSession, terms: DataFrame, sources: DataFrame) -> DataFrame:
    """Every two sources of a language, compared over its ordered vocabulary."""
    # Terms that each source has equally often are one row with their number.
    alike = stored(spark, terms.groupBy("lang", "counts").agg(F.count("*").alias("terms")), "equal-counts")
    blocks = alike.count() // BLOCK + 1
    ordered = stored(spark, alike.repartitionByRange(blocks, "lang", "counts").sortWithinPartitions("lang", "counts")
                     .withColumn("block", F.spark_partition_id()), "ordered-terms")
    # Block -1 has no terms; with it every language has a block.
    own = sources.select("lang", "source", "total", F.col("terms").alias("vocabulary"))
    used = ordered.select("lang", "block").union(own.select("lang", F.lit(-1))).distinct()
    beside = used.join(own, "lang").toDF("of", "part", *own.columns[1:]).withColumn("lang", F.col("of"))

    def compared(block: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
        return _compared(block.sort_values("at"), sources)

    found = (ordered.withColumn("at", F.monotonically_increasing_id()).groupBy("lang", "block")
             .cogroup(beside.groupBy("of", "part"))
             .applyInPandas(compared, "source string, item string, value long, lang string"))
    return _ranked(found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), "pair")


def _terms(uses: DataFrame, sources: DataFrame, top: int) -> DataFrame:
    """The terms that each source uses more than its language."""
    def share(n: str, total: str) -> Column:
        scaled = (F.col(n) + 2).cast("decimal(28,0)") * SCALE
        return 1 + F.call_function("div", scaled, (F.col(total) + 2 * F.col("terms")).cast("decimal(28,0)"))

    p, q = F.col("p"), F.col("q")
    found = (uses.join(sources, ["lang", "source"]).withColumns({"p": share("n", "total"), "q": share("lang_n", "lang_total")})
             .where(p > q).select("lang", "source", F.col("term").alias("item"),
                                  F.call_function("div", (p - q) * (p - q), p + q).alias("value")))
    return _ranked(found, "term").where(F.col("rank") <= top)
