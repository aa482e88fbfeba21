"""Turn a documents table into clean, tokenized training text.

``STAGES`` lists the steps in order.  Each takes (spark, docs, root), where
``root`` is the folder of tables, and returns the documents it keeps, with
their columns; the last returns them as token ids.  ``run`` applies all steps,
writing each result before the next step reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import contamination, language, pieces, simhash, suffix_dedup
from ledgerflow.llm.queries import tokenizer_file
from ledgerflow.llm.storage import stored
from ledgerflow.sources.landing import read_table


def _measured(docs: DataFrame) -> DataFrame:
    """``n_chars`` brought in line with a changed text, where the table has it."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def _beside(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a step that keeps other columns, with those out of the way of the names it uses itself."""
    names = {c: f"_other_{i}" if c not in ("doc_id", "text", "lang") else c for i, c in enumerate(docs.columns)}
    return step(docs.withColumnsRenamed(names)).select(*[F.col(names[c]).alias(c) for c in docs.columns])


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters and those unlike every labelled language, if any is labelled."""
    model = language.train(spark, docs)
    return _beside(docs, lambda d: language.identify(spark, d, model).where(~F.col("lang_rejected")))


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return _beside(docs, lambda d: simhash.one_per_group(spark, d, width=3, max_bits=3))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut out passages that an earlier document has."""
    return _measured(_beside(docs, lambda d: suffix_dedup.remove_repeats(spark, d)))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut out passages of the benchmark items."""
    benchmark = read_table(spark, root, "benchmark")
    return _measured(_beside(docs, lambda d: contamination.remove_passages(spark, d, benchmark)))


def tokenized(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether they decode to its text."""
    coded = pieces.encode(spark, docs, tokenizer_file("piece_bpe_32k.model"))
    return coded.select("doc_id", "text", "piece_ids", "restored")


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate removal", without_near_copies),
    ("repeated-passage removal", without_repeated_passages),
    ("benchmark decontamination", without_benchmark_passages),
    ("tokenization", tokenized),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, root), name.replace(" ", "-"))
    return docs
