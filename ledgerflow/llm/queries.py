"""The operators applied to a folder of tables; each function takes (spark, root)."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import contamination, divergence, language, personal, pieces, sharding, simhash, suffix_dedup, tokens, urls, vector_codes
from ledgerflow.sources.landing import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint in hexadecimal and the smallest doc_id of its group of near copies."""
    found = simhash.near_duplicates(spark, read_table(spark, root, "documents"), width=3, max_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    counted = tokens.count_tokens(spark, read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether decoding them gives the text back exactly."""
    coded = pieces.encode(spark, read_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return coded.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", "restored")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a quarter of them, chosen by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's predicted language, learned from the labelled documents that are not held out."""
    docs = read_table(spark, root, "documents")
    model = language.train(spark, docs.where(~held_out()))
    return language.identify(spark, docs, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_rejected")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in eight shards of near equal bytes.

    Equal texts stay together unless their bytes exceed an eighth of all.
    """
    dealt = sharding.deal(spark, read_table(spark, root, "documents"), shards=8, law=("size",))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


#: Hosts and paths that the crawl's editors have ruled on.
URL_RULES = [
    urls.Rule("org", "/", urls.ALLOW),
    urls.Rule("example.org", "/es/", urls.BLOCK),
    urls.Rule("example.org", "/en/1", urls.BLOCK),
    urls.Rule("com", "/fr/", urls.ALLOW),
    urls.Rule("com", "/de/", urls.BLOCK),
]


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page's URL: by rule, else by trees that learn from the URLs the rules decide."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    ruled = urls.with_rule(urls.with_host_and_path(pages), URL_RULES)
    model = urls.train(spark, ruled.withColumnRenamed("rule_verdict", "verdict"))
    return urls.judge(pages, URL_RULES, model).select("page_id", "host", "path", "rule", "verdict", "block_score")


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is benchmark text, and a digest of the items it comes from."""
    found = contamination.find_passages(spark, read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["last"] - h["first"])
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats documents before it, and a digest of what is left."""
    found = suffix_dedup.find_repeats(spark, read_table(spark, root, "documents").select("doc_id", "text"))
    n_removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select("doc_id", (F.octet_length("kept") + n_removed).alias("n_bytes"), n_removed.alias("n_removed"),
                        F.size("repeats").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's code of eight parts and its error, alone and summed over its label."""
    embeddings = read_table(spark, root, "embeddings").select("vec_id", "label", "embedding")
    coded, books = vector_codes.compress(spark, embeddings, "vec_id", "embedding")
    per_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(per_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """How far every two sources of a language differ in their words, and each source's ten most typical words."""
    return divergence.audit(spark, read_table(spark, root, "documents"), min_docs=10, top=10)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """How many e-mail addresses, IP addresses, card and phone numbers every document holds, and where.

    ``spans`` also lists the entries that are found by other signs; the digest does without them.
    """
    found = personal.find(read_table(spark, root, "documents").select("doc_id", "text"))
    plain = ("email", "ip", "card", "phone")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number, plain),
        F.sha2(listed(F.filter("personal", lambda s: s["kind"].isin(*plain))), 256).alias("base_sha256"),
        listed(F.col("personal")).alias("spans"))
