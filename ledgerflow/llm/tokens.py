"""Token counts of whole texts under a byte-level BPE vocabulary.

Byte-level BPE first cuts a text into pre-tokens and then merges inside each.
Most pre-tokens of ordinary text are vocabulary entries that encode alone as
one token.  Which entries do is proved once, by encoding every entry, and such
pre-tokens are then counted by one lookup; only the rest is merged.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: White space as the vocabulary's pre-tokenizer knows it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The split rule of byte-level BPE: English endings, then words, numbers, signs and white space.
PRE_TOKEN = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+"
             rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: Merged pre-tokens that a worker remembers before it starts afresh.
REMEMBERED = 400_000


class TokenCounter:
    """Counts tokens as the vocabulary's own library does, without begin or end tokens.

    ``whole`` lists the vocabulary entries known to encode alone as one token;
    it is worked out when absent.
    """

    def __init__(self, vocabulary: bytes, whole: list[str] | None = None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_buffer(vocabulary)
        special = sorted((t.content for t in self.library.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self.split = regex.compile(PRE_TOKEN).findall
        self.whole = self._prove() if whole is None else whole
        self.known = dict.fromkeys(self.whole, 1)

    def _prove(self) -> list[str]:
        """The vocabulary entries that are a single pre-token and encode alone as one token."""
        size = self.library.get_vocab_size(with_added_tokens=False)
        texts = self.library.decode_batch([[i] for i in range(size)], skip_special_tokens=False)
        texts = [t for t in texts if self.split(t) == [t] and not self.special.search(t)]
        return [t for t, n in zip(texts, self._merged(texts)) if n == 1]

    def _merged(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.library.encode_batch(texts, add_special_tokens=False)]

    def count(self, text: str) -> int:
        """Tokens of a text; a special string inside it is one token, as the library has it."""
        parts = self.special.split(text)
        return len(parts) - 1 + sum(map(self._count_plain, parts))

    def _count_plain(self, text: str) -> int:
        pre_tokens = self.split(text)
        rest = set(pre_tokens).difference(self.known)
        if len(self.known) + len(rest) > len(self.whole) + REMEMBERED:
            self.known = dict.fromkeys(self.whole, 1)
            rest = set(pre_tokens).difference(self.known)
        if rest:
            self.known.update(zip(rest, self._merged(list(rest))))
        return sum(map(self.known.__getitem__, pre_tokens))


_counters: dict[int, TokenCounter] = {}


def count_tokens(spark: SparkSession, docs: DataFrame, vocabulary_file: str, limit: int = 1024) -> DataFrame:
    """The documents with ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) added.

    ``vocabulary_file`` is a byte-level BPE file of the ``tokenizers`` library
    on this machine; its bytes travel with the job.  A NULL text counts as
    empty.  Columns that already have one of the three names are replaced.
    """
    with open(vocabulary_file, "rb") as file:
        vocabulary = file.read()
    shared = spark.sparkContext.broadcast((vocabulary, TokenCounter(vocabulary).whole))
    key = hash(vocabulary)

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if key not in _counters:  # a worker keeps what it has merged for its next task
            _counters.clear()
            _counters[key] = TokenCounter(*shared.value)
        for texts in batches:
            yield texts.map(_counters[key].count).astype("int64")

    text = F.coalesce("text", F.lit(""))
    return docs.withColumns({"n_bytes": F.octet_length(text).cast("long"), "n_tokens": tokens(text)}).withColumn(
        "over_limit", F.col("n_tokens") > limit)
