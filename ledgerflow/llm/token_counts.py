"""Token counts of whole texts, looked up piece by piece in two tiers.

A byte-level BPE tokenizer first cuts a text into pre-tokens (words, numbers,
punctuation, white space) and encodes each alone, so a text's token count is the
sum of its pre-tokens' lengths.  Every task looks lengths up in

1. a compact table of frequent pre-tokens, broadcast once.  It is built from
   the tokenizer's own vocabulary, whose entries are the pieces most frequent
   where it was trained, so its size is bounded by the vocabulary;
2. the worker's own cache, where the pre-tokens missing from the table are
   encoded once by the tokenizer library.

Nothing but the counts leaves the task: no pre-token is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import digest, prepare_workers, whole_text
from ledgerflow.llm.tokenizers_io import (
    byte_alphabet, is_settled, load_tokenizer, read_tokenizer_file)

#: How byte-level BPE tokenizers of this family cut a text into pre-tokens.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: A worker's cache starts anew beyond this many pre-tokens, which bounds its memory.
CACHE_ENTRIES = 1_000_000


def frequent_lengths(source: str) -> dict[str, int]:
    """Token counts of the vocabulary entries that are whole pre-tokens."""
    tokenizer = load_tokenizer(source)
    byte_of = {shown: b for b, shown in enumerate(byte_alphabet())}
    words = []
    for entry in tokenizer.get_vocab(with_added_tokens=False):
        try:
            word = bytes(byte_of[c] for c in entry).decode()
        except (KeyError, UnicodeDecodeError):
            continue
        if PRE_TOKEN.fullmatch(word) and is_settled(word):
            words.append(word)
    return {w: len(e) for w, e in zip(words, tokenizer.encode_batch(words, add_special_tokens=False))}


class TokenCounter:
    """Counts tokens of texts; lives in one Python worker."""

    def __init__(self, source: str, frequent: dict[str, int]):
        self.tokenizer = load_tokenizer(source)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.frequent = frequent
        self.lengths = dict(frequent)

    def pieces(self, text: str) -> list[str]:
        if is_settled(text):
            return PRE_TOKEN.findall(text)
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def count(self, text: str) -> int:
        if any(token in text for token in self.added):
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        pieces = self.pieces(text)
        missing = list(set(pieces).difference(self.lengths))
        if missing:
            if len(self.lengths) + len(missing) > CACHE_ENTRIES:
                self.lengths = dict(self.frequent)
                missing = list(set(pieces).difference(self.lengths))
            found = self.tokenizer.encode_batch_fast(missing, add_special_tokens=False)
            self.lengths.update(zip(missing, map(len, found)))
        return sum(map(self.lengths.__getitem__, pieces))


#: One counter per tokenizer, kept while the Python worker lives.
_counters: dict[str, TokenCounter] = {}


def token_count(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """Number of tokens of ``text`` as the tokenizer library counts them.

    No begin or end tokens are added; special strings inside a text count as
    the library's default has it.  NULL and the empty text have 0 tokens.
    """
    prepare_workers(spark)
    source = read_tokenizer_file(tokenizer_file)
    key = digest(source.encode())
    shared = spark.sparkContext.broadcast((source, frequent_lengths(source)))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if key not in _counters:
            _counters[key] = TokenCounter(*shared.value)
        counter = _counters[key]
        for texts in batches:
            yield pd.Series([counter.count(t) if t else 0 for t in texts], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text, and whether it exceeds ``limit`` tokens.

    One row per input row (repeated rows stay repeated), NULL texts count as
    empty; other columns are ignored, whatever their names.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))
    return texts.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        token_count(docs.sparkSession, F.col("text"), tokenizer_file).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
