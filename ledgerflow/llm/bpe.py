"""BPE encoding by forced boundaries, and decoding.

The tokenizer files handled here lower-case a text, cut it into words and merge
each word's bytes, the last one marked as a word's end.  A merge can only join
two bytes that stand side by side inside some vocabulary token.  A byte pair
that occurs inside no token is therefore a certain cut: the fragments on both
sides encode independently, and their ids are concatenated.  The pair of two
words' bytes across white space is such a cut as well, so words are fragments.

Fragments repeat far more often than texts; each worker encodes a fragment once
and keeps its ids.  Ids are packed as little-endian unsigned 32-bit integers,
the form in which training shards hold them.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import digest, prepare_workers
from ledgerflow.llm.tokenizers_io import (
    byte_alphabet, is_settled, load_tokenizer, read_tokenizer_file)

#: How word-end BPE tokenizers of this family cut a normalised text into words.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

#: A worker's cache starts anew beyond this many words, which bounds its memory.
CACHE_ENTRIES = 1_000_000


def inner_pairs(vocabulary: dict[str, int], word_end: str) -> frozenset[tuple[str, str]]:
    """Pairs of neighbouring bytes that occur inside at least one token."""
    pairs: set[tuple[str, str]] = set()
    for token in vocabulary:
        shown = token.removesuffix(word_end)
        pairs.update(zip(shown, shown[1:]))
    return frozenset(pairs)


class FragmentEncoder:
    """Encodes texts; lives in one Python worker."""

    def __init__(self, source: str):
        self.tokenizer = load_tokenizer(source)
        from tokenizers import Tokenizer, models, pre_tokenizers

        model = json.loads(source)["model"]
        self.word_end = model["end_of_word_suffix"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        vocabulary = model["vocab"]
        self.final = Tokenizer(models.BPE(vocabulary, merges, end_of_word_suffix=self.word_end))
        self.inner = Tokenizer(models.BPE(vocabulary, merges))
        self.inside = inner_pairs(vocabulary, self.word_end)
        self.shown = dict(enumerate(byte_alphabet()))
        rules = json.loads(source)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        from tokenizers import Regex

        self.splitter = pre_tokenizers.Split(Regex(rules), "removed", invert=True)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.ids: dict[str, bytes] = {}

    def words(self, text: str) -> list[str]:
        if is_settled(text):
            return WORD.findall(unicodedata.normalize("NFC", text).lower())
        normal = self.tokenizer.normalizer.normalize_str(text)
        return [word for word, _ in self.splitter.pre_tokenize_str(normal)]

    def fragments(self, word: str) -> list[str]:
        """A word's bytes in the tokenizer's alphabet, cut at every forced boundary."""
        shown = word.encode().decode("latin-1").translate(self.shown)
        cuts = [i for i, pair in enumerate(zip(shown, shown[1:]), 1) if pair not in self.inside]
        return [shown[a:b] for a, b in zip([0, *cuts], [*cuts, len(shown)])]

    def learn(self, words: list[str]) -> None:
        """Encode words not seen before, fragment by fragment."""
        cut = [self.fragments(word) for word in words]
        ends = list({parts[-1] for parts in cut})
        inner = list({part for parts in cut for part in parts[:-1]})
        end_ids = self._encoded(self.final, ends)
        inner_ids = self._encoded(self.inner, inner)
        for word, parts in zip(words, cut):
            self.ids[word] = b"".join([*map(inner_ids.__getitem__, parts[:-1]), end_ids[parts[-1]]])

    @staticmethod
    def _encoded(tokenizer, fragments: list[str]) -> dict[str, bytes]:
        found = tokenizer.encode_batch_fast(fragments, add_special_tokens=False)
        return {f: packed(e.ids) for f, e in zip(fragments, found)}

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.added):
            return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        words = self.words(text)
        missing = list(set(words).difference(self.ids))
        if missing:
            if len(self.ids) + len(missing) > CACHE_ENTRIES:
                self.ids = {}
                missing = list(set(words))
            self.learn(missing)
        return b"".join(map(self.ids.__getitem__, words))


class Decoder:
    """Turns packed ids back into text; holds nothing but the tokens' strings."""

    def __init__(self, source: str):
        vocabulary = load_tokenizer(source).get_vocab(with_added_tokens=True)
        self.text_of = {i: token for token, i in vocabulary.items()}

    def decode(self, ids: bytes) -> str:
        """Tokens joined by spaces, as the library writes them for a file without a decoder."""
        return " ".join(map(self.text_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def packed(ids: list[int]) -> bytes:
    return np.asarray(ids, "<u4").tobytes()


#: Encoders and decoders by kind and tokenizer, kept while the Python worker lives.
_kept: dict[tuple[type, str], FragmentEncoder | Decoder] = {}


def _worker_side(kind: type, key: str, shared):
    if (kind, key) not in _kept:
        _kept[kind, key] = kind(shared.value)
    return _kept[kind, key]


class BpeCodec:
    """Columns that encode texts to packed ids and decode them again.

    NULL texts encode like the empty text, to no ids; no ids decode to the
    empty text.  No special tokens are added, and none is left out in decoding.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        prepare_workers(spark)
        source = read_tokenizer_file(tokenizer_file)
        self.key = digest(source.encode())
        self.shared = spark.sparkContext.broadcast(source)

    def encode(self, text: Column) -> Column:
        key, shared = self.key, self.shared

        @F.pandas_udf("binary")
        def bpe_encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            encoder = _worker_side(FragmentEncoder, key, shared)
            for texts in batches:
                yield pd.Series([encoder.encode(t) if t else b"" for t in texts], dtype=object)

        return bpe_encode(text)

    def decode(self, ids: Column) -> Column:
        key, shared = self.key, self.shared

        @F.pandas_udf("string")
        def bpe_decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            decoder = _worker_side(Decoder, key, shared)
            for packed_ids in batches:
                yield pd.Series([decoder.decode(i) if i else "" for i in packed_ids], dtype=object)

        return bpe_decode(ids)


def token_total(ids: str) -> Column:
    """Number of ids in a packed column."""
    return (F.octet_length(ids) / 4).cast("long")
