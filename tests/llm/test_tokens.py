"""Token counts and BPE round trips against the tokenizer library itself."""

import hashlib
import sys

import numpy as np
import pytest

from ledgerflow.llm import bpe, queries, token_counts, tokenizers_io

ODD_TEXTS = [
    None, "", " ", "\n\n  x", "a" * 5000, "it's  we'll\tDON'T 12 345", "<|endoftext|> a<|endoftext|>",
    "<|startoftext|>", "naïve élan ΑΣ. ß İ ŉ", "école é", "日本語 テスト 한국어", "😀🧬 \U0001fae8",
    " x y　z", "\x00\x1c\x1f", "a՘b Ᲊ Ɤ", "x'S 'T 're", "᏿ᲊ", "x " * 3000,
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(ODD_TEXTS + ODD_TEXTS[:6])]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def library(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(queries.tokenizer_path(name))


def test_counts_equal_the_library_on_odd_texts(spark, odd_docs):
    tokenizer = library("byte_bpe_50k.json")
    counted = token_counts.count_tokens(odd_docs, queries.tokenizer_path("byte_bpe_50k.json"), 1024)
    found = {r.doc_id: r for r in counted.collect()}
    assert len(found) == odd_docs.count()
    for doc_id, text, _ in odd_docs.collect():
        expected = len(tokenizer.encode(text or "", add_special_tokens=False))
        assert found[doc_id].n_tokens == expected, text
        assert found[doc_id].n_bytes == len((text or "").encode())
        assert found[doc_id].over_limit == (expected > 1024)


def test_counts_equal_the_library_on_documents(spark, sf001):
    tokenizer = library("byte_bpe_50k.json")
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    for row in queries.document_token_counts(spark, sf001).collect():
        assert row.n_tokens == len(tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False))


def expected_digests(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    decoded = tokenizer.decode(ids, skip_special_tokens=False)
    return (len(ids), hashlib.sha256(np.asarray(ids, "<u4").tobytes()).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest())


def test_ids_and_decoded_text_equal_the_library(spark, sf001, odd_docs, tmp_path):
    tokenizer = library("word_bpe_49k.json")
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    for root in (sf001, str(tmp_path)):
        texts = dict(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect())
        rows = queries.document_token_ids(spark, root).collect()
        assert len(rows) == len(texts)
        for doc_id, *digests in rows:
            assert tuple(digests) == expected_digests(tokenizer, texts[doc_id]), texts[doc_id]


def test_forced_boundaries_cut_words_without_changing_ids():
    source = tokenizers_io.read_tokenizer_file(queries.tokenizer_path("word_bpe_49k.json"))
    encoder = bpe.FragmentEncoder(source)
    tokenizer = library("word_bpe_49k.json")
    words = ["ñandú", "ěščř", "漢字かな", "ququqxqz", "zxqjvk", "ααββ", "***", "thinking"]
    assert any(len(encoder.fragments(w)) > 1 for w in words)
    for word in words:
        assert encoder.encode(word) == bpe.packed(tokenizer.encode(word, add_special_tokens=False).ids)


def test_settled_characters_are_cut_alike_by_both_sides():
    counter = token_counts.TokenCounter(
        tokenizers_io.read_tokenizer_file(queries.tokenizer_path("byte_bpe_50k.json")), {})
    encoder = bpe.FragmentEncoder(
        tokenizers_io.read_tokenizer_file(queries.tokenizer_path("word_bpe_49k.json")))
    for code in range(sys.maxunicode + 1):
        char = chr(code)
        if not 0xD800 <= code < 0xE000 and tokenizers_io.SETTLED.fullmatch(char):
            text = f"a{char}1{char}!{char} b"
            by_library = [text[a:b] for _, (a, b) in counter.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
            assert counter.pieces(text) == by_library, hex(code)
            normal = encoder.tokenizer.normalizer.normalize_str(text)
            assert encoder.words(text) == [w for w, _ in encoder.splitter.pre_tokenize_str(normal)], hex(code)


def test_empty_table(spark, odd_docs):
    empty = odd_docs.where("false")
    assert token_counts.count_tokens(empty, queries.tokenizer_path("byte_bpe_50k.json"), 5).count() == 0
