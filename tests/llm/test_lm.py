"""Language model scores against plain versions of the same models."""

import math
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import lm_scoring, queries

SPACES = " \t\n\x0b\x0c\r"


def tokens(text):
    folded = "".join(c.lower() if "A" <= c <= "Z" else " " if c in SPACES else c for c in text or "")
    return [w for w in folded.split(" ") if w] + [None]


def plain_byte_score(training, text, orders=lm_scoring.ORDERS):
    """Prediction by partial matching, one byte at a time."""
    counts = [Counter() for _ in range(orders + 1)]
    for t in training:
        raw = b"\0" * orders + t + b"\0"
        for i in range(orders, len(raw)):
            for order in range(orders + 1):
                counts[order][raw[i - order:i], raw[i]] += 1
    followers = {}
    for order in range(orders + 1):
        for (context, byte), n in counts[order].items():
            followers.setdefault(context, {})[byte] = n

    @cache
    def chance(context, byte):
        lower = None if not context else context[1:]
        seen = followers.get(context, {})
        if not seen and lower is not None:
            return chance(lower, byte)
        total, distinct = sum(seen.values()), len(seen)
        if byte in seen:
            return seen[byte] / (total + distinct)
        other = (lambda b: 1 / 256) if lower is None else (lambda b: chance(lower, b))
        return (distinct / (total + distinct) if total else 1) * other(byte) / sum(other(b) for b in range(256) if b not in seen)

    raw = b"\0" * orders + text + b"\0"
    return sum(math.log10(chance(raw[i - orders:i], raw[i])) for i in range(orders, len(raw)))


@pytest.mark.parametrize("share", [2.0**-21, 0.05, 2.0])
def test_byte_scores_equal_plain_prediction(spark, monkeypatch, share):
    monkeypatch.setattr(lm_scoring, "GRAM_SHARE", share)
    texts = ["abracadabra", "abra é", None, "", "cadabra\x00", "a b", "zz top", "abra"]
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    rows = {r.doc_id: r.score for r in lm_scoring.score_texts(docs, F.col("doc_id") < 5).collect()}
    training = [(t or "").encode() for t in texts[:5]]
    for i, t in enumerate(texts):
        assert rows[i] == pytest.approx(plain_byte_score(training, (t or "").encode()), rel=1e-9), t


def test_rare_contexts_count_in_a_large_corpus(spark):
    texts = ["lorem ipsum " * 20_000, "ọjọ́ dára", "ọjọ́"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r.score for r in lm_scoring.score_texts(docs, F.col("doc_id") < 2).collect()}
    training = [t.encode() for t in texts[:2]]
    assert rows[2] == pytest.approx(plain_byte_score(training, texts[2].encode()), rel=1e-9)
    assert rows[2] > -10


def test_chances_of_every_context_sum_to_one(spark):
    random = np.random.default_rng(2)
    contexts = [b"abcde", b"xbcde", b"xycde", b"vwxye", b"vwxyz"]
    seen = random.integers(0, 3, (5, 256)) * (random.random((5, 256)) < 0.1)
    seen[0], seen[1] = 0, 1
    rows = [(int.from_bytes(c + bytes([b])), int(seen[i, b])) for i, c in enumerate(contexts) for b in range(256)]
    chances = lm_scoring.gram_chances(spark.createDataFrame(rows, "gram long, n long"))
    sums = chances.groupBy(F.shiftright("gram", 8)).agg(F.sum("chance").alias("sum")).collect()
    assert [r["sum"] for r in sums] == pytest.approx([1.0] * 5)


@pytest.mark.parametrize("share", [2.0**-20, 0.001])
def test_word_scores_equal_plain_counts(spark, sf001, monkeypatch, share):
    monkeypatch.setattr(lm_scoring, "WORD_SHARE", share)
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    held_out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in texts}
    counts = Counter(w for i, t in texts.items() if not held_out[i] for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    rows = queries.document_log_probabilities(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens(texts[r.doc_id])
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held_out[r.doc_id], len(own), total)
        assert r.n_known == sum(counts[w] > 0 for w in own) and r.base_score == pytest.approx(base, rel=1e-9)
    assert sum(r.score for r in rows) > 8 * math.log10(1 / 256) / 8 * sum(len((t or "").encode()) + 1 for t in texts.values())


def test_without_texts_or_training(spark):
    docs = spark.createDataFrame([(1, "ab"), (1, "ab")], "doc_id long, text string")
    rows = lm_scoring.score_texts(docs, F.lit(False)).collect()
    assert [r.score for r in rows] == pytest.approx([3 * math.log10(1 / 256)] * 2) and rows[0].n_known == 0
    assert lm_scoring.score_texts(docs.where("false"), F.lit(True)).count() == 0
