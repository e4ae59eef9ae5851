"""Text quality by a factorisation machine.

Features are a text's words, hashed into buckets, statistics of its structure
(shares of letters, digits, symbols, spaces and lines, word lengths, repetition)
and numeric metadata columns.  Besides a weight, every feature has a short vector, and each
pair of features interacts by the product of their vectors.  The sum over all
pairs is half of (square of the sum - sum of the squares), so scoring a text
takes time linear in its features.

The model is fitted on a bounded sample of the labelled rows; all texts are
scored whole.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import prepare_workers, whole_text

BUCKETS = 2048
STRUCTURE = 14
FACTORS = 8
#: Labelled rows that a model is fitted on at most, chosen by a hash of their ids.
TRAINING_ROWS = 10_000
CACHE_ENTRIES = 1_000_000


class _Buckets(dict):
    """Hash bucket of each word, remembered while the worker lives."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        self[word] = bucket = zlib.crc32(word) % BUCKETS
        return bucket


_buckets = _Buckets()


def structure(text: bytes, words: list[bytes]) -> list[float]:
    """Statistics of a text's structure, each between 0 and about 1."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size, n = max(len(text), 1), max(len(words), 1)
    upper, lower = counts[65:91].sum(), counts[97:123].sum()
    digits, high = counts[48:58].sum(), counts[128:].sum()
    spaces = counts[32] + counts[9:14].sum()
    symbols = len(text) - upper - lower - digits - high - spaces
    plain = counts[[33, 39, 44, 45, 46, 58, 59, 63]].sum()  # ! ' , - . : ; ?
    return [upper / size, lower / size, digits / size, high / size, spaces / size, symbols / size,
            (symbols - plain) / size, 10 * counts[46] / size, min(10 * counts[10] / n, 2.0), min(len(text) / n / 20, 2.0),
            len(set(words)) / n, min(symbols / n, 3.0), np.log1p(n) / 10, float(not words)]


def features(texts: Sequence[bytes], metadata: Sequence[Sequence[float]]) -> np.ndarray:
    """One row per text: word buckets (length 1 together), structure, metadata."""
    extra = len(metadata[0]) if len(metadata) else 0
    rows = np.zeros((len(texts), BUCKETS + STRUCTURE + extra), np.float32)
    for row, text, known in zip(rows, texts, metadata):
        words = text.lower().split()
        if words:
            hashed = np.fromiter(map(_buckets.__getitem__, words), np.int64, len(words))
            weights = np.log1p(np.bincount(hashed, minlength=BUCKETS))
            row[:BUCKETS] = weights / np.sqrt(weights @ weights)
        row[BUCKETS:BUCKETS + STRUCTURE] = structure(text, text.split())
        row[BUCKETS + STRUCTURE:] = [np.log1p(abs(v)) / 10 if v is not None and np.isfinite(v) else 0 for v in known]
    return rows


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, x: np.ndarray) -> np.ndarray:
        pairs = (x @ self.factors) ** 2 - (x * x) @ (self.factors * self.factors)
        return self.bias + x @ self.weights + 0.5 * pairs.sum(axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x).astype(float), -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, passes: int = 30, batch: int = 256, rate: float = 0.01,
        decay: float = 1e-4, seed: int = 42) -> FactorisationMachine:
    """Fit by logistic loss with adaptive steps (Adam).

    With labels of one kind only, the model is that kind's share; without
    any rows, it scores everything 0.5.
    """
    random = np.random.default_rng(seed)
    width = x.shape[1]
    share = (y.sum() + 0.5) / (len(y) + 1)
    bias = np.log(share / (1 - share))
    if len(y) == 0 or y.min() == y.max():
        return FactorisationMachine(float(bias), np.zeros(width), np.zeros((width, FACTORS)))
    params = [np.array([bias]), np.zeros(width), random.normal(0, 0.05, (width, FACTORS))]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(passes):
        order = random.permutation(len(y))
        for begin in range(0, len(y), batch):
            chosen = order[begin:begin + batch]
            part, step = x[chosen].astype(float), step + 1
            machine = FactorisationMachine(params[0][0], params[1], params[2])
            error = (machine.score(part) - y[chosen]) / len(chosen)
            summed = part @ params[2]
            pulls = [np.array([error.sum()]), part.T @ error + decay * params[1],
                     part.T @ (error[:, None] * summed) - ((part * part).T @ error)[:, None] * params[2]
                     + decay * params[2]]
            for i, pull in enumerate(pulls):
                first[i] = 0.9 * first[i] + 0.1 * pull
                second[i] = 0.999 * second[i] + 0.001 * pull * pull
                params[i] = params[i] - rate * (first[i] / (1 - 0.9**step)) / (
                    np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return FactorisationMachine(float(params[0][0]), params[1], params[2])


def _metadata(columns: Sequence[str]) -> Column:
    return F.array(*(F.col(c).cast("double") for c in columns)).cast("array<double>")


def train(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = ("n_chars",), id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "quality", rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit a model on at most ``rows`` labelled texts.

    The sample is the labelled ids with the smallest hashes, so it is the same
    in every run.  Labels other than 0 and 1, and NULL ones, are not learned.
    """
    prepare_workers(docs.sparkSession)
    chosen = (labels.where(F.col(label_col).isin(0, 1))
              .select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_label"))
              .dropDuplicates(["_id"]).orderBy(F.xxhash64("_id"), "_id").limit(rows))
    sample = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("_id")).select(
        "_id", "_label", whole_text(text_col).cast("binary").alias("text"), _metadata(metadata).alias("known"))
    width = BUCKETS + STRUCTURE + len(metadata)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            x = features(part["text"].tolist(), part["known"].tolist()).astype(np.float16)
            yield pd.DataFrame({"id": part["_id"], "label": part["_label"], "x": [row.tobytes() for row in x]})

    def learn(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["id", "x"])
        x = np.frombuffer(b"".join(part["x"]), np.float16).reshape(-1, width).astype(np.float32)
        model = fit(x, part["label"].to_numpy())
        return pd.DataFrame({"bias": [model.bias], "weights": [model.weights.tobytes()],
                             "factors": [model.factors.tobytes()]})

    described = sample.mapInPandas(describe, "id long, label double, x binary")
    fitted = described.groupBy().applyInPandas(learn, "bias double, weights binary, factors binary").collect()
    if not fitted:
        return fit(np.zeros((0, width)), np.zeros(0))
    return FactorisationMachine(fitted[0].bias, np.frombuffer(fitted[0].weights),
                                np.frombuffer(fitted[0].factors).reshape(width, FACTORS))


def quality_score(docs: DataFrame, model: FactorisationMachine, metadata: Sequence[str] = ("n_chars",),
                  text_col: str = "text") -> Column:
    """Score from 0 to 1 of every text of ``docs``; higher means label 1 is likelier.

    NULL texts score like the empty text, missing metadata like 0.
    """
    prepare_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score_text(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, known in batches:
            yield pd.Series(shared.value.score(features(texts.tolist(), known.tolist())) if len(texts) else [],
                            dtype="float64")

    return score_text(whole_text(text_col).cast("binary"), _metadata(metadata))
