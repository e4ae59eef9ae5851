"""The quality model on labels that it has not seen, and its pairwise identity."""

import numpy as np
import pytest

from ledgerflow.llm import quality_fm, queries
from tests.conftest import data_dir


def test_held_out_accuracy(spark):
    root = data_dir("sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    rows = queries.document_quality(spark, root).join(labels, "doc_id").where("held_out").collect()
    good = [r.predicted for r in rows if r.quality == 1]
    poor = [r.predicted for r in rows if r.quality == 0]
    assert np.mean(good) >= 0.99 and np.mean(poor) <= 0.05
    assert all(0 <= r.score <= 1 for r in rows)


def test_sum_of_squares_identity_equals_all_pairs():
    random = np.random.default_rng(1)
    x, w, v = random.normal(size=(4, 6)), random.normal(size=6), random.normal(size=(6, 3))
    pairs = [sum(v[i] @ v[j] * row[i] * row[j] for i in range(6) for j in range(i)) for row in x]
    assert quality_fm.FactorisationMachine(0.5, w, v).margin(x) == pytest.approx(0.5 + x @ w + pairs)


def test_odd_rows_and_missing_labels(spark):
    rows = [(1, None, None), (2, "", 0), (3, "a b " * 50_000, 5), (3, "a b", 5), (None, "x\x00 é", -1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    labels = spark.createDataFrame([(1, 1), (3, 0), (9, 1), (2, None)], "doc_id long, quality int")
    for known in (labels, labels.where("quality = 1"), labels.where("false")):
        model = quality_fm.train(docs, known)
        scores = [r.s for r in docs.select(quality_fm.quality_score(docs, model).alias("s")).collect()]
        assert len(scores) == 5 and all(0 <= s <= 1 for s in scores) and scores[0] == pytest.approx(scores[1], abs=0.2)
    assert scores == [0.5] * 5
    assert docs.where("false").select(quality_fm.quality_score(docs, model)).count() == 0
