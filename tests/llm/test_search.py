"""Nearest neighbours against brute force, and the curve's defining property."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from ledgerflow.llm import vector_search
from tests.llm.test_vectors import SCHEMA, made_vectors, valid


def test_neighbouring_places_are_neighbouring_cells():
    for axes, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.array(list(itertools.product(range(2**bits), repeat=axes)))
        keys = vector_search.hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "WINDOW_ROWS", 16)
    rows = dict(enumerate(made_vectors() + made_vectors(6), 10))
    vectors = spark.createDataFrame([(i, r, "clash") for i, r in rows.items()], SCHEMA)
    able = valid(rows, 24)
    for nearest in (20, 1000):
        found = {}
        for r in sorted(vector_search.nearest_vectors(vectors, F.col("vec_id") % 20 == 0, nearest).collect()):
            found.setdefault(r.query_id, []).append(r.vec_id)
        expected = {q: sorted((i for i in able if i != q), key=lambda i: (-(able[i] * able[q]).sum(), i))[:nearest]
                    for q in able if q % 20 == 0}
        assert found == expected


def test_tables_without_usable_vectors(spark):
    for rows in ([], [(20, None, ""), (40, [0.0], "")], [(20, [1.0], "")]):
        vectors = spark.createDataFrame(rows, SCHEMA)
        assert vector_search.nearest_vectors(vectors, F.col("vec_id") % 20 == 0, 5).count() == 0


def test_neighbours_have_the_same_length(spark):
    """Made-up vectors of two lengths: each query finds those of its own length."""
    rows = {i: r for i, r in enumerate(made_vectors(7)[:60])} | {100 + i: r for i, r in enumerate(made_vectors(8, 7)[:60])}
    vectors = spark.createDataFrame([(i, r, "") for i, r in rows.items()] + [(None, [1.0] * 7, "")], SCHEMA)
    found = {}
    for r in sorted(vector_search.nearest_vectors(vectors, F.col("vec_id") % 20 == 0, 10).collect()):
        found.setdefault(r.query_id, []).append(r.vec_id)
    expected = {}
    for width in (24, 7):
        able = valid(rows, width)
        expected |= {q: sorted((i for i in able if i != q), key=lambda i: (-(able[i] * able[q]).sum(), i))[:10]
                     for q in able if q % 20 == 0}
    assert len(found) == 6 and found == expected
