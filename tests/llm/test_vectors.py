"""Embedding links and searches against a comparison of every pair."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import embedding_dedup

SCHEMA = "vec_id long, embedding array<float>, n_links string"


def made_vectors(seed=5, width=24):
    """Made-up vectors: near copies at cosines around the threshold, exact copies, odd rows."""
    random = np.random.default_rng(seed)
    rows = []
    for size in (40, 9, 5, 3, 2, 2, 1, 1, 1) + (1,) * 60:
        centre = random.normal(size=width)
        rows += [centre + random.normal(size=width) * random.choice([0.0, 0.12, 0.2, 0.25]) for _ in range(size)]
    rows = [(r * random.uniform(0.1, 9)).astype(np.float32).tolist() for r in rows]
    return rows + [None, [0.0] * width, [float("nan")] * width, [None] * width, [float("inf")] + [1.0] * (width - 1), [1.0, 2.0]]


def valid(rows, width):
    return {i: np.array(r, float) for i, r in rows.items()
            if r is not None and len(r) == width and None not in r and np.isfinite(r).all() and np.any(r)}


@pytest.mark.parametrize("tile_rows", [4096, 7])
def test_links_equal_all_pairs(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", tile_rows)
    monkeypatch.setattr(embedding_dedup, "STEP_ROWS", tile_rows)
    rows = dict(enumerate(made_vectors(), 10))
    vectors = spark.createDataFrame([(i, r, "clash") for i, r in rows.items()], SCHEMA)
    found = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(vectors, 0.95).collect()}
    able = valid(rows, 24)
    ids = list(able)
    unit = np.array([able[i] / np.linalg.norm(able[i]) for i in ids])
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    links = dict.fromkeys(rows, 0) | dict(zip(ids, linked.sum(axis=1).tolist()))
    name = {i: i for i in rows}
    for _ in ids:
        for i, row in zip(ids, linked):
            name[i] = min([name[i], *(name[ids[j]] for j in np.flatnonzero(row))])
    assert sum(links.values()) > 100
    assert {i: r.n_links for i, r in found.items()} == links
    assert {i: r.component_id for i, r in found.items()} == name
    assert all(r.kept == (i == name[i]) for i, r in found.items())


def test_tables_without_usable_vectors(spark):
    rows = [(1, None, ""), (2, [0.0, 0.0], "")]
    for part in ([], rows):
        found = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(part, SCHEMA), 0.95).collect()
        assert [(r.vec_id, r.n_links, r.kept) for r in sorted(found)] == [(i, 0, True) for i, *_ in part]


def test_each_length_is_compared_within_itself(spark):
    """Made-up groups of vectors of different lengths give what each gives alone; rows without an id stay."""
    groups = [made_vectors(8, 24)[:60], made_vectors(9, 5)[:50], [[1.0, 2.0, 3.0]] * 3]
    rows, alone = [], {}
    for g, group in enumerate(groups):
        part = [(1000 * g + i, v, "") for i, v in enumerate(group)]
        found = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(part, SCHEMA), 0.95).collect()
        assert sum(r.n_links for r in found) > 0
        alone |= {r.vec_id: r for r in found}
        rows += part
    rows.append((None, [1.0, 2.0, 3.0], ""))
    together = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), 0.95).collect()
    assert {r.vec_id: r for r in together if r.vec_id is not None} == alone
    assert [tuple(r) for r in together if r.vec_id is None] == [(None, 0, None, True)]


def test_spread_vectors_are_sent_as_few_bytes(spark, monkeypatch):
    """What travels for made-up vectors without near copies is at most four times as large as they are."""
    sent, pair_up = [], embedding_dedup.pair_up_tiles

    def counted(rows, *args):
        tiled = pair_up(rows, *args)
        packed = [F.length(name) for name, kind in tiled.dtypes if kind == "binary"]
        sent.append(tiled.agg(F.sum(sum(packed))).first()[0] or 0)
        return tiled

    monkeypatch.setattr(embedding_dedup, "pair_up_tiles", counted)
    vectors = np.random.default_rng(3).normal(size=(3000, 64)).astype(np.float32)
    rows = spark.createDataFrame([(i, v, "") for i, v in enumerate(vectors.tolist())], SCHEMA)
    assert embedding_dedup.near_duplicate_vectors(rows, 0.95).where("n_links = 0").count() == 3000
    assert 0 < sum(sent) <= 4 * vectors.nbytes


@pytest.mark.parametrize("width", [2, 64, 700])
def test_codes_of_linked_vectors_are_close(width):
    """Made-up pairs at a cosine of just 0.95, some with one component far above the others."""
    random = np.random.default_rng(width)
    x, y = random.normal(size=(2, 2000, width))
    x[::2, 0] *= 50
    x /= np.linalg.norm(x, axis=1)[:, None]
    y -= (x * y).sum(axis=1)[:, None] * x
    y = 0.95 * x + np.sqrt(1 - 0.95 ** 2) * y / np.linalg.norm(y, axis=1)[:, None]
    a, b = (embedding_dedup.codes(v).astype(float) for v in (x, y))
    cosines = (a * b).sum(axis=1) / np.linalg.norm(a, axis=1) / np.linalg.norm(b, axis=1)
    assert cosines.min() >= embedding_dedup.least_code_cosine(0.95, width)
