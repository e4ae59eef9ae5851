"""Fingerprints of weighted terms, and the search for near ones against all pairs."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import text_fingerprints as fp


def groups_of(rows, radius):
    """Smallest id reachable over all pairs within the radius."""
    found, changed = {i: i for i, _ in rows}, True
    near = [(i, j) for (i, a), (j, b) in combinations(rows, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= radius]
    while changed:
        changed = False
        for i, j in near:
            if found[i] != found[j]:
                found[i] = found[j] = min(found[i], found[j])
                changed = True
    return found


@pytest.mark.parametrize("radius,equal", [(3, 2), (0, 1), (6, 1), (2, 4)])
def test_near_groups_lose_no_pair(spark, radius, equal):
    rng = random.Random(radius)
    bases = [rng.getrandbits(64) for _ in range(12)]
    values = [b ^ sum(1 << k for k in rng.sample(range(64), rng.randint(0, radius + 2))) for b in bases for _ in range(9)]
    values += [0, 0, 2**64 - 1, 1 << 63]
    rows = [(i, v - 2**64 if v >> 63 else v) for i, v in enumerate(values, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, print long")
    got = {r.doc_id: r.group_id for r in docs.join(fp.near_groups(docs, radius, equal), "print").collect()}
    assert got == groups_of(rows, radius)


def test_many_near_fingerprints_in_one_table(spark, monkeypatch):
    monkeypatch.setattr(fp, "TILE_ROWS", 16)
    rows = [(i + 1, i) for i in range(256)]
    docs = spark.createDataFrame(rows, "doc_id long, print long")
    assert {r.group_id for r in fp.near_groups(docs, 1).collect()} == {1}


def test_fingerprints_of_texts(spark):
    """Made-up texts: the same words in any case and spacing give the same fingerprint."""
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(words), "\t".join(words).upper(), " ".join(words[:200] + [f"v{i}" for i in range(100)]),
             " ".join(f"u{i}" for i in range(300)), "", None, "one", " one\n", "a b " * 200_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.print for r in docs.select("doc_id", fp.fingerprint(F.col("text")).alias("print")).orderBy("doc_id").collect()]
    apart = lambda a, b: ((got[a] ^ got[b]) & (2**64 - 1)).bit_count()
    assert got[0] == got[1] and got[4] == got[5] == 0 and got[6] == got[7] != 0
    assert apart(0, 2) < 24 and apart(0, 3) > 20
    same = spark.createDataFrame([(5, 5), (0, -1), (-1, -2)], "a long, b long").select(fp.likeness(F.col("a"), F.col("b"))).collect()
    assert [r[0] for r in same] == [1.0, 0.0, 1 - 1 / 64]
