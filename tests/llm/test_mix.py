"""The source mix against its rules, worked out step by step."""

import re
from collections import defaultdict

from ledgerflow.llm import source_mix


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Share by weight, cap, and share the excess again until nothing is above its cap."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, rest = {}, share * sum(sizes.values())
    while True:
        open_ = [s for s in names if s not in full]
        level = (rest - sum(full.values())) / sum(weight[s] for s in open_) if open_ else 0
        above = [s for s in open_ if level * weight[s] > most * sizes[s]]
        if not above:
            return full | {s: level * weight[s] for s in open_}
        full |= {s: most * sizes[s] for s in above}


def check(docs):
    rows = source_mix.mix_sources(docs).collect()
    again = source_mix.mix_sources(docs.repartition(7)).collect()
    assert sorted(rows, key=str) == sorted(again, key=str)
    texts = docs.select("doc_id", "text", "source").collect()
    size = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sizes, taken, largest, source = defaultdict(int), defaultdict(int), defaultdict(int), {}
    for r in texts:
        sizes[r.source] += size(r.text)
        largest[r.source] = max(largest[r.source], size(r.text))
        source[r.doc_id] = r.source
    targets = plain_targets(sizes)
    assert sorted((r.doc_id, r.size) for r in rows) == sorted((r.doc_id, size(r.text)) for r in texts)
    for r in rows:
        name = source[r.doc_id]
        assert r.source_size == sizes[name] and abs(r.target - targets[name]) <= 1e-6 * max(1, targets[name])
        assert 0 <= r.taken <= 2 * r.size
        taken[name] += r.taken
    for name, target in targets.items():
        assert abs(taken[name] - target) <= largest[name] / 2 + 1e-6, name
    return rows


def test_documents_mix(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = check(docs)
    mixed = source_mix.mixed_documents(docs)
    assert mixed.columns == docs.columns
    copies = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert all(copies.get(r.doc_id, 0) * r.size == r.taken for r in rows)


def test_odd_rows(spark):
    rows = [(i, "w " * (i % 9), s, 1.0) for i, s in enumerate(["a"] * 40 + ["b"] * 5 + [None] * 9 + ["é", "", "z"])]
    rows += [(1000, None, "a", 2.0), (1001, "x y\x0bz " * 5000, "big", 0.0), (1002, "", "none", 0.0)]
    check(spark.createDataFrame(rows, "doc_id long, text string, source string, target double"))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert source_mix.mix_sources(docs).count() == 0
    blank = spark.createDataFrame([(1, "", "a"), (2, None, None)], docs.schema)
    assert [r.taken for r in source_mix.mix_sources(blank).collect()] == [0, 0]


def test_documents_are_taken_as_often_as_their_odds_say(spark, monkeypatch):
    """Made-up documents of three lengths; over many seeds their odds stand in the set proportions."""
    import math

    from pyspark.sql import functions as F

    rows = [(i, "w " * (3, 30, 300)[i % 3], "ab"[i % 2]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = None
    seeds = 12
    for seed in range(seeds):
        monkeypatch.setattr(source_mix, "SEED", seed)
        mix = source_mix.mix_sources(docs, weights=(1, 1), total_share=0.5).select("doc_id", "size", (F.col("taken") > 0).cast("int").alias("in"))
        taken = mix if taken is None else taken.union(mix)
    share = {r.size: r.share for r in taken.groupBy("size").agg(F.avg("in").alias("share")).collect()}
    odds = {size: p / (1 - p) for size, p in share.items()}
    for size in (3, 30):
        assert abs(math.log(odds[300] / odds[size]) - math.log(math.log(302) / math.log(size + 2))) < 0.25
