"""The corpus pipeline: every stage's decisions show in what it returns."""

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import bpe

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_keep_columns_and_good_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    kept = corpus_pipeline.drop_poor_texts(spark, docs, sf001)
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert all(i in ids for i, quality in labels.items() if quality == 1)
    single = corpus_pipeline.drop_near_duplicates(spark, docs.union(docs.selectExpr(
        "doc_id + 100000", "text", "lang", "source", "n_chars")), sf001)
    assert single.columns == docs.columns and single.where("doc_id >= 100000").count() == 0
    clean = corpus_pipeline.redact_secrets(spark, docs, sf001)
    assert clean.schema == docs.schema and clean.count() == docs.count()


def test_one_row_of_near_copies_stays_whatever_the_ids(spark, sf001):
    one, two, three = (f"{word} " * 9 + word[::-1] for word in ("harbour", "violin", "glacier"))
    rows = [(5, one), (5, one), (7, one), (None, two), (None, two), (7, three), (None, three + " "), (9, "")]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars int")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, sf001).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted([(one, 5), (two, None), (three, 7), ("", 9)])


def test_run_encodes_what_the_mix_takes(spark, sf001):
    rows = corpus_pipeline.run(spark, sf001)
    assert {"doc_id", "ids", "n_tokens"} <= set(rows.columns)
    assert rows.select("doc_id").distinct().count() < rows.count()
    assert rows.where(bpe.token_total("ids") != F.col("n_tokens")).count() == 0


def test_empty_and_odd_documents(spark, sf001):
    """Made-up rows; those without a text, with an empty one and with a very long one pass every stage."""
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    odd = [(1, None, None, None, None), (2, "", "en", "a", 0), (2, "", "en", "a", 0), (3, "word " * 40_000, "en", "a", 1)]
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], schema), sf001).count() == 0, name
        rows = stage(spark, spark.createDataFrame(odd, schema), sf001).collect()
        ids = sorted(r.doc_id for r in rows)
        if name == "quality classifier":
            assert set(ids) <= {1, 2, 3}
        elif name == "near duplicates":
            assert ids == [1, 3]
        elif name == "secret scans":
            assert sorted(tuple(r)[:4] for r in rows) == sorted((r[0], r[1], *r[2:4]) for r in odd)
        elif name == "source mix":
            assert 3 in ids and set(ids) <= {1, 2, 3}
        else:
            assert ids == [1, 2, 2, 3] and {r.doc_id: r.n_tokens > 0 for r in rows} == {1: False, 2: False, 3: True}


def test_clashing_column_names_come_through(spark, sf001):
    """Columns named like those that the stages work with are returned unchanged."""
    names = ["copies", "last", "chance", "_row", "row", "_spans", "spans", "source_size", "component_id", "doc"]
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    docs = docs.select("*", *(F.concat(F.lit(n), F.col("doc_id")).alias(n) for n in names))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, docs, sf001)
        assert rows.columns == docs.columns and not rows.isEmpty(), name
        assert rows.where(" OR ".join(f"NOT `{n}` <=> concat('{n}', doc_id)" for n in names)).isEmpty(), name
