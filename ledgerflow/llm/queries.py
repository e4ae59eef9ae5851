"""The operators of this package applied to the stored tables under a root folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (
    bpe, embedding_dedup, filter_audit, html_text, lm_scoring, quality_fm, secret_scan, simhash_dedup, source_audit,
    source_mix, token_counts, vector_search)
from ledgerflow.llm.common import fold, read_table, whole_text

CONTEXT_TOKENS = 1024
SHINGLE_WORDS = 4
NEAR_BITS = 4
FOLDS = 5
LEAST_QUALITY = 0.3
LEAST_COSINE = 0.95
NEIGHBOURS = 20
QUERY_EVERY = 20


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and which ones exceed a context of 1024 tokens."""
    return token_counts.count_tokens(read_table(spark, root, "documents"),
                                     tokenizer_path("byte_bpe_50k.json"), CONTEXT_TOKENS)


def document_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    codec = bpe.BpeCodec(spark, tokenizer_path("word_bpe_49k.json"))
    ids = read_table(spark, root, "documents").select(
        "doc_id", codec.encode(whole_text("text")).alias("ids"))
    return ids.select(
        "doc_id",
        bpe.token_total("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(codec.decode(F.col("ids")).cast("binary"), 256).alias("decoded_sha256"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most 4 bits."""
    found = simhash_dedup.simhash_components(read_table(spark, root, "documents"), SHINGLE_WORDS, NEAR_BITS)
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, and how many of them only few sources hold."""
    found = secret_scan.scan_secrets(read_table(spark, root, "documents"))

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(kind).alias(f"n_{name}") for kind, name in enumerate(secret_scan.KINDS[:3])]
    base = F.filter("spans", lambda s: s["kind"] < 3)
    return found.select(
        "doc_id", *counts,
        F.sha2(secret_scan.span_list(base), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: ~s["shared"])).cast("long").alias("n_owner_specific"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a training mix takes of every document to bring sources to their weights."""
    return source_mix.mix_sources(read_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document by a model that never saw the first fold's labels."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = quality_fm.train(docs, labels.where(fold("doc_id", FOLDS) != 0))
    scored = docs.select("doc_id", (fold("doc_id", FOLDS) == 0).alias("held_out"),
                         quality_fm.quality_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page as plain text."""
    return html_text.page_texts(read_table(spark, root, "pages"))


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links between embeddings at a cosine of 0.95 or more, and one kept of each group."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, root, "embeddings"), LEAST_COSINE)


def document_log_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under models of the other documents' words and bytes."""
    docs, held_out = read_table(spark, root, "documents"), fold("doc_id", FOLDS) == 1
    scored = lm_scoring.score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return vector_search.nearest_vectors(
        read_table(spark, root, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0, NEIGHBOURS)


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """What each of five filters removes from every source, in every order of applying them."""
    return filter_audit.filter_interactions(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def document_source_audit(spark: SparkSession, root: str) -> DataFrame:
    """How much the sources of each language differ in their words, and in which ones."""
    return source_audit.source_differences(read_table(spark, root, "documents"))
