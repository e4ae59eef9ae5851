"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and returns what the next one reads.
``run`` applies them in order, each written as Parquet and read again, so a lost
executor never costs more than one stage.  All stages but the last keep the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import bpe, quality_fm, secret_scan, simhash_dedup, source_mix
from ledgerflow.llm.common import read_table, whole_text
from ledgerflow.session import materialize

SHINGLE_WORDS = 4
NEAR_BITS = 4
LEAST_QUALITY = 0.3


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    model = quality_fm.train(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality_fm.quality_score(docs, model) >= LEAST_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: of those with the smallest id, the first.

    Rows are told apart by a number of their own, because ids can be missing,
    repeated or shared by different texts.  NULL texts count as empty ones.
    """
    numbered = materialize(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")),
                           "numbered-documents")
    rows = numbered.select("row", "doc.doc_id", "doc.text")
    groups = materialize(simhash_dedup.simhash_components(rows, SHINGLE_WORDS, NEAR_BITS, id_col="row").select(
        F.col("doc_id").alias("row"), "component_id"), "near-copies")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    kept = (groups.join(rows.select("row", "doc_id"), "row").groupBy("component_id")
            .agg(first.alias("first")).select("first.row"))
    copies = groups.join(kept, "row", "left_anti").select("row")
    return numbered.join(copies, "row", "left_anti").select("doc.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials that only few sources hold; every document stays."""
    return secret_scan.redact_secrets(docs).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents so that sources reach their target weights."""
    return source_mix.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, packed as little-endian unsigned 32-bit integers."""
    codec = bpe.BpeCodec(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return docs.select("doc_id", "lang", "source", codec.encode(whole_text("text")).alias("ids")).withColumn(
        "n_tokens", bpe.token_total("ids"))


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("secret scans", redact_secrets),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
