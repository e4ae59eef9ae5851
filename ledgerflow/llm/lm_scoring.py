"""Log probability of texts under models learned from the corpus.

The main model is prediction by partial matching over bytes: contexts of up to
five bytes, each with the bytes that followed it.  The longest known context
predicts the next byte; for a byte it has not seen, it gives an escape
probability, estimated from its number of distinct followers, and the next
shorter context decides among the bytes that are not excluded by then.

Beside it stands a unigram model over words.  Both count every training text
whole and keep every count, so they grow with the corpus.  What makes up a
certain share of the corpus is looked up in the task that reads the text, in
tables that are thereby bounded; everything rarer is looked up by a join.  The
scores do not depend on where that line is drawn.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import prepare_workers, whole_text
from ledgerflow.session import materialize

ORDERS = 5
#: Bytes with their context from this share of all positions on are looked up without a join: at most 2,097,152.
GRAM_SHARE = 2.0**-21
#: Words from this share of all tokens on are looked up without a join: at most 1,048,576.
WORD_SHARE = 2.0**-20
END = b""  # stands for the end of a text; no word is empty
PAD = b"\0" * ORDERS
TASK_WORDS = 500_000
TASK_BYTES = 8_000_000


def byte_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte and text end with its ``ORDERS`` predecessors, as integers, and each text's first position.

    A text begins after ``ORDERS`` zero bytes and ends with one.
    """
    raw = np.frombuffer(PAD + PAD.join(texts) + PAD, np.uint8)
    codes = np.zeros(len(raw) - ORDERS, np.int64)
    for place in range(ORDERS + 1):
        codes <<= 8
        codes |= raw[place:place + len(codes)]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(sizes + ORDERS) - sizes - ORDERS
    counted = np.ones(len(codes), bool)
    for beyond in range(1, ORDERS):
        ends = starts + sizes + beyond
        counted[ends[ends < len(codes)]] = False
    return codes[counted], np.cumsum(sizes + 1) - sizes - 1


def _count_grams(texts: list[bytes], learned: bool) -> pa.RecordBatch:
    codes = np.sort(byte_grams(texts)[0])
    first = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1])))
    counts = np.diff(np.append(first, len(codes)))
    return _counted(None, codes[first], counts, counts if learned else np.zeros_like(counts))


def _counted(words, grams, found, learned) -> pa.RecordBatch:
    size = len(found)
    return pa.RecordBatch.from_arrays(
        [pa.nulls(size, pa.binary()) if words is None else pa.array(words, pa.binary()),
         pa.nulls(size, pa.int64()) if grams is None else pa.array(grams),
         pa.array(found, pa.int64()), pa.array(learned, pa.int64())], ["word", "gram", "found", "n"])


def _count_corpus(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of the training texts, and bytes with their contexts of all texts: ``n`` counts training only."""
    words, texts, size = Counter(), {True: [], False: []}, 0
    for batch in batches:
        for text, learned in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if learned:
                words.update(text.lower().split())
                words[END] += 1
            texts[learned].append(text)
            size += len(text)
            if size > TASK_BYTES:
                yield from (_count_grams(some, kind) for kind, some in texts.items() if some)
                texts, size = {True: [], False: []}, 0
            if len(words) > TASK_WORDS:
                yield _counted(list(words), None, list(words.values()), list(words.values()))
                words.clear()
    yield from (_count_grams(some, kind) for kind, some in texts.items() if some)
    if words:
        yield _counted(list(words), None, list(words.values()), list(words.values()))


def gram_chances(grams: DataFrame) -> DataFrame:
    """``grams`` with ``chance``, the probability of the last byte of ``gram`` after the ``ORDERS`` before it.

    ``n`` is how often training holds the gram; 0 for those that are only asked for.

    Followers of a context share what is left by the escape; other bytes share
    the escape as the shorter context has them once the followers are excluded.
    """
    levels = [grams]
    for length in range(ORDERS, 0, -1):
        levels.append(materialize(levels[-1].groupBy((F.col("gram") % 256**length).alias("gram"))
                                  .agg(F.sum("n").alias("n")), "byte-counts"))
    known = None
    for length, level in enumerate(reversed(levels)):
        if known is None:
            level = level.withColumn("shorter", F.lit(1 / 256))
        else:
            level = (level.withColumn("suffix", F.col("gram") % 256**length)
                     .join(known.select(F.col("gram").alias("suffix"), F.col("chance").alias("shorter")), "suffix"))
        context, seen = Window.partitionBy("context"), F.col("n") > 0
        level = (level.withColumn("context", F.shiftright("gram", 8))
                 .withColumn("total", F.sum("n").over(context))
                 .withColumn("distinct", F.sum(seen.cast("long")).over(context))
                 .withColumn("excluded", F.sum(F.when(seen, F.col("shorter"))).over(context)))
        escapes = F.when(F.col("distinct") < 256, F.col("distinct")).otherwise(0)
        known = level.withColumn("chance", (
            F.when(seen, F.col("n") / (F.col("total") + escapes))
            .when(F.col("total") > 0, escapes / (F.col("total") + escapes) * F.col("shorter") / (1 - F.col("excluded")))
            .otherwise(F.col("shorter"))))
    return known.select(*grams.columns, "chance")


_models: dict[int, tuple[pd.Index, np.ndarray, dict[bytes, int], np.ndarray]] = {}


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every text.

    ``training`` tells which rows are learned from.  ``score`` is the byte
    model's log10 probability of the text and its end; ``base_score`` that of
    its words (A-Z lower-cased) and end under smoothed word frequencies.
    ``n_known`` counts tokens that occur in training.  NULL texts count as
    empty and hold their end alone; repeated rows stay repeated.  Without any
    training text, every byte has probability 1/256.
    """
    prepare_workers(docs.sparkSession)
    text = whole_text(text_col).cast("binary").alias("text")
    counted = docs.select(text, F.coalesce(training, F.lit(False)).alias("learned")).mapInArrow(
        _count_corpus, "word binary, gram long, found long, n long")
    counts = materialize(counted.groupBy("word", "gram").agg(F.sum("found").alias("found"), F.sum("n").alias("n")),
                         "corpus-counts")
    words = counts.where("word IS NOT NULL").select("word", "n")
    grams = materialize(gram_chances(counts.where("gram IS NOT NULL").select("gram", "found", "n"))
                        .select("gram", "found", F.log10("chance").alias("chance")), "byte-chances")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("word")).first()
    positions = grams.agg(F.coalesce(F.sum("found"), F.lit(0))).first()[0]
    frequent = words.where(F.col("n") >= total * WORD_SHARE).toArrow()
    common = grams.where(F.col("found") >= positions * GRAM_SHARE).select("gram", "chance").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(
        (common["gram"].to_numpy(), common["chance"].to_numpy(), frequent["word"].to_pylist(), frequent["n"].to_numpy()))
    key = hash((id(shared), total, distinct, positions))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _models:
            codes, chances, names, n = shared.value
            _models.clear()
            _models[key] = (pd.Index(codes), np.append(chances, 0.0),
                            dict(zip(names, range(len(names)))), np.append(np.log10(n + 0.5), 0.0))
        known, chance, place, weight = _models[key]
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = batch.column(1).to_pylist()
            tokens = [t.lower().split() + [END] for t in texts]
            sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
            starts = np.cumsum(sizes) - sizes
            flat = [word for words_ in tokens for word in words_]
            found = np.fromiter(map(place.get, flat, repeat(-1)), np.int64, len(flat))
            rows = np.arange(row, row + len(texts))
            row += len(texts)
            codes, firsts = byte_grams(texts)
            at = known.get_indexer(codes)
            yield _scored(rows, batch.column(0), sizes, np.add.reduceat((found >= 0).astype(np.int64), starts),
                          np.add.reduceat(weight[found], starts), np.add.reduceat(chance[at], firsts), None, None)
            rare = np.flatnonzero(found < 0)
            yield _scored(np.repeat(rows, sizes)[rare], pa.nulls(len(rare), batch.column(0).type),
                          None, None, None, None, [flat[i] for i in rare], None)
            rare = np.flatnonzero(at < 0)
            yield _scored(rows[np.searchsorted(firsts, rare, "right") - 1], pa.nulls(len(rare), batch.column(0).type),
                          None, None, None, None, None, codes[rare])

    fields = f"row long, doc_id {docs.schema[id_col].dataType.simpleString()}, n_tokens long, known long, base double, score double, word binary, gram long"
    scored = materialize(docs.select(F.col(id_col).alias("doc_id"), text).mapInArrow(score, fields), "scored-texts")
    unseen = float(np.log10(0.5))
    rare_words = (scored.where("word IS NOT NULL").select("row", "word").join(words, "word", "left").select(
        "row", F.col("n").isNotNull().cast("long").alias("known"),
        F.coalesce(F.log10(F.col("n") + 0.5), F.lit(unseen)).alias("base"), F.lit(0.0).alias("score")))
    rare_grams = (scored.where("gram IS NOT NULL").select("row", "gram").join(grams, "gram").select(
        "row", F.lit(0).cast("long").alias("known"), F.lit(0.0).alias("base"), F.col("chance").alias("score")))
    rare = rare_words.union(rare_grams).groupBy("row").agg(
        F.sum("known").alias("more_known"), F.sum("base").alias("more_base"), F.sum("score").alias("more_score"))
    share = float(np.log10(total + 0.5 * (distinct + 1)))
    return (scored.where("n_tokens IS NOT NULL").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0)) - F.col("n_tokens") * share).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score")))


def _scored(rows, ids, tokens, known, base, score, words, grams) -> pa.RecordBatch:
    size = len(rows)
    filled = [pa.nulls(size, kind) if values is None else pa.array(values, kind) for values, kind in (
        (tokens, pa.int64()), (known, pa.int64()), (base, pa.float64()), (score, pa.float64()), (words, pa.binary()),
        (grams, pa.int64()))]
    return pa.RecordBatch.from_arrays([pa.array(rows), ids, *filled],
                                      ["row", "doc_id", "n_tokens", "known", "base", "score", "word", "gram"])
