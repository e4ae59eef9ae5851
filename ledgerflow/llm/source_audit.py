"""How the sources of a language differ in their words.

Texts that occur more than once in a language are collapsed first: one text with
the number of its documents in every source.  Each text is then split into terms
once, and its counts are weighted by those numbers.  What is left is small, a
count per source and term, and sources are compared on it pair by pair.

Terms that a source lacks all have the same share there.  Pairs are therefore
compared only over terms that occur in one of them; all others add the same
difference, which is put in as a product.  Terms are dealt out in chunks, and
chunks with very many sources in tiles, so no task holds all of them.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerflow.llm.common import prepare_workers, whole_text
from ledgerflow.llm.tiles import pair_up_tiles
from ledgerflow.session import materialize

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
PRIOR = 5
UNIT = 1_000_000_000
#: Counts that a task gathers before it passes them on.
HELD_COUNTS = 1_000_000
CHUNK_TERMS = 4096
TILE_ROWS = 1 << 18

#: Letters in lower case and everything beyond ASCII stand for themselves, the rest ends a term.
LETTERS = bytes(b if b > 0x7F else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """Maximal runs of ASCII letters and characters beyond ASCII; only A-Z are lower-cased."""
    return text.translate(LETTERS).split()


def collapsed_texts(docs: DataFrame, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    """``lang, text, holders``: every text of a language once, with its documents per source."""
    text = whole_text(text_col)
    rows = docs.select(whole_text(lang_col).alias("lang"), whole_text(source_col).alias("source"), text.alias("text"),
                       F.unhex(F.sha2(text, 256)).alias("digest"))
    holders = (rows.groupBy("lang", "digest", "source").agg(F.count(F.lit(1)).alias("documents"))
               .groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "documents")).alias("holders")))
    return (rows.groupBy("lang", "digest").agg(F.first("text").alias("text")).join(holders, ["lang", "digest"])
            .select("lang", F.col("text").cast("binary").alias("text"), "holders"))


def tally_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents and occurrences of each term by language and source, gathered over many texts."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def passed_on() -> Iterator[pd.DataFrame]:
        for (lang, source), (documents, counts) in held.items():
            if counts:
                yield pd.DataFrame({"lang": lang, "source": source, "term": [t.decode() for t in counts],
                                    "documents": [documents[t] for t in counts], "count": list(counts.values())})
        held.clear()

    for batch in batches:
        for lang, text, holders in zip(batch["lang"], batch["text"], batch["holders"]):
            words = Counter(terms_of(text))
            for holder in holders:
                documents, counts = held[lang, holder["source"]]
                n = holder["documents"]
                documents.update(words.keys() if n == 1 else dict.fromkeys(words, n))
                counts.update(words if n == 1 else {word: n * count for word, count in words.items()})
        if sum(len(counts) for _, counts in held.values()) > HELD_COUNTS:
            yield from passed_on()
    yield from passed_on()


def kept_terms(docs: DataFrame, least_documents: int, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    """``lang, source, term, count`` of terms in at least ``least_documents`` documents of their language."""
    tallied = collapsed_texts(docs, text_col, lang_col, source_col).mapInPandas(
        tally_terms, "lang string, source string, term string, documents long, count long")
    counted = tallied.groupBy("lang", "source", "term").agg(
        F.sum("documents").alias("documents"), F.sum("count").alias("count"))
    spread = F.sum("documents").over(W.partitionBy("lang", "term"))
    return counted.withColumn("spread", spread).where(F.col("spread") >= least_documents).select(
        "lang", "source", "term", "count")


def share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, rounded down, plus one; 0 without any term."""
    wide = "decimal(20,0)"
    over = F.call_function("div", (count.cast(wide) + PRIOR) * F.lit(UNIT), total.cast(wide) + terms * PRIOR)
    return F.when(terms > 0, over + 1).otherwise(0).cast("long")


def compare_sources(rows: pd.DataFrame) -> pd.DataFrame:
    """Summed differences of all pairs of sources that one chunk of terms accounts for.

    Each source has a row without a term for the share of terms that it lacks.
    The terms outside every chunk's rows are put in by the first chunk.
    """
    own = rows["term"].isna()
    sources = rows[own].reset_index(drop=True)
    term, names = pd.factorize(rows["term"][~own])
    lacking = sources["share"].to_numpy(np.int64)
    shares = np.repeat(lacking[:, None], len(names), axis=1)
    shares[pd.Index(sources["source"]).get_indexer(rows["source"][~own]), term] = rows["share"][~own]
    others = (rows["terms"].iloc[0] if rows["chunk"].iloc[0] == 0 else 0) - len(names)
    tile, first, second = sources["tile"].to_numpy(), rows["first"].iloc[0], rows["second"].iloc[0]
    left, right, value = [np.zeros(0, int)], [np.zeros(0, int)], [np.zeros(0, np.int64)]
    for i in np.flatnonzero(tile == first):
        j = np.arange(i + 1, len(sources)) if first == second else np.flatnonzero(tile == second)
        left.append(np.full(len(j), i))
        right.append(j)
        value.append(np.abs(shares[j] - shares[i]).sum(axis=1) + others * np.abs(lacking[j] - lacking[i]))
    source = sources["source"].to_numpy(object)
    lang = np.full(sum(map(len, left)), rows["lang"].iloc[0], object)
    return pd.DataFrame({"lang": lang, "source": source[np.concatenate(left)], "item": source[np.concatenate(right)],
                         "value": np.concatenate(value)})


def source_differences(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS,
                       text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Part ``pair`` has each other source of the language with the summed
    difference of all term shares; part ``term`` has the terms whose share in the
    source exceeds that in the language most, at most ``top_terms``.  NULL texts,
    languages and sources count as empty strings, and repeated rows as documents
    of their own.  A source without terms has the smoothed shares alone.
    """
    prepare_workers(docs.sparkSession)
    kept = materialize(kept_terms(docs, least_documents, text_col, lang_col, source_col), "kept-terms")
    in_lang = kept.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"))
    langs = in_lang.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_count").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = materialize(
        docs.select(whole_text(lang_col).alias("lang"), whole_text(source_col).alias("source")).distinct()
        .join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .na.fill(0, ["total", "terms", "lang_total"]), "source-totals")
    shares = kept.join(groups, ["lang", "source"]).withColumn("share", share(F.col("count"), F.col("total"), F.col("terms")))

    usual = share(F.col("lang_count"), F.col("lang_total"), F.col("terms"))
    order = W.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    above = (shares.join(in_lang, ["lang", "term"])
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                     (F.col("share") - usual).alias("value"))
             .where("value > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms))

    chunks = F.greatest(F.ceil(F.col("terms") / CHUNK_TERMS), F.lit(1)).cast("int")
    lacking = groups.select(
        "lang", "source", F.lit(None).cast("string").alias("term"), "terms",
        share(F.lit(0), F.col("total"), F.col("terms")).alias("share"), F.explode(F.sequence(F.lit(0), chunks - 1)).alias("chunk"))
    present = shares.select("lang", "source", "term", "terms", "share", F.pmod(F.xxhash64("term"), chunks).cast("int").alias("chunk"))
    apart = (pair_up_tiles(present.union(lacking), ["lang", "chunk"], "source", TILE_ROWS)
             .groupBy("lang", "chunk", "first", "second")
             .applyInPandas(compare_sources, "lang string, source string, item string, value long")
             .groupBy("lang", F.least("source", "item").alias("source"), F.greatest("source", "item").alias("item"))
             .agg(F.sum("value").alias("value")))
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    pairs = (apart.select("lang", both.alias("pair"), "value")
             .select("lang", "pair.source", F.lit("pair").alias("part"), "pair.item", "value")
             .withColumn("rank", F.row_number().over(order)))
    return pairs.unionByName(above)
