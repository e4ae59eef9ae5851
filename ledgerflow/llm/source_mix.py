"""Mixing sources to target weights by Pareto order sampling.

Every source is given a target number of words.  A source whose target is
above its size first gives certain whole copies of all its documents; what is
left is a sample without replacement.  A document's odds of being in it grow with
its length, because longer texts show more connected language.
The sample is taken by order: documents are ranked by random odds divided by
inclusion odds, and the first ones are taken until their words fill the rest.
Where that cut falls scales the odds of a source's documents alike, so only their
proportions are set beforehand.

A source's ranking is cut into slices whose sizes are summed first, so no task
ever sorts more than a slice, and the outcome is one cut-off per source.
Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerflow.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
SLICES = 4096
SEED = 42


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def random_share(key: Column, size: Column) -> Column:
    """A number in (0, 1) that depends on nothing but the document."""
    return (F.pmod(F.xxhash64(F.lit(SEED), key, size), F.lit(2**52)) + 0.5) / float(2**52)


def inclusion_odds(size: Column) -> Column:
    """Odds of a document against those of others in its source."""
    return F.log(size + 2.0)


def place_of(doc_id: Column, size: Column) -> Column:
    """Place in the ranking, from 0 to 1: random odds over inclusion odds, written as a share."""
    share = random_share(doc_id, size)
    return share / (share + (1 - share) * inclusion_odds(size))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """``source, source_size, target`` for ``sizes`` (``source, size``).

    Sources in code point order, NULL last, take the weights in turn and share
    ``total_share`` of all words.  No target exceeds ``most_copies`` times its
    source; the excess is shared again by weight.  Filling sources up in the
    order of cap per weight gives rising levels until the first one that stays
    below its cap; that highest level times the weight is every other target.
    """
    turn = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    capped = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn % len(weights)))
              .withColumn("cap", F.col("source_size") * float(most_copies)))
    every = W.partitionBy()
    before = W.orderBy(F.col("cap") / F.col("weight"), F.col("source")).rowsBetween(W.unboundedPreceding, -1)
    rest = total_share * F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (capped.withColumn("level", rest / weight)
            .withColumn("level", F.max("level").over(every))
            .select("source", "source_size",
                    F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def mix_plan(sizes: DataFrame, **options) -> DataFrame:
    """``source, source_size, target, copies, last`` from ``doc_id, source, size``.

    Every document of the source is taken ``copies`` times, and once more if
    its place in the ranking is not after ``last``.
    """
    rate = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    targets = (source_targets(sizes, **options).withColumn("copies", F.floor(rate).cast("int"))
               .withColumn("wanted", (rate - F.col("copies")) * F.col("source_size")))
    targets = materialize(targets, "mix-targets")
    ranked = sizes.withColumn("slice", F.floor(place_of(F.col("doc_id"), F.col("size")) * SLICES))
    slices = ranked.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    upto = W.partitionBy("source").orderBy("slice")
    slices = slices.withColumn("before", F.sum("words").over(upto) - F.col("words"))
    same = F.col("s.source").eqNullSafe(F.col("t.source"))
    edge = (slices.alias("s").join(targets.where("wanted > 0").alias("t"), same)
            .where("before < wanted AND wanted <= before + words")
            .select("s.source", "slice", "before", "wanted"))
    same = F.col("r.source").eqNullSafe(F.col("e.source")) & (F.col("r.slice") == F.col("e.slice"))
    place = ranking(F.col("doc_id"), F.col("size"))
    order = W.partitionBy("source").orderBy("place")
    last = (ranked.alias("r").join(edge.alias("e"), same)
            .select("r.source", "size", "before", "wanted", place.alias("place"))
            .withColumn("middle", F.col("before") + F.sum("size").over(
                order.rowsBetween(W.unboundedPreceding, 0)) - F.col("size") / 2)
            .groupBy("source").agg(F.max(F.when(F.col("middle") <= F.col("wanted"), F.col("place"))).alias("inside"),
                                   F.min("place").alias("least")))
    same = F.col("t.source").eqNullSafe(F.col("l.source"))
    # Without a document of the edge slice inside, the cut lies just before its first one.
    plan = (targets.alias("t").join(last.alias("l"), same, "left")
            .select("t.source", "source_size", "target", "copies",
                    F.coalesce("inside", "least").alias("last"), F.col("inside").isNotNull().alias("closed")))
    # Written, its size is known: while it is small, Spark sends it to the documents
    # instead of dealing the documents out by source.
    return materialize(plan, "mix-plan")


def ranking(doc_id: Column, size: Column) -> Column:
    """Place in the ranking, then the document itself to settle ties."""
    return F.struct(place_of(doc_id, size).alias("place"), doc_id.alias("doc_id"), size.alias("size"))


def copies_taken(doc_id: Column, size: Column) -> Column:
    """Copies of a document that the joined plan takes."""
    place = ranking(doc_id, size)
    extra = F.when(F.col("last").isNull(), False).when(F.col("closed"), place <= F.col("last")).otherwise(
        place < F.col("last"))
    return F.col("copies") + extra.cast("int")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                **options) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every document.

    ``size`` is its number of words, ``taken`` the words that the mix takes of
    it, copies counted.  NULL texts have size 0; NULL is a source of its own.
    The same documents give the same mix in every run, and repeated rows are
    taken alike, so a source misses its target by half a document and the
    repeats of one at most.
    """
    sizes = materialize(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                                    word_count(F.col(text_col)).alias("size")), "document-sizes")
    joined = sizes.alias("d").join(mix_plan(sizes, **options).alias("p"),
                                   F.col("d.source").eqNullSafe(F.col("p.source")), "left")
    return joined.select("doc_id", "size", "source_size", "target",
                         (F.col("size") * copies_taken(F.col("doc_id"), F.col("size"))).alias("taken"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    **options) -> DataFrame:
    """``docs`` as the mix takes them: left out, once, or repeated.

    Columns are returned as they are, whatever their names.  Documents without
    words are taken like others of their source; NULL is a source of its own.
    """
    whole = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("doc_id"), F.col(source_col).alias("of"),
                        word_count(F.col(text_col)).alias("size"))
    sizes = materialize(whole.select("doc_id", F.col("of").alias("source"), "size"), "document-sizes")
    plan = mix_plan(sizes, **options).drop("source_size", "target")
    taken = F.array_repeat(F.lit(0), copies_taken(F.col("doc_id"), F.col("size")))
    return (whole.join(plan, F.col("of").eqNullSafe(F.col("source")), "left")
            .select("doc", F.explode(taken)).select("doc.*"))
