"""How corpus filters interact: what each one removes in every order of applying them.

Every document gets a mask with one bit per filter that it fails.  Documents with
equal masks behave alike, so the corpus shrinks to a few cells per part.  A
recursive query then follows each cell along every order: it extends a prefix of
filters by an unused letter, carries the bits applied so far, and notes at each
level what that step does to the cell.  The counts of the parts come in last.

Copies of a text are told by its digest.  They are counted before they meet, so
a text that fills a large share of the corpus is a few rows by then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerflow.llm.common import whole_text
from ledgerflow.session import materialize

SPACE = r"[\x20\x09-\x0D]+"
CAPITAL = "[A-Z]"
SYMBOL = "[#$%&*|]"
LEAST_WORDS = 50
LEAST_DISTINCT_PCT = 65
MOST_CAPITALS_PCT = 5

#: The filters by letter: too short, repetitive, shouting, symbols, copies of an earlier document.
FILTERS = "ABCDE"
COPY_BIT = 1 << FILTERS.index("E")
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]

FOLLOW_ORDERS = """
WITH RECURSIVE steps AS (
    SELECT mask, '' AS prefix, '' AS letter, 0 AS step, 0 AS applied,
           FALSE AS kept, FALSE AS removed, FALSE AS redundant, FALSE AS alone
    FROM {cells}
    UNION ALL
    SELECT mask, concat(prefix, f.letter), f.letter, step + 1, applied | f.bit,
           mask & (applied | f.bit) = 0,
           mask & f.bit > 0 AND mask & applied = 0,
           mask & f.bit > 0 AND mask & applied > 0,
           mask = f.bit
    FROM steps LATERAL VIEW explode(transform(split(:filters, ''), (x, i) -> struct(x AS letter, 1 << i AS bit))) AS f
    WHERE applied & f.bit = 0
)
SELECT * FROM steps WHERE step > 0
"""


def text_failures(text: Column) -> Column:
    """Bits of the filters that judge a text by itself."""
    words = F.array_remove(F.split(text, SPACE), "")
    n_words, n_distinct = F.size(words).cast("long"), F.size(F.array_distinct(words)).cast("long")
    fails = [n_words < LEAST_WORDS,
             n_distinct * 100 < n_words * LEAST_DISTINCT_PCT,
             F.regexp_count(text, F.lit(CAPITAL)).cast("long") * 100 > F.length(text).cast("long") * MOST_CAPITALS_PCT,
             text.rlike(SYMBOL)]
    return sum((F.when(fail, 1 << bit).otherwise(0) for bit, fail in enumerate(fails)), F.lit(0))


def failure_cells(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "source") -> DataFrame:
    """``part, mask, documents, good, toxic``: the documents of each part by the filters they fail.

    NULL texts count as empty and NULL parts as the empty string.  A document is
    a copy if a smaller id has the same text; rows without an id are neither
    copies nor originals of others.  Repeated rows count each time.  Documents
    without labels are neither good nor toxic; of several labels for an id, any will do.
    """
    text = whole_text(text_col)
    judged = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"),
                         F.unhex(F.sha2(text, 256)).alias("digest"), text_failures(text).alias("mask"))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    alike = ["digest", "mask", "part", "good", "toxic"]
    texts = (judged.join(marks, "doc_id", "left").groupBy(*alike, "doc_id").agg(F.count(F.lit(1)).alias("rows"))
             .groupBy(*alike).agg(F.sum("rows").alias("rows"), F.min("doc_id").alias("least"),
                                  F.min_by("rows", "doc_id").alias("of_least"),
                                  F.sum(F.when(F.col("doc_id").isNull(), F.col("rows")).otherwise(0)).alias("nameless")))
    # By now a text has one row per part and label, however many copies there are.
    first = F.min("least").over(W.partitionBy("digest"))
    originals = F.col("nameless") + F.when(F.col("least") == first, F.col("of_least")).otherwise(0)
    split = F.explode(F.array(
        F.struct(F.col("mask"), F.col("originals").alias("rows")),
        F.struct(F.col("mask").bitwiseOR(F.lit(COPY_BIT)).alias("mask"), (F.col("rows") - F.col("originals")).alias("rows"))))
    return (texts.withColumn("originals", originals).select("part", "good", "toxic", split.alias("cell"))
            .where("cell.rows > 0").groupBy("part", "cell.mask")
            .agg(F.sum("cell.rows").alias("documents"),
                 F.sum(F.when(F.col("good"), F.col("cell.rows")).otherwise(0)).alias("good"),
                 F.sum(F.when(F.col("toxic"), F.col("cell.rows")).otherwise(0)).alias("toxic")))


def follow_orders(cells: DataFrame, filters: str = FILTERS) -> DataFrame:
    """``part, filter_order, step, filter`` and the counts of each step, for every order.

    ``cells`` has ``part, mask, documents, good, toxic``; bit ``i`` of a mask
    stands for letter ``i`` of ``filters``.  ``shapley`` is what a filter removes
    from the part, summed over all orders.  Without any cell there are no rows.
    """
    steps = materialize(cells.sparkSession.sql(
        FOLLOW_ORDERS, {"filters": filters}, cells=cells.select("mask").distinct()), "filter-steps")
    tallies = {"kept": ("kept", "documents"), "removed": ("removed", "documents"), "redundant": ("redundant", "documents"),
               "unique_fails": ("alone", "documents"), "good_lost": ("removed", "good"), "toxic_lost": ("removed", "toxic")}
    levels = steps.join(cells, "mask").groupBy("part", "prefix", F.col("letter").alias("filter")).agg(
        *(F.sum(F.when(F.col(when), F.col(of)).otherwise(0)).alias(name) for name, (when, of) in tallies.items()))
    # Orders that begin alike share their first steps.
    orders = (steps.where(F.col("step") == len(filters)).select(F.col("prefix").alias("filter_order")).distinct()
              .select("filter_order", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step"))
              .withColumn("prefix", F.expr("left(filter_order, step)")))
    return levels.join(orders, "prefix").select(
        "part", "filter_order", "step", "filter", *COUNTS,
        F.sum("removed").over(W.partitionBy("part", "filter")).alias("shapley"))


def filter_interactions(docs: DataFrame, labels: DataFrame, **columns) -> DataFrame:
    """Counts of every step of every order of the filters, for each part of ``docs``."""
    return follow_orders(materialize(failure_cells(docs, labels, **columns), "filter-cells"))
