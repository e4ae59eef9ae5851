"""Spending patterns and the all-time insight report.

Time-of-day and merchant patterns are per-user aggregates; user baselines
are aggregated separately and joined back on ``user_id``, never computed
by a window over ledger rows.  Grades compare exact cross-multiplied
decimals.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.money import mean_of, sum_money
from ledgerflow.operators.common import is_expense
from ledgerflow.operators.summaries import (category_totals, concentration_flags,
                                            expense_share, expense_share_exact,
                                            financial_summary, income_share, savings_tier,
                                            user_totals)

# Merchant keyword groups, tried in this order; the first group with a
# keyword inside the lower-cased note wins, otherwise the type is 'other'.
MERCHANT_KEYWORDS = [
    ("online", ["amazon", "flipkart", "myntra", "swiggy", "zomato"]),
    ("retail", ["store", "shop", "market", "mall"]),
    ("food", ["restaurant", "cafe", "food", "dining"]),
    ("transport", ["uber", "ola", "metro", "bus", "train"]),
    ("utility", ["electricity", "water", "gas", "internet"]),
]

TIME_SLOTS = ["morning", "afternoon", "evening", "night"]


def merchant_type(note: Column) -> Column:
    text = F.lower(note)
    expr = None
    for name, words in MERCHANT_KEYWORDS:
        hit = reduce(lambda a, b: a | b, [text.contains(w) for w in words])
        expr = F.when(hit, F.lit(name)) if expr is None else expr.when(hit, F.lit(name))
    return F.coalesce(expr.otherwise(F.lit("other")), F.lit("other"))


def merchant_tags(tx: DataFrame) -> DataFrame:
    """Merchant type from note keywords, and whether it is an online merchant."""
    t = tx.select("id", "user_id", merchant_type(F.col("note")).alias("merchant_type"))
    return t.withColumn("is_online", F.col("merchant_type") == "online")


def _merchant_groups(tx: DataFrame, days: Column) -> DataFrame:
    t = tx.where(is_expense()).withColumn("merchant_type", merchant_type(F.col("note")))
    g = (t.groupBy("user_id", "merchant_type")
         .agg(F.count(F.lit(1)).alias("total_transactions"),
              F.bround(mean_of(F.sum("amount"), F.count(F.lit(1))), 2).cast("double")
              .alias("avg_amount"),
              sum_money("amount").alias("total_spent"),
              days.cast("bigint").alias("unique_days")))
    n, d = F.col("total_transactions"), F.col("unique_days")
    freq = F.when(d > 0, n / d).otherwise(F.lit(0.0))
    risk = (F.when((d > 0) & (n * 2 > d * 3), "high").when((d > 0) & (n * 2 > d), "medium")
            .otherwise("low"))
    return g.select("user_id", "merchant_type", "total_transactions", "avg_amount",
                    "total_spent", "unique_days", freq.alias("frequency"), risk.alias("risk_level"))


def merchant_patterns(tx: DataFrame) -> DataFrame:
    """Spend and visit frequency per (user, merchant type) with a risk grade.

    A set of days is bounded by the calendar and needs one shuffle, a distinct
    count two.
    """
    return _merchant_groups(tx, F.size(F.collect_set(F.to_date("date"))))


def approx_merchant_patterns(tx: DataFrame, log2_registers: int = 14) -> DataFrame:
    """As :func:`merchant_patterns` with a HyperLogLog estimate of distinct days.

    The sketches grow with the days they hold, so that the many users with few
    days take little memory.  2**14 registers err by 0.8% (one deviation).
    """
    days = F.hll_sketch_agg(F.unix_date(F.to_date("date")), F.lit(log2_registers))
    return _merchant_groups(tx, F.hll_sketch_estimate(days))


def time_slot(hour: Column) -> Column:
    return (F.when((hour >= 6) & (hour < 12), "morning")
            .when((hour >= 12) & (hour < 18), "afternoon")
            .when((hour >= 18) & (hour < 22), "evening").otherwise("night"))


def time_slot_patterns(tx: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Expense spend per part of day, graded against the user's mean transaction."""
    exp = tx.where(is_expense())
    slots = (exp.where(F.col("date").isNotNull())
             .groupBy("user_id", time_slot(F.hour("date")).alias("time_slot"))
             .agg(sum_money("amount").alias("total_spent"),
                  F.count(F.lit(1)).alias("transaction_count")))
    if totals is None:
        user = exp.groupBy("user_id").agg(sum_money("amount").alias("_u_sum"),
                                         F.count(F.lit(1)).alias("_u_n"))
    else:
        user = totals.where(is_expense()).groupBy("user_id").agg(
            sum_money("total").alias("_u_sum"), F.sum("count").alias("_u_n"))
    j = slots.join(user, "user_id")
    # slot mean vs user mean, cross-multiplied: S/n > 1.2 U/m  <=>  10 S m > 12 U n
    lhs = F.col("total_spent") * F.col("_u_n").cast("decimal(20,0)") * 10
    rhs = F.col("_u_sum") * F.col("transaction_count").cast("decimal(20,0)")
    code = F.when(lhs > rhs * 12, "higher").when(lhs < rhs * 8, "lower").otherwise("typical")
    return j.select("user_id", "time_slot",
                    mean_of(F.col("total_spent"), F.col("transaction_count")).cast("double")
                    .alias("avg_amount"),
                    "total_spent", "transaction_count", code.alias("code"))


def insight_recommendations(tx: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Prioritised actions from the savings rate and dominant expense categories."""
    t = user_totals(tx, totals).where(F.col("total_income") > 0)
    net = F.col("total_income") - F.col("total_expenses")
    inc = F.col("total_income")
    sav = t.select("user_id",
                   F.when(net * 5 < inc, "high").when(net * 2 > inc, "low").alias("priority"),
                   F.when(net * 5 < inc, "raise_savings").when(net * 2 > inc, "invest_surplus")
                   .alias("code"),
                   F.lit(None).cast("string").alias("category"), F.lit(0).alias("_kind")
                   ).where(F.col("code").isNotNull())
    shares = expense_share_exact(tx, totals)
    cat = (shares.where(F.bround(F.col("_pct"), 1) > 30)
           .select("user_id", F.lit("high").alias("priority"),
                   F.lit("reduce_category").alias("code"), "category", F.lit(1).alias("_kind")))
    rows = sav.unionByName(cat)
    w = Window.partitionBy("user_id").orderBy("_kind", "category")
    return rows.select("user_id", F.row_number().over(w).cast("int").alias("seq"),
                       "priority", "code", "category")


def _section(df: DataFrame, no: int, name: str, code, item, value, order) -> DataFrame:
    w = Window.partitionBy("user_id").orderBy(*order)
    return df.select("user_id", F.lit(no).alias("section_no"), F.lit(name).alias("section"),
                     F.row_number().over(w).cast("int").alias("seq"),
                     code.cast("string").alias("code"), item.cast("string").alias("item"),
                     value.cast("double").alias("value"))


def spending_insights_report(tx: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Seven-section long report per user; empty sections are omitted.

    Every section but the time of day comes from ``totals``
    (:func:`category_totals`); pass it materialised to read the ledger once
    for those six sections.
    """
    null = F.lit(None)
    totals = category_totals(tx) if totals is None else totals
    summary = financial_summary(tx, totals)
    slot_rank = F.coalesce(*[F.when(F.col("time_slot") == s, F.lit(i))
                             for i, s in enumerate(TIME_SLOTS)])
    parts = [
        _section(summary, 1, "summary", F.lit("savings_rate"), null, F.col("savings_rate"),
                 [F.col("user_id")]),
        _section(income_share(tx, totals), 2, "income", F.lit("income_share"), F.col("category"),
                 F.col("percentage"), [F.col("category")]),
        _section(expense_share(tx, totals), 3, "expense", F.lit("expense_share"), F.col("category"),
                 F.col("percentage"), [F.col("category")]),
        _section(savings_tier(tx, totals), 4, "savings", F.col("tier"), null, F.col("savings_rate"),
                 [F.col("user_id")]),
        _section(time_slot_patterns(tx, totals), 5, "temporal", F.col("code"), F.col("time_slot"),
                 F.col("avg_amount"), [slot_rank]),
        _section(concentration_flags(tx, totals), 6, "category", F.lit("concentrated"),
                 F.col("category"), F.col("percentage"), [F.col("category")]),
        _section(insight_recommendations(tx, totals), 7, "recommendations", F.col("code"),
                 F.col("category"), null, [F.col("seq")]),
    ]
    return reduce(DataFrame.unionByName, parts)
