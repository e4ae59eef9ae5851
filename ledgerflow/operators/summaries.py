"""Aggregates over the ledger: totals, breakdowns, monthly series and shares.

Every aggregate is a partial-plus-final ``groupBy``: rows are combined on
the map side, so a user holding a large share of the ledger sends one
partial row per task to the shuffle, not their rows.  Ratios use exact
decimal quotients and are cast to double at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import add_months, in_period, month_start, ts, year_month
from ledgerflow.functions.money import (mean_of, money, ratio_pct, savings_rate,
                                        sum_money, zero_money)
from ledgerflow.operators.common import expense_amount, income_amount, is_expense, is_income


def totals_by_type(tx: DataFrame) -> DataFrame:
    """Sum per (user, type) of the (already filtered) rows."""
    return tx.groupBy("user_id", "type").agg(sum_money("amount").alias("total"))


def category_totals(tx: DataFrame) -> DataFrame:
    """All-time (user, type, category) sum and count: the base of the all-time reports.

    It is far smaller than the ledger; reports that need several all-time
    figures derive all of them from this one aggregate.
    """
    return (tx.groupBy("user_id", "type", "category")
            .agg(sum_money("amount").alias("total"), F.count(F.lit(1)).alias("count")))


def user_totals(tx: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """All-time income and expense sums per user (0 when a type is absent)."""
    t = category_totals(tx) if totals is None else totals
    return (t.groupBy("user_id")
            .agg(F.coalesce(sum_money(income_amount("total")), zero_money()).alias("total_income"),
                 F.coalesce(sum_money(expense_amount("total")), zero_money())
                 .alias("total_expenses")))


def financial_summary(tx: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Income, expenses, net savings and savings rate per user, all rows counted."""
    t = user_totals(tx, totals)
    return t.select(
        "user_id", "total_income", "total_expenses",
        money(F.col("total_income") - F.col("total_expenses")).alias("net_savings"),
        savings_rate(F.col("total_income"), F.col("total_expenses")).alias("savings_rate"),
    )


def category_breakdown(tx: DataFrame) -> DataFrame:
    """Count and total per (user, type, category); categories compare exactly."""
    return (tx.groupBy("user_id", "type", "category")
            .agg(F.count(F.lit(1)).alias("count"), sum_money("amount").alias("total")))


def distinct_categories(tx: DataFrame) -> DataFrame:
    """Categories each user has used, across both types and all dates."""
    return tx.select("user_id", "category").distinct()


def monthly_rollup(tx: DataFrame) -> DataFrame:
    """Per (user, type, category, month) sum, count and largest amount.

    ``month`` is the first instant of the calendar month, NULL for undated
    rows.  Most monthly reports are second-level aggregates of this table,
    which is far smaller than the ledger.
    """
    return (tx.groupBy("user_id", "type", "category",
                       F.trunc("date", "month").cast("timestamp_ntz").alias("month"))
            .agg(sum_money("amount").alias("amount"),
                 F.count(F.lit(1)).alias("count"),
                 F.max("amount").alias("highest_amount")))


def monthly_category_spend(tx: DataFrame) -> DataFrame:
    """Monthly expense series per (user, category); empty months are absent."""
    return (tx.where(is_expense() & F.col("date").isNotNull())
            .groupBy("user_id", "category", year_month(F.col("date")).alias("year_month"))
            .agg(sum_money("amount").alias("amount"), F.count(F.lit(1)).alias("count")))


def _history_from_months(monthly: DataFrame) -> DataFrame:
    # Exact decimal means (sum / months) are kept alongside the doubles so that
    # rules can compare against them without rounding.
    return (monthly.groupBy("user_id", "category")
            .agg(sum_money("amount").alias("_spend_sum"),
                 F.sum("count").alias("_count_sum"),
                 F.max("amount").alias("max_monthly_spend"),
                 F.count(F.lit(1)).alias("months"))
            .withColumn("avg_spend_exact", mean_of(F.col("_spend_sum"), F.col("months")))
            .withColumn("avg_transactions_exact",
                        F.try_divide(F.col("_count_sum").cast("decimal(20,0)"),
                                     F.col("months").cast("int"))))


def category_history_exact(tx: DataFrame) -> DataFrame:
    """category_history plus its exact decimal means, for rule evaluation."""
    return _history_from_months(monthly_category_spend(tx))


def category_history(tx: DataFrame) -> DataFrame:
    """All-time mean monthly spend and count, and peak month, per expense category."""
    return history_of_months(monthly_category_spend(tx))


def history_of_months(monthly: DataFrame) -> DataFrame:
    """``category_history`` from the result of ``monthly_category_spend``."""
    h = _history_from_months(monthly)
    return h.select("user_id", "category",
                    F.col("avg_spend_exact").cast("double").alias("avg_spend"),
                    F.col("avg_transactions_exact").cast("double").alias("avg_transactions"),
                    "max_monthly_spend", "months")


def category_spend_stats(tx: DataFrame, as_of) -> DataFrame:
    """Mean, population deviation and maximum of monthly spend over the last six months."""
    recent = tx.where(is_expense() & in_period("last_6_months", as_of))
    monthly = (recent.groupBy("user_id", "category", year_month(F.col("date")).alias("ym"))
               .agg(sum_money("amount").alias("spend")))
    return (monthly.groupBy("user_id", "category")
            .agg(mean_of(F.sum("spend"), F.count(F.lit(1))).cast("double").alias("avg_spend"),
                 F.stddev_pop(F.col("spend").cast("double")).alias("std_spend"),
                 F.max("spend").alias("max_spend")))


def monthly_income_means(tx: DataFrame) -> DataFrame:
    """Users with dated income: exact mean monthly income (``_avg``) and month count."""
    monthly = (tx.where(is_income() & F.col("date").isNotNull())
               .groupBy("user_id", year_month(F.col("date")).alias("ym"))
               .agg(sum_money("amount").alias("income")))
    return (monthly.groupBy("user_id")
            .agg(mean_of(F.sum("income"), F.count(F.lit(1))).alias("_avg"),
                 F.count(F.lit(1)).alias("income_months")))


def average_monthly_income(tx: DataFrame) -> DataFrame:
    """Mean monthly income over months with income; 0 for users without any."""
    per_user = monthly_income_means(tx)
    users = tx.select("user_id").distinct()
    return (users.join(per_user, "user_id", "left")
            .select("user_id",
                    F.coalesce(F.col("_avg").cast("double"), F.lit(0.0)).alias("avg_income"),
                    F.coalesce(F.col("income_months"), F.lit(0)).cast("bigint")
                    .alias("income_months")))


def month_to_date_stats(tx: DataFrame, as_of) -> DataFrame:
    """This month's spend, count and largest amount per expense category, with income.

    One pass: rows dated this month are grouped by (user, type, category) and
    the user's income is taken from the Income groups of the same aggregate.
    """
    cur = tx.where(in_period("this_month", as_of))
    groups = (cur.groupBy("user_id", "type", "category")
              .agg(sum_money("amount").alias("current_spent"),
                   F.count(F.lit(1)).alias("count"),
                   F.max("amount").alias("highest_amount")))
    return month_to_date_from_groups(groups)


def month_to_date_from_groups(groups: DataFrame) -> DataFrame:
    """Finish month_to_date_stats from per (user, type, category) month aggregates."""
    income = (groups.where(is_income()).groupBy("user_id")
              .agg(sum_money("current_spent").alias("total_income")))
    exp = groups.where(is_expense()).drop("type")
    return (exp.join(income, "user_id", "left")
            .select("user_id", "category", "current_spent", "count", "highest_amount",
                    F.coalesce("total_income", zero_money()).alias("total_income")))


def rolling_spend_trend(tx: DataFrame, as_of) -> DataFrame:
    """Last 30 days of spending against the 30 before, graded up, down or flat."""
    cur = F.when(is_expense() & in_period("last_30_days", as_of), F.col("amount"))
    prev = F.when(is_expense() & in_period("previous_30_days", as_of), F.col("amount"))
    t = (tx.groupBy("user_id")
         .agg(F.coalesce(sum_money(cur), zero_money()).alias("current"),
              F.coalesce(sum_money(prev), zero_money()).alias("previous")))
    comparable = (F.col("current") > 0) & (F.col("previous") > 0)
    pct = ratio_pct(F.col("current") - F.col("previous"), F.col("previous"))
    return t.select(
        "user_id", "current", "previous",
        F.when(comparable, pct.cast("double")).alias("pct_change"),
        F.when(comparable, F.when(pct > 10, "up").when(pct < -10, "down").otherwise("flat"))
        .alias("code"),
    )


def monthly_financial_summary(tx: DataFrame) -> DataFrame:
    """Income, expenses, net and savings rate per (user, calendar month)."""
    t = (tx.where(F.col("date").isNotNull())
         .groupBy("user_id", year_month(F.col("date")).alias("year_month"))
         .agg(F.coalesce(sum_money(income_amount()), zero_money()).alias("income"),
              F.coalesce(sum_money(expense_amount()), zero_money()).alias("expenses")))
    return t.select("user_id", "year_month", "income", "expenses",
                    money(F.col("income") - F.col("expenses")).alias("net_savings"),
                    savings_rate(F.col("income"), F.col("expenses")).alias("savings_rate"))


def daily_spend_features(tx: DataFrame) -> DataFrame:
    """Per (user, day) expense total, count, mean and sample deviation (0 for one row)."""
    amt = F.col("amount").cast("double")
    return (tx.where(is_expense() & F.col("date").isNotNull())
            .groupBy("user_id", F.to_date("date").alias("day"))
            .agg(sum_money("amount").alias("daily_total"),
                 F.count(F.lit(1)).alias("transaction_count"),
                 mean_of(F.sum("amount"), F.count(F.lit(1))).cast("double").alias("avg_amount"),
                 # Identical amounts have exactly zero spread; merged partial
                 # aggregates would otherwise leave rounding noise.
                 F.when(F.min("amount") == F.max("amount"), F.lit(0.0))
                 .otherwise(F.coalesce(F.stddev_samp(amt), F.lit(0.0))).alias("amount_std")))


def _share(tx: DataFrame, kind, totals: DataFrame | None = None) -> DataFrame:
    t = category_totals(tx) if totals is None else totals
    groups = t.where(kind).select("user_id", "category", "total", "count")
    # The window runs over the aggregated groups (categories per user), not rows.
    user_total = money(F.sum("total").over(Window.partitionBy("user_id")))
    return groups.withColumn("_user_total", user_total)


def income_share(tx: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Income per category with its share of the user's income, to one decimal."""
    g = _share(tx, is_income(), totals).where(F.col("_user_total") > 0)
    return g.select("user_id", "category", "total", "count",
                    F.bround(ratio_pct(F.col("total"), F.col("_user_total")), 1)
                    .cast("double").alias("percentage"))


def expense_share_exact(tx: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Expense groups with the unrounded exact share (``_pct``) kept."""
    g = _share(tx, is_expense(), totals)
    return g.withColumn("_pct", F.when(F.col("_user_total") != 0,
                                       ratio_pct(F.col("total"), F.col("_user_total"))))


def expense_share(tx: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Expenses per category with its share of the user's expenses, to one decimal."""
    g = expense_share_exact(tx, totals)
    return g.select("user_id", "category", "total", "count",
                    F.bround(F.col("_pct"), 1).cast("double").alias("percentage"))


def month_over_month(tx: DataFrame, as_of) -> DataFrame:
    """This month's spend per expense category against last month's."""
    cur = F.when(in_period("this_month", as_of), F.col("amount"))
    prev = F.when(in_period("previous_month", as_of), F.col("amount"))
    low = ts(add_months(month_start(as_of), -1))
    t = (tx.where(is_expense() & (F.col("date") >= low))
         .groupBy("user_id", "category")
         .agg(sum_money(cur).alias("current"),
              F.coalesce(sum_money(prev), zero_money()).alias("previous"))
         .where(F.col("current").isNotNull()))
    pct = ratio_pct(F.col("current") - F.col("previous"), F.col("previous"))
    has_prev = F.col("previous") > 0
    return t.select(
        "user_id", "category", "current", "previous",
        F.when(has_prev, pct.cast("double")).alias("pct_change"),
        F.when(has_prev, F.when(pct > 30, "spend_up").when(pct < -20, "spend_down"))
        .alias("code"),
    )


def savings_tier(tx: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Four-tier grade of the all-time savings rate (users with income only)."""
    t = user_totals(tx, totals).where(F.col("total_income") > 0)
    rate = ratio_pct(F.col("total_income") - F.col("total_expenses"), F.col("total_income"))
    return t.select(
        "user_id", rate.cast("double").alias("savings_rate"),
        F.when(rate >= 50, "excellent").when(rate >= 30, "good").when(rate >= 20, "healthy")
        .otherwise("low").alias("tier"),
    )


def concentration_flags(tx: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Expense categories above 30% of the user's all-time expenses (unrounded)."""
    g = expense_share_exact(tx, totals).where(F.col("_user_total") > 0)
    return (g.where(F.col("_pct") > 30)
            .select("user_id", "category", F.col("_pct").cast("double").alias("percentage")))
