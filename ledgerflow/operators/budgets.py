"""Budget rules: thresholds, monthly alerts, category status, advice and trends.

The monthly reports are computed from :func:`monthly_rollup` — one
aggregate of the ledger per (user, type, category, month) — so the ledger
is scanned and shuffled once per report, and every later step works on a
table bounded by users x categories x months.  Rules compare exact decimal
quotients, so values lying exactly on a threshold are graded consistently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import add_months, in_period, month_start, ts
from ledgerflow.functions.money import money, ratio_pct, sum_money, zero_money
from ledgerflow.operators.common import is_expense, is_income
from ledgerflow.operators.policy import attach_allocation, attach_category_policy
from ledgerflow.operators.summaries import (category_spend_stats, financial_summary,
                                            monthly_income_means, monthly_rollup)

DEC1 = "decimal(2,1)"


def category_stats_from_rollup(rollup: DataFrame, as_of) -> DataFrame:
    """Per (user, expense category): this month's figures, all-time monthly
    history (exact decimal means) and the user's income this month.

    One aggregate over the rollup gives every category-level figure; the
    user's income is a window over that small per-category table, so the
    ledger is aggregated once.
    """
    cur = F.col("month") >= ts(month_start(as_of))
    dated = F.col("month").isNotNull()
    g = (rollup.groupBy("user_id", "type", "category")
         .agg(sum_money(F.when(cur, F.col("amount"))).alias("current_spent"),
              F.sum(F.when(cur, F.col("count"))).alias("count"),
              F.max(F.when(cur, F.col("highest_amount"))).alias("highest_amount"),
              sum_money(F.when(dated, F.col("amount"))).alias("_spend_sum"),
              F.sum(F.when(dated, F.col("count"))).alias("_count_sum"),
              F.max(F.when(dated, F.col("amount"))).alias("max_monthly_spend"),
              F.count(F.when(dated, F.lit(1))).alias("months")))
    user = Window.partitionBy("user_id")
    income = F.sum(F.when(is_income(), F.col("current_spent"))).over(user)
    g = g.withColumn("total_income", F.coalesce(money(income), zero_money()))
    exp = g.where(is_expense()).drop("type")
    months = F.col("months").cast("int")
    return (exp
            .withColumn("avg_spend_exact", F.when(months > 0, F.try_divide(F.col("_spend_sum"),
                                                                             months)))
            .withColumn("avg_transactions_exact", F.when(months > 0, F.try_divide(
                F.col("_count_sum").cast("decimal(20,0)"), months))))


def _above_mean(x, k_num: int, k_den: int, total, months):
    """``x > (k_num / k_den) x total / months`` exactly; the mean is 0 without months."""
    return F.when(months > 0, x * months * k_den > total * k_num).otherwise(x > 0)


def _below_mean(x, k_num: int, k_den: int, total, months):
    """``x < (k_num / k_den) x total / months`` exactly; the mean is 0 without months."""
    return F.when(months > 0, x * months * k_den < total * k_num).otherwise(x < 0)


def status_from_rollup(rollup: DataFrame, allocation_policy: DataFrame,
                       category_policy: DataFrame, as_of) -> DataFrame:
    """Category budget status with the exact helper columns the rules need.

    The budget is carried as ``budget_num / budget_den`` (income x allocation
    B over 1, or the policy limit), so usage thresholds compare
    ``100 x spent x den >= pct x num`` without any rounding.
    """
    j = category_stats_from_rollup(rollup, as_of)
    j = attach_category_policy(j, category_policy)
    j = attach_allocation(j, allocation_policy, "B", "allocation_b")
    zero = F.lit(0)
    j = j.select(
        "user_id", "category",
        F.coalesce("current_spent", zero_money()).alias("current_spent"),
        F.coalesce("count", zero).cast("bigint").alias("count"),
        F.coalesce("highest_amount", zero_money()).alias("highest_amount"),
        "total_income",
        F.coalesce("_spend_sum", zero_money()).alias("_spend_sum"),
        F.coalesce("_count_sum", zero).cast("bigint").alias("_count_sum"),
        F.coalesce("months", zero).cast("bigint").alias("months"),
        F.coalesce("avg_spend_exact", zero).alias("avg_spend_exact"),
        F.coalesce("avg_transactions_exact", zero).alias("avg_transactions_exact"),
        F.coalesce("max_monthly_spend", zero_money()).alias("_max_month"),
        "limit_num", "limit_den", "limit_amount", "warning_pct", "critical_pct", "tips",
        "critical_tips", "allocation_b",
    )
    from_income = F.col("total_income") > 0
    # income (18,2) x allocation (5,3) and the limit (22,4) share decimal(24,5) exactly
    j = (j.withColumn("budget_num", F.when(from_income, F.col("total_income") * F.col("allocation_b"))
                      .otherwise(F.col("limit_num")).cast("decimal(24,5)"))
         .withColumn("budget_den", F.when(from_income, F.lit(1)).otherwise(F.col("limit_den"))
                     .cast("int")))
    num, den, spent = F.col("budget_num"), F.col("budget_den"), F.col("current_spent")
    scaled = spent * den * 100
    pct = F.when(num > 0, scaled.cast("double") / num.cast("double")).otherwise(F.lit(0.0))

    def reaches(p):
        return F.when(num > 0, scaled >= num * p).otherwise(F.lit(0) >= p)

    status = (F.when(reaches(F.col("critical_pct")), "critical")
              .when(reaches(F.col("warning_pct")), "warning")
              .when(reaches(F.lit(50)), "notice").otherwise("good"))
    return j.select(
        "*",
        F.col("avg_spend_exact").cast("double").alias("avg_spend"),
        F.bround(F.col("avg_transactions_exact"), 1).cast("double")
        .alias("avg_transactions_rounded"),
        F.col("_max_month").cast("double").alias("max_monthly_spend"),
        (num.cast("double") / den).alias("monthly_budget"),
        pct.alias("pct_used"),
        status.alias("status"),
    ).drop("_max_month")


STATUS_COLUMNS = ["user_id", "category", "current_spent", "count", "highest_amount",
                  "total_income", "avg_spend", "avg_transactions_rounded",
                  "max_monthly_spend", "monthly_budget", "pct_used", "status"]


def category_budget_status(tx: DataFrame, allocation_policy: DataFrame,
                           category_policy: DataFrame, as_of) -> DataFrame:
    """This month's budget, usage and four-level status per user expense category."""
    s = status_from_rollup(monthly_rollup(tx), allocation_policy, category_policy, as_of)
    return s.select(*STATUS_COLUMNS)


def _extra(cond, code: str):
    return F.when(cond, F.array(F.lit(code))).otherwise(F.array().cast("array<string>"))


def advice_tips_from_status(status: DataFrame) -> DataFrame:
    """Per status row, the ordered tip list chosen by its status (``tip_list``).

    Comparisons with the historical means are cross-multiplied by the number
    of months, so a value equal to a mean multiple is never counted as above it.
    """
    spent, cnt, hi = F.col("current_spent"), F.col("count"), F.col("highest_amount")
    total, tx_total, months = F.col("_spend_sum"), F.col("_count_sum"), F.col("months")
    tips = (F.when(F.col("status") == "critical", F.concat(
                F.col("critical_tips"),
                _extra(_above_mean(cnt, 3, 2, tx_total, months), "frequent_transactions"),
                _extra(hi * F.col("budget_den") * 2 > F.col("budget_num"), "large_transaction")))
            .when(F.col("status") == "warning", F.concat(
                F.col("tips"), _extra(_above_mean(spent, 1, 1, total, months), "above_history")))
            .when(F.col("status") == "notice", F.concat(
                F.slice(F.col("tips"), 1, 1),
                _extra(_below_mean(cnt, 1, 2, tx_total, months), "room_left")))
            .otherwise(_extra(_below_mean(spent, 1, 2, total, months), "below_history")))
    return status.withColumn("tip_list", tips)


def category_advice_tips(tx: DataFrame, allocation_policy: DataFrame,
                         category_policy: DataFrame, as_of) -> DataFrame:
    """One row per tip, numbered from 1 within each (user, category)."""
    s = advice_tips_from_status(status_from_rollup(monthly_rollup(tx), allocation_policy,
                                                   category_policy, as_of))
    return (s.select("user_id", "category", F.posexplode("tip_list").alias("pos", "tip"))
            .select("user_id", "category", (F.col("pos") + 1).cast("int").alias("seq"), "tip"))


def _trend_columns():
    spent, total, months = F.col("current_spent"), F.col("_spend_sum"), F.col("months")
    scaled = spent * months
    pct = ratio_pct(scaled - total, total)
    low = spent * F.col("limit_den") * 10 < F.col("limit_num") * 3
    code = (F.when(scaled * 2 > total * 3, "up_strong").when(scaled * 5 > total * 6, "up")
            .when((scaled * 5 < total * 4) & low, "down_strong")
            .when(scaled * 5 < total * 4, "down"))
    return pct.cast("double"), code


def trend_from_status(status: DataFrame) -> DataFrame:
    pct, code = _trend_columns()
    return status.where(F.col("avg_spend_exact") > 0).select(
        "user_id", "category", pct.alias("pct_diff"), code.alias("code"))


def category_trend(tx: DataFrame, allocation_policy: DataFrame, category_policy: DataFrame,
                   as_of) -> DataFrame:
    """This month's spend per category against its historical monthly mean."""
    return trend_from_status(status_from_rollup(monthly_rollup(tx), allocation_policy,
                                                category_policy, as_of))


def _gauge_columns(status: DataFrame) -> DataFrame:
    inc = F.col("total_income")
    pct = F.when(inc != 0, F.round(ratio_pct(F.col("current_spent"), inc), 1)).otherwise(0)
    s = status.withColumn("_pct", pct)
    level = (F.when(F.col("_pct") >= 90, "critical").when(F.col("_pct") >= 75, "warning")
             .when(F.col("_pct") >= 50, "notice").otherwise("good"))
    return (s.withColumn("pct_of_income", F.col("_pct").cast("double"))
            .withColumn("bar_pct", F.least(F.col("_pct"), F.lit(100)).cast("double"))
            .withColumn("level", level).drop("_pct"))


def gauge_from_status(status: DataFrame) -> DataFrame:
    return _gauge_columns(status).select("user_id", "category", "pct_of_income", "bar_pct",
                                         "level")


def income_usage_gauge(tx: DataFrame, allocation_policy: DataFrame,
                       category_policy: DataFrame, as_of) -> DataFrame:
    """Category spend this month as a share of the month's income, capped for display."""
    return gauge_from_status(status_from_rollup(monthly_rollup(tx), allocation_policy,
                                                category_policy, as_of))


def category_advice_report(tx: DataFrame, allocation_policy: DataFrame,
                           category_policy: DataFrame, as_of) -> DataFrame:
    """Status, trend, gauge and tips of every user expense category in one row."""
    s = advice_tips_from_status(status_from_rollup(monthly_rollup(tx), allocation_policy,
                                                   category_policy, as_of))
    _, code = _trend_columns()
    s = _gauge_columns(s).withColumn(
        "trend_code", F.when(F.col("avg_spend_exact") > 0, code))
    return s.select("user_id", "category", "current_spent", "monthly_budget", "pct_used",
                    "status", "trend_code", "pct_of_income", "level",
                    F.col("tip_list").alias("tips"))


def requested_category_advice(requests: DataFrame, tx: DataFrame, allocation_policy: DataFrame,
                              category_policy: DataFrame, as_of) -> DataFrame:
    """The advice report's row for every (user, category) asked for, used or not.

    A category that the user never spent on has no spending, trend or tips; its
    budget is a share of this month's income, or without income the policy's limit.
    """
    asked = requests.where(F.col("category") != "").select("user_id", "category").distinct()
    own = tx.join(asked.select("user_id").distinct(), "user_id", "left_semi")
    report = category_advice_report(own, allocation_policy, category_policy, as_of)
    used = own.where(is_expense()).select("user_id", "category")
    income = (own.where(is_income() & in_period("this_month", as_of))
              .groupBy("user_id").agg(sum_money("amount").alias("_income")))
    new = (asked.join(used, ["user_id", "category"], "left_anti").join(income, "user_id", "left")
           .withColumn("_spend_sum", zero_money()).withColumn("months", F.lit(0)))
    new = attach_allocation(attach_category_policy(new, category_policy), allocation_policy, "B", "_share")
    budget = F.when(F.col("_income") > 0, (F.col("_income") * F.col("_share")).cast("double")) \
        .otherwise(F.col("limit_amount"))
    unused = new.select(
        "user_id", "category", zero_money().alias("current_spent"), budget.alias("monthly_budget"),
        F.lit(0.0).alias("pct_used"), F.lit("good").alias("status"),
        F.lit(None).cast("string").alias("trend_code"), F.lit(0.0).alias("pct_of_income"),
        F.lit("good").alias("level"), F.array().cast("array<string>").alias("tips"))
    return report.join(asked, ["user_id", "category"], "left_semi").unionByName(unused)


def category_policy_lookup(tx: DataFrame, category_policy: DataFrame) -> DataFrame:
    """Limit, percentages and tips for each distinct (user, expense category)."""
    cats = category_stats_from_rollup(monthly_rollup(tx), "1970-01-01")
    out = attach_category_policy(cats, category_policy)
    return out.select("user_id", "category", "is_default", "limit_amount", "warning_pct",
                      "critical_pct", "tips", "critical_tips")


def category_thresholds_calc(tx: DataFrame, allocation_policy: DataFrame, as_of) -> DataFrame:
    """Base (income x allocation A) and dynamic (mean + 1.5 sd) thresholds."""
    stats = category_spend_stats(tx, as_of)
    income = monthly_income_means(tx).select("user_id",
                                             F.col("_avg").cast("double").alias("avg_income"))
    j = attach_allocation(stats.join(income, "user_id", "left"), allocation_policy, "A",
                          "allocation_a")
    return j.select(
        "user_id", "category",
        (F.coalesce("avg_income", F.lit(0.0)) * F.col("allocation_a").cast("double"))
        .alias("base_threshold"),
        (F.col("avg_spend") + F.lit(1.5) * F.col("std_spend")).alias("dynamic_threshold"),
        F.col("avg_spend").alias("avg_monthly_spend"),
        F.col("std_spend").alias("std_monthly_spend"),
    )


def month_figures(tx: DataFrame, as_of) -> DataFrame:
    """Per (user, type, category): this month's sum, count and largest amount and
    last month's sum — one aggregate that the monthly alerts all share.

    Every user with ledger rows has at least one row (NULL sums when idle).
    """
    first = ts(month_start(as_of))
    prev_start = ts(add_months(month_start(as_of), -1))
    cur = F.col("date") >= first
    prev = (F.col("date") >= prev_start) & (F.col("date") < first)
    return (tx.groupBy("user_id", "type", "category")
            .agg(sum_money(F.when(cur, F.col("amount"))).alias("current"),
                 F.count(F.when(cur, F.lit(1))).alias("count"),
                 F.max(F.when(cur, F.col("amount"))).alias("highest_amount"),
                 sum_money(F.when(prev, F.col("amount"))).alias("previous")))


def _month_totals(figures: DataFrame) -> DataFrame:
    return (figures.groupBy("user_id")
            .agg(F.coalesce(sum_money(F.when(is_income(), F.col("current"))), zero_money())
                 .alias("income"),
                 F.coalesce(sum_money(F.when(is_expense(), F.col("current"))), zero_money())
                 .alias("expenses")))


def _savings_grade(t: DataFrame) -> DataFrame:
    inc, exp = F.col("income"), F.col("expenses")
    rate = ratio_pct(inc - exp, inc)
    severity = (F.when(rate < 0, "urgent").when(rate < 20, "warning")
                .when(rate > 30, "positive"))
    rec = (F.when(rate < 20, "tighten")
           .when(exp > inc * F.lit(0.8).cast(DEC1), "maintain").otherwise("invest"))
    return t.where(inc > 0).select("user_id", "income", "expenses",
                                   rate.cast("double").alias("savings_rate"),
                                   severity.alias("severity"), rec.alias("recommendation"))


def savings_alerts(tx: DataFrame, as_of, figures: DataFrame | None = None) -> DataFrame:
    """This month's savings rate graded, with a recommendation set (income > 0 only)."""
    figures = month_figures(tx, as_of) if figures is None else figures
    return _savings_grade(_month_totals(figures))


def allocation_alerts(tx: DataFrame, allocation_policy: DataFrame, as_of,
                      figures: DataFrame | None = None) -> DataFrame:
    """This month's spend per category against income x allocation A."""
    figures = month_figures(tx, as_of) if figures is None else figures
    income = F.sum(F.when(is_income(), F.col("current"))).over(Window.partitionBy("user_id"))
    mtd = (figures.withColumn("total_income", F.coalesce(money(income), zero_money()))
           .where(is_expense() & F.col("current").isNotNull()))
    j = attach_allocation(mtd, allocation_policy, "A", "allocation_a")
    amount = F.col("current")
    budget = F.col("total_income") * F.col("allocation_a")
    pct = ratio_pct(amount - budget, budget)
    over = amount > budget
    severity = (F.when(over & (budget == 0), "no_income")
                .when(over & (pct > 50), "urgent").when(over & (pct > 20), "warning")
                .when(~over & (amount < budget * F.lit(0.5).cast(DEC1)), "positive"))
    return j.select("user_id", "category", amount.alias("amount"),
                    budget.cast("double").alias("budget"),
                    F.when(over & (budget != 0), pct).cast("double").alias("pct_over"),
                    severity.alias("severity"))


def changes_from_figures(figures: DataFrame) -> DataFrame:
    """Month-over-month change per expense category with spending this month."""
    t = (figures.where(is_expense() & F.col("current").isNotNull())
         .withColumn("previous", F.coalesce("previous", zero_money())))
    pct = ratio_pct(F.col("current") - F.col("previous"), F.col("previous"))
    has_prev = F.col("previous") > 0
    return t.select(
        "user_id", "category", "current", "previous",
        F.when(has_prev, pct.cast("double")).alias("pct_change"),
        F.when(has_prev, F.when(pct > 30, "spend_up").when(pct < -20, "spend_down"))
        .alias("code"))


_SEVERITY_ORDER = {"urgent": 1, "no_income": 2, "warning": 3, "positive": 4,
                   "recommendation": 5, "info": 6}


def budget_advice_report(tx: DataFrame, allocation_policy: DataFrame, as_of,
                         figures: DataFrame | None = None) -> DataFrame:
    """Ordered monthly advice rows per user, then a recommendation set.

    Savings, category budget and month-over-month rows all come from one
    aggregate of the ledger (:func:`month_figures`; pass it materialised so
    that the ledger is read once); they are appended into
    one long table and numbered per user.  Each user has at most a few rows
    per category, so the numbering window is small.
    """
    figures = month_figures(tx, as_of) if figures is None else figures
    users = figures.select("user_id").distinct()
    sav = savings_alerts(tx, as_of, figures)
    alloc = allocation_alerts(tx, allocation_policy, as_of, figures)
    mom = changes_from_figures(figures)
    null_s = F.lit(None).cast("string")
    rows = (
        sav.where(F.col("severity").isNotNull()).select(
            "user_id", "severity", F.lit("savings_rate").alias("code"),
            null_s.alias("category"), F.col("savings_rate").alias("value"),
            F.lit(0).alias("_kind"))
        .unionByName(alloc.where(F.col("severity").isNotNull()).select(
            "user_id", "severity", F.lit("allocation").alias("code"), "category",
            F.col("pct_over").alias("value"), F.lit(1).alias("_kind")))
        .unionByName(mom.where(F.col("code").isNotNull()).select(
            "user_id",
            F.when(F.col("code") == "spend_up", "warning").otherwise("positive")
            .alias("severity"), "code", "category", F.col("pct_change").alias("value"),
            F.lit(2).alias("_kind")))
        .unionByName(sav.select(
            "user_id", F.lit("recommendation").alias("severity"),
            F.col("recommendation").alias("code"), null_s.alias("category"),
            F.lit(None).cast("double").alias("value"), F.lit(3).alias("_kind")))
    )
    has_rows = rows.select("user_id").distinct()
    info = users.join(has_rows, "user_id", "left_anti").select(
        "user_id", F.lit("info").alias("severity"), F.lit("no_advice").alias("code"),
        null_s.alias("category"), F.lit(None).cast("double").alias("value"),
        F.lit(4).alias("_kind"))
    rows = rows.unionByName(info)
    sev_rank = F.coalesce(*[F.when(F.col("severity") == k, F.lit(v))
                            for k, v in _SEVERITY_ORDER.items()])
    w = Window.partitionBy("user_id").orderBy(
        sev_rank, F.when(F.col("_kind") == 0, 0).otherwise(1),
        F.col("category").asc_nulls_first(), F.col("_kind"))
    return rows.select("user_id", F.row_number().over(w).cast("int").alias("seq"),
                       "severity", "code", "category", "value")


def overview_figures(tx: DataFrame, as_of) -> DataFrame:
    """Per (user, type, category): all-time total and count, and the sums of the
    last 30 days and the 30 before — everything the overview needs, in one pass."""
    last = F.when(in_period("last_30_days", as_of), F.col("amount"))
    before = F.when(in_period("previous_30_days", as_of), F.col("amount"))
    return (tx.groupBy("user_id", "type", "category")
            .agg(sum_money("amount").alias("total"), F.count(F.lit(1)).alias("count"),
                 sum_money(last).alias("_last30"), sum_money(before).alias("_prev30")))


def budget_overview(tx: DataFrame, as_of, figures: DataFrame | None = None) -> DataFrame:
    """All-time totals, top three expense categories, 30-day trend and a savings check.

    Built from :func:`overview_figures` (pass it materialised to read the
    ledger once).
    """
    figures = overview_figures(tx, as_of) if figures is None else figures
    summary = financial_summary(tx, figures)
    exp = figures.where(is_expense())
    w = Window.partitionBy("user_id").orderBy(F.col("total").desc(), F.col("category").asc())
    ranked = exp.select("user_id", "category", F.row_number().over(w).alias("rank")) \
        .where(F.col("rank") <= 3)
    top = (ranked.groupBy("user_id")
           .agg(F.sort_array(F.collect_list(F.struct("rank", "category"))).alias("_top"))
           .select("user_id", F.transform("_top", lambda x: x["category"])
                   .alias("top_categories")))
    spend = exp.groupBy("user_id").agg(
        F.coalesce(sum_money("_last30"), zero_money()).alias("current"),
        F.coalesce(sum_money("_prev30"), zero_money()).alias("previous"))
    comparable = (F.col("current") > 0) & (F.col("previous") > 0)
    pct = ratio_pct(F.col("current") - F.col("previous"), F.col("previous"))
    trend = spend.select(
        "user_id",
        F.when(comparable, F.when(pct > 10, "up").when(pct < -10, "down").otherwise("flat"))
        .alias("trend_code"),
        F.when(comparable, pct.cast("double")).alias("pct_change"))
    inc = F.col("total_income")
    net = F.col("total_income") - F.col("total_expenses")
    check = F.when(inc > 0, F.when(net * 5 < inc, "below_target").otherwise("on_target"))
    return (summary.join(top, "user_id", "left").join(trend, "user_id", "left")
            .select("user_id", "total_income", "total_expenses", "net_savings", "savings_rate",
                    F.coalesce("top_categories", F.array().cast("array<string>"))
                    .alias("top_categories"),
                    "trend_code", "pct_change", check.alias("savings_check")))
