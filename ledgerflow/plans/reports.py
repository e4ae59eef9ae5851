"""Report queries over the stored ledger.

Defaults: ``as_of`` is the last day of recorded activity and the dashboard
filters are all off, as the dashboard opens.  Every function accepts other
parameter values by keyword.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import (budgets, filters, insights, mutations, patterns, rankings,
                                  summaries)
from ledgerflow.operators.policy import category_allocation as _category_allocation
from ledgerflow.session import materialize
from ledgerflow.sources.tables import read_table, restrict_users

AS_OF = dt.date(2024, 8, 31)
ALL = "all"


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ledger")


def _filtered(spark, root, type=ALL, category=ALL, period=ALL, as_of=AS_OF) -> DataFrame:
    return filters.filter_transactions(_ledger(spark, root), type, category, period, as_of)


def ledger_scan(spark: SparkSession, root: str, users=None) -> DataFrame:
    return restrict_users(_ledger(spark, root), users)


def filtered_transactions(spark, root, type=ALL, category=ALL, period=ALL, as_of=AS_OF):
    return _filtered(spark, root, type, category, period, as_of)


def period_transactions(spark, root, as_of=AS_OF):
    return filters.period_transactions(_ledger(spark, root), as_of)


def calendar_features(spark, root):
    return filters.calendar_features(_ledger(spark, root))


def statement_lines(spark, root):
    return filters.statement_lines(_ledger(spark, root))


def totals_by_type(spark, root, type=ALL, category=ALL, period=ALL, as_of=AS_OF):
    return summaries.totals_by_type(_filtered(spark, root, type, category, period, as_of))


def financial_summary(spark, root):
    return summaries.financial_summary(_ledger(spark, root))


def category_breakdown(spark, root, type=ALL, category=ALL, period=ALL, as_of=AS_OF):
    return summaries.category_breakdown(_filtered(spark, root, type, category, period, as_of))


def distinct_categories(spark, root):
    return summaries.distinct_categories(_ledger(spark, root))


def monthly_category_spend(spark, root):
    return summaries.monthly_category_spend(_ledger(spark, root))


def category_history(spark, root):
    return summaries.category_history(_ledger(spark, root))


def category_spend_stats(spark, root, as_of=AS_OF):
    return summaries.category_spend_stats(_ledger(spark, root), as_of)


def average_monthly_income(spark, root):
    return summaries.average_monthly_income(_ledger(spark, root))


def month_to_date_stats(spark, root, as_of=AS_OF):
    return summaries.month_to_date_stats(_ledger(spark, root), as_of)


def rolling_spend_trend(spark, root, as_of=AS_OF):
    return summaries.rolling_spend_trend(_ledger(spark, root), as_of)


def monthly_financial_summary(spark, root):
    return summaries.monthly_financial_summary(_ledger(spark, root))


def daily_spend_features(spark, root):
    return summaries.daily_spend_features(_ledger(spark, root))


def income_share(spark, root):
    return summaries.income_share(_ledger(spark, root))


def expense_share(spark, root):
    return summaries.expense_share(_ledger(spark, root))


def month_over_month(spark, root, as_of=AS_OF):
    return summaries.month_over_month(_ledger(spark, root), as_of)


def savings_tier(spark, root):
    return summaries.savings_tier(_ledger(spark, root))


def concentration_flags(spark, root):
    return summaries.concentration_flags(_ledger(spark, root))


def category_allocation(spark, root):
    return _category_allocation(_ledger(spark, root), read_table(spark, root, "allocation_policy"))


def _policies(spark, root):
    return (read_table(spark, root, "allocation_policy"),
            read_table(spark, root, "category_policy"))


def category_policy_lookup(spark, root):
    return budgets.category_policy_lookup(_ledger(spark, root),
                                          read_table(spark, root, "category_policy"))


def category_thresholds_calc(spark, root, as_of=AS_OF):
    return budgets.category_thresholds_calc(_ledger(spark, root),
                                            read_table(spark, root, "allocation_policy"), as_of)


def savings_alerts(spark, root, as_of=AS_OF):
    return budgets.savings_alerts(_ledger(spark, root), as_of)


def allocation_alerts(spark, root, as_of=AS_OF):
    return budgets.allocation_alerts(_ledger(spark, root),
                                     read_table(spark, root, "allocation_policy"), as_of)


def budget_overview(spark, root, as_of=AS_OF):
    tx = _ledger(spark, root)
    figures = materialize(budgets.overview_figures(tx, as_of), "overview-figures")
    return budgets.budget_overview(tx, as_of, figures)


def category_budget_status(spark, root, as_of=AS_OF):
    return budgets.category_budget_status(_ledger(spark, root), *_policies(spark, root), as_of)


def category_advice_tips(spark, root, as_of=AS_OF):
    return budgets.category_advice_tips(_ledger(spark, root), *_policies(spark, root), as_of)


def category_trend(spark, root, as_of=AS_OF):
    return budgets.category_trend(_ledger(spark, root), *_policies(spark, root), as_of)


def income_usage_gauge(spark, root, as_of=AS_OF):
    return budgets.income_usage_gauge(_ledger(spark, root), *_policies(spark, root), as_of)


def category_advice_report(spark, root, as_of=AS_OF):
    return budgets.category_advice_report(_ledger(spark, root), *_policies(spark, root), as_of)


def requested_category_advice(spark, root, as_of=AS_OF):
    """Full advice for every category that users ask about, also those they never used."""
    return budgets.requested_category_advice(read_table(spark, root, "estimate_requests"),
                                             _ledger(spark, root), *_policies(spark, root), as_of)


def recurring_payments(spark, root):
    """Monthly bills of stable amount, with the next expected date."""
    return patterns.recurring_payments(
        _ledger(spark, root).unionByName(read_table(spark, root, "ledger_bills")))


def cash_flow_projection(spark, root, as_of=AS_OF):
    """Each user's balance over the next 60 days, from their recurring bills and pay."""
    return patterns.cash_flow_projection(
        _ledger(spark, root).unionByName(read_table(spark, root, "ledger_bills")), as_of)


def spend_forecast(spark, root, as_of=AS_OF):
    """This month's expected spending per category, from the trend of the months before."""
    return patterns.spend_forecast(_ledger(spark, root), as_of)


def category_variants(spark, root):
    """Category names that differ only in case, outer spaces or accents, with one to keep."""
    return patterns.category_variants(_ledger(spark, root))


def budget_advice_report(spark, root, as_of=AS_OF):
    tx = _ledger(spark, root)
    figures = materialize(budgets.month_figures(tx, as_of), "month-figures")
    return budgets.budget_advice_report(tx, read_table(spark, root, "allocation_policy"), as_of,
                                        figures)


def transaction_listing(spark, root, type=ALL, category=ALL, period=ALL, as_of=AS_OF):
    return rankings.list_transactions(_filtered(spark, root, type, category, period, as_of))


def top_transactions(spark, root, k: int = 3):
    return rankings.top_transactions(_ledger(spark, root), k).drop("note")


def top_categories(spark, root, k: int = 3):
    return rankings.top_categories(_ledger(spark, root), k)


def breakdown_with_top(spark, root, type=ALL, category=ALL, period=ALL, as_of=AS_OF,
                       top_of_filtered: bool = False):
    """Totals per group of the filtered rows, with the group's largest rows.

    These come from the whole ledger, or with ``top_of_filtered`` from the filtered rows.
    """
    tx = _ledger(spark, root)
    filtered = filters.filter_transactions(tx, type, category, period, as_of)
    return rankings.breakdown_with_top(filtered, filtered if top_of_filtered else tx)


def top_transaction_feed(spark, root, type=ALL, category=ALL, period=ALL, as_of=AS_OF,
                         feed_category: str | None = None):
    return rankings.top_transaction_feed(
        breakdown_with_top(spark, root, type, category, period, as_of), feed_category)


def running_totals(spark, root):
    return rankings.running_totals(_ledger(spark, root))


def merchant_tags(spark, root):
    return insights.merchant_tags(_ledger(spark, root))


def merchant_patterns(spark, root):
    return insights.merchant_patterns(_ledger(spark, root))


def approx_merchant_patterns(spark, root):
    return insights.approx_merchant_patterns(_ledger(spark, root))


def time_slot_patterns(spark, root):
    return insights.time_slot_patterns(_ledger(spark, root))


def insight_recommendations(spark, root):
    return insights.insight_recommendations(_ledger(spark, root))


def spending_insights_report(spark, root):
    tx = _ledger(spark, root)
    totals = materialize(summaries.category_totals(tx), "category-totals")
    return insights.spending_insights_report(tx, totals)




def duplicate_transactions(spark, root):
    return mutations.duplicate_transactions(_ledger(spark, root))


def unusual_transactions(spark, root):
    return patterns.unusual_transactions(_ledger(spark, root))
