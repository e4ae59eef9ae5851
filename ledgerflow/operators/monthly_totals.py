"""Stored monthly totals, kept up to date from changes instead of from the ledger.

Counts and sums can be taken back, so a change is a set of signed rows: what it
adds counts once, what it removes counts minus once.  A refresh aggregates the
stored totals together with these rows; its cost follows the changes and the
totals, not the ledger.  Reports by month or over all time read the totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import year_month
from ledgerflow.functions.money import money, sum_money
from ledgerflow.operators import mutations, summaries
from ledgerflow.operators.common import is_expense
from ledgerflow.schema import LEDGER_COLUMNS

UNDATED = "undated"
KEY = ["user_id", "year_month", "type", "category"]


def _keyed(tx: DataFrame) -> DataFrame:
    return tx.select("user_id", F.coalesce(year_month(F.col("date")), F.lit(UNDATED)).alias("year_month"),
                     "type", "category", "amount")


def monthly_totals(tx: DataFrame) -> DataFrame:
    """``count`` and ``total`` per user, month, type and category; undated rows have a month of their own."""
    return _keyed(tx).groupBy(*KEY).agg(F.count(F.lit(1)).alias("count"), sum_money("amount").alias("total"))


def signed_changes(tx: DataFrame, added: DataFrame, judged_edits: DataFrame, deletions: DataFrame) -> DataFrame:
    """What new, edited and deleted transactions do to the totals, as partial totals.

    Edits and deletions name rows of ``tx``; only those rows are looked at.
    """
    named = (judged_edits.where(F.col("reject_code").isNull()).select("id", "user_id")
             .union(deletions.select("id", "user_id")).distinct())
    before = tx.join(named, ["id", "user_id"], "left_semi").select(*LEDGER_COLUMNS)
    after = mutations.edit_transactions(mutations.delete_transactions(before, deletions)[0], judged_edits)
    taken_back = monthly_totals(before).select(*KEY, (-F.col("count")).alias("count"), money(-F.col("total")).alias("total"))
    return taken_back.unionByName(monthly_totals(after.unionByName(added.select(*LEDGER_COLUMNS))))


def refreshed_totals(totals: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored totals after ``changes``; groups without transactions disappear."""
    return (totals.unionByName(changes).groupBy(*KEY)
            .agg(F.sum("count").alias("count"), sum_money("total").alias("total")).where(F.col("count") > 0))


# ---- reports from the totals ---------------------------------------------------------


def financial_summary(totals: DataFrame) -> DataFrame:
    return summaries.financial_summary(totals, totals)


def category_breakdown(totals: DataFrame) -> DataFrame:
    return totals.groupBy("user_id", "type", "category").agg(F.sum("count").alias("count"), sum_money("total").alias("total"))


def monthly_category_spend(totals: DataFrame) -> DataFrame:
    return totals.where(is_expense() & (F.col("year_month") != UNDATED)).select(
        "user_id", "category", "year_month", F.col("total").alias("amount"), "count")


def category_history(totals: DataFrame) -> DataFrame:
    return summaries.history_of_months(monthly_category_spend(totals))
