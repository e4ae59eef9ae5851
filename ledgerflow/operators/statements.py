"""Monthly account statements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.money import money, sum_money, zero_money
from ledgerflow.operators.common import expense_amount, income_amount

LARGEST = 3


def _month() -> Column:
    """The row's month as a date, which costs less per row than its text."""
    return F.trunc("date", "month").alias("_month")


def _opening_balances(tx: DataFrame) -> DataFrame:
    """Per user and month, the month's sums and the balance before it.

    Undated rows come before every month.
    """
    months = tx.groupBy("user_id", _month()).agg(
        F.coalesce(sum_money(income_amount()), zero_money()).alias("income"),
        F.coalesce(sum_money(expense_amount()), zero_money()).alias("expenses"))
    earlier = (Window.partitionBy("user_id").orderBy(F.col("_month").asc_nulls_first())
               .rowsBetween(Window.unboundedPreceding, -1))
    opening = F.coalesce(money(F.sum(F.col("income") - F.col("expenses")).over(earlier)), zero_money())
    return months.withColumn("opening_balance", opening).where(F.col("_month").isNotNull())


def monthly_statements(tx: DataFrame) -> DataFrame:
    """One statement per user and month with dated rows.

    It holds the month's rows in order of date and id, each with the balance
    right after it, and the month's groups with their three largest rows.  The
    rows are shuffled once, by user and month: balances, windows and groups
    within a month reuse that partitioning, and nested rows are never shuffled.
    Each group's part of the breakdown comes from its largest row, so rows are
    collected once, into their month.
    A statement holds a whole month of a user by definition, so no task holds
    more than the statement itself does.
    """
    # Rows without a user have statements too; within a struct, NULL equals NULL.
    month, balances = ["_month", "_user"], ["opening_balance", "income", "expenses"]
    user = F.struct("user_id")
    rows = tx.where(F.col("date").isNotNull()).select(
        _month(), user.alias("_user"), "id", "type", "category", "note", "amount", "date")
    opening = _opening_balances(tx).select("_month", user.alias("_user"), *balances)
    change = F.coalesce(income_amount(), -expense_amount(), zero_money())
    in_order = Window.partitionBy(*month).orderBy("date", "id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    by_size = Window.partitionBy(*month, "type", "category").orderBy(F.col("amount").desc_nulls_last(), "id")
    group = by_size.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    next_rows = {f"{name}_{i}": F.lead(name, i).over(by_size)
                 for i in range(1, LARGEST) for name in ("amount", "date", "note")}
    # The join uses the order in which the running sums have sorted the rows.
    rows = (rows.repartition(*month)
            .withColumn("_run", F.sum(change).over(in_order))
            .withColumn("_place", F.count(F.lit(1)).over(in_order))
            .join(opening, month)
            .withColumn("balance", money(F.col("opening_balance") + F.col("_run")))
            .withColumns({"_rank": F.row_number().over(by_size), "_count": F.count(F.lit(1)).over(group),
                          "_total": money(F.sum("amount").over(group)), **next_rows}))
    line = F.struct("_place", F.struct("id", "type", "category", "note", "amount", "date", "balance").alias("line"))

    def large(suffix: str) -> Column:
        return F.struct(F.col(f"amount{suffix}").alias("amount"), F.col(f"date{suffix}").alias("date"),
                        F.col(f"note{suffix}").alias("description"))

    largest = F.array(large(""), *[F.when(F.col("_count") > i, large(f"_{i}")) for i in range(1, LARGEST)])
    part = F.struct("type", "category", F.col("_count").alias("count"), F.col("_total").alias("total"),
                    F.array_compact(largest).alias("top_transactions"))
    months = rows.groupBy(*month, *balances).agg(
        F.sort_array(F.collect_list(line)).alias("_lines"),
        F.sort_array(F.collect_list(F.when(F.col("_rank") == 1, part))).alias("breakdown"))
    closing = money(F.col("opening_balance") + F.col("income") - F.col("expenses"))
    return months.select(
        "_user.user_id", F.date_format("_month", "yyyy-MM").alias("year_month"), *balances,
        closing.alias("closing_balance"), F.transform("_lines", lambda t: t["line"]).alias("transactions"), "breakdown")
