"""Patterns in a user's history: recurring bills, spending trends, variant names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import microsecond_of_day, month_start, ts
from ledgerflow.functions.money import money
from ledgerflow.operators.common import expense_amount, income_amount, is_expense, is_income
from ledgerflow.operators.sequencing import Level, running_sums
from ledgerflow.session import ship_package

#: Days between two payments of a monthly bill, and how far its amounts may spread.
LEAST_GAP = 25
MOST_GAP = 35
MOST_SPREAD_PCT = 110


def recurring_payments(tx: DataFrame, least_payments: int = 3) -> DataFrame:
    """Monthly expenses of stable amount per user and note, with the next date."""
    return _monthly_series(tx.where(is_expense()), least_payments).drop("type").withColumn(
        "next_date", F.add_months("last_date", 1))


def _monthly_series(tx: DataFrame, least_payments: int) -> DataFrame:
    """Payments of stable amount that come round monthly, per user, type and note.

    Equal amounts on one day are one payment; a day with two different amounts
    breaks the pattern.  Only payments since the last gap of more than
    ``MOST_GAP`` days count.  The ledger is first reduced to one row per user,
    note and day, so later steps never hold more rows of a note than days.
    """
    key = ["user_id", "type", "note"]
    paid = tx.where(F.col("date").isNotNull() & (F.col("amount") > 0) & (F.col("note") != ""))
    days = (paid.groupBy(*key, F.to_date("date").alias("day"))
            .agg(F.min("amount").alias("low"), F.max("amount").alias("high")))
    bill = Window.partitionBy(*key)
    gap = F.date_diff("day", F.lag("day").over(bill.orderBy("day")))
    days = days.withColumn("gap", gap)
    begins = F.col("gap").isNull() | (F.col("gap") > MOST_GAP)
    days = days.withColumn("start", F.max(F.when(begins, F.col("day"))).over(bill))
    runs = (days.where(F.col("day") >= F.col("start")).groupBy(*key).agg(
        F.count(F.lit(1)).alias("payments"),
        F.min("day").alias("first_date"), F.max("day").alias("last_date"),
        F.max_by("high", "day").alias("last_amount"),
        F.min("low").alias("low"), F.max("high").alias("high"),
        F.every((F.col("low") == F.col("high"))
                & ((F.col("day") == F.col("start")) | (F.col("gap") >= LEAST_GAP))).alias("regular")))
    return (runs.where(F.col("regular") & (F.col("payments") >= least_payments)
                       & (F.col("high") * 100 <= F.col("low") * MOST_SPREAD_PCT))
            .select(*key, "payments", "first_date", "last_date", "last_amount"))


def cash_flow_projection(tx: DataFrame, as_of, days_ahead: int = 60) -> DataFrame:
    """Each user's balance after every bill and pay expected in the next days.

    A monthly series (see :func:`recurring_payments`) goes on unless its last
    payment is over ``MOST_GAP`` days old.  It falls due on its last payment's
    day of the month, or on the last day of shorter months.  The balance
    starts from all the user's rows up to ``as_of``, undated ones included;
    payments due on one day share it.
    """
    today = F.lit(str(as_of)).cast("date")
    known = tx.where(F.col("date").isNull() | (F.to_date("date") <= today))
    series = _monthly_series(known.where(is_income() | is_expense()), 3)
    live = series.where(F.date_diff(today, F.col("last_date")) <= MOST_GAP)
    months = F.explode(F.sequence(F.lit(1), F.lit((MOST_GAP + days_ahead) // 28 + 1)))
    due = (live.withColumn("_months", months)
           .select("user_id", F.expr("add_months(last_date, _months)").alias("due_date"), "type", "note",
                   F.col("last_amount").alias("amount"))
           .where((F.col("due_date") > today) & (F.col("due_date") <= F.date_add(today, days_ahead))))
    signed = F.coalesce(income_amount(), F.lit(0)) - F.coalesce(expense_amount(), F.lit(0))
    # Today's balance is the first of at most days_ahead + 1 rows per user.
    days = (known.groupBy("user_id").agg(F.sum(signed).alias("net")).withColumn("due_date", today)
            .unionByName(due.groupBy("user_id", "due_date").agg(F.sum(signed).alias("net"))))
    so_far = F.sum("net").over(Window.partitionBy("user_id").orderBy("due_date"))
    balances = days.select(F.col("user_id").alias("_user"), F.col("due_date").alias("_day"),
                           money(so_far).alias("balance"))
    same_day = F.col("user_id").eqNullSafe(F.col("_user")) & (F.col("due_date") == F.col("_day"))
    return due.join(balances, same_day).select(
        "user_id", "due_date", "type", "note", "amount", "balance", (F.col("balance") < 0).alias("shortfall"))


def spend_forecast(tx: DataFrame, as_of, least_months: int = 3) -> DataFrame:
    """This month's spending per user and category by a line through the months before.

    Months without expenses count as 0, from the first month with one.  The
    line needs only the sum of the amounts and the sum of amount x month, so
    one aggregate of the ledger is enough and no month is filled in.
    """
    first = month_start(as_of)
    now = first.year * 12 + first.month
    month = F.year("date") * 12 + F.month("date")
    sums = (tx.where(is_expense() & (F.col("date") < ts(first))).groupBy("user_id", "category").agg(
        (F.lit(now) - F.min(month)).cast("bigint").alias("months"),
        F.sum("amount").alias("total"),
        # Months are counted back from this one, which keeps the products small.
        F.sum(F.col("amount") * (F.lit(now) - month)).alias("weighted")))
    n = F.col("months")
    # Sum of (month - middle month) x amount, doubled to stay exact.
    lean = ((n + 1) * F.col("total") - F.col("weighted") * 2).cast("double")
    slope = lean * 6 / (n * (n * n - 1))
    mean = F.col("total").cast("double") / n
    return sums.where(n >= least_months).select(
        "user_id", "category", "months", mean.alias("avg_spend"), slope.alias("monthly_change"),
        F.greatest(mean + slope * (n + 1) / 2, F.lit(0.0)).alias("forecast"))


def plain_name(name: str) -> str:
    """A name without outer white space, accents and case."""
    letters = unicodedata.normalize("NFD", name.strip())
    return "".join(c for c in letters if not "\u0300" <= c <= "\u036f").casefold()


def category_variants(tx: DataFrame) -> DataFrame:
    """Each user's category names that are variants of one another, with the one to keep.

    The name with the most transactions is kept, on a tie the first in code
    point order.  Names are compared after the ledger is counted by name.
    """
    ship_package(tx.sparkSession)

    @F.pandas_udf("string")
    def plain(names: pd.Series) -> pd.Series:
        return names.map(plain_name)

    names = tx.groupBy("user_id", "category").agg(F.count(F.lit(1)).alias("transactions"))
    same = Window.partitionBy("user_id", "_plain")
    best = F.first("category").over(same.orderBy(F.col("transactions").desc(), F.col("category").asc()))
    return (names.withColumn("_plain", plain("category"))
            .withColumn("canonical", best).withColumn("_names", F.count(F.lit(1)).over(same))
            .where(F.col("_names") > 1).select("user_id", "category", "canonical", "transactions"))


# ---- unusual amounts -----------------------------------------------------------------


def unusual_transactions(tx: DataFrame, least_earlier: int = 10) -> DataFrame:
    """Dated expenses above mean + 1.5 deviations of what the user had spent before in the category.

    Rows of one moment don't judge each other.  Sums run within days, and one row
    per day adds what came before it.  Amounts are compared as whole cents,
    because a deviation that only rounding makes must not decide.
    """
    key, whole = ["user_id", "category"], "decimal(38,0)"
    cents = (F.col("amount") * 100).cast("decimal(18,0)")
    rows = tx.where(is_expense() & F.col("date").isNotNull()).select("id", *key, "date", "amount", cents.alias("_cents"))
    sums = {"n": F.lit(1), "sum": F.col("_cents"), "squares": F.col("_cents") * F.col("_cents")}
    rows = running_sums(rows, key, [microsecond_of_day(F.col("date")).asc()], [Level(F.to_date("date"))], sums,
                        earlier_only=True)
    rows = rows.withColumns({c: F.col(c).cast(whole) for c in sums}).where(F.col("n") >= least_earlier)
    # Both sides times the number of rows: n x amount - sum > 1.5 x sqrt(n x squares - sum^2).
    above = (F.col("n") * F.col("_cents") - F.col("sum")).cast(whole)
    spread = (F.col("n") * F.col("squares") - F.col("sum") * F.col("sum")).cast(whole)
    mean = F.col("sum").cast("double") / F.col("n").cast("double") / 100
    return rows.where((above > 0) & (above * above * 4 > spread * 9)).select(
        "id", *key, "date", "amount", F.col("n").cast("long").alias("earlier_count"), mean.alias("avg_amount"),
        (mean + F.sqrt(spread.cast("double")) * 1.5 / F.col("n").cast("double") / 100).alias("limit_amount"))
