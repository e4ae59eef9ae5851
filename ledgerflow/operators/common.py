"""Small shared pieces: type predicates and input partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INCOME = "Income"
EXPENSE = "Expense"


def is_income(col: str = "type") -> Column:
    return F.col(col) == INCOME


def is_expense(col: str = "type") -> Column:
    return F.col(col) == EXPENSE


def income_amount(amount: str = "amount") -> Column:
    return F.when(is_income(), F.col(amount))


def expense_amount(amount: str = "amount") -> Column:
    return F.when(is_expense(), F.col(amount))


def spread(df: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """At least one partition per core before heavy per-row work.

    A small table read from one file arrives as one or two partitions; an
    input that already has enough partitions is returned unchanged, so this
    costs nothing at scale.  ``source`` is the plain table scan ``df`` comes
    from: its partition count needs only a file listing, whereas asking a
    derived plan would run its subqueries.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (source if source is not None else df).rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def in_id_order(df: DataFrame, rows_per_part: int = 50_000, least_parts: int = 8) -> DataFrame:
    """Rows dealt out and sorted by ``id`` alone.

    Forests draw their samples partition by partition, so the same rows give the
    same forest only if neither the cores nor the input's files decide where a
    row lies.  The number of partitions follows from the number of rows.
    """
    parts = max(least_parts, -(-df.count() // rows_per_part))
    return df.repartition(parts, "id").sortWithinPartitions("id")
