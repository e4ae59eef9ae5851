"""Monthly groups in streaming state, and logs that look up earlier batches."""

import datetime as dt
import os
from decimal import Decimal
from types import SimpleNamespace

import pandas as pd
from pyspark.sql import functions as F

from ledgerflow import schema
from ledgerflow.streaming import jobs, tables, user_months
from ledgerflow.streaming.user_months import CHANGES, groups_before, groups_now, remember_months, typed_changes

JULY, AUGUST = dt.datetime(2024, 7, 3), dt.datetime(2024, 8, 9, 12)


def row(i, user, kind, category, amount, date):
    return (i, user, kind, category, None, None, None if amount is None else Decimal(amount), None, date)


#: Made up for the test: late, undated, repeated and amountless rows, empty texts, and rows without a user or type.
BATCHES = [
    [row(1, 2**60 + 1, "Expense", "Food", "10.10", JULY), row(2, 2**60 + 1, "Expense", "Food", "0.20", JULY),
     row(3, None, "Expense", None, None, None), row(4, 5, "Income", "Pay", "9.00", AUGUST)],
    [row(5, 2**60 + 1, "Expense", "Food", "5.00", AUGUST), row(6, None, "Expense", None, "1.00", None)],
    [row(7, 2**60 + 1, "Expense", "Food", "7.00", JULY)],
    [row(8, 5, None, "", None, AUGUST), row(8, 5, None, "", None, AUGUST), row(9, 5, "Income", "Pay", None, AUGUST),
     row(10, 6, "Expense", "nan", "-3.00", None)],
]


def sums(rows):
    """The same groups by a plain loop."""
    out = {}
    for _, user, kind, category, _, _, amount, _, date in rows:
        month = date and date.replace(day=1, hour=0)
        total, count, high = out.get((user, kind, category, month), (None, 0, None))
        if amount is not None:
            total, high = (total or 0) + amount, max(high or amount, amount)
        out[user, kind, category, month] = (total, count + 1, high)
    return out


def as_dict(groups):
    return {tuple(r[:4]): tuple(r[4:]) for r in groups.collect()}


def test_groups_now_and_before_each_batch(spark, workdir):
    root, seen = os.path.join(workdir, "tables"), {}

    def keep(batch, batch_id):
        log = tables.BatchLog(spark, os.path.join(workdir, "changes"), CHANGES)
        log.write(typed_changes(batch), batch_id)
        seen[batch_id] = (as_dict(groups_now(log.only(batch_id))), as_dict(groups_before(log.only(batch_id))))

    for i, rows in enumerate(BATCHES):
        spark.createDataFrame(rows, schema.LEDGER).write.mode("append").parquet(f"{root}/ledger.parquet")
        months = remember_months(tables.stream_table(spark, root, "ledger", 100))
        jobs._run(months, keep, os.path.join(workdir, "progress"), "update", True)
        users = {r[1] for r in rows}
        so_far, earlier = sum(BATCHES[:i + 1], []), sum(BATCHES[:i], [])
        now, before = seen[i]
        assert now == {k: v for k, v in sums(so_far).items() if k[0] in users}
        assert before == {k: v for k, v in sums(earlier).items() if k[0] in users}


def test_a_user_is_passed_on_as_one_row():
    """Made-up sums of a user, and the state that an earlier batch left."""
    sums = pd.DataFrame([("1", "Expense", "Food", "2024-07-01", Decimal("1.50"), 2, Decimal("1.00")),
                         ("1", None, None, None, None, 1, None)],
                        columns=["user_id", "type", "category", "month", "amount", "count", "highest_amount"])
    earlier, kept = '[[["Expense", "Food", "2024-07-01"], ["2.00", 1, "2.00"]]]', []
    state = SimpleNamespace(exists=True, get=(earlier,), update=kept.append)
    (out,) = user_months._merge(("1",), iter([sums]), state)
    now = '[[["Expense", "Food", "2024-07-01"], ["3.50", 3, "2.00"]], [[null, null, null], [null, 1, null]]]'
    assert kept == [(now,)]
    assert out.values.tolist() == [["1", now, earlier]]


def test_a_lookup_reads_few_batches(spark, workdir, monkeypatch):
    monkeypatch.setattr(tables, "SNAPSHOT_EVERY", 4)
    log = tables.BatchLog(spark, os.path.join(workdir, "log"), jobs.USER_TOTALS, ["user_id"], looked_up=True)
    start = spark.range(3).select(F.col("id").alias("user_id"), F.lit(0).cast(schema.MONEY).alias("total_income"),
                                  F.lit(0).cast(schema.MONEY).alias("total_expenses"))
    log.write(start, -1)
    for batch in range(11):
        log.write(start.where(F.col("user_id") == batch % 2)
                  .withColumn("total_income", F.lit(batch).cast(schema.MONEY)), batch)
        want = {0: batch // 2 * 2, 1: (batch - 1) // 2 * 2 + 1 if batch else 0, 2: 0}
        assert {r.user_id: int(r.total_income) for r in log.latest(batch + 1).collect()} == want
    folders = {os.path.dirname(f) for f in log.latest(11).inputFiles()}
    assert len(folders) == 4  # the snapshot before batch 8, and batches 8 to 10
