"""Deletion, clearing, registration, entry appends and threshold upserts."""

import datetime as dt
import os
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ledgerflow import schema
from ledgerflow.operators import  statements
from ledgerflow.plans import jobs
from ledgerflow.sources.tables import read_table
from tests.conftest import data_dir
from tests.test_plans import plan


def ledger_rows(spark, rows):
    full = [(i, u, t, c, None, None, Decimal(a), "manual", d) for i, u, t, c, a, d in rows]
    return spark.createDataFrame(full, schema.LEDGER)


def test_threshold_refresh_upserts_and_is_idempotent(spark, workdir):
    root = data_dir()
    args = (read_table(spark, root, "ledger"), read_table(spark, root, "allocation_policy"))
    stored = read_table(spark, root, "category_thresholds")
    now = dt.datetime(2024, 9, 1, 8, 0)
    first = jobs.run_threshold_refresh(*args, stored, os.path.join(workdir, "a"), now=now)
    second = jobs.run_threshold_refresh(*args, first, os.path.join(workdir, "b"), now=now)
    a = sorted(tuple(r) for r in first.collect())
    assert a == sorted(tuple(r) for r in second.collect())
    keys = [(r.user_id, r.category) for r in first.collect()]
    assert len(keys) == len(set(keys))
    stored_keys = {(r.user_id, r.category) for r in stored.collect()}
    assert stored_keys <= set(keys)


def test_dashboard_export_writes_one_document_per_user(spark, workdir):
    root = data_dir("sf0.001")
    docs = jobs.run_dashboard_export(read_table(spark, root, "ledger"),
                                     read_table(spark, root, "app_users"), workdir)
    written = spark.read.json(os.path.join(workdir, "dashboard"))
    assert written.count() == docs.count() == read_table(spark, root, "app_users").count()
    one = docs.where("size(transactions) > 1").first()
    dates = [t.date for t in one.transactions if t.date is not None]
    assert dates == sorted(dates, reverse=True)


def test_zone_free_times_around_a_clock_change(spark):
    from pyspark.sql import functions as F

    from ledgerflow.functions.calendar import whole_seconds

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        at = F.lit("2024-03-10 02:30:15.25").cast("timestamp_ntz")
        assert spark.range(1).select(whole_seconds(at).cast("string")).first()[0] == "2024-03-10 02:30:15"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_finished_documents_are_not_joined(spark):
    root = data_dir("sf0.001")
    docs = jobs.dashboard_documents(read_table(spark, root, "ledger"), read_table(spark, root, "app_users"))
    last_steps = docs._jdf.queryExecution().optimizedPlan().toString().split("Aggregate")[0]
    assert "Join" not in last_steps


def test_documents_list_all_months_newest_first(spark):
    """Made-up rows: two months, undated rows and a user without any."""
    day = lambda m, d: dt.datetime(2024, m, d)
    tx = ledger_rows(spark, [(1, 1, "Expense", "Food", "1.00", None), (2, 1, "Income", "Pay", "9.00", day(1, 31)),
                             (3, 1, "Expense", "Food", "2.00", day(2, 1)), (4, 1, "Expense", "Food", "3.00", day(2, 1)),
                             (5, 1, "Expense", "Fun", "4.00", day(2, 2)), (6, 3, "Expense", "Fun", "5.00", day(2, 2))])
    users = spark.createDataFrame([(1, "a", "a@x"), (2, "b", "b@x")], schema.APP_USERS)
    got = {r.user_id: r for r in jobs.dashboard_documents(tx, users).collect()}
    assert [t.id for t in got[1].transactions] == [5, 3, 4, 2, 1]
    assert (got[1].total_income, got[1].total_expenses, got[1].net_savings) == (9, 10, -1)
    assert [(b.type, b.category, b["count"]) for b in got[1].breakdown] == [
        ("Expense", "Food", 3), ("Expense", "Fun", 1), ("Income", "Pay", 1)]
    assert set(got) == {1, 2} and (got[2].transactions, got[2].breakdown, got[2].net_savings) == ([], [], 0)


def test_statements_are_compressed_and_never_shuffled(spark, workdir):
    ledger = read_table(spark, data_dir("sf0.001"), "ledger")
    assert not re.search(r"Exchange\nInput[^\n]*_lines", plan(statements.monthly_statements(ledger)))
    docs = jobs.run_monthly_statements(ledger, workdir)
    parts = [f for f in os.listdir(os.path.join(workdir, "statements")) if f.startswith("part-")]
    assert parts and all(f.endswith(".json.gz") for f in parts)
    assert spark.read.json(os.path.join(workdir, "statements")).count() == docs.count()


def test_rows_of_statements_are_sorted_and_collected_once_per_order(spark):
    steps = plan(statements.monthly_statements(read_table(spark, data_dir("sf0.001"), "ledger")))
    assert len(re.findall(r"^\(\d+\) ObjectHashAggregate", steps, re.M)) == 2  # before and after merging, one collection
    # Of the ledger's rows, one sort by date and one by size; the join adds none.
    sorts = re.findall(r"^\(\d+\) Sort[^\n]*\nInput[^\n]*\bnote#", steps, re.M)
    assert len(sorts) == 2


def test_statements_of_odd_rows(spark):
    """Made-up rows: no user, no type, no amount, a repeated row and an undated one."""
    jan, feb = dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 1)
    rows = [(1, None, "Income", "Pay", "9.00", None), (2, None, "Expense", "Food", None, jan),
            (3, None, "Expense", "Food", "2.00", jan), (3, None, "Expense", "Food", "2.00", jan),
            (4, None, "Expense", "Food", "0.50", jan), (5, None, None, None, "7.00", feb)]
    tx = spark.createDataFrame([(i, u, t, c, None, None, a and Decimal(a), None, d) for i, u, t, c, a, d in rows],
                               schema.LEDGER)
    first, second = sorted(statements.monthly_statements(tx).collect(), key=lambda r: r.year_month)
    assert (first.user_id, first.year_month, second.year_month) == (None, "2024-01", "2024-02")
    assert (first.opening_balance, first.income, first.expenses, first.closing_balance) == (
        9, 0, Decimal("4.50"), Decimal("4.50"))
    assert [(t.id, t.balance) for t in first.transactions] == [
        (2, 9), (3, 7), (3, 5), (4, Decimal("4.50"))]
    (food,) = first.breakdown
    assert (food["count"], food.total) == (4, Decimal("4.50"))
    assert [t.amount for t in food.top_transactions] == [2, 2, Decimal("0.50")]
    (other,) = second.breakdown
    assert (second.opening_balance, second.closing_balance) == (Decimal("4.50"), Decimal("4.50"))
    assert (other.type, other.category, other["count"], [t.amount for t in other.top_transactions]) == (None, None, 1, [7])
