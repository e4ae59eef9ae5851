"""The bucketed ledger and the stored monthly totals, against the plain ledger."""

import os
from collections import Counter

import pytest

from ledgerflow.operators import monthly_totals, summaries
from ledgerflow.schema import LEDGER_COLUMNS
from ledgerflow.sources.bucketed_ledger import BucketedLedger
from ledgerflow.sources.tables import read_table
from tests.conftest import data_dir


def rows_of(df):
    return Counter(tuple(r) for r in df.select(*LEDGER_COLUMNS).collect())


def files_of(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names}


@pytest.fixture()
def tables(spark):
    return [read_table(spark, data_dir("sf0.001"), t) for t in ("ledger", "ledger_bills", "edit_requests", "delete_requests")]


def test_a_failed_change_is_not_seen(spark, workdir, tables):
    store = BucketedLedger(spark, os.path.join(workdir, "ledger"), buckets=4)
    store.create(tables[0])
    # A change that stopped before its line was written.
    tables[1].withColumn("bucket", store.bucket()).write.partitionBy("bucket").parquet(f"{store.path}/rows/change=1")
    assert rows_of(store.read()) == rows_of(tables[0])
    assert store.append(tables[1].limit(5)) == 2
    assert store.read().count() == tables[0].count() + 5


def test_old_buckets_are_not_opened(spark, workdir, tables):
    store = BucketedLedger(spark, os.path.join(workdir, "ledger"), buckets=4)
    store.create(tables[0])
    plan = store.read()._jdf.queryExecution().executedPlan().toString()
    folders = plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]
    assert "change" in folders and ">=" in folders and "bucket" in folders


def same(got, want):
    cols = want.columns
    assert Counter(tuple(r) for r in got.select(*cols).collect()) == Counter(tuple(r) for r in want.collect())


def test_reports_from_stored_totals(spark, tables):
    ledger = tables[0]
    totals = monthly_totals.monthly_totals(ledger)
    for name in ("financial_summary", "category_breakdown", "monthly_category_spend", "category_history"):
        same(getattr(monthly_totals, name)(totals), getattr(summaries, name)(ledger))
