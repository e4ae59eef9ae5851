"""Streams equal their batch counterparts, across a stop and a restart."""

import datetime as dt
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import budgets, summaries
from ledgerflow.plans import jobs as batch_jobs
from ledgerflow.plans import reference_sql, streams
from ledgerflow.sources.tables import read_table
from ledgerflow.streaming import jobs
from tests.compare import _close, _norm, assert_same, duck
from tests.conftest import data_dir

AS_OF = dt.date(2024, 8, 31)


def split_table(src_root, dst_root, name, sort_key, parts=3):
    """Copy the policy tables, and ``name`` as a folder of ``parts`` files."""
    os.makedirs(dst_root, exist_ok=True)
    for t in ("allocation_policy", "category_policy"):
        shutil.copy(os.path.join(src_root, f"{t}.parquet"), dst_root)
    table = pq.read_table(os.path.join(src_root, f"{name}.parquet")).sort_by(sort_key)
    folder = os.path.join(dst_root, f"{name}.parquet")
    os.makedirs(folder)
    step = -(-table.num_rows // parts)
    return [(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
            for i in range(parts)]


def run_in_two_goes(pieces, start):
    """Write the first piece, run, write the rest, run again on the same folders."""
    pq.write_table(*pieces[0])
    start()
    for piece in pieces[1:]:
        pq.write_table(*piece)
    start()


def same_rows(got, want):
    cols = want.columns
    g = sorted((tuple(_norm(r[c]) for c in cols) for r in got.select(*cols).collect()), key=str)
    w = sorted((tuple(_norm(r[c]) for c in cols) for r in want.collect()), key=str)
    assert len(g) == len(w)
    assert all(_close(a, b) for a, b in zip(g, w))


@pytest.fixture()
def root(workdir):
    return os.path.join(workdir, "tables")


def test_running_totals_stream(spark, root, workdir):
    pieces = split_table(data_dir(), root, "ledger", "id")
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")
    holder = {}
    run_in_two_goes(pieces, lambda: holder.update(
        t=jobs.run_running_totals(spark, root, out, ck, files_per_batch=1)[1]))
    want = summaries.financial_summary(read_table(spark, data_dir(), "ledger")).drop("savings_rate")
    same_rows(holder["t"].latest(), want)


def test_month_to_date_stream(spark, root, workdir):
    pieces = split_table(data_dir(), root, "ledger", "id")
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")
    holder = {}
    run_in_two_goes(pieces, lambda: holder.update(
        g=jobs.run_month_to_date(spark, root, out, ck, AS_OF, files_per_batch=1)[1]))
    want = summaries.month_to_date_stats(read_table(spark, data_dir(), "ledger"), AS_OF)
    same_rows(holder["g"].latest(), want)


def test_budget_status_stream(spark, root, workdir):
    pieces = split_table(data_dir(), root, "ledger", "id")
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")
    src = data_dir()
    pol = (read_table(spark, src, "allocation_policy"), read_table(spark, src, "category_policy"))
    holder = {}
    run_in_two_goes(pieces, lambda: holder.update(
        s=jobs.run_budget_status(spark, root, out, ck, AS_OF, *pol, files_per_batch=1)[1]))
    want = budgets.category_budget_status(read_table(spark, src, "ledger"), *pol, AS_OF).select(
        "user_id", "category", "current_spent", "monthly_budget", "pct_used", "status")
    same_rows(holder["s"].latest(), want)
    alerts = spark.read.parquet(os.path.join(out, "alerts"))
    assert alerts.count() >= want.count()


def test_threshold_alert_stream(spark, root, workdir):
    pieces = split_table(data_dir(), root, "ledger", "id")
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")
    thresholds = read_table(spark, data_dir(), "category_thresholds")
    holder = {}
    run_in_two_goes(pieces, lambda: holder.update(
        a=jobs.run_threshold_alerts(spark, root, out, ck, thresholds, files_per_batch=1)[1]))
    assert_same(holder["a"].read().drop("batch"), duck(data_dir()), reference_sql()["threshold_alert_stream"])


def test_csv_import_stream(spark, root, workdir):
    pieces = split_table(data_dir(), root, "csv_uploads", [("uploaded_at", "ascending"),
                                                           ("file_id", "ascending")])
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")
    src = data_dir()
    ledger = read_table(spark, src, "ledger")
    run_in_two_goes(pieces, lambda: jobs.run_csv_import(spark, root, out, ck, AS_OF, ledger, files_per_batch=1))
    got = jobs.store_imported_ledger(spark, out, ledger, os.path.join(workdir, "updated"))
    want = batch_jobs.run_csv_import(read_table(spark, src, "csv_uploads"), ledger,
                                     os.path.join(workdir, "batch"), AS_OF)["ledger"]
    same_rows(got, want.drop("id"))
    assert got.select("id").distinct().count() == got.count()
    start = ledger.agg(F.max("id")).first()[0]
    assert got.where(F.col("file_id").isNotNull() & (F.col("id") <= start)).count() == 0


@pytest.mark.parametrize("name, table, key", [
    ("month_to_date_stream", "ledger", "id"),
    ("running_totals_stream", "ledger", "id"),
    ("threshold_alert_stream", "ledger", "id"),
    ("budget_status_stream", "ledger", "id"),
    ("manual_entry_stream", "manual_entries", "seq"),
    ("csv_import_stream", "csv_uploads", "file_id")])
def test_many_small_files_are_one_batch(spark, root, workdir, monkeypatch, name, table, key):
    for piece in split_table(data_dir("sf0.001"), root, table, key):
        pq.write_table(*piece)
    for other in ("ledger", "category_thresholds"):
        if other != table:
            shutil.copy(os.path.join(data_dir("sf0.001"), f"{other}.parquet"), root)
    monkeypatch.setattr(streams, "new_run_dir", lambda *_: os.path.join(workdir, "out"))
    getattr(streams, name)(spark, root)
    batches = [f for f in os.listdir(os.path.join(workdir, "out", "checkpoint", "commits")) if f.isdigit()]
    assert batches == ["0"]
