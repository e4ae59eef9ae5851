"""Streaming queries run to completion over the stored tables.

Each function starts the stream in a fresh folder under the shared root,
processes everything available (``availableNow``) and returns the final
state.  Production use calls the ``run_*`` functions of
:mod:`ledgerflow.streaming.jobs` with long-lived folders and a processing
trigger instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.session import new_run_dir
from ledgerflow.sources.tables import read_table
from ledgerflow.streaming import jobs

AS_OF = dt.date(2024, 8, 31)


def running_totals_stream(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_dir(spark, "running_totals_stream")
    _, table = jobs.run_running_totals(spark, root, out, f"{out}/checkpoint")
    return table.latest()


def month_to_date_stream(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    out = new_run_dir(spark, "month_to_date_stream")
    _, updates = jobs.run_month_to_date(spark, root, out, f"{out}/checkpoint", as_of)
    return updates.latest()


def budget_status_stream(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    out = new_run_dir(spark, "budget_status_stream")
    _, status = jobs.run_budget_status(
        spark, root, out, f"{out}/checkpoint", as_of,
        read_table(spark, root, "allocation_policy"), read_table(spark, root, "category_policy"))
    return status.latest()


def threshold_alert_stream(spark: SparkSession, root: str) -> DataFrame:
    """Alerts on spending above users' stored thresholds, one per category and month."""
    out = new_run_dir(spark, "threshold_alert_stream")
    _, alerts = jobs.run_threshold_alerts(spark, root, out, f"{out}/checkpoint",
                                          read_table(spark, root, "category_thresholds"))
    return alerts.read().drop("batch")


def csv_import_stream(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    out = new_run_dir(spark, "csv_import_stream")
    ledger = read_table(spark, root, "ledger")
    jobs.run_csv_import(spark, root, out, f"{out}/checkpoint", as_of, ledger)
    return jobs.store_imported_ledger(spark, out, ledger, f"{out}/ledger")


def manual_entry_stream(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_dir(spark, "manual_entry_stream")
    _, outcomes = jobs.run_manual_entries(spark, root, out, f"{out}/checkpoint",
                                          read_table(spark, root, "ledger"))
    return outcomes.read().drop("batch")
