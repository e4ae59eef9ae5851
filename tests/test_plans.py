"""Physical plan properties that matter on large ledgers."""

import contextlib
import io
import re

import pytest

from ledgerflow.plans import reports
from tests.conftest import data_dir


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def ledger_scans(text: str) -> int:
    return len(re.findall(r"Scan parquet[^\n]*\n(?:[^\n]*\n){0,3}?Location:[^\n]*ledger\.parquet",
                          text))


def test_period_filter_reaches_the_scan(spark):
    df = reports.filtered_transactions(spark, data_dir(), type="Expense", period="last_30_days")
    text = plan(df)
    assert "GreaterThanOrEqual(date," in text
    assert "EqualTo(type,Expense)" in text


def test_top_k_limits_before_the_shuffle(spark):
    text = plan(reports.top_transactions(spark, data_dir()))
    assert re.search(r"row_number\(\), 3, Partial", text)
    assert re.search(r"row_number\(\), 3, Final", text)


@pytest.mark.parametrize("name", ["category_advice_report", "category_budget_status",
                                  "period_transactions"])
def test_composite_reports_scan_the_ledger_once(spark, name):
    text = plan(getattr(reports, name)(spark, data_dir()))
    assert ledger_scans(text) == 1, text[:3000]


@pytest.mark.parametrize("name, most", [("budget_advice_report", 0), ("budget_overview", 0),
                                        ("spending_insights_report", 1)])
def test_reports_built_on_a_shared_aggregate(spark, name, most):
    # The shared aggregate is written once; the report reads it, plus at most
    # the ledger scans its own extra section needs.
    text = plan(getattr(reports, name)(spark, data_dir()))
    assert ledger_scans(text) <= most, text[:3000]


def test_listing_never_windows_a_whole_user(spark):
    text = plan(reports.transaction_listing(spark, data_dir()))
    for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", text):
        if "row_number" in text and "date" in spec:
            assert "_lvl" in spec, spec


@pytest.mark.parametrize("name", ["financial_summary", "category_budget_status",
                                  "spending_insights_report", "merchant_patterns",
                                  "transaction_listing", "running_totals"])
def test_no_row_at_a_time_python(spark, name):
    text = plan(getattr(reports, name)(spark, data_dir()))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_policy_tables_are_broadcast(spark):
    text = plan(reports.category_allocation(spark, data_dir()))
    assert "BroadcastHashJoin" in text


def test_running_totals_read_the_ledger_twice(spark):
    # Once for its rows, once for the sums of the buckets before them.
    assert ledger_scans(plan(reports.running_totals(spark, data_dir()))) <= 2


def test_listing_positions_come_from_days(spark):
    text = plan(reports.transaction_listing(spark, data_dir()))
    assert ledger_scans(text) <= 2 and "minute" not in text.lower()


def test_unusual_transactions_shuffle_their_rows_once(spark):
    text = plan(reports.unusual_transactions(spark, data_dir()))
    assert len(re.findall(r"\) Exchange\nInput[^\n]*: \[id#", text)) == 1 and ledger_scans(text) <= 2
