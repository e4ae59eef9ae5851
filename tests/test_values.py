"""Values of readers, filters, standardised days, estimates and approximate counts, against plain Python."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict
from statistics import fmean, pstdev

import pytest
from pyspark.sql import functions as F

from ledgerflow import schema
from ledgerflow.operators import clustering, insights, regression, summaries
from ledgerflow.plans import jobs, reports
from ledgerflow.sources.tables import read_table, scan_ledger
from tests.compare import assert_same, duck
from tests.conftest import data_dir

AS_OF = dt.date(2024, 8, 31)


@pytest.fixture(scope="module")
def ledger(spark):
    return read_table(spark, data_dir("sf0.001"), "ledger")


@pytest.fixture(scope="module")
def rows(ledger):
    return ledger.collect()


def test_scan_of_chosen_users(spark, rows):
    path = os.path.join(data_dir("sf0.001"), "ledger.parquet")
    ids = spark.createDataFrame([(2,), (5,), (5,), (10**9,)], "user_id long")
    for users, chosen in ((None, lambda u: True), ([2, 5], lambda u: u in (2, 5)), (ids, lambda u: u in (2, 5)), ([], lambda u: False)):
        got = scan_ledger(spark, path, users)
        assert got.dtypes == spark.createDataFrame([], schema.LEDGER).dtypes
        assert Counter(got.select(*schema.LEDGER_COLUMNS).collect()) == Counter(r for r in rows if chosen(r.user_id))


def test_standardised_days(ledger):
    daily = summaries.daily_spend_features(ledger)
    days = defaultdict(list)
    for r in daily.collect():
        days[r.user_id].append(r)
    for r in clustering.daily_feature_zscores(daily).collect():
        own = next(d for d in days[r.user_id] if d.day == r.day)
        for feature in clustering.FEATURES:
            values = [float(d[feature]) for d in days[r.user_id]]
            spread = pstdev(values) if min(values) < max(values) else 0
            want = (float(own[feature]) - fmean(values)) / spread if spread else 0.0
            assert math.isclose(r[f"z_{feature}"], want, rel_tol=1e-6, abs_tol=1e-6)


def test_estimates_follow_their_models(spark, ledger):
    models = regression.category_amount_models(ledger)
    fitted = {(m.user_id, m.category): m for m in models.collect()}
    asked = read_table(spark, data_dir("sf0.001"), "estimate_requests")
    requests = {r.request_id: r for r in asked.collect()}
    got = regression.category_spend_estimates(models, asked).collect()
    assert len(got) == len(requests) and fitted
    for r in got:
        m, q = fitted.get((r.user_id, r.category)), requests[r.request_id]
        if m is None:
            assert r.predicted is None and r.avg_amount is None
        else:
            want = m.intercept + m.slope_month * q.month + m.slope_day_of_week * q.day_of_week + m.slope_hour * q.hour_of_day
            assert math.isclose(r.predicted, want, rel_tol=1e-9, abs_tol=1e-9) and r.avg_amount == m.avg_amount


def test_approximate_days_are_close(ledger):
    exact = {(r.user_id, r.merchant_type): r for r in insights.merchant_patterns(ledger).collect()}
    got = insights.approx_merchant_patterns(ledger).collect()
    assert {(r.user_id, r.merchant_type) for r in got} == set(exact)
    for r in got:
        e = exact[r.user_id, r.merchant_type]
        assert (r.total_transactions, r.total_spent) == (e.total_transactions, e.total_spent)
        assert abs(r.unique_days - e.unique_days) <= max(1, 0.05 * e.unique_days)


def test_kept_thresholds_keep_their_values(spark, ledger, workdir):
    root = data_dir("sf0.001")
    stored = read_table(spark, root, "category_thresholds")
    old = {(r.user_id, r.category): r for r in stored.collect()}
    now = dt.datetime(2024, 9, 1, 8)
    new = jobs.run_threshold_refresh(ledger, read_table(spark, root, "allocation_policy"), stored, workdir, now=now).collect()
    kept = [r for r in new if r.last_updated != now]
    assert kept and all(r[c] == old[r.user_id, r.category][c] for r in kept for c in (
        "base_threshold", "dynamic_threshold", "avg_monthly_spend", "std_monthly_spend", "last_updated"))


def test_pooled_clusters_without_eligible_users(spark):
    days, centers = clustering.pooled_day_clusters(spark.createDataFrame([], schema.LEDGER))
    assert days.columns == ["user_id", "day", "cluster_id"] and days.isEmpty() and centers == []


def test_largest_rows_of_the_filtered_ones(spark):
    con = duck(data_dir())
    got = reports.breakdown_with_top(spark, data_dir(), period="this_month", top_of_filtered=True).select(
        "user_id", "type", "category", F.transform("top_transactions", lambda t: t["amount"]).alias("amounts"))
    assert_same(got, con, """
        SELECT user_id, type, category, list(amount ORDER BY amount DESC)[1:3] AS amounts
        FROM ledger WHERE date >= DATE '2024-08-01'
        GROUP BY user_id, type, category""")


def test_few_days_are_counted_exactly(spark):
    first = dt.datetime(2020, 1, 1)
    made_up = [(i, 1 + i % 3, "Expense", "Food", None, "", 1, None, first + dt.timedelta(days=i)) for i in range(3000)]
    tx = spark.createDataFrame(made_up, "id long, user_id long, type string, category string, subcategory string, "
                                        "note string, amount int, mode string, date timestamp_ntz") \
        .withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    assert [r.unique_days for r in insights.approx_merchant_patterns(tx).collect()] == [1000] * 3


def test_user_clusters_do_not_depend_on_batches(spark):
    daily = clustering.daily_feature_zscores(summaries.daily_spend_features(read_table(spark, data_dir("sf0.001"), "ledger")))
    assigned = clustering.assign_user_clusters(daily)
    assert "FlatMapGroupsInPandas" not in assigned._jdf.queryExecution().toString()
    want = sorted(map(tuple, assigned.collect()))
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    try:
        spark.conf.set(setting, "3")
        assert sorted(map(tuple, clustering.assign_user_clusters(daily).collect())) == want
    finally:
        spark.conf.set(setting, before)
