"""Features, per-category regressions, day clusters and forest laws."""

import datetime as dt
import math
import re
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgerflow import schema
from ledgerflow.operators import clustering, regression
from ledgerflow.plans import learning
from ledgerflow.sources.tables import read_table
from tests.conftest import data_dir


def expenses(spark, rows):
    """rows: (id, user, category, note, mode, amount, datetime)"""
    full = [(i, u, "Expense", c, None, n, Decimal(str(a)), m, d) for i, u, c, n, m, a, d in rows]
    return spark.createDataFrame(full, schema.LEDGER)


def test_scoring_estimates_an_amount_only_where_none_was_given(spark):
    root = data_dir("sf0.001")
    asked = {r["request_id"]: r for r in pq.read_table(f"{root}/classify_requests.parquet").to_pylist()}
    trained = {r.category for r in learning.training_set(spark, root).select("category").distinct().collect()}
    got = learning.category_scoring(spark, root).collect()
    assert sorted(r.request_id for r in got) == sorted(asked)
    for r in got:
        text = (asked[r.request_id]["amount"] or "").strip()
        number = float(text) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text) else 0
        assert r.predicted_category in trained
        assert (r.predicted_amount is not None) == (number == 0)


def test_models_of_some_users_stay_apart(spark):
    root = data_dir("sf0.001")
    folders = {learning.model_dir(spark, root, u) for u in (
        None, [1], [1, 2], spark.createDataFrame([(1,)], "user_id long"))}
    assert len(folders) == 4
    assert learning.model_dir(spark, root, [2, 1]) == learning.model_dir(spark, root, [1, 2])


def test_planted_regression_and_singular_hour(spark):
    rows, rows0 = [], []
    k = 0
    for month in (1, 4, 7, 10):
        for dow_day in (7, 8, 10):  # Sunday, Monday, Wednesday in January 2024
            for hour in (9, 14):
                d = dt.datetime(2024, month, dow_day, hour)
                wd = (d.isoweekday() % 7)
                rows.append((k, 1, "Food", "", "manual", 100 + 10 * d.month + 5 * wd + 2 * hour, d))
                d0 = d.replace(hour=0)
                rows0.append((k, 2, "Food", "", "manual", 100 + 10 * d.month + 5 * wd, d0))
                k += 1
    got = {r.user_id: r for r in regression.category_amount_models(
        expenses(spark, rows + [(k + 1000 + i, *r[1:]) for i, r in enumerate(rows0)])).collect()}
    a = got[1]
    assert (a.intercept, a.slope_month, a.slope_day_of_week, a.slope_hour) == pytest.approx(
        (100, 10, 5, 2), abs=1e-6)
    b = got[2]
    assert b.slope_hour == pytest.approx(0, abs=1e-9)
    assert (b.intercept, b.slope_month, b.slope_day_of_week) == pytest.approx((100, 10, 5), abs=1e-6)


def test_category_models_match_numpy(spark):
    root = data_dir()
    groups = defaultdict(list)
    for r in pq.read_table(f"{root}/ledger.parquet").to_pylist():
        if r["type"] == "Expense" and r["date"] is not None:
            d = r["date"]
            groups[(r["user_id"], r["category"])].append(
                (d.month, d.isoweekday() % 7, d.hour, float(r["amount"])))
    got = {(r.user_id, r.category): r for r in learning.category_amount_models(spark, root).collect()}
    want_keys = {k for k, v in groups.items() if len(v) >= 10}
    assert set(got) == want_keys
    for key in list(want_keys)[:200]:
        a = np.array(groups[key])
        x, y = a[:, :3], a[:, 3]
        xc = x - x.mean(axis=0)
        slopes = np.linalg.pinv(xc, rcond=1e-10) @ (y - y.mean())
        g = got[key]
        assert [g.slope_month, g.slope_day_of_week, g.slope_hour] == pytest.approx(
            slopes, rel=1e-6, abs=1e-6)
        assert g.std_amount == pytest.approx(y.std(ddof=1), rel=1e-9)


def test_planted_day_clusters(spark):
    rows, k = [], 0
    start = dt.date(2024, 1, 1)
    for day in range(30):
        d = dt.datetime.combine(start + dt.timedelta(days=day), dt.time(12))
        if day % 3 == 0:
            spec = [(50, 8)]
        elif day % 3 == 1:
            spec = [(5000, 1)]
        else:
            spec = [(300, 2)]
        for amount, n in spec:
            for j in range(n):
                rows.append((k, 1, "Food", "", "manual", amount + (day % 5) * 0.01, d))
                k += 1
    for day in range(4):
        rows.append((k, 2, "Food", "", "manual", 10, dt.datetime(2024, 2, day + 1, 9)))
        k += 1
    days, profiles = clustering.spending_day_clusters(expenses(spark, rows))
    labels = {r.pattern_type for r in profiles.collect()}
    assert labels == {"frequent_small", "occasional_large", "regular"}
    assert {r.user_id for r in days.collect()} == {1}


def _check_fixed_point(points, labels):
    centers = {c: points[labels == c].mean(axis=0) for c in set(labels)}
    ids = sorted(centers)
    mat = np.array([centers[c] for c in ids])
    d = ((points[:, None, :] - mat[None]) ** 2).sum(-1)
    own = d[np.arange(len(points)), [ids.index(c) for c in labels]]
    assert np.all(own <= d.min(axis=1) + 1e-9)


def test_user_clusters_are_fixed_points(spark):
    root = data_dir()
    days = learning.spending_day_clusters(spark, root)
    z = learning.daily_feature_zscores(spark, root)
    j = days.join(z, ["user_id", "day"]).toPandas()
    for _, g in j.groupby("user_id"):
        _check_fixed_point(g[clustering.Z].to_numpy(), g["cluster_id"].to_numpy())


def test_pooled_clusters_are_a_fixed_point(spark):
    root = data_dir()
    days = learning.pooled_spending_day_clusters(spark, root)
    j = days.join(learning.daily_feature_zscores(spark, root), ["user_id", "day"]).toPandas()
    pts = j[clustering.Z].to_numpy()
    labels = j["cluster_id"].to_numpy()
    _check_fixed_point(pts, labels)
    within = sum(((pts[labels == c] - pts[labels == c].mean(axis=0)) ** 2).sum()
                 for c in set(labels))
    assert within <= ((pts - pts.mean(axis=0)) ** 2).sum()
