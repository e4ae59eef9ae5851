"""Bills, variant names, edits, requested advice and the breakdown of imported files."""

import datetime as dt
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ledgerflow import schema
from ledgerflow.functions.money import is_positive, mean_of, parse_money, parse_number
from ledgerflow.operators import patterns
from ledgerflow.plans import ingest, reports
from tests.conftest import data_dir


def ledger(spark, rows):
    """rows: (id, user, category, note, amount, datetime)"""
    full = [(i, u, "Expense", c, None, n, Decimal(str(a)), "manual", d) for i, u, c, n, a, d in rows]
    return spark.createDataFrame(full, schema.LEDGER)


def test_bills_start_anew_after_a_break(spark):
    days = [dt.datetime(2024, 1, 31), dt.datetime(2024, 4, 1), dt.datetime(2024, 5, 1), dt.datetime(2024, 5, 31, 9)]
    rows = [(i, 1, "Housing", "rent", 100 + i, d) for i, d in enumerate(days)]
    rows.append((9, 1, "Housing", "rent", 103, dt.datetime(2024, 5, 31, 20)))  # the same payment again
    got = patterns.recurring_payments(ledger(spark, rows)).collect()
    assert [tuple(r) for r in got] == [
        (1, "rent", 3, dt.date(2024, 4, 1), dt.date(2024, 5, 31), Decimal("103.00"), dt.date(2024, 6, 30))]
    rows.append((10, 1, "Housing", "rent", 104, dt.datetime(2024, 5, 31)))
    assert patterns.recurring_payments(ledger(spark, rows)).isEmpty()


def _plain(name):
    kept = [c for c in unicodedata.normalize("NFD", name.strip()) if not 0x300 <= ord(c) <= 0x36F]
    return "".join(kept).casefold()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_category_variants_match_brute_force(spark, scale):
    counts = Counter((r["user_id"], r["category"]) for r in pq.read_table(
        f"{data_dir(scale)}/ledger.parquet", columns=["user_id", "category"]).to_pylist())
    groups = defaultdict(list)
    for (user, name), n in counts.items():
        groups[user, _plain(name)].append((-n, name))
    want = {(u, name, min(g)[1], -n) for (u, _), g in groups.items() if len(g) > 1 for n, name in g}
    got = reports.category_variants(spark, data_dir(scale)).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_category_variants_fold_case_accents_and_spaces(spark):
    d = dt.datetime(2024, 1, 1)
    names = ["Café", " cafe ", "CAFÉ", "Strasse", "Straße", "Food"]
    rows = [(i, 1, n, "", 1, d) for i, n in enumerate(names)] + [(9, 2, "cafe", "", 1, d)]
    got = {r.category: r.canonical for r in patterns.category_variants(ledger(spark, rows)).collect()}
    assert got == {**dict.fromkeys(names[:3], " cafe "), "Strasse": "Strasse", "Straße": "Strasse"}


def test_requested_advice_repeats_the_report_and_adds_unused_categories(spark):
    root = data_dir()
    report = {(r.user_id, r.category): r for r in reports.category_advice_report(spark, root).collect()}
    got = {(r.user_id, r.category): r for r in reports.requested_category_advice(spark, root).collect()}
    asked = {(r["user_id"], r["category"]) for r in pq.read_table(
        f"{root}/estimate_requests.parquet").to_pylist() if r["category"]}
    assert set(got) == asked
    assert all(got[k] == report[k] for k in asked & set(report))
    for key in asked - set(report):
        assert (got[key].current_spent, got[key].trend_code, got[key].status, got[key].tips) == (0, None, "good", [])
        assert got[key].monthly_budget > 0


def test_import_breakdown_matches_brute_force(spark):
    root = data_dir()
    groups = defaultdict(list)
    for r in ingest.csv_normalize(spark, root).collect():
        groups[r.file_id, r.user_id, r.type, r.category].append(r)
    got = ingest.import_category_breakdown(spark, root).collect()
    assert len(got) == len(groups)
    for r in got:
        rows = sorted(groups[r.file_id, r.user_id, r.type, r.category], key=lambda x: (-x.amount, x.row_num))
        assert (r["count"], r.total) == (len(rows), sum(x.amount for x in rows))
        assert [tuple(t) for t in r.top_transactions] == [(x.amount, x.date, x.note) for x in rows[:3]]


def test_amounts_are_rounded_once_and_tiny_ones_are_positive(spark):
    texts = ["1.00499999999", "1.005", "1e-11", "0e5", "-1", "1e400", "nan", "+.5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(parse_money(df.t), is_positive(df.t), parse_number(df.t)).collect()
    assert [r[0] for r in got[:5]] == [Decimal("1.00"), Decimal("1.01"), 0, 0, -1]
    assert [r[1] for r in got[:5]] == [True, True, True, False, False]
    assert [r[2] for r in got[5:]] == [None, None, 0.5]


def test_mean_over_more_rows_than_an_int_holds(spark):
    row = spark.range(1).selectExpr("CAST(9000000000 AS DECIMAL(18,2)) AS total", "3000000000L AS n")
    assert row.select(mean_of(row.total, row.n)).first()[0] == 3


def test_equal_amounts_are_never_unusual(spark):
    """Made-up expenses: after eleven equal amounts, the same one is usual and one cent more is not."""
    import datetime as dt
    from decimal import Decimal

    from ledgerflow import schema
    from ledgerflow.operators import patterns

    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    amounts = ["0.10"] * 11 + ["0.10", "0.11"]
    rows = [(i, 1, "Expense", "Food", None, None, Decimal(a), None, day(i)) for i, a in enumerate(amounts)]
    rows += [(50 + i, 2, "Expense", "Food", None, None, Decimal(10**i), None, day(0)) for i in range(12)]
    got = patterns.unusual_transactions(spark.createDataFrame(rows, schema.LEDGER)).collect()
    assert [(r.id, r.earlier_count) for r in got] == [(12, 12)]


def test_one_moment_does_not_judge_itself(spark):
    """Made-up expenses, with fractions of a second: only earlier moments count, on that day and before."""
    noon = dt.datetime(2024, 5, 5, 12)
    at = [noon - dt.timedelta(days=3)] * 4 + [noon + dt.timedelta(microseconds=i // 2) for i in range(14)]
    rows = [(i, 1, "Expense", "Food", None, None, Decimal(i + 1) ** 3, None, d) for i, d in enumerate(at)]
    got = {r.id: r.earlier_count for r in patterns.unusual_transactions(spark.createDataFrame(rows, schema.LEDGER)).collect()}
    assert got == {i: 4 + (i - 4) // 2 * 2 for i in range(10, 18)}
