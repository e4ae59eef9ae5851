"""CSV import and entry-form rules: golden cases and a brute-force comparison."""

import csv
import datetime as dt
import io
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from ledgerflow import schema
from ledgerflow.plans import ingest as ingest_plans
from ledgerflow.plans import jobs
from ledgerflow.sources.tables import read_table
from tests.conftest import data_dir

AS_OF = dt.date(2024, 3, 15)

# Made-up upload for the test: dirty amounts, types, categories and dates.
DIRTY = (
    "type,category,amount,description,date\n"
    "Income,Salary,\"₹50,000.00\",March pay,2024-03-01\n"
    " expense ,Food,-250.50, lunch ,2024-03-02\n"
    "Transfer,Other,100,unknown type,2024-03-03\n"
    "Expense,,75,no category,2024-03-04\n"
    "Expense,Food,abc,bad amount,2024-03-05\n"
    "Expense,Food,0,zero is kept,2024-03-06\n"
    "Expense,Food,1e3,exponent and bad date,25/03/2024\n"
)


def uploads(spark, *files):
    rows = [(i + 1, uid, f"f{i}.csv", dt.datetime(2024, 3, 10, 0, 0, i), text)
            for i, (uid, text) in enumerate(files)]
    return spark.createDataFrame(rows, schema.CSV_UPLOADS)


# ---- brute force over the stored uploads ------------------------------------------

# White space that Python's str.strip() removes.
_WS = ("\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200b))
       + "\u2028\u2029\u202f\u205f\u3000")
_NUM = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _records(text):
    if text.startswith("\ufeff"):
        text = text[1:]
    return [r for r in csv.reader(io.StringIO(text, newline="")) if r]


def _get(header, rec, name):
    if name not in header:
        return None
    pos = len(header) - 1 - header[::-1].index(name)
    return rec[pos] if pos < len(rec) else ""


def _expected(root, as_of):
    table = pq.read_table(f"{root}/csv_uploads.parquet").to_pylist()
    clean, rejects = {}, {}
    for f in table:
        recs = _records(f["content"] or "")
        if not recs or not {"type", "category", "amount"} <= set(recs[0]):
            continue
        header = recs[0]
        for i, rec in enumerate(recs[1:], start=1):
            def g(name, header=header, rec=rec):
                return _get(header, rec, name)
            cat = g("category").strip(_WS)
            amt = g("amount").replace(",", "").replace("₹", "").strip(_WS)
            key = (f["file_id"], i)
            if not cat:
                rejects[key] = ("empty_category", g("category"))
                continue
            if not _NUM.fullmatch(amt):
                rejects[key] = ("invalid_amount", g("amount"))
                continue
            value = abs(Decimal(amt)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            kind = "Income" if g("type").strip(_WS).lower() == "income" else "Expense"
            d = g("date")
            if d is None:
                date = dt.datetime.combine(as_of, dt.time())
            else:
                d = d.strip(_WS)
                date = None
                for fmt in ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S"):
                    if re.fullmatch(r"\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?", d):
                        try:
                            date = dt.datetime.strptime(d, fmt)
                        except ValueError:
                            pass
            desc = (g("description") or "").strip(_WS)
            note = desc or (g("note") or "").strip(_WS)
            sub = (g("subcategory") or "").strip(_WS) or None
            clean[key] = (kind, cat, sub, note, value, date)
    return clean, rejects


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_csv_rules_match_brute_force(spark, scale):
    root = data_dir(scale)
    want_clean, want_rej = _expected(root, dt.date(2024, 8, 31))
    got_clean = {(r.file_id, r.row_num): (r.type, r.category, r.subcategory, r.note, r.amount,
                                          r.date)
                 for r in ingest_plans.csv_normalize(spark, root).collect()}
    got_rej = {(r.file_id, r.row_num): (r.code, r.raw_value)
               for r in ingest_plans.csv_rejects(spark, root).collect()}
    assert got_rej == want_rej
    assert got_clean == want_clean


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_import_report_matches_brute_force(spark, scale):
    root = data_dir(scale)
    clean, rejects = _expected(root, dt.date(2024, 8, 31))
    want = {}
    for f in pq.read_table(f"{root}/csv_uploads.parquet").to_pylist():
        recs = _records(f["content"] or "")
        if not recs or not {"type", "category", "amount"} <= set(recs[0]):
            want[f["file_id"]] = ("missing_columns", 0, 0, 0, None, None)
            continue
        ok = [v for (fid, _), v in clean.items() if fid == f["file_id"]]
        bad = [k for k in rejects if k[0] == f["file_id"]]
        if len(recs) == 1:
            status = "empty_file"
        elif not ok:
            status = "no_valid_rows"
        else:
            status = "imported"
        inc = sum((v[4] for v in ok if v[0] == "Income"), Decimal("0.00"))
        exp = sum((v[4] for v in ok if v[0] == "Expense"), Decimal("0.00"))
        want[f["file_id"]] = (status, len(ok), len(bad), sum(1 for v in ok if v[5] is None),
                              inc if status == "imported" else None,
                              exp if status == "imported" else None)
    got = {r.file_id: (r.status, r.imported_count, r.rejected_count, r.undated_count,
                       r.total_income, r.total_expenses)
           for r in ingest_plans.csv_import_report(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_preview_matches_brute_force(spark, scale):
    root = data_dir(scale)
    want = {}
    for f in pq.read_table(f"{root}/csv_uploads.parquet").to_pylist():
        recs = _records(f["content"] or "")
        header, data = (recs[0], recs[1:]) if recs else ([], [])
        for i, rec in enumerate(data[:5], start=1):
            want[(f["file_id"], i)] = tuple(_get(header, rec, n) for n in
                                            ("type", "category", "amount", "description",
                                             "date")) + (len(data),)
    got = {(r.file_id, r.row_num): (r.type, r.category, r.amount, r.description, r.date,
                                    r.total_rows)
           for r in ingest_plans.csv_preview(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_read_rows_match_brute_force(spark, scale):
    root = data_dir(scale)
    names = ("type", "category", "amount", "description", "date", "note", "subcategory")
    want = {}
    for f in pq.read_table(f"{root}/csv_uploads.parquet").to_pylist():
        recs = _records(f["content"] or "")
        if not recs or not {"type", "category", "amount"} <= set(recs[0]):
            continue
        for i, rec in enumerate(recs[1:], start=1):
            want[(f["file_id"], i)] = (f["user_id"],) + tuple(_get(recs[0], rec, n) for n in names)
    got = {(r.file_id, r.row_num): (r.user_id,) + tuple(r[n] for n in names)
           for r in ingest_plans.csv_read_rows(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_import_replace_matches_brute_force(spark, workdir, scale):
    root = data_dir(scale)
    as_of = dt.date(2024, 8, 31)
    clean, _ = _expected(root, as_of)
    files = pq.read_table(f"{root}/csv_uploads.parquet").to_pylist()
    latest = {}
    for f in sorted(files, key=lambda f: (f["uploaded_at"], f["file_id"])):
        if any(fid == f["file_id"] for fid, _ in clean):
            latest[f["user_id"]] = f["file_id"]
    want = Counter()
    for r in pq.read_table(f"{root}/ledger.parquet").to_pylist():
        if r["user_id"] not in latest:
            want[(r["user_id"], r["type"], r["category"], r["subcategory"], r["note"],
                  r["amount"], r["mode"], r["date"], None, None)] += 1
    owner = {f["file_id"]: f["user_id"] for f in files}
    for (fid, row), (kind, cat, sub, note, amount, date) in clean.items():
        if latest.get(owner[fid]) == fid:
            want[(owner[fid], kind, cat, sub, note, amount, "manual", date, fid, row)] += 1
    out = jobs.run_csv_import(read_table(spark, root, "csv_uploads"),
                              read_table(spark, root, "ledger"), workdir, as_of)["ledger"]
    cols = ["user_id", "type", "category", "subcategory", "note", "amount", "mode", "date",
            "file_id", "row_num"]
    got = Counter(tuple(r[c] for c in cols) for r in out.collect())
    assert got == want
    assert out.select("id").distinct().count() == out.count()
