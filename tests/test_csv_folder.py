"""A folder of users' files replaces their owners' ledger rows."""

import os
from decimal import Decimal

from ledgerflow import schema
from ledgerflow.plans import jobs


def test_folder_import(spark, workdir):
    files = {"1/5.csv": "type,category,amount\nExpense,Food,2\rx\nIncome,Pay,\"1,000\"\n",
             "1/10.csv": "type,category,amount\nExpense,Rent,7\nExpense,Rent,7\n",
             "1/11.csv": "type,category\nExpense,Rent\n",
             "2/12.txt": "type,category,amount\nExpense,Food,9\n",
             "2/notes.csv": "type,category,amount\nExpense,Food,9\n"}
    for name, text in files.items():
        path = os.path.join(workdir, "inbox", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as file:
            file.write(text)
    row = ("Expense", "Old", None, "", Decimal("3.00"), "manual", None)
    ledger = spark.createDataFrame([(1, 1, *row), (2, 2, *row)], schema.LEDGER)
    out = jobs.run_csv_folder_import(os.path.join(workdir, "inbox"), ledger, os.path.join(workdir, "out"))
    got = sorted((r.user_id, r.category, r.amount, r.file_id, r.row_num) for r in out["ledger"].collect())
    assert got == [(1, "Rent", 7, 10, 1), (1, "Rent", 7, 10, 2), (2, "Old", 3, None, None)]
    assert min(r.id for r in out["ledger"].where("file_id > 0").collect()) > 2
    assert sorted((os.path.basename(r.path), r.reason) for r in out["skipped_files"].collect()) == [
        ("12.txt", "not_csv"), ("notes.csv", "no_ids")]
    assert [(r.file_id, r.reason) for r in out["refused_files"].collect()] == [(11, "missing_columns")]
    assert [r.raw_value for r in out["quarantine"].collect()] == ["2\rx"]
