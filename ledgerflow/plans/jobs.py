"""Jobs that change stored tables.  Each writes its outputs to a new folder.

A job never overwrites the folder it reads: the new table is written next
to the old one and becomes current once the write commits, which makes a
replace atomic for readers and a failed run harmless.  Intermediate
results that several outputs share are written once and read back, which
also cuts the lineage a lost executor would have to recompute.

The ``run_*`` functions take DataFrames and an output folder; the
``(spark, root)`` functions read the stored tables, run the job in a fresh
folder under the session's shared checkpoint root and return its main
output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import ts
from ledgerflow.operators import import_impact as impacts
from ledgerflow.operators import ingest, monthly_totals, mutations, statements, updates
from ledgerflow.operators.budgets import category_thresholds_calc
from ledgerflow.operators.filters import filter_transactions
from ledgerflow.operators.rankings import breakdown_with_top
from ledgerflow.session import new_run_dir
from ledgerflow.sources.csv_folder import read_user_files
from ledgerflow.sources.csv_uploads import parse_uploads
from ledgerflow.sources.tables import read_table

AS_OF = dt.date(2024, 8, 31)


def _save(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


# ---- CSV import -----------------------------------------------------------------


def run_csv_import(uploads: DataFrame, ledger: DataFrame, out_dir: str, as_of=AS_OF,
                   start_id=None) -> dict[str, DataFrame]:
    """Parse, judge, quarantine, report and replace; returns every output table."""
    parsed = _save(parse_uploads(uploads), f"{out_dir}/parsed")
    judged = _save(ingest.judge_csv_records(uploads, as_of, parsed), f"{out_dir}/records")
    status = ingest.csv_file_status(uploads, parsed)
    out = {
        "quarantine": _save(judged.where(F.col("reject_code").isNotNull()).select(
            "file_id", "user_id", "row_num", F.col("reject_code").alias("code"), "raw_value"),
            f"{out_dir}/quarantine"),
        "refused_files": _save(ingest.refused_files(uploads, parsed), f"{out_dir}/refused_files"),
        "report": _save(ingest.import_report(judged, status), f"{out_dir}/report"),
    }
    out["ledger"] = _save(mutations.replace_user_ledger(ledger, judged, uploads, start_id),
                          f"{out_dir}/ledger")
    return out


def csv_import(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    out = run_csv_import(read_table(spark, root, "csv_uploads"), read_table(spark, root, "ledger"),
                         new_run_dir(spark, "csv_import"), as_of)
    return out["ledger"]


def run_import_impact(uploads: DataFrame, ledger: DataFrame, out_dir: str, as_of=AS_OF) -> dict[str, DataFrame]:
    """What each file changed, and the transactions it removed."""
    judged = _save(ingest.judge_csv_records(uploads, as_of), f"{out_dir}/records")
    files = _save(impacts.applied_files(judged, uploads), f"{out_dir}/files")
    rows = impacts.replaced_and_new_rows(ledger, judged, files)
    counts = _save(impacts.transaction_counts(rows), f"{out_dir}/counts")
    return {"removed": _save(impacts.removed_transactions(rows, counts), f"{out_dir}/removed"),
            "impact": _save(impacts.import_impact(counts), f"{out_dir}/impact")}


def import_impact(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Transactions that each CSV import kept, removed and added."""
    return run_import_impact(read_table(spark, root, "csv_uploads"), read_table(spark, root, "ledger"),
                             new_run_dir(spark, "import_impact"), as_of)["impact"]


def run_csv_folder_import(folder: str, ledger: DataFrame, out_dir: str, as_of=AS_OF
                          ) -> dict[str, DataFrame]:
    """Import a folder of users' files; those of other kinds, or without ids, are skipped.

    The folder tells no upload time, so a user's files apply in the order of their ids.
    """
    files = _save(read_user_files(ledger.sparkSession, folder), f"{out_dir}/files")
    named = F.col("file_id").isNotNull() & F.col("user_id").isNotNull()
    uploads = files.where(named & (F.col("kind") == "csv")).select(
        "file_id", "user_id", F.lit(None).cast("timestamp_ntz").alias("uploaded_at"), "content")
    reason = F.when(F.col("kind") != "csv", "not_csv").when(~named, "no_ids").alias("reason")
    skipped = files.select("path", reason).where(F.col("reason").isNotNull())
    return {"skipped_files": _save(skipped, f"{out_dir}/skipped_files"),
            **run_csv_import(uploads, ledger, out_dir, as_of)}


# ---- entry form ---------------------------------------------------------------------


def run_manual_entry_ingest(entries: DataFrame, ledger: DataFrame, out_dir: str
                            ) -> dict[str, DataFrame]:
    """Append accepted entries: their rows are new files beside those of the stored ledger."""
    validated = _save(ingest.validate_entries(entries), f"{out_dir}/validated")
    outcomes, rows = mutations.append_entries(ledger, validated)
    appended = _save(rows, f"{out_dir}/appended")
    return {
        "rejected": _save(validated.where(F.col("reject_code").isNotNull())
                          .select("seq", "user_id", "reject_code"), f"{out_dir}/rejected"),
        "appended": appended,
        "ledger": ledger.unionByName(appended),
        "outcomes": _save(outcomes, f"{out_dir}/outcomes"),
    }


def manual_entry_ingest(spark: SparkSession, root: str) -> DataFrame:
    out = run_manual_entry_ingest(read_table(spark, root, "manual_entries"),
                                  read_table(spark, root, "ledger"),
                                  new_run_dir(spark, "manual_entry_ingest"))
    return out["outcomes"]


# ---- deletion, clearing, registration -------------------------------------------------


def run_transaction_deletion(requests: DataFrame, ledger: DataFrame, out_dir: str
                             ) -> dict[str, DataFrame]:
    new_ledger, outcomes = mutations.delete_transactions(ledger, requests)
    return {"outcomes": _save(outcomes, f"{out_dir}/outcomes"),
            "ledger": _save(new_ledger, f"{out_dir}/ledger")}


def transaction_deletion(spark: SparkSession, root: str) -> DataFrame:
    out = run_transaction_deletion(read_table(spark, root, "delete_requests"),
                                   read_table(spark, root, "ledger"),
                                   new_run_dir(spark, "transaction_deletion"))
    return out["outcomes"]


def run_transaction_edits(requests: DataFrame, ledger: DataFrame, out_dir: str
                          ) -> dict[str, DataFrame]:
    judged = _save(mutations.judge_edits(ledger, requests), f"{out_dir}/judged")
    outcome = F.coalesce("reject_code", F.lit("applied")).alias("outcome")
    return {"outcomes": _save(judged.select("seq", "user_id", "id", outcome), f"{out_dir}/outcomes"),
            "ledger": _save(mutations.edit_transactions(ledger, judged), f"{out_dir}/ledger")}


def transaction_edits(spark: SparkSession, root: str) -> DataFrame:
    """The ledger after its users' corrections; each request's outcome is written beside it."""
    out = run_transaction_edits(read_table(spark, root, "edit_requests"),
                                read_table(spark, root, "ledger"),
                                new_run_dir(spark, "transaction_edits"))
    return out["ledger"]


def run_clear_user_ledger(ledger: DataFrame, users, out_dir: str) -> DataFrame:
    return _save(mutations.clear_transactions(ledger, users), f"{out_dir}/ledger")


def clear_user_ledger(spark: SparkSession, root: str, users=(1, 2)) -> DataFrame:
    return run_clear_user_ledger(read_table(spark, root, "ledger"), users,
                                 new_run_dir(spark, "clear_user_ledger"))


def run_user_registration(users: DataFrame, signups: DataFrame, out_dir: str
                          ) -> dict[str, DataFrame]:
    new_users, outcomes = mutations.register_users(users, signups)
    outcomes = _save(outcomes, f"{out_dir}/outcomes")
    return {"outcomes": outcomes,
            "rejected": _save(outcomes.where(F.col("outcome") != "created"),
                              f"{out_dir}/rejected_signups"),
            "app_users": _save(new_users, f"{out_dir}/app_users")}


def user_registration(spark: SparkSession, root: str) -> DataFrame:
    out = run_user_registration(read_table(spark, root, "app_users"),
                                read_table(spark, root, "signups"),
                                new_run_dir(spark, "user_registration"))
    return out["outcomes"]


def ledger_integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    return mutations.ledger_integrity_audit(read_table(spark, root, "ledger"),
                                            read_table(spark, root, "app_users"),
                                            read_table(spark, root, "category_thresholds"))


# ---- everything at once ------------------------------------------------------------------


def run_ledger_update(ledger: DataFrame, uploads: DataFrame, entries: DataFrame, edits: DataFrame,
                      deletions: DataFrame, out_dir: str, as_of=AS_OF) -> dict[str, DataFrame]:
    """Apply uploads, entries, edits and deletions together; list what was refused."""
    parsed = _save(parse_uploads(uploads), f"{out_dir}/parsed")
    records = _save(ingest.judge_csv_records(uploads, as_of, parsed), f"{out_dir}/records")
    standing = _save(updates.standing_uploads(records, uploads), f"{out_dir}/standing_uploads")
    judged_edits = _save(mutations.judge_edits(ledger, edits), f"{out_dir}/judged_edits")
    _, outcomes = mutations.delete_transactions(ledger, deletions)
    refused = updates.refused_changes(ingest.refused_files(uploads, parsed), records,
                                      ingest.validate_entries(entries), judged_edits, outcomes)
    new = updates.updated_ledger(ledger, standing, records, entries, judged_edits, deletions)
    return {"refused": _save(refused, f"{out_dir}/refused"), "ledger": _save(new, f"{out_dir}/ledger")}


def ledger_update(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """The ledger brought up to date; refusals are written beside it with their reasons."""
    names = ("ledger", "csv_uploads", "manual_entries", "edit_requests", "delete_requests")
    return run_ledger_update(*(read_table(spark, root, n) for n in names),
                             new_run_dir(spark, "ledger_update"), as_of)["ledger"]


def run_monthly_totals_refresh(ledger: DataFrame, added: DataFrame, edits: DataFrame, deletions: DataFrame,
                               stored: DataFrame, out_dir: str) -> DataFrame:
    """Write the stored monthly totals anew after new, edited and deleted transactions."""
    judged = _save(mutations.judge_edits(ledger, edits), f"{out_dir}/judged_edits")
    changes = _save(monthly_totals.signed_changes(ledger, added, judged, deletions), f"{out_dir}/changes")
    return _save(monthly_totals.refreshed_totals(stored, changes), f"{out_dir}/monthly_totals")


def monthly_totals_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Monthly totals per user, type and category, stored first and then brought up to date."""
    ledger, *changes = (read_table(spark, root, n) for n in ("ledger", "ledger_bills", "edit_requests", "delete_requests"))
    out_dir = new_run_dir(spark, "monthly_totals_refresh")
    stored = _save(monthly_totals.monthly_totals(ledger), f"{out_dir}/stored_totals")
    return run_monthly_totals_refresh(ledger, *changes, stored, out_dir)


# ---- thresholds --------------------------------------------------------------------------


def run_threshold_refresh(ledger: DataFrame, allocation_policy: DataFrame, stored: DataFrame,
                          out_dir: str, as_of=AS_OF, now=None) -> DataFrame:
    now = now or dt.datetime.combine(as_of, dt.time(23, 59, 59))
    fresh = category_thresholds_calc(ledger, allocation_policy, as_of)
    return _save(mutations.upsert_thresholds(stored, fresh, now),
                 f"{out_dir}/category_thresholds")


def threshold_refresh(spark: SparkSession, root: str, as_of=AS_OF, now=None) -> DataFrame:
    return run_threshold_refresh(read_table(spark, root, "ledger"),
                                 read_table(spark, root, "allocation_policy"),
                                 read_table(spark, root, "category_thresholds"),
                                 new_run_dir(spark, "threshold_refresh"), as_of, now)


# ---- dashboard documents -------------------------------------------------------------------


def dashboard_documents(ledger: DataFrame, users: DataFrame, type="all", category="all",
                        period="all", as_of=AS_OF) -> DataFrame:
    """One nested document per user: listed rows, totals and breakdown with top rows.

    A document holds all of one user's passing rows by definition, newest first,
    undated rows last, ties by id.  They are nested by month first, in many
    tasks, and all parts of a document meet in one aggregate: what it returns is
    the finished document, which no later join has to sort or copy.
    """
    passing = filter_transactions(ledger, type, category, period, as_of)
    known = passing.where(F.col("user_id").isNotNull())
    age = F.coalesce(ts("9999-12-31") - F.col("date"), F.lit(dt.timedelta(days=9_999_999)))
    item = F.struct(age.alias("age"), "id", F.struct("id", "type", "category", "subcategory", "note",
                                                     "amount", "mode", "date").alias("t"))
    months = (known.groupBy("user_id", F.trunc("date", "month")).agg(
        F.min(age).alias("age"), F.sort_array(F.collect_list(item)).alias("rows"),
        F.sum(F.when(F.col("type") == "Income", F.col("amount"))).alias("income"),
        F.sum(F.when(F.col("type") == "Expense", F.col("amount"))).alias("expenses"))
        .select("user_id", "income", "expenses",
                F.struct("age", F.transform("rows", lambda x: x["t"]).alias("rows")).alias("month")))
    group = F.struct("type", "category", "count", "total", "top_transactions").alias("group")
    groups = breakdown_with_top(known, ledger).select("user_id", group)
    listed = users.select(F.col("id").alias("user_id"), F.lit(True).alias("listed"))
    parts = months.unionByName(groups, allowMissingColumns=True).unionByName(listed, allowMissingColumns=True)
    documents = parts.groupBy("user_id").agg(
        F.flatten(F.transform(F.sort_array(F.collect_list("month")), lambda m: m["rows"])).alias("transactions"),
        *(F.coalesce(F.sum(c), F.lit(0)).cast("decimal(18,2)").alias(f"total_{c}") for c in ("income", "expenses")),
        F.sort_array(F.collect_list("group")).alias("breakdown"), F.max("listed").alias("listed"))
    net = (F.col("total_income") - F.col("total_expenses")).cast("decimal(18,2)")
    return documents.where("listed").select("user_id", "transactions", "total_income", "total_expenses",
                                            net.alias("net_savings"), "breakdown")


def run_dashboard_export(ledger: DataFrame, users: DataFrame, out_dir: str, **filters
                         ) -> DataFrame:
    """Write one JSON document per user to ``out_dir/dashboard``.

    The documents are built once (kept as Parquet with their exact types)
    and the JSON is written from that copy, which is also returned.
    """
    docs = _save(dashboard_documents(ledger, users, **filters), f"{out_dir}/documents")
    docs.write.mode("errorifexists").json(f"{out_dir}/dashboard")
    return docs


def dashboard_export(spark: SparkSession, root: str, type="all", category="all", period="all",
                     as_of=AS_OF) -> DataFrame:
    out_dir = new_run_dir(spark, "dashboard_export")
    docs = run_dashboard_export(read_table(spark, root, "ledger"),
                                read_table(spark, root, "app_users"), out_dir,
                                type=type, category=category, period=period, as_of=as_of)
    return docs


# ---- statements ----------------------------------------------------------------------------


def run_monthly_statements(ledger: DataFrame, out_dir: str) -> DataFrame:
    """Write one JSON document per user and month to ``out_dir/statements``, compressed with gzip."""
    docs = _save(statements.monthly_statements(ledger), f"{out_dir}/documents")
    docs.write.mode("errorifexists").json(f"{out_dir}/statements", compression="gzip")
    return docs


def monthly_statements(spark: SparkSession, root: str) -> DataFrame:
    """Every user's account statement for each month."""
    return run_monthly_statements(read_table(spark, root, "ledger"), new_run_dir(spark, "monthly_statements"))
