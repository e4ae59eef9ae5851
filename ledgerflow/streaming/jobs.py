"""Continuous versions of totals, month-to-date, budget status and ingestion.

Each ``run_*`` function starts a query over a stream of stored rows, with
its progress in ``checkpoint`` and its results in tables under ``out_dir``
that grow by each batch's own rows.  Calling it again with the same folders resumes where the last
run stopped; ``trigger_once`` processes what is available and returns.  A batch
takes files up to ``BATCH_BYTES``, or ``files_per_batch`` of them.

Aggregations use Spark's streaming state (update mode): the state holds one
row per user, with its monthly groups where a report needs them, not ledger
rows, and needs no watermark because late rows must still count.  The sinks
write the updated keys only, and never read or copy the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampNTZType

from ledgerflow import schema
from ledgerflow.functions.calendar import month_start, ts
from ledgerflow.functions.money import money, sum_money, zero_money
from ledgerflow.operators import ingest, mutations
from ledgerflow.operators.budgets import status_from_rollup
from ledgerflow.operators.sequencing import id_levels, running_sums
from ledgerflow.operators.summaries import month_to_date_from_groups, user_totals
from ledgerflow.streaming.tables import BatchLog, stream_table
from ledgerflow.streaming.user_months import (CHANGES, groups_before, groups_now, remember_months,
                                              typed_changes)

MONEY = schema.MONEY


def _struct(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


TOTALS = _struct(("user_id", LongType()), ("total_income", MONEY), ("total_expenses", MONEY),
                 ("net_savings", MONEY))
MONTH_TO_DATE = _struct(("user_id", LongType()), ("category", StringType()), ("current_spent", MONEY),
                        ("count", LongType()), ("highest_amount", MONEY), ("total_income", MONEY))
STATUS = _struct(("user_id", LongType()), ("category", StringType()), ("current_spent", MONEY),
                 ("monthly_budget", schema.DoubleType()), ("pct_used", schema.DoubleType()),
                 ("status", StringType()))
ALERTS = StructType([*STATUS.fields, StructField("previous_status", StringType())])
#: The largest id given out so far.
LAST_ID = _struct(("last_id", LongType()))


def _run(query: DataFrame, sink, checkpoint: str, output_mode: str, trigger_once: bool):
    writer = (query.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    handle = writer.start()
    if trigger_once:
        handle.awaitTermination()
    return handle


def _id_source(spark: SparkSession, out_dir: str, stored: DataFrame):
    """Where a batch's ids start, and how it notes the last one it gave out."""
    log = BatchLog(spark, f"{out_dir}/last_id", LAST_ID, [], looked_up=True)
    stored_id = stored.agg(F.max("id")).first()[0] or 0

    def start(batch_id: int) -> int:
        return log.latest(batch_id).first()[0] or stored_id

    def note(rows: DataFrame, batch_id: int) -> None:
        last = F.coalesce(F.max("id"), F.lit(start(batch_id))).alias("last_id")
        log.write(rows.agg(last), batch_id)

    return start, note


# ---- running totals -------------------------------------------------------------


def run_running_totals(spark: SparkSession, root: str, out_dir: str, checkpoint: str,
                       trigger_once: bool = True, files_per_batch: int | None = None):
    """Each user's all-time income, expense and savings totals, kept up to date."""
    rows = stream_table(spark, root, "ledger", files_per_batch)
    agg = rows.groupBy("user_id").agg(
        F.coalesce(sum_money(F.when(F.col("type") == "Income", F.col("amount"))), zero_money())
        .alias("total_income"),
        F.coalesce(sum_money(F.when(F.col("type") == "Expense", F.col("amount"))), zero_money())
        .alias("total_expenses"))
    agg = agg.withColumn("net_savings", money(F.col("total_income") - F.col("total_expenses")))
    table = BatchLog(spark, f"{out_dir}/totals", TOTALS, ["user_id"])
    return _run(agg, table.write, checkpoint, "update", trigger_once), table


# ---- month to date ------------------------------------------------------------------


def run_month_to_date(spark: SparkSession, root: str, out_dir: str, checkpoint: str, as_of,
                      trigger_once: bool = True, files_per_batch: int | None = None):
    """This month's per-category spend, count, largest amount and income.

    Rows dated before the month are dropped before the aggregation, so they
    never reach the state, whenever they arrive.  A batch writes the new
    figures of its users.
    """
    rows = stream_table(spark, root, "ledger", files_per_batch)
    months = remember_months(rows.where(F.col("date") >= ts(month_start(as_of))))
    changes = BatchLog(spark, f"{out_dir}/changes", CHANGES)
    updates = BatchLog(spark, f"{out_dir}/updates", MONTH_TO_DATE, ["user_id", "category"])

    def sink(batch: DataFrame, batch_id: int):
        changes.write(typed_changes(batch), batch_id)
        # Rows dated after the month count too, so a group's months are summed.
        groups = (groups_now(changes.only(batch_id)).groupBy("user_id", "type", "category")
                  .agg(sum_money("amount").alias("current_spent"), F.sum("count").alias("count"),
                       F.max("highest_amount").alias("highest_amount")))
        updates.write(month_to_date_from_groups(groups), batch_id)

    return _run(months, sink, checkpoint, "update", trigger_once), updates


# ---- budget status ---------------------------------------------------------------------


def run_budget_status(spark: SparkSession, root: str, out_dir: str, checkpoint: str, as_of,
                      allocation_policy: DataFrame, category_policy: DataFrame,
                      trigger_once: bool = True, files_per_batch: int | None = None):
    """Category budget status for the month, re-graded as rows arrive.

    The state remembers every user's monthly groups.  Each batch grades its
    users with the batch rules, from their groups now and before the batch,
    and appends a row to ``alerts`` for every category whose status changed.
    """
    months = remember_months(stream_table(spark, root, "ledger", files_per_batch))
    changes = BatchLog(spark, f"{out_dir}/changes", CHANGES)
    status = BatchLog(spark, f"{out_dir}/status", STATUS, ["user_id", "category"])
    alerts = BatchLog(spark, f"{out_dir}/alerts", ALERTS)

    def grade(groups: DataFrame) -> DataFrame:
        return status_from_rollup(groups, allocation_policy, category_policy, as_of)

    def sink(batch: DataFrame, batch_id: int):
        changes.write(typed_changes(batch), batch_id)
        users = changes.only(batch_id)
        status.write(grade(groups_now(users)), batch_id)
        before = grade(groups_before(users)).select(
            "user_id", "category", F.col("status").alias("previous_status"))
        graded = status.only(batch_id).join(before, ["user_id", "category"], "left")
        alerts.write(graded.where(~F.col("status").eqNullSafe(F.col("previous_status"))), batch_id)

    return _run(months, sink, checkpoint, "update", trigger_once), status


# ---- threshold alerts --------------------------------------------------------------------

MONTH_KEY = ["user_id", "category", "year_month"]
SPENT = _struct(("user_id", LongType()), ("category", StringType()), ("year_month", StringType()),
                ("total", MONEY), ("alerted", BooleanType()))
THRESHOLD_ALERTS = _struct(("user_id", LongType()), ("category", StringType()), ("year_month", StringType()),
                           ("id", LongType()), ("spent", MONEY), ("limit_amount", schema.DoubleType()))


def spending_limits(thresholds: DataFrame) -> DataFrame:
    """The lowest stored limit per user and category."""
    limit = F.coalesce("dynamic_threshold", "base_threshold")
    return (thresholds.groupBy("user_id", "category").agg(F.min(limit).alias("limit_amount"))
            .where(F.col("limit_amount").isNotNull()))


def run_threshold_alerts(spark: SparkSession, root: str, out_dir: str, checkpoint: str, thresholds: DataFrame,
                         trigger_once: bool = True, files_per_batch: int | None = None):
    """Alert once per user, category and month, at the row that takes spending above the limit.

    Rows arrive in id order.  A batch reads what its months had spent before
    (see :class:`BatchLog`), and adds its rows up in order of id; a busy month
    is summed over many tasks.
    """
    rows = stream_table(spark, root, "ledger", files_per_batch)
    spent = BatchLog(spark, f"{out_dir}/spent", SPENT, MONTH_KEY, looked_up=True)
    alerts = BatchLog(spark, f"{out_dir}/alerts", THRESHOLD_ALERTS)
    limits = spending_limits(thresholds)

    def sink(batch: DataFrame, batch_id: int):
        paid = (batch.where((F.col("type") == "Expense") & F.col("date").isNotNull())
                .join(limits, ["user_id", "category"])
                .select(*MONTH_KEY[:2], F.date_format("date", "yyyy-MM").alias("year_month"), "id", "amount",
                        "limit_amount").checkpoint())
        before = spent.latest(batch_id, paid.select("user_id"))
        summed = (running_sums(paid, MONTH_KEY, [F.col("id").asc()], id_levels(), {"_run": F.col("amount")})
                  .join(before, MONTH_KEY, "left")
                  .withColumn("spent", money(F.coalesce("total", zero_money()) + F.col("_run"))))
        above = summed.where(~F.coalesce("alerted", F.lit(False)) & (F.col("spent") > F.col("limit_amount")))
        first = F.min_by(F.struct("id", "spent", "limit_amount"), "id").alias("_first")
        alerts.write(above.groupBy(*MONTH_KEY).agg(first).select(*MONTH_KEY, "_first.*"), batch_id)
        new = alerts.only(batch_id).select(*MONTH_KEY, F.lit(True).alias("_new"))
        now = (paid.groupBy(*MONTH_KEY).agg(F.sum("amount").alias("_sum"))
               .join(before, MONTH_KEY, "left").join(new, MONTH_KEY, "left"))
        spent.write(now.select(
            *MONTH_KEY, money(F.coalesce("total", zero_money()) + F.coalesce("_sum", zero_money())).alias("total"),
            F.coalesce("_new", "alerted", F.lit(False)).alias("alerted")), batch_id)

    return _run(rows, sink, checkpoint, "append", trigger_once), alerts


# ---- CSV import ----------------------------------------------------------------------------

IMPORTED = StructType(list(schema.LEDGER.fields) + [StructField("file_id", LongType()),
                                                    StructField("row_num", LongType())])
APPLIED = _struct(("user_id", LongType()), ("uploaded_at", TimestampNTZType()),
                  ("file_id", LongType()))


def _import_logs(spark: SparkSession, out_dir: str) -> tuple[BatchLog, BatchLog]:
    return (BatchLog(spark, f"{out_dir}/imported", IMPORTED),
            BatchLog(spark, f"{out_dir}/applied", APPLIED, ["user_id"], looked_up=True))


def run_csv_import(spark: SparkSession, root: str, out_dir: str, checkpoint: str, as_of,
                   ledger: DataFrame, trigger_once: bool = True, files_per_batch: int | None = None):
    """Apply uploads as they arrive with the batch import's replace rules.

    A user's rows are replaced by a file only if it is newer (upload time,
    then id) than the file that last replaced them, so the result does not
    depend on how uploads are split into batches.  A batch writes the rows of
    its files and which file now stands for each user; :func:`store_imported_ledger`
    puts both together with the stored ledger.  Rejected records go to
    ``quarantine``.
    """
    uploads = stream_table(spark, root, "csv_uploads", files_per_batch)
    imported, applied = _import_logs(spark, out_dir)
    first_id, note_ids = _id_source(spark, out_dir, ledger)

    def sink(batch: DataFrame, batch_id: int):
        batch = batch.select(*schema.CSV_UPLOADS.fieldNames())
        judged = ingest.judge_csv_records(batch, as_of).checkpoint()
        judged.where(F.col("reject_code").isNotNull()).select(
            "file_id", "user_id", "row_num", F.col("reject_code").alias("code"), "raw_value") \
            .write.mode("overwrite").parquet(f"{out_dir}/quarantine/v={batch_id:012d}")
        winners = mutations.latest_valid_files(judged, batch).join(
            batch.select("file_id", "uploaded_at"), "file_id")
        done = applied.latest(batch_id).select(
            "user_id", F.struct("uploaded_at", "file_id").alias("_done"))
        newer = (winners.join(done, "user_id", "left")
                 .where(F.col("_done").isNull()
                        | (F.struct("uploaded_at", "file_id") > F.col("_done")))
                 .select(*APPLIED.fieldNames()).checkpoint())
        imported.write(mutations.imported_rows(judged, newer, F.lit(first_id(batch_id))), batch_id)
        note_ids(imported.only(batch_id), batch_id)
        applied.write(newer, batch_id)

    return _run(uploads, sink, checkpoint, "append", trigger_once)


def imported_ledger(spark: SparkSession, out_dir: str, ledger: DataFrame) -> DataFrame:
    """The stored ledger with each uploader's rows replaced by their standing file's."""
    imported, applied = _import_logs(spark, out_dir)
    standing = applied.latest()
    kept = ledger.join(standing, "user_id", "left_anti").select(
        *schema.LEDGER_COLUMNS, F.lit(None).cast("bigint").alias("file_id"),
        F.lit(None).cast("bigint").alias("row_num"))
    new = imported.read().join(standing, ["user_id", "file_id"], "left_semi")
    return kept.unionByName(new.select(*IMPORTED.fieldNames()))


def store_imported_ledger(spark: SparkSession, out_dir: str, ledger: DataFrame, path: str) -> DataFrame:
    """Write the updated ledger to the new folder ``path``, once a run has ended."""
    imported_ledger(spark, out_dir, ledger).write.parquet(path)
    return spark.read.schema(IMPORTED).parquet(path)


# ---- entry form ----------------------------------------------------------------------------

OUTCOMES = _struct(("seq", LongType()), ("user_id", LongType()), ("reject_code", StringType()),
                   ("id", LongType()), ("total_income", MONEY), ("total_expenses", MONEY),
                   ("net_savings", MONEY))
#: The totals' batch that holds the stored ledger, before any batch of the stream.
STORED = -1
USER_TOTALS = _struct(("user_id", LongType()), ("total_income", MONEY),
                      ("total_expenses", MONEY))


def run_manual_entries(spark: SparkSession, root: str, out_dir: str, checkpoint: str,
                       ledger: DataFrame, trigger_once: bool = True, files_per_batch: int | None = None):
    """Validate and append submissions as they arrive, exactly once.

    Each batch writes its accepted rows (``appended``), the outcome of every
    submission and the new totals of its users.  The stored ledger is summed
    once, before the first batch.
    """
    entries = stream_table(spark, root, "manual_entries", files_per_batch)
    appended = BatchLog(spark, f"{out_dir}/appended", schema.LEDGER)
    totals = BatchLog(spark, f"{out_dir}/user_totals", USER_TOTALS, ["user_id"], looked_up=True)
    outcomes = BatchLog(spark, f"{out_dir}/outcomes", OUTCOMES)
    if not totals.holds(STORED):
        totals.write(user_totals(ledger), STORED)
    first_id, note_ids = _id_source(spark, out_dir, ledger)

    def sink(batch: DataFrame, batch_id: int):
        validated = ingest.validate_entries(batch).checkpoint()
        base = totals.latest(batch_id, validated.select("user_id"))
        told, rows = mutations.append_entries(ledger, validated, base, F.lit(first_id(batch_id)))
        appended.write(rows, batch_id)
        note_ids(appended.only(batch_id), batch_id)
        outcomes.write(told, batch_id)
        ok = outcomes.only(batch_id).where(F.col("reject_code").isNull())
        last = (ok.groupBy("user_id").agg(F.max_by(F.struct("total_income", "total_expenses"),
                                                   "seq").alias("_t"))
                .select("user_id", "_t.total_income", "_t.total_expenses"))
        totals.write(last, batch_id)

    return _run(entries, sink, checkpoint, "append", trigger_once), outcomes
