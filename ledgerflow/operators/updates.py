"""Everything users did since the ledger was stored, applied to it in one go.

Uploads and form entries take effect in time order: an upload replaces all that
its user has by then.  Only each user's last effective upload matters, so order
comes down to one comparison per entry, with the moment of that upload, and no
history has to be replayed.  Edits and deletions name rows of the stored ledger.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators import ingest, mutations
from ledgerflow.schema import LEDGER_COLUMNS

UPDATED_COLUMNS = [*LEDGER_COLUMNS, "source", "source_id", "row_num"]


def standing_uploads(judged: DataFrame, uploads: DataFrame) -> DataFrame:
    """``user_id, file_id, replaced_at``: the last upload of each user that took effect."""
    times = uploads.select("file_id", F.col("uploaded_at").alias("replaced_at"))
    return mutations.latest_valid_files(judged, uploads).join(times, "file_id")


def entries_after_upload(entries: DataFrame, standing: DataFrame) -> DataFrame:
    """Entries that no later upload replaced; those of the very moment of an upload stay."""
    known = entries.join(standing.select("user_id", "replaced_at"), "user_id", "left")
    earlier = F.coalesce(F.col("submitted_at") < F.col("replaced_at"), F.lit(False))
    return known.where(~earlier).select(*entries.columns)


def _from(rows: DataFrame, source: str, source_id: str, row_num: Column) -> DataFrame:
    return rows.select(*LEDGER_COLUMNS, F.lit(source).alias("source"), F.col(source_id).alias("source_id"),
                       row_num.cast("bigint").alias("row_num"))


def updated_ledger(tx: DataFrame, standing: DataFrame, judged_records: DataFrame, entries: DataFrame,
                   judged_edits: DataFrame, deletions: DataFrame) -> DataFrame:
    """The ledger after uploads, entries, edits and deletions, each row with its source.

    Stored rows keep their ids.  New rows get ids above the largest stored one:
    uploaded records take the even steps and entries the odd ones, so neither
    has to wait for the number of the other.
    """
    stored = tx.join(standing.select("user_id"), "user_id", "left_anti")
    stored = mutations.edit_transactions(mutations.delete_transactions(stored, deletions)[0], judged_edits)
    top = mutations.high_water_mark(tx)
    uploaded = mutations.imported_rows(judged_records, standing, F.lit(0)).withColumn("id", top + 2 * F.col("id"))
    entered = ingest.validate_entries(entries_after_upload(entries, standing)).where(F.col("reject_code").isNull())
    first = entered.select(F.min("seq")).scalar()
    entered = entered.withColumn("id", top + 2 * (F.col("seq") - first) + 1)
    return reduce(DataFrame.unionByName, [
        _from(stored, "ledger", "id", F.lit(0)), _from(uploaded, "upload", "file_id", F.col("row_num")),
        _from(entered, "entry", "seq", F.lit(0))])


def refused_changes(refused_files: DataFrame, judged_records: DataFrame, judged_entries: DataFrame,
                    judged_edits: DataFrame, deletion_outcomes: DataFrame) -> DataFrame:
    """``kind, source_id, row_num, user_id, reason`` of everything that was refused.

    ``source_id`` is the file, the submission, or for a deletion the ledger id asked for.
    """
    def told(rows: DataFrame, kind: str, source_id: str, reason: str, row_num: Column | None = None) -> DataFrame:
        return rows.where(F.col(reason).isNotNull()).select(
            F.lit(kind).alias("kind"), F.col(source_id).alias("source_id"),
            (F.lit(0) if row_num is None else row_num).cast("bigint").alias("row_num"), "user_id", F.col(reason).alias("reason"))

    return reduce(DataFrame.unionByName, [
        told(refused_files, "file", "file_id", "reason"),
        told(judged_records, "record", "file_id", "reject_code", F.col("row_num")),
        told(judged_entries, "entry", "seq", "reject_code"),
        told(judged_edits, "edit", "seq", "reject_code"),
        told(deletion_outcomes.where(F.col("outcome") != "deleted"), "deletion", "id", "outcome")])
