"""Read-only views of the ingest rules over the stored upload and form tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import ingest
from ledgerflow.session import materialize, new_run_dir
from ledgerflow.sources.csv_uploads import parse_uploads
from ledgerflow.sources.tables import read_table

AS_OF = dt.date(2024, 8, 31)


def _uploads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "csv_uploads")


def _parsed(uploads: DataFrame) -> DataFrame:
    # Several steps read the records; written once, every file is split once.
    return materialize(parse_uploads(uploads), "csv-records")


def csv_read_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw records of valid files; refused files and their reasons are written
    to ``refused_files`` in a fresh folder under the shared root."""
    uploads = _uploads(spark, root)
    parsed = _parsed(uploads)
    ingest.refused_files(uploads, parsed).write.parquet(
        f"{new_run_dir(spark, 'csv_read_rows')}/refused_files")
    return ingest.csv_read_rows(uploads, parsed)


def csv_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    uploads = _uploads(spark, root)
    return ingest.csv_preview(uploads, n, _parsed(uploads))


def csv_normalize(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return ingest.csv_normalize(_uploads(spark, root), as_of)


def csv_rejects(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return ingest.csv_rejects(_uploads(spark, root), as_of)


def csv_import_report(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    uploads = _uploads(spark, root)
    return ingest.csv_import_report(uploads, as_of, _parsed(uploads))


def import_category_breakdown(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Count, total and three largest records per file, type and category."""
    judged = materialize(ingest.judge_csv_records(_uploads(spark, root), as_of), "judged-records")
    return ingest.import_category_breakdown(judged)


def entry_validation(spark: SparkSession, root: str) -> DataFrame:
    return ingest.validate_entries(read_table(spark, root, "manual_entries"))
