"""Helpers shared by the operators of this package."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import ship_package

BATCH_ROWS = 1000
_BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
_BATCH_DEFAULT = "10000"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and keep their batches small.

    Whole documents can be very long, so a batch holds ``BATCH_ROWS`` rows
    unless the session names another size itself.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_CONF, _BATCH_DEFAULT) == _BATCH_DEFAULT:
        spark.conf.set(_BATCH_CONF, str(BATCH_ROWS))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def whole_text(column: str) -> Column:
    """The text, with NULL as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def fold(column: str, folds: int) -> Column:
    """The fold of a row: ``crc32`` of its key written as text, modulo ``folds``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()
