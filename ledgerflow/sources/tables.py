"""Parquet readers with declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schema


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``root/name.parquet`` with its declared schema."""
    return spark.read.schema(schema.TABLES[name]).parquet(table_path(root, name))


def scan_ledger(spark: SparkSession, path: str, users: Iterable[int] | DataFrame | None = None
                ) -> DataFrame:
    """Read the ledger at ``path`` for the chosen users, or for everyone.

    A literal set of ids becomes an ``IN`` filter that reaches the Parquet
    reader; a DataFrame of ids (column ``user_id``) is applied as a left semi
    join, so an arbitrarily large id set never passes through the driver.
    """
    tx = spark.read.schema(schema.LEDGER).parquet(path)
    return restrict_users(tx, users)


def restrict_users(df: DataFrame, users: Iterable[int] | DataFrame | None) -> DataFrame:
    if users is None:
        return df
    if isinstance(users, DataFrame):
        return df.join(users.select("user_id").distinct(), "user_id", "left_semi").select(*df.columns)
    ids = sorted({int(u) for u in users})
    return df.where(F.col("user_id").isin(ids))
