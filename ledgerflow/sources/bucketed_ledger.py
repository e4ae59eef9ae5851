"""A stored ledger that is changed by the bucket of users, not as a whole.

Rows lie in one folder per change and user bucket.  A change writes new files for
the buckets of its users alone: either more rows for them, or all their rows
anew.  It becomes visible when its line in ``changes`` is written, last of all.
Nothing is ever removed or overwritten, so a failed change is harmless, readers
keep what they started with, and the ledger can be read as of any earlier change.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ledgerflow import schema

ROWS = StructType([*schema.LEDGER.fields, StructField("change", IntegerType()), StructField("bucket", IntegerType())])
CHANGES = "bucket int, whole boolean, change int"


class BucketedLedger:
    """The ledger under ``path``; users fall into ``buckets`` buckets by a hash of their id."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 256):
        self.spark, self.path, self.buckets = spark, path.rstrip("/"), buckets

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64("user_id"), F.lit(self.buckets)).cast("int")

    def create(self, rows: DataFrame) -> None:
        """Store ``rows`` as the first change; the folder must not hold a ledger yet."""
        self._write(rows, self.spark.range(self.buckets).select(F.col("id").cast("int").alias("bucket")), True, 0)

    def read(self, upto: int | None = None) -> DataFrame:
        """All rows, or those after change number ``upto``.  Buckets out of date are never opened."""
        changes = self._changes().where(F.lit(True) if upto is None else F.col("change") <= upto)
        since = {r.bucket: r.since for r in changes.groupBy("bucket").agg(
            F.max(F.when(F.col("whole"), F.col("change"))).alias("since")).collect()}
        known = [r.change for r in changes.select("change").distinct().collect()]
        first = F.get(F.array(*(F.lit(since.get(b, 0)) for b in range(self.buckets))), F.col("bucket"))
        return (self.spark.read.schema(ROWS).parquet(f"{self.path}/rows")
                .where(F.col("change").isin(known) & (F.col("change") >= first)))

    def append(self, rows: DataFrame) -> int:
        """Add rows; only their own files are written.  Returns the number of the change."""
        return self._write(rows, rows.select(self.bucket().alias("bucket")).distinct(), False, self._next())

    def rewrite(self, users: DataFrame, change: Callable[[DataFrame], DataFrame]) -> int:
        """Replace the buckets of ``users`` by what ``change`` makes of their rows.

        ``change`` gets all rows of those buckets, also those of other users in them.
        """
        touched = users.select(self.bucket().alias("bucket")).distinct()
        # At most one value per bucket; as literals they keep the other buckets' files closed.
        numbers = [r.bucket for r in touched.collect()]
        rows = change(self.read().where(F.col("bucket").isin(numbers)).select(*schema.LEDGER_COLUMNS))
        return self._write(rows, touched, True, self._next())

    def _changes(self) -> DataFrame:
        return self.spark.read.schema(CHANGES).parquet(f"{self.path}/changes")

    def _next(self) -> int:
        """A number above those of all changes, failed ones included."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/rows")
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = (f.getPath().getName() for f in files.listStatus(folder))
        return 1 + max(int(n.removeprefix("change=")) for n in names if n.startswith("change="))

    def _write(self, rows: DataFrame, buckets: DataFrame, whole: bool, number: int) -> int:
        (rows.select(*schema.LEDGER_COLUMNS, self.bucket().alias("bucket"))
         .repartition("bucket", F.pmod("id", F.lit(8))).write.partitionBy("bucket").parquet(f"{self.path}/rows/change={number}"))
        buckets.select("bucket", F.lit(whole).alias("whole")).coalesce(1).write.parquet(f"{self.path}/changes/change={number}")
        return number
