"""Stream sources over stored tables, and logs of what each micro-batch changed.

A ``foreachBatch`` sink writes only the rows that its batch adds or changes,
as one partition of a Parquet table named after the batch id.  Spark replays
an unfinished batch with the same id after a restart, so the replay overwrites
the same partition and every batch counts exactly once.  Readers take each
key's newest row.  A log whose batches look up earlier ones writes these rows
together every ``SNAPSHOT_EVERY`` batches, so that a lookup reads a snapshot and
a few partitions, however long the stream has run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerflow import schema

SNAPSHOT_EVERY = 20
#: Size of the files that a batch takes.  Every batch costs seconds, whatever it
#: holds, so a backlog of many small files must not become as many batches.
BATCH_BYTES = 256 << 20


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stream_table(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None
                 ) -> DataFrame:
    """Read ``root/name.parquet`` (a file or a folder of parts) as a stream.

    A batch takes ``files_per_batch`` files, or without it files of ``BATCH_BYTES`` together.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(schema.TABLES[name]).option(*limit)
    if is_file(spark, path):
        reader = reader.option("pathGlobFilter", f"{name}.parquet")
        return reader.parquet(root)
    return reader.parquet(path)


def newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row of the latest ``batch``; NULL keys are keys like any other."""
    values = [c for c in rows.columns if c not in (*keys, "batch")]
    last = F.max_by(F.struct(*values), "batch").alias("_last")
    return rows.groupBy(*keys).agg(last).select(*keys, "_last.*")


class BatchLog:
    """A Parquet table with one partition of added or changed rows per batch."""

    def __init__(self, spark: SparkSession, path: str, table_schema: StructType,
                 keys: list[str] | None = None, looked_up: bool = False):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = table_schema
        self.keys = keys
        self.looked_up = looked_up
        fs, p = _fs(spark, self.path)
        fs.mkdirs(p)

    def write(self, rows: DataFrame, batch: int) -> None:
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self._folder(batch))
        if self.looked_up and batch >= 0 and (batch + 1) % SNAPSHOT_EVERY == 0:
            self.latest(batch + 1).write.mode("overwrite").parquet(self._snapshot(batch + 1))

    def _folder(self, batch: int) -> str:
        return f"{self.path}/batch={batch}"

    def _snapshot(self, before: int) -> str:
        return f"{self.path}-snapshots/before={before}"

    def _complete(self, folder: str) -> bool:
        fs, p = _fs(self.spark, f"{folder}/_SUCCESS")
        return fs.exists(p)

    def holds(self, batch: int) -> bool:
        return self._complete(self._folder(batch))

    def only(self, batch: int) -> DataFrame:
        """The rows that one batch wrote."""
        return self.spark.read.schema(self.schema).parquet(self._folder(batch))

    def read(self) -> DataFrame:
        """All rows with their ``batch``."""
        full = StructType([*self.schema.fields, StructField("batch", LongType())])
        return self.spark.read.schema(full).parquet(self.path)

    def latest(self, before: int | None = None, of: DataFrame | None = None) -> DataFrame:
        """Each key's newest row; ``of`` limits them to its values of ``user_id``.

        ``before`` leaves out that batch and all later ones.
        """
        rows = self.read() if before is None else self._since_snapshot(before)
        if of is not None:
            rows = rows.join(of, "user_id", "left_semi")
        return newest(rows, self.keys).select(*self.schema.fieldNames())

    def _since_snapshot(self, before: int) -> DataFrame:
        start = before // SNAPSHOT_EVERY * SNAPSHOT_EVERY
        while start > 0 and not self._complete(self._snapshot(start)):
            start -= SNAPSHOT_EVERY
        # Without a snapshot, rows stored before the stream began (batch -1) count too.
        parts = [self.only(b).withColumn("batch", F.lit(b).cast("bigint"))
                 for b in range(start if start > 0 else -1, before) if self.holds(b)]
        if start > 0:
            parts.append(self.spark.read.schema(self.schema).parquet(self._snapshot(start))
                         .withColumn("batch", F.lit(start - 1).cast("bigint")))
        return reduce(DataFrame.unionByName, parts) if parts else self.read().limit(0)
