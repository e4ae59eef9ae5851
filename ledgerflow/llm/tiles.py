"""Comparing all rows of a group with each other without gathering the group.

A group of more than ``tile_rows`` rows is cut into tiles, and every pair of its
tiles is compared in a task's turn of its own.  Each row is sent once per
partner tile; small groups are sent once.  No pairs are produced by a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_up_tiles(rows: DataFrame, group: list[str], spread_by: str, tile_rows: int) -> DataFrame:
    """``rows`` with ``tile``, ``first`` and ``second``: the pair of tiles to meet in.

    Rows that share ``group``, ``first`` and ``second`` (at most about twice
    ``tile_rows``) are to be compared: all of them if ``first = second``, else
    only those of different tiles.
    """
    large = (rows.groupBy(*group).count().where(F.col("count") > tile_rows)
             .select(*group, F.ceil(F.col("count") / tile_rows).cast("int").alias("tiles")))
    tile = F.pmod(F.xxhash64(F.lit("tile"), F.col(spread_by)), F.coalesce("tiles", F.lit(1))).cast("int")
    partner = F.explode(F.sequence(F.lit(0), F.coalesce("tiles", F.lit(1)) - 1))
    return (rows.join(large, group, "left")
            .withColumn("tile", tile).withColumn("partner", partner)
            .withColumn("first", F.least("tile", "partner"))
            .withColumn("second", F.greatest("tile", "partner"))
            .drop("tiles", "partner"))
