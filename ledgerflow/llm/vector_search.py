"""Nearest neighbours by several shifted Hilbert orderings, completed by exact bounds.

Vectors are projected to a few dimensions and ordered along a Hilbert curve,
once per ordering with another projection and shift.  Spark range-partitions the
orderings; each query is compared with the windows of rows around its place, and
the hits of all orderings are merged and reranked.

What windows miss is found by bounds: the windows of the first ordering are kept
as blocks with a centre and a radius, and a query also visits every block that
may hold something nearer than its worst hit so far.  In data without structure
that is most blocks, in clustered data few; the result is exact either way.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerflow.llm.common import prepare_workers
from ledgerflow.llm.vectors import lengths, matrix, packed_rows, rotation, usable
from ledgerflow.session import materialize

ORDERINGS = 3
AXES = 8
BITS = 7
WINDOW_ROWS = 1024
QUERY_ROWS = 2048
SLACK = 1e-9


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of every row of grid cells along the Hilbert curve through the grid."""
    x = [column.astype(np.int64) for column in cells.T]
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            inverted = (x[i] & bit) != 0
            swapped = np.where(inverted, 0, (x[0] ^ x[i]) & below)
            x[0] = np.where(inverted, x[0] ^ below, x[0] ^ swapped)
            x[i] = x[i] ^ swapped if i else x[0]
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | ((axis ^ turn) >> level & 1)
    return key


def ordering_keys(unit: np.ndarray, ordering: int) -> np.ndarray:
    """Curve places of unit vectors under one ordering's projection and shift."""
    width = unit.shape[1]
    shift = np.random.default_rng(1000 + ordering).random(min(AXES, width))
    spread = unit @ rotation(width, ordering)[:, :AXES] * np.sqrt(width) / 8 + 0.5
    cells = np.clip((spread + (shift - 0.5) / 8) * 2**BITS, 0, 2**BITS - 1).astype(np.int64)
    return hilbert_keys(cells, BITS)


def best(query_ids, queries, ids, rows, nearest: int, floor=None) -> pd.DataFrame:
    """Each query's ``nearest`` rows by inner product, ties to the smaller id, itself left out."""
    out = []
    rough = queries @ rows.T
    for i, name in enumerate(query_ids):
        others = ids != name
        scores = np.where(others, rough[i], -np.inf)
        least = -np.inf if floor is None else floor[i]
        if len(scores) > nearest:
            least = max(least, np.partition(scores, -nearest)[-nearest])
        near = np.flatnonzero((scores >= least - SLACK * max(1.0, abs(least)) if np.isfinite(least) else others) & others)
        exact = (rows[near] * queries[i]).sum(axis=1)
        chosen = np.lexsort((ids[near], -exact))[:nearest]
        out.append(pd.DataFrame({"query_id": name, "vec_id": ids[near][chosen], "score": exact[chosen]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_vectors(vectors: DataFrame, queries: Column, nearest: int, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``nearest`` rows of every query row.

    Nearness is the inner product in double precision, which only vectors of the
    same length have.  Vectors that are NULL, zero or not finite take no part,
    nor do rows without an id.  Ids are expected to be unique; a repeated row
    counts once.
    """
    prepare_workers(vectors.sparkSession)
    able = vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("vec_id"), queries.alias("asks"),
        F.col(vector_col).cast("array<double>").alias("vector"))
    none = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.union, (_nearest_of_length(able.where(F.size("vector") == width), width, nearest)
                                    for width in lengths(able)), none)


def _nearest_of_length(able: DataFrame, width: int, nearest: int) -> DataFrame:
    """The same for ``vec_id, asks, vector`` with vectors of one length."""
    def order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            if len(part):
                x = np.stack(part["vector"].to_numpy()).astype(float)
                unit = x / np.abs(x).max(axis=1)[:, None]
                unit /= np.linalg.norm(unit, axis=1)[:, None]
                for ordering in range(ORDERINGS):
                    yield pd.DataFrame({"ordering": ordering, "place": ordering_keys(unit, ordering), "vec_id": part["vec_id"],
                                        "asks": part["asks"], "packed": packed_rows(x)})

    def search_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Hits of each window's queries in it and its neighbours, and the first ordering's blocks."""
        block = TaskContext.get().partitionId() << 32
        around: list[pd.DataFrame] = []
        for window in [*_windows(batches), None]:
            around = [*around[-2:], *([window] if window is not None else [])]
            middle = around[-2] if window is not None and len(around) > 1 else around[-1] if window is None and around else None
            if middle is not None and middle["asks"].any():
                near = pd.concat(around)
                asking = middle[middle["asks"]]
                yield best(asking["vec_id"].to_numpy(), matrix(asking["packed"], width), near["vec_id"].to_numpy(),
                           matrix(near["packed"], width), nearest)
            if window is not None and len(kept := window[window["ordering"] == 0]):
                x, block = matrix(kept["packed"], width), block + 1
                centre = x.mean(axis=0)
                yield pd.DataFrame({"block": [block], "centre": [centre], "radius": [np.linalg.norm(x - centre, axis=1).max()],
                                    "ids": [kept["vec_id"].to_numpy(np.int64).tobytes()], "rows": [x.tobytes()]})

    fields = "query_id long, vec_id long, score double, block long, centre array<double>, radius double, ids binary, rows binary"
    names = [f.split()[0] for f in fields.split(", ")]

    def complete(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in search_windows(batches):
            yield part.assign(**{name: None for name in names if name not in part})[names]

    ordered = able.mapInPandas(order, "ordering int, place long, vec_id long, asks boolean, packed binary")
    passed = materialize(ordered.repartitionByRange("ordering", "place", "vec_id")
                         .sortWithinPartitions("ordering", "place", "vec_id").mapInPandas(complete, fields), "curve-windows")
    hits = passed.where("query_id IS NOT NULL").select("query_id", "vec_id", "score")
    blocks = passed.where("block IS NOT NULL").select("block", "centre", "radius", "ids", "rows")

    place = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    worst = (hits.distinct().withColumn("rank", F.row_number().over(place)).where(F.col("rank") == nearest)
             .select(F.col("query_id").alias("vec_id"), F.col("score").alias("floor")))
    asking = able.where("asks").join(worst, "vec_id", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
    dot = F.aggregate(F.zip_with("vector", "centre", lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v))
    share = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, -(-able.where("asks").count() // QUERY_ROWS))))
    visits = materialize(asking.join(blocks.select("block", "centre", "radius"), dot + norm * F.col("radius") * (1 + 1e-9) + 1e-9 >= F.col("floor"))
              .select("block", share.alias("share"), "vec_id", "vector", "floor"), "block-visits")
    visited = (visits.select(F.col("block").alias("met"), F.col("share").alias("part")).distinct()
               .join(blocks.select("block", "ids", "rows"), F.col("met") == F.col("block")).select("met", "part", "ids", "rows"))

    def visit(asks: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asks) or not len(held):
            return best([], np.zeros((0, width)), np.zeros(0), np.zeros((0, width)), nearest)
        found = best(asks["vec_id"].to_numpy(), np.stack(asks["vector"].to_numpy()).astype(float),
                     np.frombuffer(held["ids"].iloc[0], np.int64), matrix(held["rows"], width), nearest, asks["floor"].to_numpy())
        return found

    more = visits.groupBy("block", "share").cogroup(visited.groupBy("met", "part")).applyInPandas(
        visit, "query_id long, vec_id long, score double")
    return (hits.union(more).distinct().withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= nearest)
            .select("query_id", "rank", "vec_id", "score"))


def _windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted rows in frames of ``WINDOW_ROWS`` rows."""
    kept: list[pd.DataFrame] = []
    for batch in batches:
        kept.append(batch)
        while sum(map(len, kept)) >= WINDOW_ROWS:
            rows = pd.concat(kept, ignore_index=True)
            yield rows.iloc[:WINDOW_ROWS]
            kept = [rows.iloc[WINDOW_ROWS:]]
    if sum(map(len, kept)):
        yield pd.concat(kept, ignore_index=True)
