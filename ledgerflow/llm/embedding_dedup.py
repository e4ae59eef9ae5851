"""Near-duplicate embeddings by comparing small codes of all vectors, then the close ones exactly.

Embeddings spread over many dimensions leave no cut that parts most pairs, so
all pairs are compared.  What travels is kept small instead:

1. Every vector is rounded to one byte per component.  Rounding turns a vector
   by a bounded angle, so each linked pair is still close by its codes.  Codes
   meet tile by tile, and a task returns only which vectors it found close to
   which others, never all pairs.
2. Vectors that are close over any number of steps form a group.  A group's
   original vectors are compared with each other, and their exact cosine decides.

Most vectors have no close neighbour, so only codes are ever sent more than once for them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import prepare_workers
from ledgerflow.llm.components import connected_components, local_roots
from ledgerflow.llm.tiles import pair_up_tiles
from ledgerflow.llm.vectors import lengths, matrix, packed_rows, usable
from ledgerflow.session import materialize

#: Codes in a tile at most, and the number of tiles that a smaller table is cut into.
CODE_TILE_ROWS = 1 << 18
CODE_TILES = 8
#: Original vectors in a tile at most.
TILE_ROWS = 8192
#: Rows compared at once, which bounds a task's memory.
STEP_ROWS = 1024
#: Pairs gathered before they are merged into groups.
MERGE_PAIRS = 1 << 20
LARGEST_CODE = 127
#: Rounding room of single precision.
SLACK = 1e-5


def codes(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to their largest component and rounded to whole numbers of one byte."""
    return np.rint(vectors / np.abs(vectors).max(axis=1)[:, None] * LARGEST_CODE).astype(np.int8)


def least_code_cosine(least_cosine: float, width: int) -> float:
    """A cosine that the codes of two vectors reach whenever the vectors reach ``least_cosine``.

    Rounding moves a vector of length ``LARGEST_CODE`` or more by half a unit per component.
    """
    turn = np.arcsin(min(1.0, np.sqrt(width) / 2 / LARGEST_CODE))
    return float(np.cos(min(np.pi, np.arccos(least_cosine) + 2 * turn)))


def _unit(rows: np.ndarray) -> np.ndarray:
    return (rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]).astype(np.float32)


def _exact_cosines(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Cosine of row pairs; the same two vectors always give the same number."""
    return (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))


def _close_pairs(unit: np.ndarray, rows: pd.DataFrame, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of unit vectors at a cosine of ``least`` or more, in bounded steps.

    ``rows`` has their tiles; those of one tile are compared with each other, those of two only across them.
    """
    same, own = rows["first"].iloc[0] == rows["second"].iloc[0], rows["tile"] == rows["first"]
    one, other = np.flatnonzero(own), np.flatnonzero(own if same else ~own)
    left, right = unit[one], unit[other]
    for i in range(0, len(left), STEP_ROWS):
        for j in range(i if same else 0, len(right), STEP_ROWS):
            near = left[i:i + STEP_ROWS] @ right[j:j + STEP_ROWS].T >= least - SLACK
            if near.any():
                p, q = np.nonzero(np.triu(near, 1) if same and i == j else near)
                yield one[p + i], other[q + j]


def _merged(root: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    left, right = (np.concatenate(side) for side in zip(*pairs))
    rows = np.arange(len(root))
    return local_roots(len(root), np.concatenate((rows, left)), np.concatenate((root, right)))


def _grouped(size: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Smallest index that each row reaches over ``pairs``, which are never held all at once."""
    root, waiting, count = np.arange(size), [], 0
    for p, q in pairs:
        apart = root[p] != root[q]
        if apart.any():
            waiting.append((p[apart], q[apart]))
            count += len(waiting[-1][0])
        if count > MERGE_PAIRS:
            root, waiting, count = _merged(root, waiting), [], 0
    return _merged(root, waiting) if waiting else root


def close_groups(vectors: DataFrame, width: int, least_cosine: float) -> DataFrame:
    """``node, component`` for vectors whose codes are close to those of another."""
    least = least_code_cosine(least_cosine, width)

    def encode(batches):
        for part in batches:
            if len(part):
                rows = codes(np.stack(part["vector"].to_numpy()).astype(np.float64))
                yield pd.DataFrame({"vec_id": part["vec_id"], "part": 0, "code": packed_rows(rows, "i1")})

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        names = rows["vec_id"].to_numpy()
        unit = _unit(np.frombuffer(b"".join(rows["code"]), np.int8).reshape(-1, width).astype(np.float32))
        root = _grouped(len(rows), _close_pairs(unit, rows, least))
        joined = root != np.arange(len(rows))
        return pd.DataFrame({"a": names[joined], "b": names[root[joined]]})

    coded = materialize(vectors.mapInPandas(encode, "vec_id long, part int, code binary"), "vector-codes")
    count = coded.count()
    tile_rows = min(CODE_TILE_ROWS, max(STEP_ROWS, -(-count // CODE_TILES)))
    tiles = -(-count // tile_rows)
    # Comparing takes time by the pair, not by the byte, so the size of the data must not set the number of tasks.
    meeting = pair_up_tiles(coded, ["part"], "vec_id", tile_rows).repartition(tiles * (tiles + 1), "first", "second")
    close = materialize(meeting.groupBy("first", "second").applyInPandas(compare, "a long, b long"), "close-codes")
    # An id that only its own repetition is close to has no group yet.
    return (close.select(F.explode(F.array("a", "b")).alias("node")).distinct()
            .join(connected_components(close), "node", "left").select("node", F.coalesce("component", "node").alias("component")))


def vector_links(vectors: DataFrame, width: int, least_cosine: float, kind: str) -> DataFrame:
    """``vec_id, links, root``: linked vectors of one length, their links found in a task, and one that they reach.

    ``vectors`` has ``vec_id, vector``; ``kind`` is how components travel.
    """
    def pack(batches):
        for part in batches:
            if len(part):
                yield pd.DataFrame({"vec_id": part["vec_id"], "component": part["component"],
                                    "raw": packed_rows(np.stack(part["vector"].to_numpy()), kind)})

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        names, raw = rows["vec_id"].to_numpy(), matrix(rows["raw"], width, kind)
        links = np.zeros(len(rows), np.int64)

        def linked():
            scaled = _unit(raw / np.abs(raw).max(axis=1)[:, None])
            for i, j in _close_pairs(scaled, rows, least_cosine):
                for part in range(0, len(i), 65536):
                    p, q = i[part:part + 65536], j[part:part + 65536]
                    exact = _exact_cosines(raw[p], raw[q]) >= least_cosine
                    p, q = p[exact], q[exact]
                    np.add(links, np.bincount(p, minlength=len(rows)) + np.bincount(q, minlength=len(rows)), out=links)
                    yield p, q

        root = _grouped(len(rows), linked())
        found = links > 0
        return pd.DataFrame({"vec_id": names[found], "links": links[found], "root": names[root[found]]})

    groups = materialize(close_groups(vectors, width, least_cosine).withColumnRenamed("node", "vec_id"), "close-groups")
    # Small groups share a bucket; a group too large for one is cut into tiles.
    buckets = -(-groups.count() // (TILE_ROWS // 4)) or 1
    packed = materialize(vectors.join(groups, "vec_id").mapInPandas(pack, "vec_id long, component long, raw binary")
                         .withColumn("bucket", F.pmod(F.xxhash64("component"), F.lit(buckets))), "close-vectors")
    tiled = pair_up_tiles(packed.drop("component"), ["bucket"], "vec_id", TILE_ROWS)
    return materialize(tiled.groupBy("bucket", "first", "second").applyInPandas(
        compare, "vec_id long, links long, root long"), "vector-links")


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float, id_col: str = "vec_id",
                           vector_col: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row.

    ``n_links`` counts the other rows at a cosine of ``least_cosine`` or more,
    ``component_id`` is the smallest id reachable over links, and ``kept`` marks
    the row of that id.  Only vectors of the same length are compared.  Vectors
    that are NULL, zero or not finite have no links, and neither have rows
    without an id, which are all kept under no component.  Ids are expected to be
    unique; rows that repeat an id are compared like others and share their
    links' total.
    """
    prepare_workers(vectors.sparkSession)
    # Single-precision columns travel as such.
    kind = "f4" if vectors.schema[vector_col].dataType.simpleString() == "array<float>" else "f8"
    ids = vectors.select(F.col(id_col).cast("long").alias("vec_id"))
    able = vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    none = vectors.sparkSession.createDataFrame([], "vec_id long, links long, root long")
    found = reduce(DataFrame.union, (vector_links(able.where(F.size("vector") == width), width, least_cosine, kind)
                                     for width in lengths(able)), none)
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    return (ids.join(counts, "vec_id", "left")
            .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
