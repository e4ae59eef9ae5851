"""Reading embedding columns into matrices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector exists, is not zero and has only finite components."""
    x = vector.cast("array<double>")
    broken = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.coalesce(~broken & F.exists(x, lambda v: v != 0), F.lit(False))


def lengths(vectors: DataFrame) -> list[int]:
    """The different lengths of a ``vector`` column; a table of embeddings has one or a few."""
    return sorted(r.length for r in vectors.select(F.size("vector").alias("length")).distinct().collect())


def matrix(packed: pd.Series, width: int, kind: str = "f8") -> np.ndarray:
    """Rows of packed numbers as one matrix of doubles."""
    return np.frombuffer(b"".join(packed), kind).reshape(-1, width).astype(np.float64)


def packed_rows(rows: np.ndarray, kind: str = "f8") -> list[bytes]:
    return [row.tobytes() for row in np.ascontiguousarray(rows, kind)]


def rotation(width: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix, the same for the same seed."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(width, width)))
    return q * np.sign(np.diag(r))
