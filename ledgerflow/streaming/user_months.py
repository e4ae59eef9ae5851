"""Each user's monthly groups, remembered in streaming state.

A report on a user needs all of the user's groups, not only those that a
batch changed.  :func:`remember_months` therefore keeps them in Spark's
state and passes on, for every user of a batch, each group as it is now and
as it was before the batch.  A batch costs what its own users hold, however
many batches ran before it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from ledgerflow.schema import MONEY
from ledgerflow.session import ship_package

VALUES = ["amount", "count", "highest_amount"]


def _fields(names: dict) -> StructType:
    return StructType([StructField(name, kind) for name, kind in names.items()])


_KEYS = {"user_id": LongType(), "type": StringType(), "category": StringType(), "month": TimestampNTZType()}
_VALUES = dict(zip(VALUES, (MONEY, LongType(), MONEY)))
_BEFORE = {f"{name}_before": kind for name, kind in _VALUES.items()}
#: What a batch passes on: a group's values now and before (NULL for a new group).
CHANGES = _fields(_KEYS | _VALUES | _BEFORE)

# Keys travel as text, because pandas turns whole numbers into floats beside a NULL.
_TEXT_KEYS = {name: StringType() for name in _KEYS}
_SUMS = _fields(_TEXT_KEYS | _VALUES)
#: All groups of a user as JSON: for each its type, category and month, then its values.
_STATE = _fields({"groups": StringType()})
_OUT = _fields({"user_id": StringType(), "groups": StringType(), "groups_before": StringType()})


def _batch_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum rows before the shuffle, so that a busy user sends few of them."""
    keys = list(_TEXT_KEYS)
    for batch in batches:
        sums = pa.Table.from_batches([batch]).group_by(keys, use_threads=False).aggregate(
            [("amount", "sum"), ([], "count_all"), ("amount", "max")])
        sums = sums.select([*keys, "amount_sum", "count_all", "amount_max"]).rename_columns([*keys, *VALUES])
        amount = sums["amount"].cast(pa.decimal128(MONEY.precision, MONEY.scale))
        yield from sums.set_column(len(keys), "amount", amount).to_batches()


def _added(old: tuple, new: tuple) -> tuple:
    """Two groups' values as one; a NULL amount counts as a row only."""
    amounts = [a for a in (old[0], new[0]) if a is not None]
    highest = [a for a in (old[2], new[2]) if a is not None]
    return (sum(amounts) if amounts else None, old[1] + new[1], max(highest, default=None))


def _load(text: str) -> dict[tuple, tuple]:
    def amount(a):
        return None if a is None else Decimal(a)
    return {tuple(key): (amount(total), count, amount(high))
            for key, (total, count, high) in json.loads(text)}


def _merge(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add a batch's sums to the user's groups and return the state before and after.

    Most users have few rows, so each pandas call costs more than the rows it
    handles: frames are read whole, and the result is one row per user.
    """
    before = state.get[0] if state.exists else "[]"
    groups = _load(before)
    for chunk in chunks:
        for _, type_, category, month, *new in chunk.to_numpy(dtype=object, na_value=None).tolist():
            group = (type_, category, month)
            groups[group] = _added(groups[group], new) if group in groups else new
    now = json.dumps(list(groups.items()), default=str)
    state.update((now,))
    user = None if pd.isna(key[0]) else key[0]
    yield pd.DataFrame(np.array([[user, now, before]], dtype=object), columns=_OUT.fieldNames())


def remember_months(rows: DataFrame) -> DataFrame:
    """All monthly groups of the users that a batch of ledger rows touches.

    ``rows`` is a stream of the ledger.  The result has a row per user, with its
    groups as text; :func:`typed_changes` turns them into ``CHANGES``.  Undated
    rows form groups with a NULL month, and rows without a user a user of
    their own.
    """
    ship_package(rows.sparkSession)
    month = F.trunc("date", "month").cast("string").alias("month")
    sums = rows.select(F.col("user_id").cast("string").alias("user_id"), "type", "category", month,
                       "amount").mapInArrow(_batch_sums, _SUMS)
    return sums.groupBy("user_id").applyInPandasWithState(
        _merge, _OUT, _STATE, "update", GroupStateTimeout.NoTimeout)


def typed_changes(batch: DataFrame) -> DataFrame:
    """One row per group.  New groups come last in the text, so those before line up with those now."""
    now, before = (F.from_json(name, "array<array<array<string>>>", {"mode": "FAILFAST"})
                   for name in ("groups", "groups_before"))
    pair = F.zip_with(now, before, lambda n, b: F.struct(n.alias("now"), b.alias("before")))
    groups = batch.select("user_id", F.explode(pair).alias("_group"))
    group, values, old = F.col("_group.now")[0], F.col("_group.now")[1], F.col("_group.before")[1]
    columns = [F.col("user_id"), *[part[i] for part in (group, values, old) for i in range(3)]]
    return groups.select(*[c.cast(f.dataType).alias(f.name) for c, f in zip(columns, CHANGES)])


def groups_now(changes: DataFrame) -> DataFrame:
    return changes.select(*_KEYS, *VALUES)


def groups_before(changes: DataFrame) -> DataFrame:
    """The groups that existed before the batch, with their values then."""
    return changes.where(F.col("count_before").isNotNull()).select(
        *_KEYS, *[F.col(f"{name}_before").alias(name) for name in VALUES])
