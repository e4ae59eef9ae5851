"""SimHash fingerprints of weighted terms, and permuted block tables to find near ones.

Each term of a text, a pair of neighbouring words, votes with its hash: for every
set bit it adds its weight to that bit, and for every other one it subtracts it.
The signs of the sums are the fingerprint, so texts that share most of their
weight differ in few of the 64 bits.

To find all fingerprints within ``radius`` bits of each other, the bits are cut
into ``radius + equal`` blocks.  Two such fingerprints agree in at least ``equal``
blocks.  There is a table for every choice of that many blocks, keyed by their
bits, so near fingerprints meet in one table at least and are verified there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import prepare_workers
from ledgerflow.llm.components import connected_components
from ledgerflow.llm.simhash_dedup import link_lists, whole_groups
from ledgerflow.llm.tiles import pair_up_tiles
from ledgerflow.session import materialize

BITS = 64
SEED = 42
RADIUS = 3
EQUAL_BLOCKS = 2
TILE_ROWS = 2048
#: Terms whose votes are summed at once, and words whose hashes a worker keeps.
STEP_TERMS = 1 << 16
HELD_WORDS = 1 << 20
#: Steps of a weight; whole numbers add up to the same sum in any order.
WEIGHT_STEPS = 1024

_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Hashes of words, kept for the next text until there are too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= HELD_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word, SEED)
        return value


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    for shift in (32, 29, 32):
        x = (x ^ (x >> np.uint64(shift))) * _MIX
    return x ^ (x >> np.uint64(32))


def term_fingerprint(text: bytes, hashes: WordHashes) -> int:
    """Fingerprint of a text as a signed 64-bit integer; 0 without any word.

    Words are parted by ASCII white space, A-Z count as lower case, and a term
    that occurs ``n`` times weighs ``1 + ln n``.  A single word is its own term.
    """
    words = text.lower().split()
    if not words:
        return 0
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    pairs = mixed(h[:-1]) + h[1:] if len(h) > 1 else h
    terms, counts = np.unique(mixed(pairs), return_counts=True)
    weights = np.rint((1 + np.log(counts)) * WEIGHT_STEPS)
    votes = np.zeros(BITS)
    for start in range(0, len(terms), STEP_TERMS):
        part = terms[start:start + STEP_TERMS]
        votes += weights[start:start + STEP_TERMS] @ np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1)
    return int(np.packbits(2 * votes > weights.sum()).view(np.int64)[0])


def fingerprint(text: Column) -> Column:
    """Fingerprint column of a text column; NULL texts count as empty."""

    @F.pandas_udf("long")
    def vote(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = WordHashes()
        for texts in batches:
            yield pd.Series([term_fingerprint(t, hashes) for t in texts], dtype="int64")

    return vote(F.coalesce(text.cast("binary"), F.lit(b"")))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def written(print_: Column) -> Column:
    """A fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(print_), 16, "0"))


def block_masks(radius: int, equal: int) -> list[int]:
    """For each table, the bits of the blocks that it is keyed by, as signed integers."""
    if radius < 0 or equal < 1 or radius + equal > BITS:
        raise ValueError(f"no {radius + equal} blocks of {BITS} bits for radius {radius}")
    edges = np.linspace(0, BITS, radius + equal + 1).astype(int).tolist()
    blocks = [(1 << end) - (1 << begin) for begin, end in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, equal)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def near_groups(prints: DataFrame, radius: int = RADIUS, equal: int = EQUAL_BLOCKS) -> DataFrame:
    """``print, group_id`` for every distinct fingerprint of ``prints`` (``doc_id, print``).

    ``group_id`` is the smallest id reachable over fingerprints that differ in at
    most ``radius`` bits.  More equal blocks make more tables with fewer meetings.
    """
    prepare_workers(prints.sparkSession)
    entries = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("least")), "fingerprint-entries")
    keys = [F.struct(F.lit(i).alias("table"), F.col("print").bitwiseAND(F.lit(mask)).alias("key"))
            for i, mask in enumerate(block_masks(radius, equal))]
    tables = entries.select("print", F.explode(F.array(*keys)).alias("entry")).select("print", "entry.table", "entry.key")
    order = ["table", "key", "first", "second"]

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, order):
            values = rows["print"].to_numpy(np.int64)
            tiles = np.where((rows["first"] != rows["second"]).to_numpy(), rows["tile"].to_numpy(), -1)
            root = link_lists(rows.groupby(order, sort=False).ngroup().to_numpy(), tiles, values.view(np.uint64), radius)
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield pd.DataFrame({"a": values[linked], "b": values[root[linked]]}).drop_duplicates()

    links = (pair_up_tiles(tables, ["table", "key"], "print", TILE_ROWS)
             .repartition(*order).sortWithinPartitions(*order).mapInPandas(verify, "a long, b long"))
    named = (entries.join(connected_components(links).withColumnRenamed("node", "print"), "print", "left")
             .withColumn("component", F.coalesce("component", "print")))
    return named.join(named.groupBy("component").agg(F.min("least").alias("group_id")), "component").select("print", "group_id")
