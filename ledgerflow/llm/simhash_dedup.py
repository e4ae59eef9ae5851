"""Near-duplicate texts by SimHash, found through an index over fingerprint bytes.

A fingerprint has 8 bytes.  If two fingerprints differ in at most 4 bits, at
most 4 of their bytes differ, so at least 4 stand equal in the same position.
The index lists fingerprints under the values of a few chosen positions, picked
so that any sufficient set of equal positions contains one of them.  Pairs that
meet in a list are counted: those with too few equal positional bytes go, and
the rest are verified by their differing bits.

Texts with the same fingerprint are one entry of the index, and only links that
join groups leave a task, so neither many copies nor many near copies multiply.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import prepare_workers, whole_text
from ledgerflow.llm.components import connected_components, local_roots
from ledgerflow.llm.tiles import pair_up_tiles
from ledgerflow.session import materialize

SEED = 42
BYTES = 8
TILE_ROWS = 2048


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash over the word shingles of a text, as a signed 64-bit integer."""
    words = text.lower().split()  # bytes: only A-Z, and only ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - shingle_words + 1, 1)
    slices = map(slice, starts[:last].tolist(), ends[min(shingle_words, len(words)) - 1:].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[s], SEED) for s in slices), np.uint64, last)
    ones = np.zeros(64, np.int64)
    for part in range(0, last, 65536):
        bits = np.unpackbits(hashes[part:part + 65536].view(np.uint8).reshape(-1, BYTES), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last).view(np.int64)[0])


def simhash(text: Column, shingle_words: int) -> Column:
    """Fingerprint column of a text column; texts without words have 0."""

    @F.pandas_udf("long")
    def simhash_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return simhash_text(text.cast("binary"))


def index_positions(max_bits: int) -> list[tuple[int, ...]]:
    """Byte positions to index by: equal bytes of any linked pair cover one of the sets.

    At least ``8 - max_bits`` bytes are equal.  Up to 3 bits, two groups of four
    positions suffice (five equal ones put three into one group); for 4 bits,
    the twenty triples within three groups or with two in one and one in the
    next; beyond that, every set of as many positions as are sure to be equal.
    """
    if not 0 <= max_bits < BYTES:
        raise ValueError(f"max_bits must be from 0 to {BYTES - 1}, not {max_bits}")
    if max_bits > 4:
        return list(combinations(range(BYTES), BYTES - max_bits))
    group = [p * 2 // BYTES for p in range(BYTES)] if max_bits < 4 else [0, 0, 0, 1, 1, 1, 2, 2]
    chosen = []
    for triple in combinations(range(BYTES), 3):
        groups = sorted(group[p] for p in triple)
        alone = max_bits == 4 and groups in ([0, 0, 1], [1, 1, 2], [0, 2, 2])
        if len(set(groups)) == 1 or alone:
            chosen.append(triple)
    return chosen


def link_lists(lists: np.ndarray, tiles: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For every row, the first row that it is linked with inside its list, directly or not.

    ``lists`` is sorted.  Rows are compared at growing distance; in lists whose
    tiles differ only rows of different tiles are (``tiles`` is -1 elsewhere).
    """
    root = np.arange(len(lists))
    row, step = root[:-1], 1
    while len(row := row[row + step < len(lists)]) and len(row := row[lists[row] == lists[row + step]]):
        other = row + step
        open_ = (root[row] != root[other]) & ((tiles[row] != tiles[other]) | (tiles[row] < 0))
        a, b = row[open_], other[open_]
        differing = prints[a] ^ prints[b]
        equal_bytes = (differing.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
        likely = equal_bytes >= BYTES - max_bits
        a, b, differing = a[likely], b[likely], differing[likely]
        near = np.bitwise_count(differing) <= max_bits
        if near.any():
            links = local_roots(len(root), np.concatenate((np.arange(len(root)), a[near])),
                                np.concatenate((root, b[near])))
            root = links
        step += 1
    return root


def near_links(entries: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that join all ``entries`` (``node, print``) within ``max_bits`` bits."""
    positions = index_positions(max_bits)
    keys = [F.concat(F.lit(bytes([i])), *(F.substring(F.col("bytes"), p + 1, 1) for p in chosen))
            for i, chosen in enumerate(positions)]
    postings = (entries.withColumn("bytes", F.unhex(F.lpad(F.hex("print"), 16, "0")))
                .select("node", "print", F.explode(F.array(*keys)).alias("entry")))
    postings = pair_up_tiles(postings, ["entry"], "print", TILE_ROWS)
    order = ["entry", "first", "second"]

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, order):
            lists = rows.groupby(order, sort=False).ngroup().to_numpy()
            crossing = (rows["first"] != rows["second"]).to_numpy()
            tiles = np.where(crossing, rows["tile"].to_numpy(), -1)
            root = link_lists(lists, tiles, rows["print"].to_numpy(np.int64).view(np.uint64), max_bits)
            linked = np.flatnonzero(root != np.arange(len(root)))
            nodes = rows["node"].to_numpy()
            yield pd.DataFrame({"a": nodes[linked], "b": nodes[root[linked]]}).drop_duplicates()

    return (postings.repartition(*order).sortWithinPartitions(*order)
            .mapInPandas(link, "a long, b long"))


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``keys``, in frames that never part a group."""
    kept: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        last = (batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy()
        begin = len(last) - int(np.argmin(last[::-1])) if not last.all() else 0
        if begin or (kept and not (kept[-1][keys].iloc[-1] == batch[keys].iloc[0]).all()):
            kept.append(batch.iloc[:begin])
            yield pd.concat(kept, ignore_index=True)
            kept = []
        kept.append(batch.iloc[begin:])
    if kept:
        yield pd.concat(kept, ignore_index=True)


def simhash_components(docs: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``doc_id, print, component_id`` for every text.

    ``component_id`` is the smallest id reachable over links.  NULL texts count
    as empty; repeated rows stay repeated; rows whose id is NULL are compared
    too, but a component is named after one only if it has no other id.
    """
    prepare_workers(docs.sparkSession)
    prints = materialize(
        docs.select(F.col(id_col).cast("long").alias("doc_id"),
                    simhash(whole_text(text_col), shingle_words).alias("print")), "fingerprints")
    entries = materialize(
        prints.groupBy("print").agg(F.min("doc_id").alias("least")), "fingerprint-index")
    links = near_links(entries.select(F.col("print").alias("node"), "print"), max_bits)
    groups = connected_components(links)
    named = (entries.join(groups, entries["print"] == groups["node"], "left")
             .select("print", "least", F.coalesce("component", "print").alias("component")))
    names = named.groupBy("component").agg(F.min("least").alias("component_id"))
    found = named.join(names, "component").select("print", "component_id")
    return prints.join(found, "print").select("doc_id", "print", "component_id")
