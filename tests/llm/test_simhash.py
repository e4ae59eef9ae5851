"""SimHash groups against a comparison of every pair."""

import random
from itertools import combinations

import xxhash

from ledgerflow.llm import simhash_dedup
from ledgerflow.llm.components import connected_components


def plain_fingerprint(text, words):
    tokens = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        tokens = tokens.replace(space, " ")
    tokens = [t for t in tokens.split(" ") if t]
    shingles = [" ".join(tokens[i:i + words]) for i in range(max(len(tokens) - words + 1, 1))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints, bits):
    name = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(prints, 2):
            if name[a] != name[b] and (prints[a] ^ prints[b]).bit_count() <= bits:
                name[a] = name[b] = min(name[a], name[b])
                changed = True
    return name


def texts():
    """Made-up words: near copies, exact copies, short and empty texts."""
    random.seed(7)
    words = [f"w{i}" for i in range(400)]
    out = {}
    for group in range(12):
        base = random.choices(words, k=300)
        for _ in range(8):
            near = list(base)
            near[random.randrange(300)] = "Changed"
            out[len(out)] = " ".join(near)
    rows = list(out.values()) + [None, "", " \n", "one two", "ONE\ttwo", "x y Ä", out[0], "a " * 9000]
    return dict(enumerate(rows, 100))


def test_components_equal_all_pairs(spark):
    rows = texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows.items()],
                                 "doc_id long, text string, component_id string")
    prints = {i: plain_fingerprint(t, 4) for i, t in rows.items()}
    for bits in (4, 2, 5):
        found = simhash_dedup.simhash_components(docs, 4, bits).collect()
        assert {r.doc_id: r["print"] % 2**64 for r in found} == prints
        assert {r.doc_id: r.component_id for r in found} == plain_components(prints, bits)
    assert len(set(plain_components(prints, 4).values())) < len(set(prints.values()))


def test_large_lists_are_cut_into_tiles(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "TILE_ROWS", 5)
    random.seed(3)
    prints = {i: (random.getrandbits(6) << 40) | (random.getrandbits(1) * 0xFFFF) for i in range(60)}
    entries = spark.createDataFrame(list(prints.items()), "node long, print long")
    found = connected_components(simhash_dedup.near_links(entries, 3))
    names = {i: i for i in prints} | {r.node: r.component for r in found.collect()}
    assert names == plain_components(prints, 3)


def test_every_sufficient_set_of_equal_bytes_is_indexed():
    for bits in range(8):
        chosen = [set(p) for p in simhash_dedup.index_positions(bits)]
        for equal in combinations(range(8), 8 - bits):
            assert any(c <= set(equal) for c in chosen)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (205, 203), (204, 205)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    names = {r.node: r.component for r in found.collect()}
    assert names == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 140)} | {i: 203 for i in (203, 204, 205)}
    assert found.count() == len(names)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash_dedup.simhash_components(docs, 4, 4).count() == 0
