"""The comparison of sources against plain counting."""

import re
from collections import Counter, defaultdict

import pytest

from ledgerflow.llm import source_audit

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def plain_differences(docs, least, top=50):
    in_docs, counts = defaultdict(Counter), defaultdict(Counter)
    for r in docs:
        terms = TERM.findall(lower(r.text or ""))
        counts[r.lang or "", r.source or ""].update(terms)
        in_docs[r.lang or ""].update(set(terms))
    found = set()
    for lang, spread in in_docs.items():
        kept = [t for t, n in spread.items() if n >= least]

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}

        sources = {s: c for (other, s), c in counts.items() if other == lang}
        whole, each = shares(sum(sources.values(), Counter())), {s: shares(c) for s, c in sources.items()}
        for s in sources:
            pairs = [(o, sum(abs(each[s][t] - each[o][t]) for t in kept)) for o in sources if o != s]
            above = [(t, each[s][t] - whole[t]) for t in kept if sources[s][t] and each[s][t] > whole[t]]
            for part, items, most in (("pair", pairs, None), ("term", above, top)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                found |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    return found


def check(docs, least):
    rows = source_audit.source_differences(docs, least).select("lang", "source", "part", "item", "value", "rank").collect()
    got = {tuple(r) for r in rows}
    assert len(got) == len(rows) and got == plain_differences(docs.collect(), least)
    return got


@pytest.mark.parametrize("least", [30, 3])
def test_documents(spark, sf001, least):
    assert check(spark.read.parquet(f"{sf001}/documents.parquet"), least)


def test_chunks_and_tiles(spark, sf001, monkeypatch):
    """Small chunks and tiles, so that sources meet in many tasks."""
    for name, size in (("CHUNK_TERMS", 7), ("TILE_ROWS", 20), ("HELD_COUNTS", 50)):
        monkeypatch.setattr(source_audit, name, size)
    check(spark.read.parquet(f"{sf001}/documents.parquet"), 10)


def test_odd_rows(spark):
    """Made-up rows: copies in several sources, missing values, sources without terms, letters beyond ASCII."""
    rows = [(1, "Ça va! ÉÉ éé x_y", "fr", "a", 0)] * 3 + [(2, "Ça va! ÉÉ éé x_y", "fr", "b", 0), (3, "va va", "fr", "b", 0)]
    rows += [(4, None, "fr", None, 0), (5, "123 ...", "fr", "c", 0), (6, "lone", "de", "a", 0), (7, None, None, None, 0)]
    rows += [(8, "tail\x7fword\u0085next " * 50_000, "en", "a", 0), (9, "word", "en", "b", 0), (10, "next", None, "b", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, term int")
    check(docs, 1)
    check(docs, 2)


def test_without_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert source_audit.source_differences(docs).count() == 0
