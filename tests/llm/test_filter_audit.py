"""The filter audit against filters applied one after the other."""

import re
from collections import defaultdict
from itertools import permutations

from ledgerflow.llm import filter_audit


def plain_audit(docs, labels):
    good = {r.doc_id for r in labels if r.quality == 1}
    toxic = {r.doc_id for r in labels if r.toxic == 1}
    least = {}
    for r in docs:
        if r.doc_id is not None:
            least[r.text or ""] = min(least.get(r.text or "", r.doc_id), r.doc_id)

    def fails(r):
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {name for name, bad in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": r.doc_id is not None and r.doc_id > least[text]}.items() if bad}

    parts = defaultdict(list)
    for r in docs:
        parts[r.source or ""].append((r.doc_id, fails(r)))
    found, total = {}, defaultdict(int)
    for part, rows in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, f in enumerate(order, 1):
                gone = [i for i, bad in left if f in bad]
                stay = [x for x in left if f not in x[1]]
                found[part, order, step] = (
                    len(stay), len(gone), sum(f in bad for _, bad in rows) - len(gone), sum(bad == {f} for _, bad in rows),
                    sum(i in good for i in gone), sum(i in toxic for i in gone))
                total[part, f] += len(gone)
                left = stay
    return {(p, o, s): (*v, total[p, o[s - 1]]) for (p, o, s), v in found.items()}


def check(docs, labels):
    rows = filter_audit.filter_interactions(docs, labels).collect()
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r[c] for c in [*filter_audit.COUNTS, "shapley"]) for r in rows}
    assert len(got) == len(rows)
    assert got == plain_audit(docs.select("doc_id", "text", "source").collect(), labels.collect())
    return got


def test_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    assert len(check(docs, labels)) == 600 * docs.select("source").distinct().count()


def test_odd_rows(spark):
    """Made-up rows: copies across parts, repeated and missing ids, missing texts, columns with clashing names."""
    long_text = " ".join(f"word{i}" for i in range(60))
    rows = [(7, long_text, "a", 1), (3, long_text, "b", 1), (3, long_text, "b", 1), (9, long_text, "a", 1), (None, long_text, "a", 1),
            (1, None, None, 1), (2, "", "a", 1), (4, "SHOUT #1 " * 70, "c", 1), (5, "x " * 400_000, "c", 1),
            (6, "\x0b ça\x85va\tÉÉ", "", 1), (8, "SHOUT #1 " * 70, "c", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mask int")
    labels = spark.createDataFrame([(7, 1, 0), (9, 1, 1), (8, 0, 1), (99, 1, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = check(docs, labels)
    assert got["c", "EABCD", 1][:2] == (2, 1)


def test_without_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_interactions(docs, labels).count() == 0
