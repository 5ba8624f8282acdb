"""Benchmark passages found by the prefix join against a search for every window."""

from __future__ import annotations

import hashlib
import re

from fleetscope.llm import decontamination, queries
from fleetscope.session import run_folder
from fleetscope.sources.tables import read_table

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORDS.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain(docs, items, size=10):
    """Words of each document in windows of the items, and these items, by looking up all windows."""
    windows = {}
    for item, text in items:
        words = words_of(text)
        n = min(size, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i:i + n]), set()).add(item)
    sizes = {len(w) for w in windows}
    out = []
    for doc, text in docs:
        words, hit, found = words_of(text), set(), set()
        for n in sizes:
            for i in range(len(words) - n + 1):
                if (w := tuple(words[i:i + n])) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[w]
        out.append((doc, len(words), sorted(hit), sorted(x for x in found if x is not None)))
    return sorted(out, key=str)


def test_sample_tables(spark, sf_dir):
    docs = [(r.doc_id, r.text) for r in read_table(spark, sf_dir, "documents").collect()]
    items = [(r.item_id, r.text) for r in read_table(spark, sf_dir, "benchmark").collect()]
    want = {d: (d, n, len(hit), len(found), hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest(), bool(hit))
            for d, n, hit, found in plain(docs, items)}
    got = {r.doc_id: tuple(r) for r in queries.benchmark_contamination(spark, sf_dir).collect()}
    assert got == want and any(r[2] for r in want.values())


def test_odd_rows(spark):
    # Made-up items and documents: nulls, short and repeated items, overlaps, borders and repeated rows.
    ten = "a b c d e f g h i j"
    items = [(1, ten + " k"), (2, None), (3, ""), (4, "ñandú"), (5, "x y z"), (5, "x y z"), (6, ten), (None, "q r"), (7, "a a a a a a a a a a a a")]
    docs = [(1, f"zz {ten.upper()}! K l"), (2, None), (3, ""), (4, "x y, z x y z"), (5, "b c d e f g h i j k"), (5, "b c d e f g h i j k"),
            (6, "a b c d e f g h i"), (7, "Ñandú ñandú Q r"), (8, "a " * 5000), (9, f"{ten} {ten}"), (None, ten)]
    docs_df = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, words int")
    items_df = spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, shingle int")

    def run(d, i):
        found = decontamination.contamination(d, i, run_folder(spark, "test")).collect()
        return sorted(((r.doc_id, r.n_words, r.hits, r.items) for r in found), key=str)

    assert run(docs_df, items_df) == plain(docs, items)
    assert run(docs_df, items_df.limit(0)) == plain(docs, [])
    assert run(docs_df.limit(0), items_df) == []
