"""Fill-in-the-middle, Merkle manifest and language identification against plain Python versions."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetscope.llm import infill, language, merkle, queries
from fleetscope.session import run_folder
from fleetscope.sources.tables import read_table

#: Made-up rows: null, empty, repeated, very long, non-ASCII and marked texts, a repeated and a missing key.
ODD_ROWS = [(i, text, "extra") for i, text in enumerate([
    None, "", " ", "a", "é", "one <P> two", "<M>", "<", "中文 <S", "🙂" * 7, "a🙂é中" * 30_000, "same text", "same text", "123 !"])]
ODD_ROWS += [(3, "a", "again"), (3, "b", "again"), (None, "no key", "extra")]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD_ROWS, "doc_id long, text string, form string")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_example(doc_id, text):
    """(n, form, prefix, middle, output) of one document, by slicing."""
    text = text or ""
    digest = sha(f"1:{'' if doc_id is None else doc_id}")
    one, two, style, order = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or style % 100 >= 90:
        return len(text), "plain", None, None, text
    a, b = sorted((one % (len(text) + 1), two % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@given(st.text(), st.data())
def test_positions_convert_both_ways(text, data):
    chars = infill.Characters(np.frombuffer(text.encode(), np.uint8))
    cut = data.draw(st.integers(0, len(text)))
    place = len(text[:cut].encode())
    assert chars.to_bytes(np.array([cut])).tolist() == [place]
    assert chars.to_chars(np.array([place])).tolist() == [cut]


def test_examples_equal_slicing_and_come_back(odd_docs):
    made = infill.restore(infill.infill_examples(odd_docs)).collect()
    texts = sorted((str(doc_id), text or "") for doc_id, text, _ in ODD_ROWS)
    assert sorted((str(r.doc_id), r.text) for r in made) == texts
    for r in made:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_example(r.doc_id, r.text)


def test_infill_digests_of_a_table(spark, small_dir):
    docs = {r.doc_id: r.text for r in read_table(spark, small_dir, "documents").collect()}
    made = queries.infill_digests(spark, small_dir).collect()
    assert len(made) == len(docs)
    assert {r.form for r in made} == {"plain", "psm", "spm"}
    for r in made:
        n, form, prefix, middle, output = plain_example(r.doc_id, docs[r.doc_id])
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output_sha256) == (n, form, prefix, middle, sha(output))
        assert r.restored_sha256 == sha(docs[r.doc_id] or "")


def plain_tree(leaves):
    """The root of ``leaves`` and, per leaf, the runs on its way up as (nodes, own place)."""
    paths, level, place = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(level) > 1:
        runs = [level[i:i + 8] for i in range(0, len(level), 8)]
        for path, at in zip(paths, place):
            path.append((runs[at // 8], at % 8))
        level, place = [sha("".join(run)) for run in runs], [at // 8 for at in place]
    return level[0], paths


def plain_manifest(rows):
    """rows (group, key, leaf) -> {(group, key, leaf): (subroot, root, path)} by hashing lists."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups[row[0]].append(row)
    trees = {name: plain_tree([r[2] for r in own]) for name, own in groups.items()}
    root, above = plain_tree([subroot for subroot, _ in trees.values()])
    return [(row, trees[name][0], root, path + upper) for (name, own), upper in zip(groups.items(), above) for row, path in zip(own, trees[name][1])]


def said(path):
    return "".join("".join(run[:at] + run[at + 1:]) for run, at in path)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 8, "b": 9, None: 1}, {f"g{k}": k for k in range(1, 12)}, {"a": 600, "Z": 65}])
def test_manifest_equals_hashing_lists(spark, sizes):
    rows = [(name, None if k == 1 else k // 2, sha(f"{name}{k // 3}"), "x") for name, n in sizes.items() for k in range(n)]
    leaves = spark.createDataFrame(rows, "tree string, at long, node string, root string")
    built = merkle.build(leaves, run_folder(spark, "manifest-test"), group="tree", order="at", digest="node").select(
        "row.*", F.col("subroot").alias("s"), F.col("root").alias("top"), merkle.proof(F.col("path")).alias("proof"),
        merkle.fold(F.col("row.node"), F.col("path")).alias("folded")).collect()
    wanted = sorted((str(row), subroot, root, said(path)) for row, subroot, root, path in plain_manifest([r[:3] for r in rows]))
    assert sorted((str((r.tree, r.at, r.node)), r.s, r.top, r.proof) for r in built) == wanted
    assert all(r.folded == r.top for r in built)


def test_manifest_of_no_rows(spark):
    leaves = spark.createDataFrame([], "tree string, at long, node string")
    assert merkle.build(leaves, run_folder(spark, "manifest-test"), "tree", "at", "node").count() == 0


def test_changed_documents_fail_their_proof(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents").collect()

    def leaf(row, text):
        fields = [None if x is None else str(x) for x in (row.doc_id, row.source, row.lang, row.n_chars, text)]
        return sha("".join("-" if x is None else f"{len(x.encode())}:{x}" for x in fields))

    wanted = []
    by_leaf = defaultdict(list)
    for row in docs:
        by_leaf[row.lang, row.doc_id, leaf(row, row.text)].append(row)
    for key, subroot, root, path in plain_manifest([(r.lang, r.doc_id, leaf(r, r.text)) for r in docs]):
        row = by_leaf[key][0]
        text = row.text
        if text and row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 3 == 0:
            text = "".join(c.lower() if c.isascii() else c for c in text)
        node = leaf(row, text)
        for run, at in path:
            node = sha("".join([*run[:at], node, *run[at + 1:]]))
        wanted.append((str(row.doc_id), key[2], subroot, root, sha(said(path)), node, node == root))
    got = [(str(r.doc_id), *r[1:]) for r in queries.manifest_proofs(spark, odd_dir).collect()]
    assert sorted(got) == sorted(wanted)
    assert {r[-1] for r in got} == {True, False}


def test_filters_return_all_languages_of_an_ngram():
    grams = np.arange(1, 2001, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    owners = ["a"] * 1000 + ["b"] * 1000
    filters = language.LanguageFilters.make({"a": 2, "b": 1}, np.concatenate([grams[:1000], grams[500:1500]]), owners)
    masks = np.bitwise_and.reduce([filters.slots[place] for place in filters._probes(grams)])
    assert masks[:500].ravel().tolist() == [1] * 500 and masks[500:1000].ravel().tolist() == [3] * 500
    assert masks[1000:1500].ravel().tolist() == [2] * 500 and (masks[1500:] == 0).mean() > 0.99


def test_languages_of_held_out_documents(spark, sf_dir):
    told = {r.doc_id: r.lang for r in read_table(spark, sf_dir, "documents").collect()}
    found = queries.document_languages(spark, sf_dir).collect()
    assert len(found) == len(told)
    held_out = [r for r in found if r.held_out]
    assert {r.doc_id for r in held_out} == {d for d in told if zlib.crc32(str(d).encode()) % 4 == 2}
    assert np.mean([r.lang_pred == told[r.doc_id] for r in held_out]) > 0.98
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_texts_have_a_language_or_none(spark, small_dir, odd_docs):
    filters = language.learn(read_table(spark, small_dir, "documents"))
    found = {(r.doc_id, r.language) for r in language.identify(odd_docs, filters).collect()}
    assert {d for d, name in found if name == language.UNKNOWN} == {0, 1, 2, 7, 9, 13}
    assert language.learn(odd_docs.withColumn("lang", F.lit(None).cast("string"))) is None
    assert {r.language for r in language.identify(odd_docs, None).collect()} == {language.UNKNOWN}
    assert language.identify(odd_docs.limit(0), filters).count() == 0
