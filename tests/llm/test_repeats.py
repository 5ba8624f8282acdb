"""Removal of repeated passages against a table of all passages."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from fleetscope.llm import queries, repeats
from fleetscope.llm.automaton import SuffixAutomaton
from fleetscope.session import run_folder
from fleetscope.sources.tables import read_table

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def plain(docs, length=13):
    """(doc_id, words, removed, kept words) of each document."""
    first, out = {}, []
    key = lambda d: -2**63 if d is None else d
    for doc_id, text in docs:
        words = WORDS.findall(text or "")
        for i in range(len(words) - length + 1):
            w = tuple(words[i:i + length])
            first[w] = min(first.get(w, key(doc_id)), key(doc_id))
    for doc_id, text in docs:
        words = WORDS.findall(text or "")
        gone = {k for i in range(len(words) - length + 1) if first[tuple(words[i:i + length])] < key(doc_id) for k in range(i, i + length)}
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


@given(st.lists(st.lists(st.sampled_from("ab"), max_size=14), min_size=1, max_size=7), st.lists(st.sampled_from("abc"), max_size=20), st.integers(1, 5))
@settings(max_examples=300, deadline=None)
def test_automaton_knows_first_owners(texts, read, length):
    automaton = SuffixAutomaton()
    for owner, text in enumerate(texts):
        automaton.add(text, owner)
    passages = ["".join(read[i:i + length]) for i in range(len(read) - length + 1)]
    want = [next((o for o, text in enumerate(texts) if p in "".join(text)), None) for p in passages]
    assert list(automaton.first_owners(read, length)) == want


def test_sample_documents(spark, sf_dir):
    docs = [(r.doc_id, r.text) for r in read_table(spark, sf_dir, "documents").collect()]
    want = {(d, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for d, n, gone, kept in plain(docs)}
    assert {tuple(r) for r in queries.repeated_passages(spark, sf_dir).collect()} == want
    assert any(gone for _, _, gone, _ in want)


def odd_docs():
    # Made-up texts: passages shared at borders, repeated within a text, in chains and in very many texts.
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    line = " ".join(words[:30])
    docs = [(i, " \n".join([" ".join(rng.choices(words, k=6)), line[rng.randrange(3) * 3:], " ".join(rng.choices(words, k=6))])) for i in range(60)]
    docs += [(100, None), (101, ""), (102, " \t"), (103, "a " * 300), (104, "a " * 299), (105, "é " * 13), (99, "é\té " + "é " * 11)]
    docs += [(106, " ".join(words[40:53])), (107, "x " + " ".join(words[40:53]) + "\n"), (108, " ".join(words[41:54])), (109, " ".join(words[40:54]))]
    return docs + [(107, "x " + " ".join(words[40:53]) + "\n"), (107, line), (None, " ".join(words[60:90])), (110, " ".join(words[50:100]))]


def test_odd_rows(spark, monkeypatch):
    docs = odd_docs()
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, owner int")
    want = Counter(plain(docs))
    for common in (repeats.COMMON, 5):  # with few and with many anchors taken as common
        monkeypatch.setattr(repeats, "COMMON", common)
        got = repeats.remove_repeats(frame, run_folder(spark, "test")).collect()
        assert Counter((r.doc_id, r.n_words, r.n_removed, " ".join(WORDS.findall(r.text))) for r in got) == want
    same = {r.text for r in got if r.n_removed == 0}
    assert same <= {text or "" for _, text in docs}
    assert repeats.remove_repeats(frame.limit(0), run_folder(spark, "test")).count() == 0
