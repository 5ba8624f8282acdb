"""Text statistics and token counts against plain Python, and verdicts on labelled documents held out."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetscope.llm import quality, queries, unigram
from fleetscope.llm.forest import IsolationForest
from fleetscope.session import run_folder
from fleetscope.sources.tables import read_table

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text):
    words = WORDS.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORDS.search(x)]
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(runs)
    repeated = {k for i, r in enumerate(runs) if times[r] > 1 for k in (i, i + 1, i + 2)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


@given(st.lists(st.one_of(st.none(), st.text("ab \n\r\té#A!", max_size=40)), min_size=1, max_size=12))
@settings(max_examples=300, deadline=None)
def test_statistics_of_odd_texts(texts):
    got = quality.statistics(pa.array(texts, pa.string()))
    assert list(zip(*[got[name].tolist() for name in quality.STATISTICS[:5]])) == list(map(plain_statistics, texts))


def test_quality_verdicts(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    got = queries.quality_verdicts(spark, folder).toPandas().set_index("doc_id")
    texts = {r.doc_id: r.text for r in read_table(spark, folder, "documents").where("doc_id % 20 = 0").collect()}
    for doc_id, text in texts.items():
        words, *_, repeated = want = plain_statistics(text)
        row = got.loc[doc_id]
        assert tuple(row.iloc[:5]) == want
        assert row.base_failed == (words < 50 or 100 * repeated > 50 * words) and not (row.base_failed and row.kept)
    labelled = got.join(read_table(spark, folder, "labels").toPandas().set_index("doc_id"), how="inner")
    judged = labelled[~labelled.base_failed]
    assert judged[judged.quality == 1].kept.mean() > 0.99
    assert judged[judged.quality == 0].kept.mean() < 0.05


def test_quality_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (2, "a b " * 9, 0), (None, " ".join(map(str, range(60))), 0)], "doc_id long, text string, kept int")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert sorted(r.kept for r in quality.judge(docs, labels, run_folder(spark, "test")).collect()) == [False, False, False, True]
    assert quality.judge(docs.limit(0), labels, run_folder(spark, "test")).count() == 0


def test_forest_sets_outliers_apart():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(2000, 3))
    forest = IsolationForest.fit(rows, rows.min(axis=0), np.full(3, 8.0))
    assert forest.scores(rng.normal(size=(500, 3))).max() < forest.scores(np.full((1, 3), 6.0))[0]
    same = np.ones((80, 2))
    assert len(set(IsolationForest.fit(same, same[0], same[0]).scores(same))) == 1


PIECES = {unigram.WORD_START: -3.0, "a": -2.5, "b": -2.5, "ab": -3.5, "ba": -4.0, unigram.WORD_START + "a": -3.0, "aab": -5.0, "é": -6.0}


def plain_count(text):
    """Best (score, -tokens) over all ways to cut a text."""
    ways = {0: (0.0, 0)}
    for end in range(1, len(text) + 1):
        cuts = [(ways[s][0] + PIECES[text[s:end]], ways[s][1] - 1) for s in range(end) if text[s:end] in PIECES]
        size = len(text[end - 1].encode())
        ways[end] = max(cuts) if cuts else (ways[end - 1][0] - 16.0 * size, ways[end - 1][1] - size)
    return -ways[len(text)][1]


@given(st.sets(st.text("abéc中", min_size=1, max_size=9)))
@settings(max_examples=300, deadline=None)
def test_counts_of_all_words(words):
    assert dict(unigram.count_tokens(sorted(words), PIECES)) == {w: plain_count(unigram.WORD_START + w) for w in words}


def test_counts_agree_with_a_library_model(spark, small_dir):
    from tokenizers import Tokenizer, models
    pieces = unigram.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    library = Tokenizer(models.Unigram([("<unk>", -100.0), *pieces.items()], 0, False))
    docs = read_table(spark, small_dir, "documents").limit(60).collect()
    got = {r.doc_id: r for r in queries.unigram_token_counts(spark, small_dir).collect()}
    for r in docs:
        words = WORDS.findall(r.text)
        if all(c in pieces for w in words for c in w):
            want = sum(len(library.encode(unigram.WORD_START + w).ids) for w in words)
            assert got[r.doc_id].n_words == len(words)
            assert got[r.doc_id].n_tokens == pytest.approx(want, rel=0.002)  # equal sums may be cut differently


def test_counts_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, " \n", 1), (3, "ab\x1cab", 1), (3, "ab ab", 1), (None, "a " * 50_000, 1)], "doc_id long, text string, n_words int")
    got = sorted((tuple(r) for r in unigram.token_counts(docs, PIECES).collect()), key=str)
    assert got == sorted([(1, 0, 0), (2, 0, 0), (3, 1, plain_count(unigram.WORD_START + "ab\x1cab")), (3, 2, 2 * plain_count(unigram.WORD_START + "ab")),
                          (None, 50_000, 50_000)], key=str)
    assert unigram.token_counts(docs.limit(0), PIECES).count() == 0
