"""The corpus pipeline stage by stage over a small corpus with planted cases."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from fleetscope.llm import tokens


def test_stages(spark, tmp_path):
    # Made-up documents: clean ones, junk, near copies, a shared passage, a benchmark passage, and odd rows.
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(900)]
    prose = lambda n: " ".join(w + "." * (rng.random() < 0.1) for w in rng.choices(vocabulary, k=n))
    texts = {i: prose(rng.randrange(80, 300)) for i in range(400)}
    texts |= {400 + i: " ".join(w + rng.choice(["###", "$$$"]) for w in prose(100).split()) for i in range(100)}
    texts[600] = texts[7].capitalize()
    shared, item = prose(60), prose(30)
    texts |= {601: f"{prose(80)} {shared} {prose(40)}", 602: f"{prose(80)}\n{shared}\n{prose(40)}", 603: f"{prose(70)} {item} {prose(50)}"}
    texts |= {604: None, 605: ""}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    rows += [rows[3], (None, prose(100), None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 400), 0) for i in range(500) if i % 2], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        made = stage(spark, docs, str(tmp_path))
        assert made.columns == docs.columns and [f.dataType for f in made.schema] == [f.dataType for f in docs.schema]
        made.write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        kept.append(docs.toPandas())
    quality, near, passages, clean = (set(k.doc_id.dropna().astype(int)) for k in kept)
    assert not quality & {*range(400, 500), 604, 605} and len(quality & {*range(400)}) >= 396 and {600, 601, 602, 603} <= quality
    assert near == quality - {600} and len(kept[1]) == len(near) + 1
    assert passages == near and clean == near - {603}
    left = kept[2].set_index("doc_id").text
    assert left[601] == texts[601] and left[602] == texts[602].replace(shared + "\n", "")
    assert (kept[2].n_chars == kept[2].text.str.len()).all() and kept[3].doc_id.isna().sum() == 1

    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    encoder = tokens.encoder(tokens.read_vocabulary())
    for doc_id, text in kept[3].dropna(subset=["doc_id"]).set_index("doc_id").text.items():
        own = packed[packed.doc_id == doc_id].sort_values("start")
        assert b"".join(own.ids) == encoder.encode(text) + np.array([2], "<u4").tobytes()
