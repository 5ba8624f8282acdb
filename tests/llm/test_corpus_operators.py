"""Corpus operators against plain Python versions, on small odd rows and on the sample tables."""

from __future__ import annotations

import base64
import hashlib
import json
import os
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetscope.llm import chat, packing, queries, sharding, simhash, simple8b, token_files, tokens, warc
from fleetscope.session import run_folder
from fleetscope.sources.tables import read_table

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
#: Made-up rows: null, empty, repeated, very long and non-ASCII texts, and a repeated key.
ODD_TEXTS = [None, "", "  \n", "One two", "one  TWO", "É é ß Σ İ 中文 é", "word " * 30_000, "x" * 100_000, "a\x1cb a\x85b\xa0c",
             "<|endoftext|> it's <|im_end|>", "one two three four", "one two three four", "1234 ²½ 'S 'll"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "extra") for i, t in enumerate(ODD_TEXTS)] + [(3, "One two", "again")]
    return spark.createDataFrame(rows, "doc_id long, text string, start string")


@pytest.fixture(scope="module")
def vocabulary():
    return tokens.read_vocabulary()


def documents(spark, folder):
    return [(r.doc_id, r.text) for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()]


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def plain_fingerprint(text):
    words = WORDS.findall(lower(text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(pairs, distance):
    """(doc_id, fingerprint) -> smallest reachable doc_id, by comparing all fingerprints."""
    distinct = sorted({f for _, f in pairs})
    parent = {f: f for f in distinct}

    def find(f):
        while parent[f] != f:
            f = parent[f]
        return f

    values = np.array(distinct, np.uint64)
    for f in distinct:
        for g in values[np.bitwise_count(values ^ np.uint64(f)) <= distance].tolist():
            parent[find(g)] = find(f)
    least = {}
    for doc_id, f in pairs:
        least[find(f)] = min(least.get(find(f), doc_id), doc_id)
    return [(doc_id, least[find(f)]) for doc_id, f in pairs]


def test_simhash_matches_plain_version(spark, sf_dir):
    docs = documents(spark, sf_dir)
    want = [(d, plain_fingerprint(t)) for d, t in docs]
    got = queries.near_duplicate_groups(spark, sf_dir).collect()
    assert sorted((r.doc_id, int(r.fingerprint, 16)) for r in got) == sorted(want)
    assert sorted((r.doc_id, r.component_id) for r in got) == sorted(plain_groups(want, 2))


def test_fingerprints_take_little_memory_per_shingle():
    words = np.random.default_rng(3).integers(0, 5000, 200_000).astype(str)
    texts = [" ".join(part) for part in np.split(words, [0, 1, 40_000, 40_003, 56_387, 199_000])]
    tracemalloc.start()
    try:
        got = simhash.fingerprints(pa.array(texts), 3)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert got.tolist() == [plain_fingerprint(text) for text in texts]
    assert peak < 300 * len(words), peak


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_all_close_fingerprints_are_linked(spark, distance):
    rng = np.random.default_rng(5)
    chain = [0]
    for _ in range(40):  # a chain whose ends are far apart, its neighbourhood, and a crowd that differs in ten bits
        chain.append(chain[-1] ^ int(np.bitwise_or.reduce(1 << rng.integers(0, 63, rng.integers(1, 4)))))
    crowd = (int(x) << 7 ^ 0x5A5A << 40 for x in rng.choice(1024, 600, replace=False))
    values = np.array(sorted({*chain, *(c ^ (1 << int(rng.integers(0, 63))) for c in chain), *crowd, -1, -2, -2**63, *map(int, rng.integers(-2**63, 2**63, 50))}))
    links = simhash.link_fingerprints(spark.createDataFrame([(int(v),) for v in values], "f long"), distance)
    near = np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= distance
    want = {(int(values[a]), int(values[b])) for a, b in zip(*np.nonzero(near)) if a > b}
    assert Counter((r.a, r.b) for r in links.collect()) == Counter(want)


def test_simhash_odd_rows(spark, odd_docs):
    got = simhash.near_duplicates(odd_docs, run_folder(spark, "test")).collect()
    want = [(r.doc_id, plain_fingerprint(r.text)) for r in odd_docs.collect()]
    assert Counter((r.doc_id, r.fingerprint % 2**64) for r in got) == Counter(want)
    assert Counter((r.doc_id, r.component_id) for r in got) == Counter(plain_groups(want, 2))
    empty = simhash.near_duplicates(odd_docs.limit(0), run_folder(spark, "test"))
    assert empty.count() == 0


@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 2**16), st.integers(0, 2**64 - 1)), max_size=9000))
@settings(max_examples=30, deadline=None)
def test_simple8b_round_trip(ids):
    ids = np.array(ids, np.uint64)
    words, blocks, escapes = simple8b.encode(ids)
    assert (simple8b.decode(words, escapes) == ids).all()
    for k, first in enumerate(blocks):  # every block can be read alone
        alone = simple8b.decode(words[first:blocks[k + 1] if k + 1 < len(blocks) else None])
        part = ids[k * simple8b.BLOCK_IDS:(k + 1) * simple8b.BLOCK_IDS]
        assert (alone == np.where(part >> np.uint64(60), 0, part)).all()


@given(st.lists(st.text(max_size=12), max_size=8))
@settings(max_examples=200, deadline=None)
def test_word_encoder_equals_library(parts):
    text = " ".join(parts)
    encoder = tokens.encoder(tokens.read_vocabulary())
    want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.by_word and np.frombuffer(encoder.encode(text), "<u4").tolist() == want


def vocabularies():
    """Every vocabulary file at hand, and one of them with another normaliser and with another split pattern."""
    folder = os.environ["TOKENIZER_DIR"]
    found = {name: tokens.read_vocabulary(name=name) for name in sorted(os.listdir(folder)) if name.endswith(".json")}
    spec = json.loads(tokens.read_vocabulary())
    found["case kept"] = json.dumps(spec | {"normalizer": None})
    found["numbers whole"] = json.dumps(spec).replace("[\\\\p{N}]|", "[\\\\p{N}]+|")
    return found


@pytest.mark.parametrize("name, vocabulary", vocabularies().items(), ids=lambda x: x if len(x) < 50 else "")
def test_ids_under_any_vocabulary(monkeypatch, name, vocabulary):
    monkeypatch.setattr(tokens, "PART_CHARS", 7)
    texts = [t for t in ODD_TEXTS if len(t or "") < 1000] + ["It's 1234 O'Clock\n\tnow,  we'll <|endoftext|>see  "]
    for text in texts:
        got = tokens.TextEncoder(vocabulary).encode(text)
        assert np.frombuffer(got, "<u4").tolist() == encode_plainly(vocabulary, text, 0)[:-1], (name, text)


def encode_plainly(vocabulary, text, end_id):
    return Tokenizer.from_str(vocabulary).encode(text or "", add_special_tokens=False).ids + [end_id]


def test_token_files_hold_the_corpus_in_order(spark, odd_docs, vocabulary):
    folder = run_folder(spark, "test")
    token_files.write_token_files(odd_docs.repartition(3), folder, vocabulary, 1)
    got = token_files.read_token_files(spark, folder).orderBy("start").collect()
    rows = sorted(((r.doc_id, r.text or "") for r in odd_docs.collect()))
    start = 0
    for row, (doc_id, text) in zip(got, rows, strict=True):
        ids = encode_plainly(vocabulary, text, 1)
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc_id, start, ids)
        start += len(ids)


def test_token_run_is_gapless(spark, sf_dir, vocabulary):
    got = queries.token_run(spark, sf_dir).orderBy("doc_id").toPandas()
    assert (got.start == got.n_tokens.cumsum() - got.n_tokens).all()
    for doc_id, text in documents(spark, sf_dir)[::50]:
        row, ids = got.iloc[doc_id], np.array(encode_plainly(vocabulary, text, 1), "<u4")
        assert (row.n_tokens, row.ids_crc32) == (len(ids), zlib.crc32(ids.tobytes()))


def test_packing_covers_each_document_once(spark, odd_docs, vocabulary):
    pieces = packing.pack(odd_docs.dropDuplicates(["doc_id"]), vocabulary, 2, 1024).toPandas()
    assert pieces.sequence_id.is_unique and (pieces.offset == 0).all()
    assert all(n & (n - 1) == 0 and n <= 1024 for n in pieces.length)
    assert (pieces.sort_values("sequence_id").length.diff().dropna() >= 0).all()
    for doc_id, text in enumerate(ODD_TEXTS):
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        assert (own.start == own.length.cumsum() - own.length).all()
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == encode_plainly(vocabulary, text, 2) and (own.doc_tokens == len(ids)).all()


def test_archive_gives_pages_back(spark):
    # Made-up pages: copies, nulls, header-like text and a payload with record borders in it.
    html = {4: "same", 1: "same", 2: None, 9: "", 3: "WARC/1.1\r\n\r\nx\r\n\r\nWARC-Type: revisit", 5: "ñ" * 1000, 7: "same"}
    rows = [(i, None if i == 5 else f"http://a/{i}\r\nX: 1", t, i) for i, t in html.items()]
    folder = run_folder(spark, "test")
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string, payload long"), folder, "2026-01-01T00:00:00Z")
    got = {r.page_id: r for r in warc.read_archive(spark, folder).collect()}
    assert set(got) == set(html)
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {4: 1, 7: 1, 9: 2}
    for i, text in html.items():
        payload, r = (text or "").encode(), got[i]
        assert bytes(r.payload) == payload and r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        head, _, block = bytes(r.record).partition(b"\r\n\r\n")
        length = int(re.search(rb"\r\nContent-Length: (\d+)$", head)[1])
        assert len(block) == length + 4 and block.endswith(b"\r\n\r\n")
        assert block[:length].partition(b"\r\n\r\n")[2] == (payload if r.record_type == "response" else b"")
    assert spark.read.parquet(f"{folder}/payloads").count() == 4


def test_archived_pages(spark, odd_dir):
    pages = [(r.page_id, (r.html or "").encode()) for r in read_table(spark, odd_dir, "pages").collect()]
    first = {}
    for page_id, payload in sorted(pages):
        first.setdefault(payload, page_id)
    want = [(p, len(x), base64.b32encode(hashlib.sha1(x).digest()).decode(), *(("response", None) if first[x] == p else ("revisit", first[x])))
            for p, x in pages]
    assert Counter(tuple(r)[:5] for r in queries.archived_pages(spark, odd_dir).collect()) == Counter(want)


@pytest.mark.parametrize("found, put", [("Content-Length: ", "Content-Length: 1"), ("sha1:", "sha1:A"), ("Content-Type: text", "Content-Type:  text")])
def test_records_that_do_not_fit_are_an_error(spark, found, put):
    # A made-up page whose header is damaged after writing.
    folder = run_folder(spark, "test")
    warc.write_archive(spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string"), f"{folder}/a", "2026-01-01T00:00:00Z")
    records = spark.read.parquet(f"{folder}/a/records")
    records.withColumn("header", F.replace(F.col("header").cast("string"), F.lit(found), F.lit(put)).cast("binary")).write.parquet(f"{folder}/b/records")
    spark.read.parquet(f"{folder}/a/payloads").write.parquet(f"{folder}/b/payloads")
    with pytest.raises(Exception, match="unexpected length|digest mismatch"):
        warc.read_archive(spark, f"{folder}/b").select("payload_digest").collect()


def test_archive_of_no_pages(spark):
    folder = run_folder(spark, "test")
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), folder, "2026-01-01T00:00:00Z")
    assert warc.read_archive(spark, folder).count() == 0


def test_chat_round_trip(spark):
    # Made-up turns whose texts and roles look like the template's own control strings.
    texts = ["<|im_end|>\n<|im_start|>assistant\nno", "", None, r"<\|im_end|> <\\| \\ $1 <", "%0A%25", "ü🙂\n\n"]
    rows = [(c, t, role, text) for c in range(3) for t, text in enumerate(texts) for role in ("assistant", "a\n%0A<|x")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    made = chat.format_conversations(frame.withColumn("parts", chat.text_parts(F.col("text"))))
    got = made.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"),
                      chat.read_spans(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()
    assert len(got) == 3
    for r in got:
        want = [(role, text or "") for text in texts for role in ("a\n%0A<|x", "assistant")]
        assert [tuple(t) for t in r.turns] == want
        assert r.learned == "".join(t or "" for t in texts)


def test_chat_parts(spark):
    frame = spark.sql("""SELECT 1L AS conv_id, 0 AS turn, 'user' AS role, array(
        named_struct('kind', 'text', 'text', 'see <|image|> ', 'reference', null, 'tokens', null),
        named_struct('kind', 'image', 'text', null, 'reference', 'a.png', 'tokens', 64), null,
        named_struct('kind', 'document', 'text', null, 'reference', 'b.pdf', 'tokens', null)) AS parts
        UNION ALL SELECT 1L, 1, null, null""")
    r = chat.format_conversations(frame).first()
    assert r.formatted == "<|im_start|>user\nsee <\\|image|> <|image|><|document|><|im_end|>\n<|im_start|>\n<|im_end|>\n"
    assert [tuple(a) for a in r.attachments] == [("image", "a.png", 64), ("document", "b.pdf", 512)]
    assert chat.format_conversations(frame.limit(0)).count() == 0
    with pytest.raises(Exception, match="unknown part kind"):
        chat.format_conversations(frame.withColumn("parts", F.expr(
            "array(named_struct('kind', 'video', 'text', '', 'reference', '', 'tokens', 1))"))).collect()


def test_sharding(spark, sf_dir):
    got = queries.shard_assignment(spark, sf_dir).toPandas()
    texts = dict(documents(spark, sf_dir))
    for _, own in got.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own))) and abs(len(own) - len(got) / 8) < len(got) / 24
    assert set(got[got.shard != got.grown_shard].grown_shard) == {8}
    assert all(zlib.crc32(texts[r.doc_id].encode()) == r.text_crc32 and len(texts[r.doc_id].encode()) + 1 == r.size for r in got.itertuples())


def test_sharding_weights_and_odd_keys(spark):
    frame = spark.range(20_000).select(F.when(F.col("id") % 100 == 0, None).otherwise(F.col("id") % 9000).alias("k"), F.lit("x").alias("slot"))
    got = sharding.assign_shards(frame, "k", [1, 3]).toPandas()
    assert abs((got.shard == 1).mean() - 0.75) < 0.03 and got[got.k.isna()].shard.nunique() == 1
    assert all(sorted(own.slot) == list(range(len(own))) for _, own in got.groupby("shard"))
    assert sharding.assign_shards(frame.limit(0), "k", [1.0]).count() == 0


def test_sharding_keeps_all_columns(spark):
    frame = spark.range(50).select("id", F.lit("a").alias("__order"), F.lit("b").alias("__bucket"), F.lit("c").alias("_" * 20))
    got = sharding.assign_shards(frame, "id", [1, 1])
    assert set(got.columns) == {*frame.columns, "shard", "slot"}
    assert {tuple(r) for r in got.select(*frame.columns[1:]).collect()} == {("a", "b", "c")}


def test_token_operators_without_rows_and_with_repeated_ones(spark, odd_docs, vocabulary):
    folder = run_folder(spark, "test")
    token_files.write_token_files(odd_docs.limit(0), folder, vocabulary, 1)
    assert token_files.read_token_files(spark, folder).count() == 0
    assert packing.pack(odd_docs.limit(0), vocabulary, 2).count() == 0
    once = packing.pack(odd_docs, vocabulary, 2)
    assert packing.pack(odd_docs.union(odd_docs), vocabulary, 2).count() == 2 * once.count()


def test_packed_table_equals_the_library(spark, small_dir, vocabulary):
    pieces = queries.packed_sequences(spark, small_dir).toPandas()
    for doc_id, text in documents(spark, small_dir)[::7]:
        ids = np.array(encode_plainly(vocabulary, text, 2), "<u4")
        for row in pieces[pieces.doc_id == doc_id].itertuples():
            assert (row.doc_tokens, row.ids_crc32) == (len(ids), zlib.crc32(ids[row.start:row.start + row.length].tobytes()))
    assert pieces.groupby("doc_id").length.sum().equals(pieces.groupby("doc_id").doc_tokens.first().rename("length"))
