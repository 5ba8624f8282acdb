"""Corpus jobs ``job(spark, data_dir) -> DataFrame`` over the tables of a data folder.

Each runs one operator over its whole table and returns digests of what it made, one row
per document, page, piece or conversation, so that two runs or two releases can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import (chat, decontamination, infill, language, merkle, packing, quality, repeats, sharding, simhash, token_files, tokens,
                            unigram, warc)
from fleetscope.session import run_folder
from fleetscope.sources.tables import read_table

#: Shards of a published corpus, all of one weight.
SHARDS = 8


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages of ten words that benchmark items hold, and of which items."""
    found = decontamination.contamination(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), run_folder(spark, "benchmark"))
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest document of its near-duplicate group."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"), run_folder(spark, "simhash"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequences that the documents are packed into, each with a checksum of its ids."""
    packed = packing.pack(read_table(spark, data_dir, "documents"), tokens.read_vocabulary(), end_id=2)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC records, then list the records with the digests of their payloads."""
    folder = run_folder(spark, "warc")
    warc.write_archive(read_table(spark, data_dir, "pages"), folder, captured="2026-01-01T00:00:00Z")
    return warc.read_archive(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", F.octet_length("record").cast("long").alias("record_bytes"))


def token_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token-id files, then list every document's place and checksum in them."""
    folder = run_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), folder, tokens.read_vocabulary(), end_id=1)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 13 words that an earlier one has."""
    left = repeats.remove_repeats(read_table(spark, data_dir, "documents"), run_folder(spark, "repeats"))
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality.judge(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), run_folder(spark, "quality")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly")


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    pieces = unigram.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return unigram.token_counts(read_table(spark, data_dir, "documents"), pieces)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format ``conversations`` (conv_id, turn, role, text), read the result back and digest its turns and loss texts."""
    messages = conversations.withColumn("parts", chat.text_parts(F.col("text")))
    made = chat.format_conversations(messages).withColumns({
        "turns": chat.read_turns(F.col("formatted")),
        "learned": chat.read_spans(F.col("formatted"), F.col("loss_spans"))})
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return made.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.assign_shards(docs, "doc_id", [1.0] * SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        sharding.rendezvous(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"))


def infill_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn every document into a fill-in-the-middle example and back, with checksums of both."""
    made = infill.restore(infill.infill_examples(read_table(spark, data_dir, "documents")))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2("text", 256).alias("restored_sha256"))


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Merkle manifest of all documents, and which documents no longer prove true after a third had its capitals lowered."""
    docs = read_table(spark, data_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaf = merkle.row_digest(*[F.col(c) for c in [*fields, "text"]])
    leaves = docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(changed, merkle.row_digest(*[F.col(c) for c in fields], lowered)).alias("changed"))
    proved = merkle.build(leaves, run_folder(spark, "manifest"), group="lang", order="doc_id", digest="leaf").select(
        "row.*", "subroot", "root", F.sha2(merkle.proof(F.col("path")), 256).alias("proof_sha256"),
        merkle.fold(F.coalesce("row.changed", "row.leaf"), F.col("path")).alias("folded_root"))
    return proved.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by filters that a quarter of the documents had no part in."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, data_dir, "documents")
    return language.identify(docs, language.learn(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")
