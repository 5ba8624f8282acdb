"""Language identification with Bloom filters that hold a bit per language.

Every language has a Bloom filter of the n-grams that are common in it. The filters lie side by side: a slot holds
the bits of all languages, so looking up an n-gram once returns every language that has it. How many of a text's n-grams
each language has, less the matches expected by chance, decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm import spans

#: Labelled documents per language that the filters are made from, about.
LABELLED_ROWS = 5_000
#: Bytes of an n-gram.
GRAM = 4
#: An n-gram is common in a language if it is at least this share of the language's n-grams; so there are at most 50,000.
COMMON = 1 / 50_000
#: Slots of the filters, as a power of two, and slots per n-gram.
SLOT_BITS, PROBES = 20, 3
#: N-grams looked up at a time, whatever the length of a text.
BLOCK = 1 << 18
UNKNOWN = "und"

_letters = np.full(256, 0x20, np.uint8)
_letters[0x61:0x7B] = np.arange(0x61, 0x7B)
_letters[0x80:] = np.arange(0x80, 0x100)


def framed(text: Column) -> Column:
    """Lower-case text between blanks, so that n-grams show where words begin and end; null is empty."""
    return F.concat(F.lit(" "), F.lower(F.coalesce(text, F.lit(""))), F.lit(" "))


def grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the n-grams of framed texts and the number of the text each is from, block by block."""
    data, offsets = spans.text_bytes(texts)
    data = _letters[data]
    for at in range(0, len(data) - GRAM + 1, BLOCK):
        part = data[at:at + BLOCK + GRAM - 1].astype(np.uint64)
        n = len(part) - GRAM + 1
        keys = part[:n].copy()
        for k in range(1, GRAM):
            keys |= part[k:k + n] << np.uint64(8 * k)
        edges = np.clip(offsets - at, 0, n)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(edges))
        inside = np.arange(at, at + n) + GRAM <= offsets[text + 1]
        yield spans.mix(keys[inside]), text[inside]


@dataclass
class LanguageFilters:
    """``slots`` has a row of bits for each slot, one bit per language; ``usual`` is the language for texts that match none."""

    languages: list[str]
    usual: int
    slots: np.ndarray

    @staticmethod
    def _probes(hashes: np.ndarray) -> Iterator[np.ndarray]:
        for k in range(PROBES):
            yield (hashes >> np.uint64(SLOT_BITS * k)) & np.uint64((1 << SLOT_BITS) - 1)

    @classmethod
    def make(cls, rows: dict[str, int], hashes: np.ndarray, owners: list[str]) -> LanguageFilters:
        """Filters from labelled ``rows`` per language and its common n-grams (``hashes`` and the ``owners`` they are common in)."""
        languages = sorted(rows)
        slots = np.zeros((1 << SLOT_BITS, -(-len(languages) // 8)), np.uint8)
        number = {name: k for k, name in enumerate(languages)}
        bits = np.array([number[x] for x in owners], np.int64)
        for place in cls._probes(hashes):
            np.bitwise_or.at(slots, (place.astype(np.int64), bits >> 3), (1 << (bits & 7)).astype(np.uint8))
        return cls(languages, max(range(len(languages)), key=lambda k: rows[languages[k]]), slots)

    def _bit(self, masks: np.ndarray, language: int) -> np.ndarray:
        return (masks[:, language >> 3] >> np.uint8(language & 7)) & np.uint8(1)

    def shares(self, texts: pa.Array) -> np.ndarray:
        """The share of each text's n-grams that each language has, without those expected to match by chance."""
        total, found = np.zeros(len(texts)), np.zeros((len(texts), len(self.languages)))
        for hashes, text in grams(texts):
            first, *others = self._probes(hashes)
            masks = self.slots[first]
            for place in others:
                masks &= self.slots[place]
            total += np.bincount(text, minlength=len(texts))
            for k in range(len(self.languages)):
                found[:, k] += np.bincount(text, self._bit(masks, k), len(texts))
        chance = np.array([self._bit(self.slots, k).mean() ** PROBES for k in range(len(self.languages))])
        share = found / np.maximum(total, 1)[:, None]
        return np.clip((share - chance) / (1 - chance), 0, 1)


def learn(labelled: DataFrame, rows: int = LABELLED_ROWS) -> LanguageFilters | None:
    """Filters from ``labelled`` documents (doc_id, text, lang); None without any.

    Takes about ``rows`` documents of each language, chosen by a hash of doc_id. Their n-grams are counted in
    Spark; only the common ones, whose number is bounded, come to the driver.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    known = {row["lang"]: row["n"] for row in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not known:
        return None
    limit = F.create_map(*[F.lit(x) for name, n in known.items() for x in (name, min(1.0, rows / n))])
    chosen = labelled.where((F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)) < limit[F.col("lang")])

    def count(batches) -> Iterator[pa.RecordBatch]:
        for batch in spans.slices(batches, "text"):
            names, texts = np.unique(batch["lang"].to_pylist(), return_inverse=True)
            for hashes, text in grams(batch["text"]):
                for k, name in enumerate(names):
                    gram, n = np.unique(hashes[texts[text] == k], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(gram), pa.string()), pa.array(gram.view(np.int64)), pa.array(n)],
                                                     ["lang", "gram", "n"])

    counts = chosen.select("lang", framed(F.col("text")).alias("text")).mapInArrow(count, "lang string, gram long, n long")
    per_gram = counts.groupBy("gram", "lang").agg(F.sum("n").alias("n"))
    sizes = {row["lang"]: row["n"] for row in per_gram.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    if not sizes:
        return None
    size = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, float(n))])
    table = per_gram.where(F.col("n") >= COMMON * size[F.col("lang")]).select("gram", "lang").toPandas()
    return LanguageFilters.make(known, table["gram"].to_numpy().view(np.uint64), table["lang"].tolist())


def identify(docs: DataFrame, filters: LanguageFilters | None) -> DataFrame:
    """The language of each row of ``docs`` (doc_id, text): doc_id, ``language`` and ``score`` from 0 to 1.

    The score is the share of the text's n-grams that the language has. A text without a letter, null and empty ones among
    them, is ``und`` with score 0, and so is every text without filters. A text that matches no language gets the one with most
    labelled documents; of equal shares the first in the alphabet wins. Texts of any length are read as a whole,
    in blocks. Repeated rows are judged each; an empty table gives an empty one; other columns are ignored.
    """
    def judge(batches) -> Iterator[pa.RecordBatch]:
        for batch in spans.slices(batches, "text"):
            shares = filters.shares(batch["text"])
            best = shares.argmax(axis=1)
            score = shares[np.arange(len(best)), best]
            names = np.array(filters.languages, object)[np.where(score > 0, best, filters.usual)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["spoken"], pa.array(names, pa.string()), pa.array(score)],
                                             ["doc_id", "spoken", "language", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("spoken"), framed(F.col("text")).alias("text"))
    if filters is None:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"))
    judged = rows.mapInArrow(judge, "doc_id long, spoken boolean, language string, score double")
    return judged.select("doc_id", F.when(F.col("spoken"), F.col("language")).otherwise(UNKNOWN).alias("language"),
                         F.when(F.col("spoken"), F.col("score")).otherwise(0.0).alias("score"))
