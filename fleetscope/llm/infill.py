"""Fill-in-the-middle examples: a text cut in three, with its middle moved to the end behind marks.

Cuts are counted in code points, texts are stored as bytes. Most characters take one byte, so only the others
are indexed: where each one starts, and how many bytes too many it and those before it take. A binary search in that
list turns one kind of position into the other; between two such characters positions are a plain sum.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm import spans

#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
EXAMPLES = "doc_id long, n long, form string, output string"
RESTORED = "doc_id long, n long, form string, output string, text string, prefix_chars long, middle_chars long"


class Characters:
    """Positions in UTF-8 bytes as code points and the other way round."""

    def __init__(self, data: np.ndarray):
        self.starts = np.flatnonzero(data >= 0xC0)
        lead = data[self.starts]
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))])
        self.places = self.starts - self.excess[:-1]

    def to_bytes(self, chars: np.ndarray) -> np.ndarray:
        return chars + self.excess[np.searchsorted(self.places, chars)]

    def to_chars(self, places: np.ndarray) -> np.ndarray:
        """Code points before each byte position, which must be a character's first one or an end."""
        return places - self.excess[np.searchsorted(self.starts, places)]


def _draws(doc_ids: list, seed: int) -> np.ndarray:
    """Four 32-bit numbers for each document, the same on every run."""
    digests = [hashlib.sha256(f"{seed}:{'' if x is None else x}".encode()).digest()[:16] for x in doc_ids]
    return np.frombuffer(b"".join(digests), ">u4").reshape(-1, 4).astype(np.int64)


def infill_examples(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """One example per row of ``docs`` (doc_id, text): doc_id, ``n`` (code points), ``form`` and ``output``.

    Forms: ``psm`` is prefix, suffix, middle; ``spm`` is suffix, prefix, middle; ``plain`` is the text as it is. The latter
    takes ``plain_percent`` of the rows, and all that are empty, null or hold a mark. ``suffix_first_percent`` of the others are
    spm. Cuts and form depend on ``seed`` and doc_id only, so repeated rows give equal examples and rows without
    doc_id share their draws. A text of any length is cut as a whole; working on it takes some ten times
    its size. An empty table gives an empty one; other columns are ignored.
    """
    def cut(batches) -> Iterator[pa.RecordBatch]:
        for batch in spans.slices(batches, "text"):
            data, offsets = spans.text_bytes(batch["text"])
            chars = Characters(data)
            first = chars.to_chars(offsets)
            n = np.diff(first)
            one, two, style, order = _draws(batch["doc_id"].to_pylist(), seed).T
            one, two = one % (n + 1), two % (n + 1)
            opens = (chars.to_bytes(first[:-1] + np.minimum(one, two)) - offsets[:-1]).tolist()
            closes = (chars.to_bytes(first[:-1] + np.maximum(one, two)) - offsets[:-1]).tolist()
            plain = (n == 0) | (style % 100 >= 100 - plain_percent)
            suffix_first = order % 100 < suffix_first_percent
            forms, outputs, whole = [], [], data.tobytes()
            for row, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                text = whole[start:end]
                if plain[row] or PREFIX in text or SUFFIX in text or MIDDLE in text:
                    forms.append("plain")
                    outputs.append(text)
                    continue
                before, after = PREFIX + text[:opens[row]], SUFFIX + text[closes[row]:]
                forms.append("spm" if suffix_first[row] else "psm")
                outputs.append((after + before if suffix_first[row] else before + after) + MIDDLE + text[opens[row]:closes[row]])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n), pa.array(forms, pa.string()), pa.array(outputs, pa.binary()).cast(pa.string())],
                ["doc_id", "n", "form", "output"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, EXAMPLES)


def restore(examples: DataFrame) -> DataFrame:
    """Add to ``infill_examples`` the ``text`` put together again and the code points of its prefix and middle.

    Only form and output are read for that. Plain examples have neither prefix nor middle (null).
    """
    def join(batches) -> Iterator[pa.RecordBatch]:
        for batch in spans.slices(batches, "output"):
            data, offsets = spans.text_bytes(batch["output"])
            whole, texts, edges = data.tobytes(), [], []
            for form, start, end in zip(batch["form"].to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                if form == "plain":
                    texts.append(whole[start:end])
                    edges.append((start, start, start, start))
                    continue
                first, second = (SUFFIX, PREFIX) if form == "spm" else (PREFIX, SUFFIX)
                cut = whole.index(second, start + len(first), end)
                last = whole.index(MIDDLE, cut + len(second), end)
                parts = [(start + len(first), cut), (cut + len(second), last)]
                (a, b), (c, d) = parts[::-1] if form == "spm" else parts
                texts.append(whole[a:b] + whole[last + len(MIDDLE):end] + whole[c:d])
                edges.append((a, b, last + len(MIDDLE), end))
            chars = Characters(data).to_chars(np.array(edges, np.int64).reshape(-1, 4))
            plain = np.array([form == "plain" for form in batch["form"].to_pylist()], bool)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.binary()).cast(pa.string()),
                 pa.array(chars[:, 1] - chars[:, 0], mask=plain), pa.array(chars[:, 3] - chars[:, 2], mask=plain)],
                [*batch.schema.names, "text", "prefix_chars", "middle_chars"])

    return examples.select("doc_id", "n", "form", "output").mapInArrow(join, RESTORED)
