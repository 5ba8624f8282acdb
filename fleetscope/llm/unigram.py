"""Token counts under a unigram model, by dynamic programming over a trie of words.

The best segmentation of a word has the highest sum of piece scores. Scores of prefixes don't
depend on what follows, so distinct words are taken in sorted order, which walks their trie depth first:
each word continues from the prefix it shares with the one before, and only new characters are scored.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.spans import slices

#: Marks the start of a word in the vocabulary.
WORD_START = "▁"
#: Words whose counts a task keeps (about 100 bytes each) before it starts over.
KEPT_WORDS = 500_000


def read_pieces(path: str) -> dict[str, float]:
    """Pieces of a sentencepiece file with unigram log probabilities.

    The file orders its pieces by frequency but has no probabilities, so these follow Zipf's law:
    in proportion to 1 / (rank + 1). Control and byte pieces are left out.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.get_piece_size()) if not (
        model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    # Merged pieces have scores from 0 down; single characters follow them.
    ranked = sorted(plain, key=lambda i: (-model.get_score(i), i))
    return {model.id_to_piece(i): -math.log(rank + 1) for rank, i in enumerate(ranked)}


def count_tokens(words: Iterable[str], pieces: dict[str, float]) -> Iterator[tuple[str, int]]:
    """Tokens of each of ``words``, which must be sorted. Of equal sums, the one with fewer tokens counts.

    A character in no piece is one token for each byte of its UTF-8 form.
    """
    longest = max(map(len, pieces), default=1)
    missing = min(pieces.values(), default=0.0) - 10
    before, best = "", [(0.0, 0)]  # of each prefix: score, and tokens as a negative number
    for word in words:
        text = WORD_START + word
        shared = 0
        for a, b in zip(text, before):
            if a != b:
                break
            shared += 1
        del best[shared + 1:]
        for end in range(shared + 1, len(text) + 1):
            top = None
            for start in range(max(0, end - longest), end):
                score = pieces.get(text[start:end])
                if score is not None:
                    way = (best[start][0] + score, best[start][1] - 1)
                    if top is None or way > top:
                        top = way
            if top is None:
                size = len(text[end - 1].encode())
                top = (best[end - 1][0] + missing * size, best[end - 1][1] - size)
            best.append(top)
        before = text
        yield word, -best[-1][1]


def token_counts(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """Words (split at ASCII white space) and unigram tokens of each row of ``docs`` (doc_id, text).

    Null and empty texts have none. Repeated rows are counted each; a text of any length is counted as a whole; an empty table
    gives an empty one; other columns are ignored.
    """
    def count(batches) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        for batch in slices(batches, "text"):
            texts = [text.split() for text in batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()]
            new = set().union(*texts).difference(known)
            if len(known) + len(new) > KEPT_WORDS:
                known, new = {}, set().union(*texts)
            known.update((word.encode(), n) for word, n in count_tokens(sorted(map(bytes.decode, new)), pieces))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(list(map(len, texts)), pa.int64()),
                 pa.array([sum(map(known.__getitem__, words)) for words in texts], pa.int64())], ["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long")
