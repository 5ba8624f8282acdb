"""Token ids of texts, as the tokenizers library gives them.

The library spends most of its time on normalising and splitting text. A common kind of vocabulary lower-cases text
and drops white space, so it encodes each word on its own: a worker then encodes a word once, keeps its ids as bytes, and
joins the ids of a text from those of its words. Words of Latin-1 characters are split here and only their pieces go to the BPE
model; other words go through the whole library, and so do all texts under any other vocabulary.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
from tokenizers import Tokenizer

#: Words and pieces kept per worker (about 200 bytes each); further ones are encoded anew.
CACHED = 800_000
#: Characters split at a time, so that a long text doesn't make a long list.
PART_CHARS = 1 << 18

#: How the vocabularies that are split here normalise and split text.
NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: The same pattern over lower-case Latin-1: letters, single numbers, contractions, others.
_LETTERS, _NUMBERS = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff", "0-9\xb2\xb3\xb9\xbc-\xbe"
LATIN_PIECES = re.compile(f"[{_LETTERS}]+|[{_NUMBERS}]|'(?:s|t|re|ve|m|ll|d)|[^\t-\r \x85\xa0{_LETTERS}{_NUMBERS}]+")
BEYOND_LATIN = re.compile("[^\x00-\xff]")


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Pieces(dict):
    """Ids, as little-endian 32-bit numbers, of lower-case pieces."""

    def __init__(self, model):
        super().__init__()
        self.model = model
        self.letters = byte_letters()

    def __missing__(self, piece: str) -> bytes:
        shown = piece if piece.isascii() and piece.isprintable() else "".join(
            [self.letters[b] for b in piece.encode()])
        ids = b"".join([token.id.to_bytes(4, "little") for token in self.model.tokenize(shown)])
        if len(self) < CACHED:
            self[piece] = ids
        return ids


def splits_like_this_module(spec: dict) -> bool:
    """Whether a vocabulary (its parsed JSON) normalises and splits text in the way that ``LATIN_PIECES`` repeats."""
    split = {"type": "Split", "pattern": {"Regex": SPLIT_PATTERN}, "behavior": "Removed", "invert": True}
    steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [None, {}]
    return ((spec.get("normalizer") or {}).get("normalizers") == NORMALIZERS and steps[0] == split and len(steps) == 2
            and steps[1].get("type") == "ByteLevel" and not steps[1].get("add_prefix_space") and not steps[1].get("use_regex")
            and not any(token["normalized"] or token["lstrip"] or token["rstrip"] for token in spec["added_tokens"]))


class TextEncoder(dict):
    """Encodes texts with a vocabulary; as a dictionary it maps words without blanks to the bytes of their ids."""

    def __init__(self, vocabulary: str):
        """``vocabulary``: the JSON text of a tokenizers file."""
        super().__init__()
        spec = json.loads(vocabulary)
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.by_word = splits_like_this_module(spec)
        self.pieces = _Pieces(self.tokenizer.model)
        self.special = [token["content"] for token in spec["added_tokens"]]

    def _by_library(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if BEYOND_LATIN.search(word) or any([token in word for token in self.special]):
            ids = self._by_library(word)
        else:
            ids = b"".join([self.pieces[piece] for piece in LATIN_PIECES.findall(word.lower())])
        if len(self) < CACHED:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit numbers; null has none."""
        if not text:
            return b""
        if not self.by_word:
            return self._by_library(text)
        return b"".join([b"".join(map(self.__getitem__, part.replace("\n", " ").split(" "))) for part in _parts(text)])


def _parts(text: str) -> Iterator[str]:
    """Cut a text behind blanks into parts of about ``PART_CHARS`` characters."""
    at = 0
    while at < len(text):
        to = text.find(" ", at + PART_CHARS) + 1 or len(text)
        yield text[at:to]
        at = to


_encoders: dict[int, TextEncoder] = {}


def encoder(vocabulary: str) -> TextEncoder:
    """The worker's encoder for a vocabulary; it outlives tasks, and so do its cached words."""
    key = hash(vocabulary)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(vocabulary)
    return _encoders[key]


def read_vocabulary(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The JSON text of a vocabulary file, read on the driver and sent with the tasks (under 2 MB).

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encoded(texts, vocabulary: str, end_id: int) -> Iterator[np.ndarray]:
    """Ids of each text, followed by ``end_id``."""
    encode = encoder(vocabulary).encode
    end = np.array([end_id], "<u4").tobytes()
    for text in texts:
        yield np.frombuffer(encode(text) + end, "<u4")
