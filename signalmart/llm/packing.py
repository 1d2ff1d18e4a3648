"""Packing by powers of two: no sequence ever crosses a document.

Each document's token ids are cut into pieces whose lengths are powers of two:
as many of the maximum as fit, then the binary digits of the rest, longest first.
Every piece is a sequence of its own without padding. Training batches are drawn
from sequences of one length, so ``length`` is also the bucket.

Token ids come from the vocabulary file given. White space separates tokens in
it, so a word has the same ids wherever it stands: each worker encodes a word once
and looks it up afterwards.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from signalmart.llm import words as W

MAX_LENGTH = 2048
END_OF_TEXT = 1
#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000
PROBES = 8


_ALPHANUMERIC = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
_SIGN = np.array([33 <= b < 127 and not chr(b).isalnum() and chr(b) != "'" for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


class WordEncoder:
    """Ids of whole texts, for a tokenizer that lower-cases and joins nothing across white space.

    Such a tokenizer also never joins ASCII letters or digits with the signs beside
    them, but for the apostrophe, so texts are looked up in these smaller units.
    Where a text may spell out a special token, units are whole words as written.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED_WORDS):
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.remembered = remembered
        self._forget()

    def _forget(self) -> None:
        self.slots = np.zeros(4 * self.remembered, np.int32)
        self.keys = np.zeros(1, np.uint64)
        self.at = np.zeros(1, np.int64)
        self.size = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Where each unit is remembered, or 0."""
        place = self.slots[hashes % np.uint64(len(self.slots))]
        place[self.keys[place] != hashes] = 0
        rest = np.flatnonzero(place == 0)
        for probe in range(1, PROBES):
            if not len(rest):
                break
            found = self.slots[(hashes[rest] >> np.uint64(7 * probe)) % np.uint64(len(self.slots))]
            found[self.keys[found] != hashes[rest]] = 0
            place[rest] = found
            rest = rest[found == 0]
        return place

    def _remember(self, hashes: np.ndarray, first: int) -> None:
        rest = np.arange(len(hashes))
        for probe in range(PROBES):
            slot = (hashes[rest] >> np.uint64(7 * probe)) % np.uint64(len(self.slots))
            free = self.slots[slot] == 0
            self.slots[slot[free]] = first + rest[free]
            rest = rest[self.slots[slot] != first + rest]
        if len(rest):
            self.slots = np.zeros(2 * len(self.slots), np.int32)
            self._remember(self.keys[1:], 1)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, texts: list[str], hashes: np.ndarray) -> None:
        """Encode new units: those of letters alone many at a time, told apart by their word ends."""
        size = np.zeros(len(texts), np.int64)
        coded: list[np.ndarray] = [np.zeros(0, np.int64)] * len(texts)
        single = [i for i, text in enumerate(texts) if not text.isalpha()]
        letters = [i for i, text in enumerate(texts) if text.isalpha()]
        for lo in range(0, len(letters), 1000):
            group = letters[lo : lo + 1000]
            ids = np.array(self._encode([" ".join(texts[i] for i in group)])[0])
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(group) and ends[-1] == len(ids):
                for i, part in zip(group, np.split(ids, ends[:-1])):
                    coded[i] = part
            else:
                single += group
        for lo in range(0, len(single), 1000):
            group = single[lo : lo + 1000]
            for i, ids in zip(group, self._encode([texts[i] for i in group])):
                coded[i] = np.array(ids, np.int64)
        size = np.fromiter(map(len, coded), np.int64, len(coded))
        at = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, *coded], dtype=self.ids.dtype, casting="unsafe")
        known = len(self.keys)
        self.keys = np.concatenate([self.keys, hashes])
        self.at, self.size = np.concatenate([self.at, at]), np.concatenate([self.size, size])
        self._remember(hashes, known)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some texts in a row, and the offset at which each text's ids begin."""
        joints = None
        if b"<|" not in data.tobytes():
            data = _LOWER[data]
            letter, sign = _ALPHANUMERIC[data], _SIGN[data]
            joints = np.zeros(len(data), bool)
            joints[1:] = letter[1:] & sign[:-1] | sign[1:] & letter[:-1]
        words = W.split(data, offsets, joints=joints)
        if len(self.keys) > self.remembered:
            self._forget()
        place = self._find(words.hashes)
        missing = np.flatnonzero(place == 0)
        if len(missing):
            hashes, first = np.unique(words.hashes[missing], return_index=True)
            new = missing[first]
            texts = [data[s:e].tobytes().decode("utf-8", "replace") for s, e in zip(words.starts[new], words.ends[new])]
            self._learn(texts, hashes)
            place[missing] = self._find(words.hashes[missing])
        size = self.size[place]
        ids = self.ids[W.flat_ranges(self.at[place], size)].astype(np.uint32) if len(size) else np.zeros(0, np.uint32)
        return ids, np.r_[0, np.cumsum(size)][words.first]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder that a Python worker keeps from one task to the next."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core, and each thread would keep memory of its own
    return WordEncoder(path)


def piece_lengths(tokens: int, longest: int = MAX_LENGTH) -> list[int]:
    """Powers of two that sum to ``tokens``, longest first, none over ``longest``."""
    whole, rest = divmod(tokens, longest)
    return [longest] * whole + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", longest: int = MAX_LENGTH
) -> DataFrame:
    """Cut every document into sequences of power-of-two length.

    Each document's ids end with an end-of-text id; a null or empty text has
    that id alone. Returns one row per piece: the id, ``start`` and ``length``
    within the document, the document's ``doc_tokens``, the piece's ``ids`` and
    their ``ids_crc32``, ``sequence_id``, and ``offset`` in it, which is always 0.
    """
    if longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        for batch in batches:
            for a, b, data, offsets in W.text_slices(batch["text"]):
                ids, first = encoder.encode(data, offsets)
                rows, start, length, total, pieces = [], [], [], [], []
                for d in range(b - a):
                    own = np.append(ids[first[d] : first[d + 1]], np.uint32(END_OF_TEXT))
                    at = 0
                    for n in piece_lengths(len(own), longest):
                        rows.append(a + d)
                        start.append(at)
                        length.append(n)
                        total.append(len(own))
                        pieces.append(own[at : at + n])
                        at += n
                flat = np.concatenate(pieces)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].take(pa.array(rows)),
                        pa.array(start, pa.int64()),
                        pa.array(length, pa.int64()),
                        pa.array([zlib.crc32(p.astype("<u4").tobytes()) for p in pieces], pa.int64()),
                        pa.array(total, pa.int64()),
                        pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(length)].astype(np.int32)), pa.array(flat.astype(np.int32))),
                    ],
                    ["id", "start", "length", "ids_crc32", "doc_tokens", "ids"],
                )

    out = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        cut, "id long, start long, length long, ids_crc32 long, doc_tokens long, ids array<int>"
    )
    return out.select(
        F.col("id").alias(id_col),
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
        "ids",
    )
