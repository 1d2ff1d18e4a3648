"""How two tokenizers cut the same texts, and which of their tokens belong together.

Tokens of both are laid over a text's bytes. Two tokens are linked where they
overlap. Corpus-wide counts of linked id pairs come from an inverted index: for
each pair, a compressed bitmap of the documents that hold it, in planes. Plane k has the
documents whose number of links for the pair has bit k set, so links are popcounts times
powers of two, and the union of the planes counts documents. The same postings then carry the
pairs' counts back to the documents.

Neither tokenizer joins bytes across the start of a word, a space after something
else. Each worker therefore aligns a word once and looks it up afterwards.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from signalmart.llm.token_counts import PATTERN
from signalmart.llm.words import flat_ranges, text_slices
from signalmart.session import shared_dir

#: Documents per bitmap: 2^12, so a full bitmap has 512 bytes.
CHUNK_BITS = 12
BITMAP_BYTES = (1 << CHUNK_BITS) // 8
B_BITS = 32
#: Words that a task holds before it writes their postings, and that a worker remembers.
HELD_WORDS = 2_000_000
REMEMBERED_WORDS = 500_000

WORDS_AT_ONCE = 2000
LONG_WORD = 1000

_WORD_START = re.compile(r"(?<=\S)(?= )")
_SPACE_AFTER_SPACE = re.compile(r"\s ")

INDEX = (
    "chunk long, pair long, plane int, size int, held binary, "
    "document int, id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
)


def _by_rank(byte_level_path: str) -> tiktoken.Encoding | None:
    """A faster encoder with the same result, if the file numbers its tokens in the order of their merges."""
    with open(byte_level_path) as file:
        model = json.load(file)["model"]
    vocabulary = model["vocab"]
    merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
    numbers = [vocabulary[token] for token in merged]
    alphabet = {token: i for token, i in vocabulary.items() if len(token) == 1}
    if numbers != sorted(numbers) or len(alphabet) != 256 or max(alphabet.values()) > 255:
        return None
    # Printable bytes stand for themselves, the other bytes for the characters from 256 on, in order.
    others = iter(range(256, 512))
    byte_of = {chr(b if 33 <= b < 127 or 161 <= b and b != 173 else next(others)): b for b in range(256)}
    ranks = {bytes(map(byte_of.__getitem__, token)): vocabulary[token] for token in [*alphabet, *merged]}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _spell(a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, tokens: np.ndarray) -> list[str]:
    """Each word's groups as text: a's ids, a bar, b's ids, and a semicolon between groups."""
    group, side = np.r_[a_group, b_group], np.r_[np.zeros(len(a), np.int8), np.ones(len(b), np.int8)]
    order = np.lexsort((side, group))
    group, side = group[order], side[order]
    starts = np.r_[0, np.cumsum(tokens)]
    mark = np.where(np.diff(group, prepend=-1) != 0, 2, np.diff(side, prepend=0) > 0)
    mark[starts[:-1]] = 3
    ids = pa.array(np.r_[a, b][order]).cast(pa.string())
    spelled = pc.binary_join_element_wise(pa.array([",", "|", ";", ""]).take(pa.array(mark)), ids, "")
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), spelled), "").to_pylist()


class WordAligner:
    """Numbers words and keeps, for each, the tokens of both tokenizers and their links.

    Words are written without the one space that begins each of them. New words are encoded many at a
    time, as one text, since their tokens are the same in any text.
    """

    def __init__(self, byte_level_path: str, piece_path: str):
        self.a = Tokenizer.from_file(byte_level_path)
        self.a.encode_special_tokens = True
        vocabulary = self.a.get_vocab()
        self.a_size = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.a_size[list(vocabulary.values())] = list(map(len, vocabulary))  # such entries have one character per byte
        self.quick_a = _by_rank(byte_level_path)
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.b_size = np.array(list(map(len, self.b_bytes)))
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes = np.zeros((0, 4), np.int64)
        self.pairs, self.times, self.ends = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64)
        self.learnt: list[tuple[np.ndarray, ...]] = []

    def look_up(self, texts: list[str]) -> list[list[int]]:
        """The numbers of each text's words; -1 for a word whose tokens' bytes are not its own."""
        words = [text.split(" ") if not _SPACE_AFTER_SPACE.search(" " + text) else [w[1:] for w in _WORD_START.split(" " + text)] for text in texts]
        new = list(set().union(*words).difference(self.number))
        # A word that ends in white space, as a text may, would run into the next one.
        single = [w for w in new if not w or w[-1].isspace() or len(w) > LONG_WORD]
        for word in single:
            self._learn([word])
        new = list(set(new).difference(single)) if single else new
        for i in range(0, len(new), WORDS_AT_ONCE):
            self._learn(new[i : i + WORDS_AT_ONCE])
        if self.learnt:
            pairs, times, links, sizes = map(np.concatenate, zip(*self.learnt))
            self.learnt = []
            self.pairs, self.times = np.concatenate([self.pairs, pairs]), np.concatenate([self.times, times])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(links)])
            self.sizes = np.concatenate([self.sizes, sizes])
        return [list(map(self.number.__getitem__, own)) for own in words]

    def _learn(self, words: list[str]) -> None:
        text = " " + " ".join(words)
        raw = text.encode()
        if self.quick_a is None or len(text) > LONG_WORD * len(words):
            a = np.array(self.a.encode(text, add_special_tokens=False).ids)
        else:
            a = self.quick_a.encode_to_numpy(text, disallowed_special=()).astype(np.int64)
        b = np.array(self.b.encode(text[1:]) if text != " " else [self.b.piece_to_id("▁")])
        a_ends, b_ends = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        if a_ends[-1] != len(raw) or b"".join([self.b_bytes[i] for i in b.tolist()]) != raw:
            if len(words) == 1:
                self.number[words[0]] = -1
            else:
                self._learn(words[: len(words) // 2])
                self._learn(words[len(words) // 2 :])
            return
        both = np.sort(np.r_[a_ends, b_ends])
        again = np.diff(both, append=-1) == 0
        ends, shared = both[~again], both[again]
        word_ends = np.cumsum([len(w.encode()) + 1 for w in words])
        counts = [np.diff(np.searchsorted(e, word_ends, "right"), prepend=0) for e in (a_ends, b_ends, shared, ends)]
        pair = a[np.searchsorted(a_ends, ends)] << B_BITS | b[np.searchsorted(b_ends, ends)]
        of = np.searchsorted(word_ends, ends)
        order = np.lexsort((pair, of))
        pair, of = pair[order], of[order]
        first = np.flatnonzero((np.diff(pair, prepend=-1) != 0) | (np.diff(of, prepend=-1) != 0))
        times = np.diff(np.append(first, len(pair)))
        self.learnt.append((pair[first], times, np.bincount(of[first], minlength=len(words)), np.stack(counts, axis=1)))
        self.number.update(zip(words, range(len(self.groups), len(self.groups) + len(words))))
        self.groups += _spell(a, b, np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends), counts[0] + counts[1])


@lru_cache(maxsize=1)
def word_aligner(byte_level_path: str, piece_path: str) -> WordAligner:
    """The aligner that a Python worker keeps from one task to the next."""
    return WordAligner(byte_level_path, piece_path)


def bitmaps(pair: np.ndarray, document: np.ndarray, times: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]]:
    """Planes of each pair as (pair, plane, number of documents, compressed set), from entries sorted by pair, then document.

    A set is a list of 16-bit document numbers or, where that is shorter, a bitmap.
    """
    for plane in range(int(times.max(initial=0)).bit_length()):
        chosen = times >> plane & 1 == 1
        own, held = pair[chosen], document[chosen]
        first = np.flatnonzero(np.diff(own, prepend=-1))
        size = np.diff(np.append(first, len(own)))
        for dense in (False, True):
            rows = np.flatnonzero((2 * size >= BITMAP_BYTES) == dense)
            if not len(rows):
                continue
            documents = held[flat_ranges(first[rows], size[rows])]
            if dense:
                bits = np.zeros((len(rows), BITMAP_BYTES * 8), bool)
                bits[np.repeat(np.arange(len(rows)), size[rows]), documents] = True
                data, length = np.packbits(bits), np.full(len(rows), BITMAP_BYTES)
            else:
                data, length = documents.astype("<u2"), 2 * size[rows]
            offsets = np.r_[0, np.cumsum(length)].astype(np.int32)
            sets = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
            yield own[first[rows]], np.full(len(rows), plane), size[rows], sets


def documents_of(sets: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The document numbers in compressed sets, and for each the row of its set."""
    rows, documents = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    raw = sets.to_pylist()
    length = np.fromiter(map(len, raw), np.int64, len(raw))
    short = np.flatnonzero(length != BITMAP_BYTES)
    rows.append(np.repeat(short, length[short] // 2))
    documents.append(np.frombuffer(b"".join(raw[i] for i in short), "<u2").astype(np.int64))
    full = np.flatnonzero(length == BITMAP_BYTES)
    if len(full):
        at, document = np.nonzero(np.unpackbits(np.frombuffer(b"".join(raw[i] for i in full), np.uint8)).reshape(len(full), -1))
        rows.append(full[at])
        documents.append(document)
    return np.concatenate(documents), np.concatenate(rows)


def _batch(n: int, **columns) -> pa.RecordBatch:
    """A batch of index rows; columns that are not given are null."""
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [f.strip().split() for f in INDEX.split(",")]
    arrays = [columns[name] if isinstance(columns.get(name), pa.Array) else pa.array(columns[name], kinds[kind]) if name in columns else pa.nulls(n, kinds[kind]) for name, kind in fields]
    return pa.RecordBatch.from_arrays(arrays, [name for name, _ in fields])


def index(docs: DataFrame, byte_level_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document, with its numbers of tokens, groups and links, and one per pair, plane and chunk of documents."""

    def postings(aligner: WordAligner, chunk: int, words: np.ndarray, at: np.ndarray) -> Iterator[pa.RecordBatch]:
        both, often = np.unique(at << 32 | words, return_counts=True)
        at, words = both >> 32, both & 0xFFFFFFFF
        size = aligner.ends[words + 1] - aligner.ends[words]
        flat = flat_ranges(aligner.ends[words], size)
        pair, at, often = aligner.pairs[flat], np.repeat(at, size), aligner.times[flat] * np.repeat(often, size)
        order = np.lexsort((at, pair))
        pair, at, often = pair[order], at[order], often[order]
        first = np.flatnonzero((np.diff(pair, prepend=-1) != 0) | (np.diff(at, prepend=-1) != 0))
        for own, plane, size, sets in bitmaps(pair[first], at[first], np.add.reduceat(often, first)):
            yield _batch(len(own), chunk=np.full(len(own), chunk), pair=own, plane=plane, size=size, held=sets)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = word_aligner(byte_level_path, piece_path)
        chunk, held, count = -1, [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            if count:
                yield from postings(aligner, chunk, *map(np.concatenate, zip(*held)))
            if len(aligner.groups) > REMEMBERED_WORDS:
                aligner.forget()

        for batch in batches:
            rows = batch["row"].to_numpy()
            cuts = np.flatnonzero(np.diff(rows >> CHUNK_BITS)) + 1
            for whole in (batch.slice(i, j - i) for i, j in zip([0, *cuts], [*cuts, len(rows)]) if j > i):
                for i, j, _, _ in text_slices(whole["text"]):
                    own = whole.slice(i, j - i)
                    row = own["row"].to_numpy()
                    if row[0] >> CHUNK_BITS != chunk or count > HELD_WORDS:
                        yield from flush()
                        chunk, held, count = int(row[0]) >> CHUNK_BITS, [], 0
                    at = row & (1 << CHUNK_BITS) - 1
                    texts = [t or "" for t in own["text"].to_pylist()]
                    words = [w if t and min(w) >= 0 else [] for t, w in zip(texts, aligner.look_up(texts))]
                    length = np.fromiter(map(len, words), np.int64, len(words))
                    flat = np.fromiter(chain.from_iterable(words), np.int64, int(length.sum()))
                    held.append((flat, np.repeat(at, length)))
                    count += len(flat)
                    sums = np.r_[np.zeros((1, 4), np.int64), np.cumsum(aligner.sizes[flat], axis=0)]
                    ends = np.cumsum(length)
                    sizes = dict(zip(("n_a", "n_b", "n_groups", "n_links"), (sums[ends] - sums[ends - length]).T))
                    digests = [hashlib.sha256(";".join([aligner.groups[i] for i in w]).encode()).hexdigest() if w else "" for w in words]
                    yield _batch(len(own), chunk=np.full(len(own), chunk), document=at, id=own["id"], **sizes, groups_sha256=digests)
        yield from flush()

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(build, INDEX)


def pair_counts(postings: DataFrame) -> DataFrame:
    """Links of each id pair in the whole corpus, and whether they are the most that the second tokenizer's id has with any."""
    counts = postings.where("pair IS NOT NULL").groupBy("pair").agg(F.sum(F.expr("shiftleft(cast(size AS long), plane)")).alias("links"))
    counts = counts.withColumn("b", F.col("pair").bitwiseAND((1 << B_BITS) - 1))
    most = counts.groupBy("b").agg(F.max("links").alias("most"))
    return counts.join(most, "b").select("pair", "links", (F.col("links") == F.col("most")).alias("best"))


def align(docs: DataFrame, byte_level_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Compare how a byte-level tokenizer (a) and a piece tokenizer (b) cut each text, with a space put before it.

    Returns the id; ``n_a`` and ``n_b`` tokens; ``n_groups``, the parts into which common token ends cut the
    text; ``n_links`` between overlapping tokens; ``n_best``, those whose id pair is the commonest
    in the corpus for its b id, ties included; ``count_sum``, the corpus-wide counts of the pairs summed over all links;
    and ``groups_sha256`` of all groups written as ``a1,a2|b1;a3|b2,b3``.

    A text that is null or empty, or that one of the tokenizers does not give back byte for byte, has no tokens: all
    numbers are 0 and the digest is empty. Rows that repeat an id are each aligned and counted.
    """
    shared_dir(docs.sparkSession)
    found = index(docs, byte_level_path, piece_path, id_col, text_col).checkpoint()
    postings = found.where("pair IS NOT NULL").select("chunk", "pair", "plane", "held")
    scored = postings.join(pair_counts(found), "pair").select(F.col("chunk").alias("of_chunk"), "plane", "held", "links", "best")

    def collect(own: pa.Table, given: pa.Table) -> pa.Table:
        n_best, total = np.zeros((2, 1 << CHUNK_BITS), np.int64)
        if given.num_rows:
            documents, rows = documents_of(given["held"].combine_chunks())
            times = 1 << given["plane"].to_numpy().astype(np.int64)
            np.add.at(total, documents, (times * given["links"].to_numpy())[rows])
            np.add.at(n_best, documents, (times * given["best"].to_numpy())[rows])
        at = own["document"].to_numpy()
        columns = own.select(["id", "n_a", "n_b", "n_groups", "n_links"])
        return columns.append_column("n_best", pa.array(n_best[at])).append_column("count_sum", pa.array(total[at])).append_column("groups_sha256", own["groups_sha256"])

    summaries = found.where("document IS NOT NULL").drop("pair", "plane", "size", "held")
    out = summaries.groupBy("chunk").cogroup(scored.groupBy("of_chunk")).applyInArrow(
        collect, "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    )
    return out.withColumnRenamed("id", id_col)
