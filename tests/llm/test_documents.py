"""Operators on documents against brute force, on small rows with odd ones among them.

The texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from signalmart.llm import near_dedup
from signalmart.llm import words as W
from signalmart.llm.components import components
from signalmart.llm.exact_dedup import duplicate_groups, golomb_decode, golomb_encode
from signalmart.llm.language_id import BINS, UNKNOWN, feature_slices, fit, identify_language
from signalmart.llm.near_dedup import near_duplicates, shingles, similarity
from signalmart.llm.packing import WordEncoder, pack, piece_lengths
from signalmart.llm.substring_dedup import remove_repeats
from signalmart.llm.token_counts import byte_encoder, count_section_tokens

WORD_BPE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
BYTE_RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


def _words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]


PASSAGE = _words(40, 0)
TEXTS = [
    " ".join(_words(30, 1) + PASSAGE + _words(30, 2)),
    " ".join(_words(25, 3) + PASSAGE + _words(9, 4)),
    "\n".join(PASSAGE[:19]),
    " ".join(PASSAGE[10:] + PASSAGE[10:]),
    "same " * 60,
    "",
    None,
    " \t\n ",
    "Été, größer – 中文字符! <|endoftext|> it's 12.5%",
    "été,größer–中文字符!<|endoftext|>it's12.5%",
    " ".join(_words(30, 1) + PASSAGE + _words(30, 2)),
    " ".join(_words(3000, 5)),
    "short text",
    "Short, text!",
]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with columns whose names the operators also use inside."""
    rows = [(i, t, "x", 1, 2.0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, seed int, start double")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def test_repeats_equal_a_scan_of_all_windows(docs, nothing):
    seen, expected = set(), {}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            gone |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        expected[i] = (len(words), len(gone), " ".join(w for at, w in enumerate(words) if at not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(docs).collect()}
    assert got == expected
    assert remove_repeats(nothing).count() == 0


def test_equal_texts_keep_the_longest(docs, nothing):
    groups: dict[str, list] = {}
    for i, text in enumerate(TEXTS):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    expected = {
        i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(text.encode()).hexdigest()) for text, g in groups.items() for _, i in g
    }
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in duplicate_groups(docs).collect()}
    assert got == expected
    assert duplicate_groups(nothing).count() == 0


@pytest.mark.parametrize("top", [1, 50, 10**6, 2**62])
def test_golomb_codes_round_trip(top):
    values = np.unique(np.random.default_rng(1).integers(0, top, 1000, dtype=np.uint64))
    assert np.array_equal(golomb_decode(golomb_encode(values)), values)


def test_packing_round_trip(docs, nothing):
    tokenizer = Tokenizer.from_file(WORD_BPE)
    pieces: dict[int, list] = {}
    for r in pack(docs, WORD_BPE).orderBy("start").collect():
        assert r.length & (r.length - 1) == 0 and r.length <= 2048 and r.offset == 0
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        assert r.start == len(pieces.setdefault(r.doc_id, []))
        pieces[r.doc_id] += r.ids
    for i, text in enumerate(TEXTS):
        assert pieces[i] == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    assert pack(nothing, WORD_BPE).count() == 0
    assert piece_lengths(2048 * 2 + 5) == [2048, 2048, 4, 1]


def test_language_features_of_many_short_texts_take_little_memory():
    texts, rows = pa.array([f"short text {i}" for i in range(3000)]), []
    tracemalloc.start()
    try:
        for a, b, x in feature_slices(texts):
            assert x.shape == (b - a, BINS + 1)
            rows += range(a, b)
        assert tracemalloc.get_traced_memory()[1] < 20 << 20
    finally:
        tracemalloc.stop()
    assert rows == list(range(3000))


def test_new_units_with_signs_are_encoded_in_small_groups(monkeypatch):
    encoder, sizes = WordEncoder(WORD_BPE), []
    encode = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: sizes.append(len(texts)) or encode(texts))
    text = " ".join(f"{i}" for i in range(5000))
    data = np.frombuffer(text.encode(), np.uint8)
    ids, first = encoder.encode(data, np.array([0, len(data)]))
    assert max(sizes) <= 1000
    assert ids.tolist() == Tokenizer.from_file(WORD_BPE).encode(text, add_special_tokens=False).ids and first.tolist() == [0, len(ids)]


def test_sections_sum_to_the_whole_encoding(docs, nothing):
    encoder, _ = byte_encoder(BYTE_RANKS)
    sums = {r[0]: (r[1], r[2]) for r in count_section_tokens(docs, BYTE_RANKS).groupBy("doc_id").agg({"tokens": "sum", "end": "max"}).collect()}
    for i, text in enumerate(TEXTS):
        assert sorted(sums[i]) == sorted((len(encoder.cut.encode_ordinary(text or "")), len(text or "")))
    assert count_section_tokens(nothing, BYTE_RANKS).count() == 0


def test_near_duplicates(spark, docs, nothing):
    base = _words(300, 9)
    near, far = list(base), list(base)
    near[100] = "changed"
    far[::10] = ["changed"] * 30
    more = [(100, " ".join(base)), (101, " ".join(near).upper()), (102, " ".join(far)), (103, " ".join(base[150:] + base[:150][::-1]))]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    got = {r.doc_id: r.class_id for r in near_duplicates(rows).collect()}
    assert {i for i, c in got.items() if c != i} == {10, 13, 101}
    assert got[101] == 100 and got[10] == 0 and got[13] == 12
    assert near_duplicates(nothing).count() == 0


def test_near_duplicate_classes_equal_those_of_all_pairs(spark, monkeypatch):
    """Variants of one text, most of them about as far apart as the least similarity, in one block and in many."""
    rng, base, rows = random.Random(5), _words(200, 6), []
    for i in range(150):
        text = list(base)
        for at in rng.sample(range(200), rng.randint(1, 7)):
            text[at] = f"edit{i}x{at}"
        rows.append((i, " ".join(text)))
    data = [text.encode() for _, text in rows]
    offsets = np.cumsum([0, *map(len, data)])
    runs, first = shingles(W.split(np.frombuffer(b"".join(data), np.uint8), offsets, W.NOT_ALPHANUMERIC))
    texts = [runs[a:b] for a, b in zip(first[:-1], first[1:])]
    expected = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if expected[a] != expected[b] and similarity(texts[a], texts[b]) >= 0.8:
                low, high = sorted((expected[a], expected[b]))
                expected = [low if c == high else c for c in expected]
    assert 1 < len(set(expected)) < len(rows)
    table = spark.createDataFrame(rows, "doc_id long, text string")
    for block_bytes in (near_dedup.BLOCK_BYTES, 20_000):
        monkeypatch.setattr(near_dedup, "BLOCK_BYTES", block_bytes)
        got = {r.doc_id: r.class_id for r in near_duplicates(table).collect()}
        assert [got[i] for i in range(len(rows))] == expected


def test_similarity_respects_order():
    a = np.arange(100, dtype=np.uint32)
    assert similarity(a, a) == 1.0
    assert similarity(a, a[5:]) == 0.95
    assert similarity(a, a[::-1].copy()) < 0.8


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 150)] + [(200, 201), (201, 200), (200, 200)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert {got[i] for i in range(21)} == {0} and {got[i] for i in range(100, 150)} == {100} and got[201] == 200


def test_held_out_languages(spark, docs, medium):
    table = spark.read.parquet(f"{medium}/documents.parquet")
    model = fit(table.where("doc_id % 4 != 2"), per_language=100)
    got = identify_language(table.where("doc_id % 4 = 2"), model).join(table, "doc_id").selectExpr("avg(int(lang = lang_pred))").first()[0]
    assert got >= 0.95
    odd = {r.doc_id: (r.lang_pred, r.score) for r in identify_language(docs, model).collect()}
    assert len(odd) == len(TEXTS) and odd[5] == odd[6] == odd[7] == (UNKNOWN, 0.0)
    assert fit(table.limit(0)) is None
