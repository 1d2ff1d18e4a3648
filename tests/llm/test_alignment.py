"""Token alignment, against a plain walk over both tokenizers' output."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from signalmart.llm import alignment
from signalmart.llm.alignment import align, bitmaps, documents_of

#: Invented texts with odd spacing, signs, scripts and spelled-out special tokens.
TEXTS = [
    "The quick brown foxes jumped over unbelievably lazy dogs.", "The quick brown foxes jumped again and again and again", None, "",
    " ", "  ", "\n", "ends with one ", "ends with two  ", "  begins with two", "tab\tand\r\n lines \n\n more", "a<|endoftext|>b <s> </s> <0x41>",
    "x▁y is not given back", "ﬁ é é naïve 👩‍👩‍👧 数字 漢字　かな", "it's 12345 don't", "\x1c a\x1f b\x00c", "z" * 3000 + " " * 3000 + "b",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _walk(files, texts):
    """Every text's row by stepping through its tokens one by one."""
    a_model, b_model = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a_model.encode_special_tokens = True
    entry = {i: token for token, i in a_model.get_vocab().items()}
    rows, links = [], []
    for text in texts:
        raw = (" " + (text or "")).encode()
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        pieces = [b_model.id_to_piece(i) for i in b]
        pieces = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        links.append([])
        if not a or b"".join(pieces) != raw:
            rows.append((0, 0, 0, 0, ""))
            continue
        groups, i, j, first, a_end, b_end = [], 0, 0, (0, 0), len(entry[a[0]]), len(pieces[0])
        while i < len(a):
            links[-1].append((a[i], b[j]))
            step_a, step_b = a_end <= b_end, b_end <= a_end
            i, j = i + step_a, j + step_b
            if step_a and step_b:
                groups.append("|".join(",".join(map(str, ids)) for ids in (a[first[0] : i], b[first[1] : j])))
                first = i, j
            if i < len(a):
                a_end += len(entry[a[i]]) * step_a
                b_end += len(pieces[j]) * step_b
        rows.append((len(a), len(b), len(groups), len(links[-1]), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    count = Counter(pair for own in links for pair in own)
    most = {}
    for (_, b), n in count.items():
        most[b] = max(n, most.get(b, 0))
    return [(*r[:4], sum(count[p] == most[p[1]] for p in own), sum(count[p] for p in own), r[4]) for r, own in zip(rows, links)]


@pytest.mark.parametrize("held", [alignment.HELD_WORDS, 5])
def test_rows_equal_those_of_a_walk_over_the_tokens(spark, monkeypatch, files, held):
    monkeypatch.setattr(alignment, "HELD_WORDS", held)
    texts = TEXTS + ["common words of many documents"] * 700
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, chunk int, pair string")
    found = sorted(tuple(r) for r in align(docs.repartition(2), *files).collect())
    assert found == [(i, *row) for i, row in enumerate(_walk(files, texts))]


def test_no_documents_give_no_rows(spark, files):
    assert align(spark.createDataFrame([], "doc_id long, text string"), *files).collect() == []


def test_bitmaps_give_back_documents_and_counts():
    rng = np.random.default_rng(4)
    entries = {(int(p), int(d)): int(n) for p, d, n in zip(rng.integers(0, 9, 3000) ** 3, rng.integers(0, 4096, 3000), rng.integers(1, 9, 3000))}
    entries |= {(1, d): 5 for d in range(4096)} | {(2, d): 1 for d in range(256)}
    keys = sorted(entries)
    pair, document = np.array(keys).T
    found = Counter()
    for own, plane, size, sets in bitmaps(pair, document, np.array([entries[k] for k in keys])):
        documents, rows = documents_of(sets)
        assert np.bincount(rows, minlength=len(own)).tolist() == size.tolist()
        for d, r in zip(documents.tolist(), rows.tolist()):
            found[int(own[r]), d] += 1 << int(plane[r])
    assert found == entries
