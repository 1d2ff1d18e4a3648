"""Stages of the corpus pipeline on small rows. The texts and probabilities are made up for the tests."""

from __future__ import annotations

import random
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from signalmart.llm.queries import tokenizer

DOMAINS = ("good", "poor", "toxic")


@pytest.fixture
def mix_stage(spark, small, monkeypatch):
    """Runs the mixing stage on given (id, tokens, probabilities); returns how often each id was drawn."""

    def run(rows):
        table = spark.createDataFrame(rows, "doc_id long, tokens long, posteriors array<double>").repartition(4)
        monkeypatch.setattr(corpus_pipeline, "fit_domains", lambda *_, **__: SimpleNamespace(domains=DOMAINS))
        monkeypatch.setattr(corpus_pipeline, "domain_posteriors", lambda *_: table)
        drawn = corpus_pipeline.mixed(spark, table.select("doc_id"), small).groupBy("doc_id").count().collect()
        return {r["doc_id"]: r["count"] for r in drawn}

    return run


@pytest.mark.parametrize("every", [100, 1000])
def test_rare_toxic_documents_all_go(mix_stage, every):
    rng, rows = np.random.default_rng(1), []
    for i in range(10_000):
        toxic = 0.9 if i % every == 0 else min(rng.beta(0.5, 12), 0.45)
        good = (1 - toxic) * (0.95 if i % 7 else 0.05)
        rows.append((i, int(rng.integers(50, 500)), [good, 1 - toxic - good, toxic]))
    assert set(mix_stage(rows)) == {i for i in range(10_000) if i % every}


@pytest.mark.parametrize("good_share", [0.02, 0.5, 0.98])
def test_good_and_poor_text_reach_their_weights_by_repeats(mix_stage, good_share):
    rng, rows = np.random.default_rng(3), []
    for i in range(10_000):
        good = rng.uniform(0.9, 0.98) if rng.random() < good_share else rng.uniform(0.01, 0.08)
        rows.append((i, int(rng.integers(50, 500)), [good, 0.99 - good, 0.01]))
    drawn = mix_stage(rows)
    assert len(drawn) == len(rows)
    tokens = [sum(n * drawn[i] * p[k] for i, n, p in rows) for k in (0, 1)]
    assert tokens[0] / sum(tokens) == pytest.approx(0.80 / 0.95, abs=0.01)


def test_documents_between_two_domains_count_for_both(mix_stage):
    rng, rows = np.random.default_rng(5), []
    for i in range(10_000):
        good = rng.uniform(0.3, 0.99)
        rows.append((i, int(rng.integers(50, 500)), [good, 0.99 - good, 0.01]))
    drawn = mix_stage(rows)
    assert len(drawn) == len(rows)
    tokens = [sum(n * drawn[i] * p[k] for i, n, p in rows) for k in (0, 1)]
    assert tokens[0] / sum(tokens) == pytest.approx(0.80 / 0.95, abs=0.01)


def test_a_domain_without_documents_leaves_the_others_as_they_are(mix_stage):
    assert mix_stage([(i, 10, [0.1, 0.8, 0.1]) for i in range(20)]) == dict.fromkeys(range(20), 1)
    assert mix_stage([(i, 10, [0.1, 0.1, 0.8]) for i in range(20)]) == {}


def test_texts_stay_where_no_language_is_labelled(spark, small):
    texts = ["some words", "Ünï", "中文", "12 + 3", "", None]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, small).collect()} == {0, 1, 2}


def test_repeated_rows_become_one_and_documents_without_an_id_go(spark, small):
    rows = [(1, "one text"), (1, "one text"), (2, "one text"), (3, "another text"), (3, "a third text"), (4, "the last"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang", F.lit("en")).repartition(3)
    named = corpus_pipeline.known_language(spark, docs, small)
    kept = corpus_pipeline.one_of_each_text(spark, named, small)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == [(1, "one text"), (3, "a third text"), (3, "another text"), (4, "the last")]


def test_all_stages_in_a_row(spark, small):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    encoder, pieces = Tokenizer.from_file(tokenizer("word_bpe_49k.json")), {}
    for r in corpus_pipeline.run(spark, small).collect():
        assert r["length"] == len(r["ids"]) and r["length"] & (r["length"] - 1) == 0
        pieces.setdefault(r["doc_id"], {})[r["start"]] = r["ids"]
    assert 0 < len(pieces) < len(docs)
    for doc_id, own in pieces.items():  # a document drawn more than once repeats its pieces
        assert sum((own[at] for at in sorted(own)), []) == encoder.encode(docs[doc_id], add_special_tokens=False).ids + [1]
    kept = ["".join(docs[doc_id].split()) for doc_id in pieces]
    assert len(set(kept)) == len(kept)
