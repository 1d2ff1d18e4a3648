"""Inputs at the edge of what the corpus operators take: many languages, very long blanks, repeated rows, no rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from signalmart.llm import near_dedup, queries
from signalmart.llm.exact_dedup import duplicate_groups
from signalmart.llm.language_id import fit, identify_language
from signalmart.llm.near_dedup import near_duplicates
from signalmart.llm.token_counts import byte_encoder, count_section_tokens
from signalmart.llm.warc import read_archive, write_archive


def test_every_labelled_language_is_learnt_also_from_equal_texts(spark):
    # Made-up languages, each with words of its own letters; every third one has the same text in all its rows.
    def text(language, row):
        letters = chr(ord("a") + language % 26) + chr(ord("a") + language // 26 * 5) + "xyz"[language % 3]
        return " ".join(letters * (1 + (0 if language % 3 == 0 else (row + i) % 3)) for i in range(12))

    rows = [(i * 40 + r, text(i, r), f"q{i:02d}") for i in range(70) for r in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit(docs, per_language=6)
    known = {language for machines in model.languages.values() for language in machines.classes}
    assert known == {f"q{i:02d}" for i in range(70)}
    right = identify_language(docs, model).join(docs, "doc_id").where(F.col("lang") == F.col("lang_pred")).count()
    assert right > 0.9 * len(rows)


def test_five_million_blanks_are_counted(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoder, size = byte_encoder(path)
    for short in ("a" + " " * 60_000 + "b", " " * 60_000, "a" + "\n" * 60_000 + "b \n", "a" + " \t" * 30_000):
        assert encoder.encode(short).tolist() == encoder.cut.encode_ordinary(short)
    docs = spark.createDataFrame([(1, "one" + " " * 5_000_000 + "two\nthree")], "doc_id long, text string")
    first, second = count_section_tokens(docs, path).orderBy("section").collect()
    assert first["end"] == 5_000_007 and first["tokens"] > 2 and second["tokens"] == 1


def test_one_of_each_repeated_row_is_kept(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "ab"), (3, "c"), (3, "c")], "doc_id long, text string")
    rows = duplicate_groups(docs)
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"]) for r in rows.collect()) == [(1, 1, 3)] * 2 + [(2, 1, 3)] + [(3, 3, 2)] * 2
    assert sorted(r["doc_id"] for r in rows.where("kept").collect()) == [1, 3]


def test_one_near_duplicate_of_repeated_rows_is_kept(spark):
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(1, text), (1, text), (2, text + " more"), (3, None), (3, None), (None, text), (None, None)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r["doc_id"], r["class_id"], r["class_size"]) for r in found.collect()) == [(1, 1, 3)] * 2 + [(2, 1, 3)] + [(3, 3, 2)] * 2
    assert sorted(r["doc_id"] for r in found.where("kept").collect()) == [1, 3]


def test_only_texts_outside_the_largest_class_meet_every_block(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", 1000)
    members = spark.range(500).selectExpr("1L AS bucket", "id", "if(id = 7, 7L, 0L) AS label")
    sequences = spark.range(500).select("id", F.lit(b"x" * 100).alias("runs"))
    open_ = near_dedup._open_buckets(members, sequences)
    assert [tuple(r) for r in open_.collect()] == [(1, 0, 50, 1)]
    copies = {r["id"]: r["count"] for r in near_dedup._dealt(members, open_).groupBy("id").count().collect()}
    assert copies == {i: 50 if i == 7 else 1 for i in range(500)}


def test_every_two_texts_of_different_classes_meet(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", 1000)
    members = spark.range(60).selectExpr("1L AS bucket", "id", "id % 4 * int(id > 30) AS label")
    sequences = spark.range(60).select("id", F.lit(b"x" * 100).alias("runs"))
    blocks = {}
    for r in near_dedup._dealt(members, near_dedup._open_buckets(members, sequences)).collect():
        blocks.setdefault((r["low"], r["high"]), []).append((r["id"], r["label"]))
    met = {(a, b) for rows in blocks.values() for a, x in rows for b, y in rows if a < b and x != y}
    label = {r["id"]: r["label"] for r in members.collect()}
    assert met == {(a, b) for a in label for b in label if a < b and label[a] != label[b]}


def test_repeated_and_missing_page_ids_are_archived(spark):
    big = "<p>page</p>" * 200
    pages = [(1, "u", big), (1, "u", big), (2, "v", big), (2, "v", big), (None, "w", big), (None, None, None)]
    got = read_archive(write_archive(spark.createDataFrame(pages, "page_id long, url string, html string")))
    rows = sorted((r["page_id"] or 0, r["payload_bytes"], r["record_type"], r["refers_to"] or 0) for r in got.collect())
    whole = len(big)
    assert rows == [(0, 0, "response", 0), (0, whole, "response", 0), *[(1, whole, "revisit", 2)] * 2, *[(2, whole, "response", 0)] * 2]


def test_each_bundle_of_an_archive_is_read_by_a_task_of_its_own(spark, monkeypatch):
    pages = spark.range(6).select(F.col("id").alias("page_id"), F.lit("http://a.org/").alias("url"), F.lit("x").alias("html"))
    index = write_archive(pages.repartition(6))
    assert read_archive(index).rdd.getNumPartitions() == index.select("bundle").distinct().count() > 1


@pytest.fixture()
def folder(spark, small, scratch):
    """The corpus tables without a single row."""
    for name in ("documents", "labels", "embeddings", "pages"):
        spark.read.parquet(f"{small}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    return scratch
