"""From raw documents to packed training sequences, one stage after the other.

Every stage works on all documents that the stage before it kept. Its result is
written to the shared folder and read again, so a lost executor never costs more
than the stage at hand.

Documents are told apart by ``doc_id``. Those without one go in the first stage. Rows
that share an id and their text become one in exact dedup; rows that share an id but not their text
stay or go together.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmart.llm.exact_dedup import duplicate_groups
from signalmart.llm.language_id import UNKNOWN, fit, identify_language
from signalmart.llm.mixing import domain_posteriors, draw, fit_domains, repeat_rates
from signalmart.llm.near_dedup import near_duplicates
from signalmart.llm.packing import pack
from signalmart.llm.queries import DOMAIN_WEIGHTS, labelled_domains, tokenizer
from signalmart.session import shared_dir, small_batches

#: Weights of the domains' tokens in the mixed corpus: those of good and poor text, and no toxic text.
WEIGHTS = DOMAIN_WEIGHTS | {"toxic": 0.0}


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is among ``ids``."""
    return docs.join(ids.select(F.col("doc_id").alias("_kept_id")), F.col("doc_id") == F.col("_kept_id"), "left_semi")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: null, or without a single letter. Documents without an id go too."""
    small_batches(spark)
    model = fit(docs)
    if model is None:  # no language to learn from, so none to tell apart
        return docs.where(F.col("doc_id").isNotNull() & F.col("text").rlike(r"\p{L}"))
    return _only(docs, identify_language(docs, model).where(F.col("lang_pred") != UNKNOWN))


def one_of_each_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, and one row of those that repeat an id and its text."""
    kept = _only(docs, duplicate_groups(docs).where("kept"))
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = kept.join(repeated, "doc_id", "left_anti")
    return once.unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(docs.columns)


def one_of_each_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    small_batches(spark)
    return _only(docs, near_duplicates(docs).where("kept"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, and fit how often to repeat others until expected tokens of good and poor text have their ``WEIGHTS``."""
    shared_dir(spark)
    small_batches(spark)
    model = fit_domains(spark.read.parquet(f"{sf_dir}/documents.parquet"), labelled_domains(spark, sf_dir), balanced=("toxic",))
    rows = domain_posteriors(docs, model, tokenizer("word_bpe_49k.json")).checkpoint()
    return draw(docs, repeat_rates(rows, model.domains, WEIGHTS))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut every document into sequences of power-of-two length."""
    small_batches(spark)
    return pack(docs, tokenizer("word_bpe_49k.json"))


STAGES = [
    ("language identification", known_language),
    ("exact dedup", one_of_each_text),
    ("near dedup", one_of_each_near_copy),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a source folder."""
    folder = f"{shared_dir(spark)}/pipeline-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
