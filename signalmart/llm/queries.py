"""The corpus jobs: each takes (spark, source folder) and applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmart.llm.alignment import align
from signalmart.llm.exact_dedup import duplicate_groups
from signalmart.llm.grid_join import near_vectors
from signalmart.llm.language_id import fit, identify_language
from signalmart.llm.near_dedup import near_duplicates
from signalmart.llm.nearest import nearest
from signalmart.llm.packing import pack
from signalmart.llm.substring_dedup import remove_repeats
from signalmart.llm.token_counts import count_section_tokens
from signalmart.llm.url_filters import judge_urls
from signalmart.llm.warc import read_archive, write_archive
from signalmart.llm.whitening import whiten

#: Sites and sections with a standing decision: (host, path, verdict).
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

#: Wanted shares of all tokens by what the labels call a document.
DOMAIN_WEIGHTS = {"good": 0.8, "poor": 0.15, "toxic": 0.05}


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A vocabulary file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cut passages of 20 words and more that occur earlier in the corpus; digest what is left of each document."""
    out = remove_repeats(_table(spark, source_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "repeats")


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Name, for every document, the copy that stays of all texts equal but for white space."""
    return duplicate_groups(_table(spark, source_dir, "documents"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cut every document into training sequences of power-of-two length, without padding."""
    return pack(_table(spark, source_dir, "documents"), tokenizer("word_bpe_49k.json")).drop("ids")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every crawled page by the standing rules for its site and section."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, source_dir, "pages"), rules)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all crawled pages to seekable archives, read them back and list each record with its place."""
    return read_archive(write_archive(_table(spark, source_dir, "pages")))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one among all others."""
    vectors = _table(spark, source_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict every document's language; a fourth of the documents is held out from learning."""
    docs = _table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_language(docs, fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def section_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the tokens of every line of every document, from one encoding of the whole document."""
    return count_section_tokens(_table(spark, source_dir, "documents"), tokenizer("byte_bpe_50k.tiktoken"))


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Put every document into its class of near-duplicate texts."""
    return near_duplicates(_table(spark, source_dir, "documents"))


def labelled_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """The domain of each labelled document: toxic, or else good or poor by its quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return _table(spark, source_dir, "labels").select("doc_id", domain.alias("domain"))


def linked_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count every vector's near duplicates, at a cosine of 0.9 and more, and name the one of each component that stays."""
    return near_vectors(_table(spark, source_dir, "embeddings"))


def token_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare two tokenizers on every document, to carry token-level data from one vocabulary to the other."""
    return align(_table(spark, source_dir, "documents"), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 16 leading components of every vector, uncorrelated and scaled to variance one."""
    return whiten(_table(spark, source_dir, "embeddings"))
