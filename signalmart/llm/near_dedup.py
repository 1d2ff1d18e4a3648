"""Near duplicates by Order MinHash, verified by a banded alignment.

A text is the sequence of its runs of five words, each labelled with how often it
occurred before. A sketch takes the few runs with the smallest hash values and
keeps them in text order, so two texts share it only if they share these runs in
the same order: unlike a plain MinHash it notices moved passages.

1. Texts with equal words collapse to one representative.
2. Representatives that share a sketch form a bucket. Its member with the most
   company over all sketches leads, and every other member is compared with the
   leader. A group of a third of all texts mostly hangs together after this, at the
   cost of one comparison per text and sketch.
3. Where a bucket still has members of several classes, all of them are compared
   across classes, block by block. Shared runs are counted first, so only pairs that
   share enough are aligned, and a block reports only links that join two classes.
   Every pair that shares a sketch is thus either compared or already in one class.
4. A comparison aligns the two sequences within a band as wide as the wanted
   similarity allows. The similarity is aligned runs over all runs of both texts.
5. Classes are the connected components of similar pairs. Texts at the least
   similarity share about eight of the twenty sketches.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmart.llm import words as W
from signalmart.llm.components import components
from signalmart.llm.joins import join_groups
from signalmart.session import shared_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 20
RUNS_PER_SKETCH = 4
#: Runs that a block of a large bucket holds, in bytes.
BLOCK_BYTES = 1 << 21
_CHUNK = 1 << 16
_SALTS = W.mix(np.arange(1, 257, dtype=np.uint64))


def shingles(words: W.Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, labelled by occurrence, and where each text's runs begin."""
    runs = W.runs(words.hashes, size)
    text = words.text_of_word()[: len(runs)]
    whole = np.flatnonzero(np.arange(len(runs)) + size <= words.first[text + 1]) if len(runs) else np.zeros(0, np.int64)
    runs, text = runs[whole], text[whole]
    if len(runs):
        own = runs ^ W.mix(text.astype(np.uint64) + np.uint64(1))
        order = np.argsort(own, kind="stable")
        new = np.r_[True, np.diff(own[order]) != 0]
        begin = np.maximum.accumulate(np.where(new, np.arange(len(own)), 0))
        seen = np.empty(len(own), np.uint64)
        seen[order] = np.arange(len(own)) - begin
        runs = W.mix(runs + seen * np.uint64(0x9E3779B97F4A7C15))
    return runs, np.searchsorted(text, np.arange(len(words.first)))


def sketches(runs: np.ndarray, count: int = SKETCHES, kept: int = RUNS_PER_SKETCH) -> np.ndarray:
    """Order MinHash sketches of one text's runs."""
    salts = _SALTS[:count, None]
    kept = min(kept, len(runs))

    def smallest(at: np.ndarray) -> np.ndarray:
        values = (runs[at] ^ salts) * np.uint64(0xBF58476D1CE4E5B9)
        values ^= values >> np.uint64(32)
        best = np.argpartition(values, kept - 1, axis=1)[:, :kept] if values.shape[1] > kept else None
        return np.broadcast_to(at, values.shape) if best is None else np.take_along_axis(np.broadcast_to(at, values.shape), best, axis=1)

    chunks = [smallest(np.arange(a, min(a + _CHUNK, len(runs)))[None, :]) for a in range(0, len(runs), _CHUNK)]
    at = np.sort(chunks[0] if len(chunks) == 1 else smallest(np.concatenate(chunks, axis=1)), axis=1)
    out = salts[:, 0].copy()
    for i in range(at.shape[1]):
        out = W.mix(out * np.uint64(0x9E3779B97F4A7C15) + runs[at[:, i]])
    return out


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Aligned runs over all runs of two texts; 0 where it is surely under ``least``.

    Runs are unique within a text, so the best alignment is the longest increasing
    sequence of matched positions. Pairs off the band could only be part of an
    alignment that leaves too many runs unmatched.
    """
    total = len(a) + len(b)
    needed = least * total / (1 + least)
    _, at_a, at_b = np.intersect1d(a, b, return_indices=True)
    inside = np.abs(at_a - at_b) <= total - 2 * needed
    at = at_b[inside][np.argsort(at_a[inside])]
    if len(at) < needed - 1e-9:
        return 0.0
    length = len(at)
    if np.any(np.diff(at) < 0):
        tails: list[int] = []
        for x in at.tolist():
            i = bisect_left(tails, x)
            tails[i : i + 1] = [x]
        length = len(tails)
    return length / (total - length)


def _sketched(docs: DataFrame) -> DataFrame:
    """Per row: its id, a 128-bit digest of its words, and its sketches."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            for a, b, data, offsets in W.text_slices(batch["text"]):
                words = W.split(data, offsets, W.NOT_ALPHANUMERIC)
                runs, first = shingles(words)
                same = []
                for hashes in (words.hashes, W.mix(words.hashes ^ _SALTS[0])):
                    sums, inverse = W.prefix_sums(hashes)
                    same.append(W.signed(W.between(sums, inverse, words.first[:-1], words.first[1:])))
                empty = np.diff(words.first) == 0
                same[0][empty], same[1][empty] = 0, ids[a:b][empty]
                own = [W.signed(sketches(runs[lo:hi])) if hi > lo else None for lo, hi in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[a:b]), pa.array(same[0]), pa.array(same[1]), pa.array(own, pa.list_(pa.int64()))],
                    ["id", "same", "same2", "sketches"],
                )

    return docs.mapInArrow(sketch, "id long, same long, same2 long, sketches array<long>")


def _sequences(docs: DataFrame) -> DataFrame:
    """Per row: its id and the runs of its text, four bytes each."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in W.text_slices(batch["text"]):
                runs, first = shingles(W.split(data, offsets, W.NOT_ALPHANUMERIC))
                short = runs.astype(np.uint32)
                packed = [short[lo:hi].tobytes() for lo, hi in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays([batch["id"].slice(a, b - a), pa.array(packed, pa.binary())], ["id", "runs"])

    return docs.mapInArrow(pack, "id long, runs binary")


def _similar(pairs: DataFrame, sequences: DataFrame, least: float) -> DataFrame:
    """The (a, b) pairs whose texts align well enough."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [
                similarity(np.frombuffer(x.as_buffer(), np.uint32), np.frombuffer(y.as_buffer(), np.uint32), least) >= least
                for x, y in zip(batch["runs"], batch["other"])
            ]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    of_a = sequences.select(F.col("id").alias("a"), "runs")
    of_b = sequences.select(F.col("id").alias("b"), F.col("runs").alias("other"))
    return pairs.join(of_a, "a").join(of_b, "b").select("a", "b", "runs", "other").mapInArrow(align, "a long, b long")


def _links_between_classes(rows: pa.Table, least: float) -> pa.Table:
    """Links (a, b) that join the classes of some texts (id, label, runs) wherever two are similar enough."""
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    texts = [np.frombuffer(x.as_buffer(), np.uint32) for x in rows["runs"]]
    size = np.array([len(x) for x in texts])
    flat = np.concatenate(texts)
    order = np.argsort(flat, kind="stable")
    owner = np.repeat(np.arange(len(texts)), size)[order]
    keys, first, count = np.unique(flat[order], return_index=True, return_counts=True)
    names, group = np.unique(labels, return_inverse=True)
    largest = np.bincount(group).argmax()
    a, b = [], []
    for x in np.flatnonzero(group != largest):
        at = np.searchsorted(keys, texts[x])
        shared = np.bincount(owner[W.flat_ranges(first[at], count[at])], minlength=len(texts))
        enough = shared >= least * (size[x] + size) / (1 + least) - 1e-9
        for y in np.flatnonzero(enough & (group != group[x])):
            if group[x] != group[y] and similarity(texts[x], texts[y], least) >= least:
                a.append(ids[x])
                b.append(ids[y])
                group[group == group[y]] = group[x]
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _open_buckets(buckets: DataFrame, sequences: DataFrame) -> DataFrame:
    """Buckets with members of several classes, each set of members once: its largest class and how many blocks that and the rest fill."""
    rows = buckets.join(sequences.select("id", F.length("runs").alias("bytes")), "id")
    classes = rows.groupBy("bucket", "label").agg(
        F.sum("bytes").alias("bytes"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("members")
    )
    largest = F.max(F.struct("bytes", "label"))

    def blocks(size):
        return F.greatest(F.ceil(size / BLOCK_BYTES), F.lit(1)).cast("long")

    return (
        classes.groupBy("bucket")
        .agg(
            largest["label"].alias("largest"),
            blocks(largest["bytes"]).alias("inner"),
            blocks(F.sum("bytes") - largest["bytes"]).alias("outer"),
            F.sum("members").alias("members"),
            F.count(F.lit(1)).alias("classes"),
        )
        .where("classes > 1")
        .groupBy("members")
        .agg(F.min(F.struct("bucket", "largest", "inner", "outer")).alias("one"))
        .select("one.*")
    )


def _dealt(buckets: DataFrame, open_: DataFrame) -> DataFrame:
    """Deal the members of open buckets to pairs of blocks: (bucket, low, high, id, label).

    Texts outside the largest class fill the first blocks and meet every block. Those of the
    largest class need no comparison with each other, so they only travel to the first blocks.
    """
    outside = F.col("label") != F.col("largest")
    spread = F.xxhash64("id")
    block = F.when(outside, F.pmod(spread, F.col("outer"))).otherwise(F.col("outer") + F.pmod(spread, F.col("inner")))
    last = F.when(outside, F.col("outer") + F.col("inner") - 1).otherwise(F.col("outer") - 1)
    return (
        join_groups(buckets, open_, ["bucket"])
        .select("bucket", "id", "label", block.alias("block"), last.alias("last"))
        .withColumn("other", F.explode(F.filter(F.sequence(F.lit(0).cast("long"), "last"), lambda i: i != F.col("block"))))
        .select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "id", "label")
    )


def _across_classes(buckets: DataFrame, sequences: DataFrame, least: float) -> DataFrame:
    """Links between members of one bucket that are in different classes: (bucket, id, label) in, (a, b) out.

    A bucket is dealt into blocks of about ``BLOCK_BYTES`` and blocks meet in pairs, each in a group of
    its own, so no task holds a whole large bucket.
    """
    return (
        _dealt(buckets, _open_buckets(buckets, sequences))
        .join(sequences, "id")
        .groupBy("bucket", "low", "high")
        .applyInArrow(lambda rows: _links_between_classes(rows, least), "a long, b long")
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = SIMILARITY) -> DataFrame:
    """Put every row into its class of near-duplicate texts.

    Words are runs of letters and digits, without regard to case. Returns per row:
    the id, ``class_id`` (the smallest id of its class), ``class_size`` and ``kept``
    (whether the row is the one of its class that stays). Texts of fewer than five
    words are near duplicates only if all words are equal; texts without any word,
    null included, are each a class of their own. Rows that repeat both id and text are each
    returned, but only one of them is kept. Rows without an id are left out.
    """
    shared_dir(docs.sparkSession)
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.lower(F.col(text_col)).alias("text"))
    rows = _sketched(texts).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    words = ["same", "same2"]
    groups = rows.groupBy(*words).agg(F.min(F.struct("id", "row")).alias("one"), F.first("sketches").alias("sketches"))
    groups = groups.select(*words, F.col("one.id").alias("first"), F.col("one.row").alias("first_row"), "sketches")
    members = join_groups(rows.drop("sketches"), groups.drop("sketches"), words).select("id", "first", (F.col("row") == F.col("first_row")).alias("leads"))
    buckets = groups.select(F.col("first").alias("id"), F.explode("sketches").alias("bucket")).distinct()
    company = buckets.groupBy("bucket").count().where("count > 1")
    buckets = join_groups(buckets, company, ["bucket"]).checkpoint()
    weight = buckets.groupBy("id").agg(F.sum("count").alias("weight")).checkpoint()
    sequences = _sequences(texts.join(weight.select("id"), "id", "left_semi")).checkpoint()
    leaders = (
        buckets.join(weight, "id")
        .groupBy("bucket")
        .agg(F.max(F.struct("weight", (-F.col("id")).alias("id"))).alias("best"))
        .select("bucket", (-F.col("best.id")).alias("leader"))
    )
    pairs = join_groups(buckets, leaders, ["bucket"]).where("id != leader")
    pairs = pairs.select(F.greatest("id", "leader").alias("a"), F.least("id", "leader").alias("b")).distinct()
    links = _similar(pairs, sequences, least).checkpoint()
    labels = components(links).withColumnRenamed("node", "id")
    labelled = buckets.join(labels, "id", "left").select("bucket", "id", F.coalesce("label", "id").alias("label")).checkpoint()
    more = _across_classes(labelled, sequences, least).checkpoint()
    labels = components(links.unionByName(more)).select(F.col("node").alias("first"), "label")
    classes = members.join(labels, "first", "left").withColumn("class_id", F.coalesce("label", "first"))
    sizes = classes.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size"))
    return join_groups(classes, sizes, ["class_id"]).select(
        F.col("id").alias(id_col), "class_id", "class_size", (F.col("leads") & (F.col("first") == F.col("class_id"))).alias("kept")
    )
