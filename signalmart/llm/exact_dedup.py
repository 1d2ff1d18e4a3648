"""Exact duplicates found by exchanging compressed fingerprints instead of texts.

Every row gets a short fingerprint. A sender (at most ``SENDER_ROWS`` rows of one
partition) sorts its distinct fingerprints and sends each owner of a fingerprint
range its share as Golomb-Rice codes, about two bytes a fingerprint. An owner
answers each sender with one bit per fingerprint: seen elsewhere or not. Only the
rows marked by a bit, or repeated within their sender, are suspects. They are grouped
by the SHA-256 of all their bytes, and then their texts are shuffled and compared byte
by byte within each group.

A text copied into a third of all rows costs one fingerprint per sender. Its group is a
partial aggregate, and each task sends on one copy of its text for comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmart.llm.joins import join_groups
from signalmart.session import shared_dir

SENDER_ROWS_BITS = 20
FINGERPRINTS_PER_OWNER = 1 << 22
#: Fingerprints are drawn from this many values per row; chance suspects are about one in so many rows.
SPREAD = 1024

WHITE_SPACE = " \t\n\x0b\x0c\r"


def golomb_encode(values: np.ndarray) -> bytes:
    """Code ascending distinct non-negative integers by their gaps, with the Rice parameter of the mean gap."""
    gaps = np.diff(values, prepend=np.uint64(0)).astype(np.uint64)
    k = max(0, int(int(values[-1]) // len(values)).bit_length() - 1)
    unary = np.zeros(int((gaps >> np.uint64(k)).sum()) + len(gaps), np.uint8)
    unary[np.cumsum((gaps >> np.uint64(k)).astype(np.int64) + 1) - 1] = 1
    rest = ((gaps[:, None] >> np.arange(k, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
    head = np.array([len(values), k, len(unary)], np.int64).tobytes()
    return head + np.packbits(unary).tobytes() + np.packbits(rest.ravel()).tobytes()


def golomb_decode(code: bytes) -> np.ndarray:
    """The integers that ``golomb_encode`` coded."""
    n, k, bits = np.frombuffer(code, np.int64, 3).tolist()
    body = np.frombuffer(code, np.uint8, offset=24)
    cut = -(-bits // 8)
    ends = np.flatnonzero(np.unpackbits(body[:cut], count=bits))
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(k)
    if k:
        rest = np.unpackbits(body[cut:], count=n * k).reshape(n, k).astype(np.uint64)
        gaps += (rest << np.arange(k, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return np.cumsum(gaps, dtype=np.uint64)


def _suspects(rows: DataFrame, owners: int, width: int) -> DataFrame:
    """Add ``suspect`` to rows of (sender, fingerprint, ...): whether the fingerprint occurs in another row."""

    def message(sender: int, prints: list[np.ndarray]) -> pa.RecordBatch:
        values = np.unique(np.concatenate(prints)).astype(np.uint64)
        owner = (values // np.uint64(width)).astype(np.int64)
        begins = np.flatnonzero(np.diff(owner, prepend=-1))
        parts = np.split(values, begins[1:])
        codes = [golomb_encode(part - np.uint64(o * width)) for part, o in zip(parts, owner[begins].tolist())]
        return pa.RecordBatch.from_arrays(
            [pa.array(owner[begins]), pa.array([sender] * len(codes), pa.int64()), pa.array(codes, pa.binary())],
            ["owner", "sender", "code"],
        )

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, prints = -1, []
        for batch in batches:
            senders = batch["sender"].to_numpy()
            cuts = np.flatnonzero(np.diff(senders)) + 1
            for ids, part in zip(np.split(senders, cuts), np.split(batch["fingerprint"].to_numpy(), cuts)):
                if len(ids) and ids[0] != current:
                    if prints:
                        yield message(current, prints)
                    current, prints = int(ids[0]), []
                if len(ids):
                    prints.append(part)
        if prints:
            yield message(current, prints)

    def answer(received: pa.Table) -> pa.Table:
        values = [golomb_decode(code) for code in received["code"].to_pylist()]
        everything = np.concatenate(values)
        order = np.argsort(everything, kind="stable")
        same = np.diff(everything[order]) == 0
        seen = np.zeros(len(everything), bool)
        seen[order] = np.r_[same, False] | np.r_[False, same]
        bits = [np.packbits(x).tobytes() for x in np.split(seen, np.cumsum([len(v) for v in values])[:-1])]
        return pa.table(
            {"sender": received["sender"], "owner": received["owner"], "n": [len(v) for v in values], "bits": pa.array(bits, pa.binary())}
        )

    def mark(own: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("owner")
        seen = [np.unpackbits(np.frombuffer(b, np.uint8), count=n) for n, b in zip(answers["n"].to_pylist(), answers["bits"].to_pylist())]
        _, at, count = np.unique(own["fingerprint"].to_numpy(), return_inverse=True, return_counts=True)
        flags = (np.concatenate(seen).astype(bool) | (count > 1))[at]
        return own.select(["row", "id", "chars", "digest"]).append_column("suspect", pa.array(flags))

    answers = (
        rows.select("sender", "fingerprint")
        .mapInArrow(send, "owner long, sender long, code binary")
        .groupBy("owner")
        .applyInArrow(answer, "sender long, owner long, n long, bits binary")
    )
    return (
        rows.groupBy("sender")
        .cogroup(answers.groupBy("sender"))
        .applyInArrow(mark, "row long, id long, chars int, digest binary, suspect boolean")
    )


def _compared(texts: DataFrame, suspects: DataFrame) -> DataFrame:
    """Per digest of a suspect: whether all texts with it, from (digest, stripped) rows, are the same bytes.

    The smallest text equals the largest exactly if all are equal, and both are partial aggregates.
    The key is passed through a function that changes nothing, so that a hot text's copies are
    reduced where the join left them instead of being gathered in one task.
    """
    found = texts.join(suspects.select("digest").distinct(), "digest", "left_semi")
    return found.groupBy(F.concat("digest", F.lit(b"")).alias("digest")).agg((F.min("stripped") == F.max("stripped")).alias("equal"))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Say for every row which row of its group of equal texts stays.

    Texts are equal when the same characters are left after deleting ASCII white
    space; null counts as empty. The text with the most characters stays, then
    the smallest id. Returns one row per input row: the id, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` of the characters left. Rows that
    repeat both id and text are each returned and each counted, but only one of them is kept.
    Different texts with one SHA-256, which nobody has found yet, would stop the job.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    total = max(1, docs.count())
    owners = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // FINGERPRINTS_PER_OWNER))
    width = -(-total * SPREAD // owners)
    text = F.coalesce(F.col(text_col), F.lit(""))
    stripped = F.translate(text, WHITE_SPACE, "")
    digest = F.unhex(F.sha2(stripped, 256))
    rows = (
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).alias("id"),
            F.length(text).alias("chars"),
            digest.alias("digest"),
            F.shiftright(F.monotonically_increasing_id(), SENDER_ROWS_BITS).alias("sender"),
        )
        .withColumn("fingerprint", F.pmod(F.xxhash64("digest"), F.lit(owners * width)))
        .checkpoint()
    )
    marked = _suspects(rows, owners, width).checkpoint()
    suspects = marked.where("suspect")
    groups = suspects.groupBy("digest").agg(
        F.min(F.struct((-F.col("chars")).alias("order"), "id", "row")).alias("first"), F.count(F.lit(1)).alias("group_size")
    )
    same_bytes = _compared(docs.select(digest.alias("digest"), stripped.alias("stripped")), suspects)
    size = F.when(F.col("equal"), F.col("group_size")).otherwise(F.raise_error(F.lit("different texts share a SHA-256")))
    groups = groups.join(same_bytes, "digest").select("digest", "first", size.alias("group_size"))
    grouped = join_groups(suspects, groups, ["digest"]).select(
        "id", F.col("first.id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "digest"
    )
    alone = marked.where("NOT suspect").select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest")
    return grouped.unionByName(alone).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
