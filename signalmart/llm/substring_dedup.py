"""Removal of long passages that already occur earlier in the corpus.

Seed and extend, without comparing documents pair by pair:

1. **Seeds.** Every window of ``min_words`` words picks its smallest run of
   ``seed_words`` words as its anchor (winnowing). Equal windows pick equal
   anchors, so a repeated passage always shares one. Anchors that occur once in
   the corpus are dropped after a count that is pre-aggregated in each task.
2. **Extension.** Around each repeated anchor, a document extends both ways to
   all windows that chose this anchor. Occurrences with the same extension form
   one group; all but the earliest repeat it. A passage in a third of all
   documents is thus one group with a partial minimum, never a set of pairs.
3. **Edges.** Where occurrences of an anchor extend differently (a passage ends,
   a word was changed), one occurrence of each extension is compared window by
   window.
4. Overlapping repeats of a document merge into its maximal repeats.

Earlier means a smaller id or, in one document, an earlier start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmart.llm import words as W
from signalmart.llm.joins import join_groups

MIN_WORDS = 20
SEED_WORDS = 6
#: Anchors only propose repeats, so 48 bits of their hashes are enough to shuffle.
SPARE_BITS = 16


def _anchors(words: W.Words, min_words: int, seed_words: int):
    """Runs of windows that share an anchor: (text, first window, number of windows, anchor hash, anchor position)."""
    seeds = W.runs(words.hashes, seed_words)
    best, at, width = seeds, np.arange(len(seeds)), 1
    wanted = min_words - seed_words + 1
    while width < wanted and len(best):
        step = min(width, wanted - width)
        later = best[step:] < best[: len(best) - step]
        at = np.where(later, at[step:], at[: len(at) - step])
        best = np.where(later, best[step:], best[: len(best) - step])
        width += step
    text = words.text_of_word()
    window = np.flatnonzero(np.arange(len(at)) + min_words <= words.first[text[: len(at)] + 1])
    if not len(window):
        none = np.zeros(0, np.int64)
        return none, none, none, np.zeros(0, np.uint64), none
    anchor = at[window]
    begins = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    count = np.diff(np.r_[begins, len(window)])
    return text[window[begins]], window[begins], count, seeds[anchor[begins]] >> np.uint64(SPARE_BITS), anchor[begins]


def _source(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Ids and texts; the same condition everywhere lets Spark shuffle the texts once for all joins."""
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")


def repeated_spans(docs: DataFrame, id_col: str, text_col: str, min_words: int, seed_words: int) -> DataFrame:
    """Per document with repeats: its id and ``spans``, an array of (start, n) runs of repeated windows."""
    source = _source(docs, id_col, text_col)

    def seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy(zero_copy_only=False)
            for a, b, data, offsets in W.text_slices(batch["text"]):
                text, _, _, anchor, _ = _anchors(W.split(data, offsets), min_words, seed_words)
                yield pa.RecordBatch.from_arrays([pa.array(ids[a:b][text]), pa.array(W.signed(anchor))], ["id", "seed"])

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "start", "n", "seed", "extension"]
        for batch in batches:
            ids = batch["id"].to_numpy(zero_copy_only=False)
            for a, b, data, offsets in W.text_slices(batch["text"]):
                words = W.split(data, offsets)
                text, start, count, anchor, at = _anchors(words, min_words, seed_words)
                known = batch["seeds"].slice(a, b - a)
                own = W.mix(np.arange(1, b - a + 1, dtype=np.uint64))
                listed = known.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                listed = listed ^ np.repeat(own, known.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                hit = np.isin(anchor ^ own[text], listed)
                text, start, count, anchor, at = text[hit], start[hit], count[hit], anchor[hit], at[hit]
                sums, inverse = W.prefix_sums(words.hashes)
                whole = W.between(sums, inverse, start, start + count + min_words - 1)
                extension = W.mix(whole ^ ((at - start) * 65536 + count).astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[a:b][text]),
                        pa.array((start - words.first[text]).astype(np.int32)),
                        pa.array(count.astype(np.int32)),
                        pa.array(W.signed(anchor)),
                        pa.array(W.signed(extension)),
                    ],
                    names,
                )

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy(zero_copy_only=False)
            for a, b, data, offsets in W.text_slices(batch["text"]):
                words = W.split(data, offsets)
                edges = batch["edges"].slice(a, b - a)
                text = np.repeat(np.arange(b - a), edges.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                start, count, seeds = (edges.flatten().field(x).to_numpy(zero_copy_only=False) for x in ("start", "n", "seed"))
                each = W.flat_ranges(start + words.first[text], count)
                text = np.repeat(text, count)
                hashes = W.between(*W.prefix_sums(words.hashes), each, each + min_words)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(seeds.astype(np.int32), count)),
                        pa.array(W.signed(hashes)),
                        pa.array(ids[a:b][text]),
                        pa.array((each - words.first[text]).astype(np.int32)),
                    ],
                    ["seed", "window", "id", "start"],
                )

    seeds = source.mapInArrow(seed, "id long, seed long")
    repeated = seeds.groupBy("seed").count().where("count > 1").select("seed")
    by_doc = join_groups(seeds, repeated, ["seed"]).groupBy("id").agg(F.collect_set("seed").alias("seeds"))
    found = source.join(by_doc, "id").mapInArrow(extend, "id long, start int, n int, seed long, extension long")
    # The joins below infer these conditions from their keys. With all of them stated here, every
    # use of the aggregate has the same plan, and Spark shuffles it once.
    found = found.where(
        "seed IS NOT NULL AND extension IS NOT NULL AND (seed ^ 0L) IS NOT NULL AND (extension ^ 0L) IS NOT NULL"
    )
    place = F.struct("id", "start")
    groups = found.groupBy("seed", "extension").agg(F.min(F.struct("id", "start", "n")).alias("origin"))
    whole = (
        join_groups(found, groups, ["seed", "extension"])
        .where(F.struct("id", "start", "n") != F.col("origin"))
        .select("id", "start", "n")
    )
    several = groups.groupBy("seed").agg(F.count("origin").alias("count")).where("count > 1").select("seed")
    differing = join_groups(groups, several, ["seed"]).select("origin.*", "seed")
    by_doc = differing.groupBy("id").agg(F.collect_list(F.struct("start", "n", "seed")).alias("edges"))
    edges = source.join(by_doc, "id").mapInArrow(windows, "seed int, window long, id long, start int")
    first = edges.groupBy("seed", "window").agg(F.min(place).alias("origin"), F.count(F.lit(1)).alias("copies"))
    single = (
        join_groups(edges, first.where("copies > 1").drop("copies"), ["seed", "window"])
        .where(place != F.col("origin"))
        .select("id", "start", F.lit(1).alias("n"))
    )
    return whole.unionByName(single).groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("spans"))


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS, seed_words: int = SEED_WORDS
) -> DataFrame:
    """Remove every word covered by a run of ``min_words`` words that also starts earlier in the corpus.

    Returns per row: the id, ``n_words``, ``n_removed``, ``repeats`` (maximal
    repeats as word ranges [start, end)) and ``kept_text`` (the words left,
    joined by one space). Words are runs of anything but ASCII white space. A
    null or empty text has no words and an empty ``kept_text``. Rows that share
    an id count as one place, so they do not remove each other. Rows without an id
    are left out.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "n_words", "n_removed", "repeats", "kept_text"]
        for batch in batches:
            for a, b, data, offsets in W.text_slices(batch["text"]):
                words = W.split(data, offsets)
                sizes = np.diff(words.first)
                raw = data.tobytes()
                removed, repeats, kept = [], [], []
                for d, spans in enumerate(batch["spans"].slice(a, b - a)):
                    lo, n = words.first[d], sizes[d]
                    cover = np.zeros(n + 1, np.int64)
                    if spans.is_valid:
                        pairs = spans.values
                        start = pairs.field("start").to_numpy(zero_copy_only=False)
                        end = start + pairs.field("n").to_numpy(zero_copy_only=False) + min_words - 1
                        inside = end <= n
                        np.add.at(cover, start[inside], 1)
                        np.add.at(cover, end[inside], -1)
                    gone = np.cumsum(cover)[:n] > 0
                    edge = np.flatnonzero(np.diff(np.r_[False, gone, False].astype(np.int8)))
                    removed.append(int(gone.sum()))
                    repeats.append([{"start": s, "end": e} for s, e in edge.reshape(-1, 2).tolist()])
                    left = lo + np.flatnonzero(~gone)
                    kept.append(b" ".join([raw[s:e] for s, e in zip(words.starts[left].tolist(), words.ends[left].tolist())]))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].slice(a, b - a),
                        pa.array(sizes.astype(np.int64)),
                        pa.array(removed, pa.int64()),
                        pa.array(repeats, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                        pa.array(kept, pa.binary()).cast(pa.string()),
                    ],
                    names,
                )

    source = _source(docs, id_col, text_col)
    out = source.join(repeated_spans(docs, id_col, text_col, min_words, seed_words), "id", "left").mapInArrow(
        cut, "id long, n_words long, n_removed long, repeats array<struct<start:int,end:int>>, kept_text string"
    )
    return out.withColumnRenamed("id", id_col)
