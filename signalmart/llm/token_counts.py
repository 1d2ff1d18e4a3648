"""Token counts per section, from one encoding of the whole document.

Counting each section's text on its own gives wrong sums, since tokens form across
section borders. Here each document is encoded once. Every token's span is then
matched to the section that holds its first byte, so each token counts exactly
once and a document's sections sum to its length in tokens.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmart.llm import words as W

#: How texts are cut before byte pairs are merged; belongs to the vocabulary files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: White space as the pattern knows it, in runs that would take its matcher too deep.
_LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")


class ByteEncoder:
    """Encodes texts of any kind by a ranks file."""

    def __init__(self, ranks: dict[bytes, int]):
        self.cut = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.whole = tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """The text's ids. The pattern makes one unit of a run of white space, but for its last sign if more text follows."""
        parts, at = [], 0
        for run in _LONG_BLANK.finditer(text):
            end = run.end() - (run.end() < len(text))
            parts += [self.cut.encode_to_numpy(text[at : run.start()], disallowed_special=())]
            parts += [self.whole.encode_to_numpy(text[run.start() : end], disallowed_special=())]
            at = end
        return np.concatenate([*parts, self.cut.encode_to_numpy(text[at:], disallowed_special=())])


@lru_cache(maxsize=1)
def byte_encoder(ranks_path: str) -> tuple[ByteEncoder, np.ndarray]:
    """The encoder of a ranks file, and the number of bytes of each token."""
    with open(ranks_path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    size = np.zeros(max(ranks.values()) + 1, np.int64)
    size[list(ranks.values())] = list(map(len, ranks))
    return ByteEncoder(ranks), size


def count_section_tokens(
    docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", separator: str = "\n"
) -> DataFrame:
    """One row per section: the id, ``section`` from 0, its characters [``start``, ``end``), ``tokens`` and ``crossing``.

    A section runs up to and including a ``separator`` byte. A token belongs to the
    section of its first byte; ``crossing`` counts those of a section that end in a
    later one. A null or empty text is one empty section without tokens. Rows that
    repeat an id are counted each on their own.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, size = byte_encoder(ranks_path)
        names = ["id", "section", "start", "end", "tokens", "crossing"]
        for batch in batches:
            for a, b, data, offsets in W.text_slices(batch["text"]):
                rows, parts = [], []
                for d in range(b - a):
                    own = data[offsets[d] : offsets[d + 1]]
                    ends = np.flatnonzero(own == ord(separator)) + 1
                    ends = ends if len(ends) and ends[-1] == len(own) else np.append(ends, len(own))
                    token_ends = np.cumsum(size[encoder.encode(own.tobytes().decode())])
                    first = np.searchsorted(ends, np.r_[0, token_ends[:-1]][: len(token_ends)], "right")
                    crossing = first[token_ends > ends[np.minimum(first, len(ends) - 1)]]
                    chars = np.r_[0, np.cumsum((own & 0xC0) != 0x80)][np.r_[0, ends]]
                    n = len(ends)
                    rows.append(np.full(n, a + d))
                    parts.append(
                        (np.arange(n), chars[:-1], chars[1:], np.bincount(first, minlength=n), np.bincount(crossing, minlength=n))
                    )
                columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*parts)]
                yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(np.concatenate(rows))), *columns], names)

    out = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        count, "id long, section long, start long, end long, tokens long, crossing long"
    )
    return out.withColumnRenamed("id", id_col)
