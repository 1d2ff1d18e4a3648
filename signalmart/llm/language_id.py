"""Language identification in two steps: the family first, then the language within it.

Related languages share most letter sequences, so one flat classifier spends its
weights on telling families apart. Here linear support vector machines first choose
between families. Within the chosen family, one machine per pair of languages votes.
The features are the shares of all three-byte sequences of the whole lower-cased
text, with everything but letters as a space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmart.llm import words as W
from signalmart.session import shared_dir

BINS = 4096
#: Texts whose features are computed together. Each takes some 100 KB, however short it is.
SLICE_TEXTS = 64
SAMPLE_PER_LANGUAGE = 500
#: All languages together; with very many, each gets fewer texts.
SAMPLE = 20_000
LEAST_PER_LANGUAGE = 10
UNKNOWN = "und"

#: Families of languages by their codes. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "indo-aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "turkic": ["az", "kk", "ky", "tr", "uz"],
    "uralic": ["et", "fi", "hu"],
    "austronesian": ["id", "jv", "ms", "tl"],
}

_LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.int64)


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text, square roots of the shares of hashed three-byte sequences, and a constant."""
    n = len(offsets) - 1
    out = np.zeros((n, BINS + 1), np.float32)
    out[:, BINS] = 1
    if len(data) > 2:
        x = _LETTERS[data]
        bins = ((x[:-2] * 65599 + x[1:-1]) * 65599 + x[2:]) * 40503 % 1048573 % BINS
        text = np.repeat(np.arange(n), np.diff(offsets))
        whole = text[:-2] == text[2:]
        counts = np.bincount((text[:-2] * BINS + bins)[whole], minlength=n * BINS).reshape(n, BINS)
        out[:, :BINS] = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    return out


def feature_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (first row, row after the last, features) for slices of whole texts."""
    for a, b, data, offsets in W.text_slices(texts, max_texts=SLICE_TEXTS):
        yield a, b, features(data, offsets)


@dataclass(frozen=True)
class PairwiseMachines:
    """One linear support vector machine per pair of classes; they vote."""

    classes: tuple[str, ...]
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> PairwiseMachines:
        """Minimise the squared hinge loss of each pair by accelerated gradient steps.

        A machine is a weighted sum of its texts, so steps change these weights and need only the texts' inner products.
        """
        classes = tuple(sorted(set(y.tolist())))
        weights = np.zeros((len(classes) * (len(classes) - 1) // 2, x.shape[1]), np.float32)
        for i, (a, b) in enumerate(combinations(classes, 2)):
            own = np.isin(y, (a, b))
            sides, rows = np.where(y[own] == a, 1, -1).astype(np.float32), x[own]
            share = np.where(sides > 0, 0.5 / (sides > 0).sum(), 0.5 / (sides < 0).sum()).astype(np.float32)
            products = rows @ rows.T
            w = ahead = np.zeros(len(rows), np.float32)
            for step in range(steps):
                slack = np.maximum(0, 1 - sides * (products @ ahead))
                new = ahead - (penalty * ahead - 2 * slack * sides * share) / (4 + penalty)
                ahead, w = new + step / (step + 3) * (new - w), new
            weights[i] = w @ rows
        return cls(classes, weights)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class with most votes for each row, larger margins first, and a confidence from 0 to 1."""
        margins = x @ self.weights.T
        votes, least = np.zeros((len(x), len(self.classes))), np.full((len(x), len(self.classes)), np.inf)
        for i, (a, b) in enumerate(combinations(range(len(self.classes)), 2)):
            for c, margin in ((a, margins[:, i]), (b, -margins[:, i])):
                votes[:, c] += (margin > 0) + 1e-3 * np.tanh(margin)
                least[:, c] = np.minimum(least[:, c], margin)
        best = votes.argmax(axis=1)
        return best, 1 / (1 + np.exp(-3 * least[np.arange(len(x)), best]))


@dataclass(frozen=True)
class LanguageModel:
    """Machines that choose a family, and those of each family that choose a language."""

    families: PairwiseMachines
    languages: dict[str, PairwiseMachines]

    @classmethod
    def fit(cls, x: np.ndarray, languages: np.ndarray) -> LanguageModel:
        family_of = {language: family for family, members in FAMILIES.items() for language in members}
        family = np.array([family_of.get(language, language) for language in languages])
        within = {f: PairwiseMachines.fit(x[family == f], languages[family == f]) for f in set(family.tolist())}
        return cls(PairwiseMachines.fit(x, family), within)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, score = self.families.predict(x)
        names = np.full(len(x), UNKNOWN, object)
        for i in np.unique(family):
            own, machines = np.flatnonzero(family == i), self.languages[self.families.classes[i]]
            best, within = machines.predict(x[own])
            names[own] = np.array(machines.classes, object)[best]
            score[own] *= within
        return names, score


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Learn every labelled language, each from about ``per_language`` texts.

    All languages share a sample of ``SAMPLE`` texts, or of ``LEAST_PER_LANGUAGE`` each if that is more. Rows are chosen by a hash
    of text and place, so equal texts are not all in or all out, and a rerun on the same files learns the same model.
    Returns None if there is no labelled text.
    """
    shared_dir(labelled.sparkSession)
    rows = labelled.select(F.lower(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    counts = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    languages = counts.count()
    if not languages:
        return None
    per_language = min(per_language, max(LEAST_PER_LANGUAGE, SAMPLE // languages))
    share = counts.select("lang", (F.lit(per_language) / F.col("n")).alias("share"))
    placed = rows.withColumn("place", F.xxhash64("text", F.monotonically_increasing_id()))
    # One row per language, and the world has some thousands of them.
    chosen = placed.join(F.broadcast(share), "lang").where(F.pmod("place", F.lit(1 << 30)) < F.col("share") * (1 << 30))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, x in feature_slices(batch["text"]):
                rows = [row.tobytes() for row in x.astype(np.float16)]
                yield pa.RecordBatch.from_arrays([batch["lang"].slice(a, b - a), pa.array(rows, pa.binary())], ["lang", "x"])

    sample = chosen.mapInArrow(compute, "lang string, x binary").limit(2 * per_language * languages).toArrow()
    if not sample.num_rows:
        return None
    x = np.stack([np.frombuffer(v, np.float16) for v in sample["x"].to_pylist()]).astype(np.float32)
    return LanguageModel.fit(x, np.array(sample["lang"].to_pylist(), object))


def identify_language(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict each row's language from its whole text: the id, ``lang_pred`` and ``score`` from 0 to 1.

    Texts that are null or have no letter are ``und`` with score 0, and so is every
    text if the model could learn from none.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, x in feature_slices(batch["text"]):
                names, score = model.predict(x)
                blank = ~batch["letters"].slice(a, b - a).to_numpy(zero_copy_only=False)
                names[blank], score[blank] = UNKNOWN, 0
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(a, b - a), pa.array(names, pa.string()), pa.array(score.astype(float))],
                    ["id", "lang_pred", "score"],
                )

    if model is None:
        return docs.select(id_col, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("text"), letters.alias("letters"))
    return rows.mapInArrow(predict, "id long, lang_pred string, score double").withColumnRenamed("id", id_col)
