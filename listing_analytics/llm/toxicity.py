"""Toxic spans and document scores by a linear-chain conditional random field.

Only documents have labels, so words are labelled first: a word in a toxic
document counts as toxic when it, or a prefix of it, is found in toxic documents
far more often than in others. The field then tags every word of a text as
toxic or clean, from the strength of that evidence and the tags beside it.
Forward-backward marginals give the toxic words, and their sum gives the
document's score, calibrated on the labelled documents.

Between words with evidence lie long runs without any. A run is one power of the
field's transition matrix, so the work follows the words with evidence, and the
marginals are those of the whole text.

Defined results: null texts and texts without a word get the score of a text
without evidence. Without labels of both kinds, every score is the share of toxic
labels, or 0. Documents with contradicting labels count as toxic. An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.llm.learning import held_out, labelled_elsewhere
from listing_analytics.llm.storage import read
from listing_analytics.llm.words import ALPHANUMERIC, chunks, gram_hashes, span_hashes, text_bytes, word_hashes, word_spans

#: Lengths in bytes of the prefixes that are evidence beside the whole word.
PREFIXES = (4, 5, 6, 7)
#: A word or prefix is evidence from these log-odds on, if they also lie this many
#: standard errors above 0, so that chance among many words is not taken for evidence.
LEAST_ODDS = 3.0
STANDARD_ERRORS = 2.5
#: A training text is a copy when this share of its word runs was in earlier ones.
COPY_WORDS = 4
COPY_SHARE = 0.3
SEEN_FLAGS = 1 << 26
#: Evidence is graded: grade g has log-odds of at least LEAST_ODDS + g - 1.
GRADES = 5
#: Runs of words without evidence whose matrices are kept for the next text.
KEPT_RUNS = 4096
#: Words per training sequence, steps of gradient ascent, and their size.
WINDOW = 64
STEPS = 60
STEP = 0.5
THRESHOLD = 0.3
#: Documents of either label in the training sample. Many clean ones are needed to
#: tell toxic words from rare ones.
SAMPLE_DOCS = 4000


def word_features(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word and its prefixes, a row per word, and the number of words before each text."""
    data, offsets = text_bytes(texts)
    starts, ends, before = word_spans(data, offsets, ALPHANUMERIC)
    columns = [span_hashes(data, starts, ends)]
    for n in PREFIXES:
        # A shorter word has no such prefix; a prefix is not the word of the same letters.
        columns.append(np.where(ends - starts > n, span_hashes(data, starts, np.minimum(starts + n, ends)) ^ np.uint64(n), 0))
    return np.stack(columns, axis=1), before


def without_copies(texts: list[str]) -> list[str]:
    """Texts that are mostly new: copies would make evidence of any word they share."""
    # One flag per hash value's lowest bits: little memory, and few flags shared by chance.
    seen, kept = np.zeros(SEEN_FLAGS, bool), []
    for text in texts:
        runs = gram_hashes(word_hashes(pa.array([text]))[0], COPY_WORDS) % np.uint64(SEEN_FLAGS)
        if not len(runs) or seen[runs].mean() < COPY_SHARE:
            kept.append(text)
        seen[runs] = True
    return kept


class ToxicityField:
    """The evidence of words and prefixes, and the field's and the score's parameters."""

    def __init__(self, toxic: list[str], clean: list[str]):
        toxic, clean = without_copies(toxic), without_copies(clean)
        self.features, self.grades = np.zeros(1, np.uint64), np.zeros(1, np.int64)
        self.emission, self.transition, self.start = np.zeros((GRADES + 1, 2)), np.zeros((2, 2)), np.zeros(2)
        self.runs: dict[int, np.ndarray] = {}
        self.calibration = (-30.0 if not toxic else 30.0 if not clean else 0.0, 0.0)
        if toxic and clean:
            self._learn_evidence(toxic, clean)
            self._fit_field(toxic, clean)
            self._calibrate(toxic, clean)

    def _learn_evidence(self, toxic: list[str], clean: list[str]) -> None:
        in_docs = []
        for texts in (toxic, clean):
            found = [np.zeros(0, np.uint64)]
            for text in texts:
                found.append(np.unique(word_features(pa.array([text]))[0]))
            in_docs.append(np.unique(np.concatenate(found), return_counts=True))
        (names, n_toxic), (others, n_clean) = in_docs
        at = np.searchsorted(others, names).clip(max=max(0, len(others) - 1))
        beside = np.where(others[at] == names, n_clean[at], 0) if len(others) else np.zeros(len(names))
        odds = np.log((n_toxic + 0.5) / (len(toxic) + 1)) - np.log((beside + 0.5) / (len(clean) + 1))
        error = np.sqrt(1 / (n_toxic + 0.5) + 1 / (beside + 0.5))
        strong = (odds >= np.maximum(LEAST_ODDS, STANDARD_ERRORS * error)) & (names != 0)
        if strong.any():
            self.features = names[strong]
            self.grades = np.clip(odds[strong] - LEAST_ODDS + 1, 1, GRADES).astype(np.int64)

    def evidence(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The grade of each word, 0 without evidence, and the number of words before each text."""
        features, before = word_features(texts)
        grades = np.zeros(len(features), np.int64)
        for column in features.T:
            at = np.searchsorted(self.features, column).clip(max=len(self.features) - 1)
            np.maximum(grades, np.where(self.features[at] == column, self.grades[at], 0), out=grades)
        return grades, before

    def _grades(self, texts: list[str]) -> list[np.ndarray]:
        """The grades of each text's words, in one byte each, found for a few texts at a time."""
        found = []
        for part in chunks([pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])], "text"):
            grades, before = self.evidence(part.column("text"))
            found += np.split(grades.astype(np.int8), before[1:-1])
        return found

    def _fit_field(self, toxic: list[str], clean: list[str]) -> None:
        """Raise the likelihood of the labelled words by gradient ascent, over windows of WINDOW words."""
        grades, tags = [], []
        for is_toxic, texts in ((1, toxic), (0, clean)):
            found = np.concatenate(self._grades(texts))
            found = found[: len(found) // WINDOW * WINDOW].reshape(-1, WINDOW)
            grades.append(found)
            tags.append(((found > 0) * is_toxic).astype(np.int8))
        grades, tags = np.concatenate(grades), np.concatenate(tags)
        # Nearly all windows are without evidence; they count as one row with their number.
        loud, quiet = grades.any(axis=1), np.zeros((1, WINDOW), np.int8)
        grades, tags = np.concatenate([grades[loud], quiet]), np.concatenate([tags[loud], quiet])
        n = np.append(np.ones(loud.sum()), max(1.0, (~loud).sum()))
        seen_emission, seen_transition = np.full((2, GRADES + 1, 2), 0.0)[0], np.zeros((2, 2))
        np.add.at(seen_emission, (grades, tags), np.repeat(n[:, None], WINDOW, 1))
        np.add.at(seen_transition, (tags[:, :-1], tags[:, 1:]), np.repeat(n[:, None], WINDOW - 1, 1))
        for _ in range(STEPS):
            step, emit = np.exp(self.transition), np.exp(self.emission)[grades]
            forward, backward = np.empty((2, len(n), WINDOW, 2))
            forward[:, 0], backward[:, -1] = emit[:, 0], 1.0
            for t in range(1, WINDOW):
                forward[:, t] = forward[:, t - 1] @ step * emit[:, t]
                forward[:, t] /= forward[:, t].sum(axis=1, keepdims=True)
                s = WINDOW - 1 - t
                backward[:, s] = (backward[:, s + 1] * emit[:, s + 1]) @ step.T
                backward[:, s] /= backward[:, s].sum(axis=1, keepdims=True)
            single = forward * backward
            single *= (n[:, None] / single.sum(axis=2))[:, :, None]
            pair = forward[:, :-1, :, None] * step * (emit * backward)[:, 1:, None, :]
            pair *= (n[:, None] / pair.sum(axis=(2, 3)))[:, :, None, None]
            expected = np.zeros((GRADES + 1, 2))
            np.add.at(expected, grades, single)
            # Each parameter moves by the log-ratio of seen and expected counts, with one pseudo-count.
            self.emission += STEP * np.log((seen_emission + 1) / (expected + 1))
            self.transition += STEP * np.log((seen_transition + 1) / (pair.sum(axis=(0, 1)) + 1))

    def marginals(self, grades: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of words with evidence in one text, and the chance that each is toxic."""
        at = np.flatnonzero(grades)
        if not len(at):
            return at, np.zeros(0)
        step, emit = np.exp(self.transition), np.exp(self.emission)
        gaps = (np.diff(at) - 1).tolist()
        forward, backward = np.empty((2, len(at), 2))
        forward[0] = (emit[0] @ self._run(int(at[0]) - 1) @ step if at[0] else np.ones(2)) * emit[grades[at[0]]]
        backward[-1] = self._run(len(grades) - 1 - int(at[-1])) @ np.ones(2)
        for i in range(1, len(at)):
            x = forward[i - 1] @ self._run(gaps[i - 1]) @ step * emit[grades[at[i]]]
            forward[i] = x / x.sum()
        for i in range(len(at) - 2, -1, -1):
            x = self._run(gaps[i]) @ step @ (emit[grades[at[i + 1]]] * backward[i + 1])
            backward[i] = x / x.sum()
        both = forward * backward
        return at, both[:, 1] / both.sum(axis=1)

    def _run(self, words: int) -> np.ndarray:
        """``words`` steps without evidence as one matrix, scaled to a sum of 1."""
        if words not in self.runs:
            quiet = np.exp(self.transition + self.emission[0])
            # Scaled to a largest eigenvalue of 1, its powers neither vanish nor overflow.
            power = np.linalg.matrix_power(quiet / np.abs(np.linalg.eigvals(quiet)).max(), words)
            if len(self.runs) >= KEPT_RUNS:
                self.runs.clear()
            self.runs[words] = power / power.sum()
        return self.runs[words]

    def _calibrate(self, toxic: list[str], clean: list[str]) -> None:
        """Fit the score to the labels, by logistic regression on the logarithm of the expected toxic words."""
        sums = []
        for texts in (toxic, clean):
            sums += [self.marginals(grades)[1].sum() for grades in self._grades(texts)]
        x = np.stack([np.ones(len(sums)), np.log1p(sums)], axis=1)
        y, weights = np.arange(len(sums)) < len(toxic), np.zeros(2)
        for _ in range(25):
            p = 1 / (1 + np.exp(-x @ weights))
            curve = x.T @ (x * (p * (1 - p))[:, None]) + np.eye(2) * 0.1
            weights += np.linalg.solve(curve, x.T @ (y - p) - 0.1 * weights)
        self.calibration = tuple(weights)

    def score(self, marginals: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-self.calibration[0] - self.calibration[1] * np.log1p(marginals.sum()))))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityField:
    """A field from a bounded sample of labelled documents outside the held-out ones."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = labelled_elsewhere(docs, known.withColumnRenamed("toxic", "label"), SAMPLE_DOCS)
    texts = {k: v["text"].tolist() for k, v in sample.groupby("label")}
    return ToxicityField(texts.get(1, []), texts.get(0, []))


def find_toxicity(docs: DataFrame, field: ToxicityField) -> DataFrame:
    """For each row of ``docs``: doc_id, score and toxic_words, the places of the toxic words."""
    known = docs.sparkSession.sparkContext.broadcast(field)

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = known.value
        for part in chunks(batches, "text"):
            grades, before = field.evidence(part.column("text"))
            scores, words = [], []
            for a, b in zip(before[:-1], before[1:], strict=True):
                at, chances = field.marginals(grades[a:b])
                scores.append(field.score(chances))
                words.append(at[chances >= 0.5])
            columns = [part.column("doc_id"), pa.array(scores, pa.float64()), pa.array(words, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "toxic_words"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(tag, "doc_id long, score double, toxic_words array<long>")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of the folder."""
    docs = read(spark, folder, "documents")
    found = find_toxicity(docs, fit_toxicity(docs, read(spark, folder, "labels")))
    return found.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "toxic_words"
    )
