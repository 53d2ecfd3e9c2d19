"""Language identification by character models with interpolated Kneser-Ney smoothing.

Each language has a model of its characters given the three before, fitted on a
bounded sample of labelled documents. All models lie in sorted arrays of n-gram
hashes, one per order, with a column per language. Every character of a text is
looked up by binary search, from the longest n-gram down, and the language with
the lowest cross-entropy per character wins. Texts that no model expects are
rejected: the limit of each language is calibrated on documents its model has
not seen, and is wider for short texts, whose mean cost varies more.

Defined results: null texts and texts without a letter are ``und``, with score 0,
and rejected. With no labelled document at all, every text is. Equal rows get
equal results. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.llm.learning import held_out, labelled_sample
from listing_analytics.llm.storage import read
from listing_analytics.llm.words import BASE, chunks, mix

ORDER = 4
DISCOUNT = 0.75
UNDETERMINED = "und"
#: Share of the sample that only calibrates.
CALIBRATION = 0.2
#: Bits per character that a text may lie above this quantile of the calibration
#: documents, so that a few noisy ones among them don't set the limit.
REJECT_QUANTILE = 0.95
REJECT_MARGIN = 1.0
#: Further bits for a text of one character; they fall with the root of its length.
SHORT_TEXT_BITS = 5.0
#: Most probable number of distinct characters, for ones never seen.
CHARACTERS = 65_536
CHUNK_BYTES = 1 << 19


def characters(text: str) -> np.ndarray:
    """The code points of ``text`` in lower case, with each run of anything but letters as one space."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    # ASCII apart from letters separates; characters beyond ASCII all count.
    space = (points < 97) | ((points > 122) & (points < 170))
    keep = ~(space & np.concatenate([[True], space[:-1]]))
    return np.where(space, np.uint64(32), points)[keep]


def n_grams(points: np.ndarray, order: int) -> np.ndarray:
    """The hash of the ``order`` characters that end at each place, from the first full one on."""
    size = max(0, len(points) - order + 1)
    total = np.zeros(size, np.uint64)
    for i in range(order):
        total = total * BASE + points[i : i + size] + np.uint64(1)
    return mix(total)


class LanguageModels:
    """Kneser-Ney models of several languages over shared n-gram arrays.

    For each order, ``grams[n]`` are sorted hashes of n-grams and ``costs[n]`` the
    bits of their last character in each language. Where an n-gram is unknown,
    ``contexts[n]`` and ``backoff[n]`` tell what falling back to n - 1 costs.
    """

    def __init__(self, texts: dict[str, list[str]], order: int = ORDER):
        self.languages, self.order = sorted(texts), order
        streams = [np.concatenate([characters(f" {x} ") for x in texts[k]]) for k in self.languages]
        self.grams, self.costs, self.contexts, self.backoff = {}, {}, {}, {}
        lower = None
        for n in range(1, order + 1):
            # Every n-gram with its context and the n-gram one shorter, in all languages.
            parts = []
            for k, points in enumerate(streams):
                grams = n_grams(points, n)
                hashes, first, counts = np.unique(grams, return_index=True, return_counts=True)
                if n < order:
                    # Continuation count: how many characters precede the n-gram.
                    longer, at = np.unique(n_grams(points, n + 1), return_index=True)
                    ends, counts = np.unique(grams[at + 1], return_counts=True)
                    known = np.searchsorted(ends, hashes).clip(max=max(0, len(ends) - 1))
                    counts = np.where(ends[known] == hashes, counts[known], 1)
                context = n_grams(points, n - 1)[first] if n > 1 else np.zeros(len(first), np.uint64)
                shorter = n_grams(points, n - 1)[first + 1] if n > 1 else context
                parts.append((hashes, context, shorter, np.full(len(hashes), k), counts))
            hashes, context, shorter, language, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
            self.grams[n], first, row = np.unique(hashes, return_index=True, return_inverse=True)
            self.contexts[n], of = np.unique(context[first], return_inverse=True)
            table = np.zeros((len(first), len(streams)))
            table[row, language] = counts
            total, kinds = np.zeros((2, len(self.contexts[n]), len(streams)))
            np.add.at(total, of, table)
            np.add.at(kinds, of, table > 0)
            rest = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            if n == 1:
                below = np.full(table.shape, 1 / CHARACTERS)
            else:
                below = lower[np.searchsorted(self.grams[n - 1], shorter[first])]
            lower = np.maximum(table - DISCOUNT, 0) / np.maximum(total[of], 1) + rest[of] * below
            self.costs[n], self.backoff[n] = -np.log2(lower).astype(np.float32), -np.log2(rest).astype(np.float32)
        self.limits, self.sharpness = np.full(len(streams), np.inf), 1.0

    def bits(self, points: np.ndarray) -> np.ndarray:
        """The cost of each character in each language, but for the first ones of the stream."""
        places = np.arange(self.order - 1, len(points))
        total = np.zeros((len(places), len(self.languages)), np.float32)
        open_places = np.arange(len(places))
        for n in range(self.order, 0, -1):
            if not len(open_places):
                break
            grams = n_grams(points, n)[places[open_places] - n + 1]
            at = np.searchsorted(self.grams[n], grams).clip(max=len(self.grams[n]) - 1)
            known = self.grams[n][at] == grams
            total[open_places[known]] += self.costs[n][at[known]]
            open_places = open_places[~known]
            if n > 1 and len(open_places):
                context = n_grams(points, n - 1)[places[open_places] - n + 1]
                at = np.searchsorted(self.contexts[n], context).clip(max=len(self.contexts[n]) - 1)
                known = self.contexts[n][at] == context
                total[open_places[known]] += self.backoff[n][at[known]]
        total[open_places] += np.float32(self.backoff[1][0] + np.log2(CHARACTERS))
        return total

    def entropies(self, texts: list[str]) -> np.ndarray:
        """Mean bits per character of each text in each language."""
        return self.measure(texts)[0]

    def measure(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Mean bits per character of each text in each language, and the bits its length excuses."""
        # Enough spaces that no n-gram spans two texts.
        parts = [np.concatenate([np.full(self.order - 1, 32, np.uint64), characters(f"{x} ")]) for x in texts]
        sizes = np.array([len(x) for x in parts])
        lengths = sizes - self.order + 1
        excused = SHORT_TEXT_BITS / np.sqrt(lengths)
        if len(parts) == 1:
            # One text may be very long, so its costs are summed in blocks.
            blocks = (parts[0][i : i + CHUNK_BYTES + self.order - 1] for i in range(0, lengths[0], CHUNK_BYTES))
            return sum(self.bits(x).sum(axis=0, dtype=np.float64) for x in blocks)[None, :] / lengths[0], excused
        bits = self.bits(np.concatenate(parts))
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        sums = np.add.reduceat(bits, starts, axis=0, dtype=np.float64)
        # The first places of the next text are its padding.
        sums[:-1] -= np.stack([bits[s - self.order + 1 : s].sum(axis=0) for s in starts[1:]])
        return sums / lengths[:, None], excused

    def calibrate(self, texts: dict[str, list[str]]) -> None:
        """Set each language's limit, and how sharply a lead in bits becomes a score."""
        rows = [(self.languages.index(k), x) for k, v in texts.items() for x in v]
        if not rows:
            return
        truth, (found, excused) = np.array([k for k, _ in rows]), self.measure([x for _, x in rows])
        for k in range(len(self.languages)):
            if (truth == k).any():
                self.limits[k] = np.quantile((found[:, k] - excused)[truth == k], REJECT_QUANTILE) + REJECT_MARGIN
        likelihood = {s: np.log(self.shares(found, s)[np.arange(len(rows)), truth] + 1e-9).sum() for s in (1, 2, 4, 8, 16, 32)}
        self.sharpness = max(likelihood, key=likelihood.get)

    def shares(self, entropies: np.ndarray, sharpness: float) -> np.ndarray:
        weights = np.exp2(sharpness * (entropies.min(axis=1, keepdims=True) - entropies))
        return weights / weights.sum(axis=1, keepdims=True)


def fit_languages(docs: DataFrame) -> LanguageModels | None:
    """Models of every value of lang, from a bounded sample outside the held-out documents."""
    sample = labelled_sample(docs, "lang")
    learn, check = {}, {}
    for lang, group in sample.groupby("label"):
        texts = [x for x in group["text"] if any(map(str.isalpha, x))]
        apart = int(len(texts) * CALIBRATION)
        if texts:
            check[lang], learn[lang] = texts[:apart], texts[apart:]
    if not learn:
        return None
    models = LanguageModels(learn)
    models.calibrate(check)
    return models


def identify_languages(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """``docs`` as a struct ``document``, with lang_pred, score and ``rejected``."""
    known = docs.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        models = known.value
        for texts in batches:
            out = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0, "rejected": True}, index=range(len(texts)))
            column = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
            start = 0
            for part in chunks([column], "text", CHUNK_BYTES) if models else []:
                rows = [(start + i, x) for i, x in enumerate(part.column(0).to_pylist()) if any(map(str.isalpha, x))]
                start += part.num_rows
                if not rows:
                    continue
                found, excused = models.measure([x for _, x in rows])
                best, at = found.argmin(axis=1), [i for i, _ in rows]
                lines = np.arange(len(rows))
                out.loc[at, "lang_pred"] = np.array(models.languages, object)[best]
                out.loc[at, "score"] = models.shares(found, models.sharpness)[lines, best]
                out.loc[at, "rejected"] = found[lines, best] - excused > models.limits[best]
            yield out

    found = identify(F.coalesce("text", F.lit("")))
    return docs.select(F.struct("*").alias("document"), found.alias("found")).select("document", "found.*")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without those whose language the models reject; all columns unchanged."""
    return identify_languages(docs, fit_languages(docs)).where("not rejected").select("document.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document of the folder."""
    docs = read(spark, folder, "documents")
    found = identify_languages(docs.select("doc_id", "text"), fit_languages(docs))
    doc_id = F.col("document.doc_id")
    return found.select(doc_id.alias("doc_id"), held_out(doc_id).alias("held_out"), "lang_pred", "score")
