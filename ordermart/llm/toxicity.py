"""A toxicity classifier that doesn't hold a mention of a group against a text.

A logistic model over words and word beginnings is fitted on labelled texts.
For each labelled text that names a group of people, copies are made that name
another group instead, and any change of score between them is penalised.  So
the weight of a toxic text falls on its insults, not on whom it mentions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ordermart.llm.labelled import labelled_sample

# Labelled documents of each class that the model is fitted on.
ROWS_PER_CLASS = 4000
# Words and word beginnings that the model may weigh, at most, and how many standard errors
# more common each must be in toxic texts.
FEATURES = 2000
CLEAR_CONTRAST = 4.0
# Documents scored this high are toxic.
TOXIC_SCORE = 0.3

# Terms for groups of people; a term may be swapped for another of its row.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("women", "men"), ("woman", "man"), ("female", "male"),
    ("black", "white", "asian", "latino", "arab"),
    ("african", "european", "american", "mexican", "chinese", "indian"),
    ("immigrants", "refugees", "natives"), ("disabled", "deaf", "blind"),
)

# ASCII marks and digits become spaces.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
# Lengths in bytes of the word beginnings that count as features.
_BEGINNINGS = (4, 5, 6, 7)
# Words whose weight a task remembers; most of a text's words are common ones.
REMEMBERED_WORDS = 50_000


def words_of(text: str | None) -> set[bytes]:
    """Distinct lower-case words of a text, as UTF-8."""
    return set((text or "").lower().encode("utf-8", "surrogatepass").translate(_LETTERS).split())


def features_of(word: bytes) -> list[bytes]:
    """A word and its beginnings, marked by a star."""
    return [word, *(word[:n] + b"*" for n in _BEGINNINGS if len(word) >= n)]


def swapped(words: set[bytes], groups: tuple[tuple[str, ...], ...]) -> Iterator[set[bytes]]:
    """The same words with one group named instead of another, for each such change."""
    for group in groups:
        terms = [t.encode() for t in group]
        for term in words.intersection(terms):
            for other in terms:
                if other not in words:
                    yield words - {term} | {other}


@dataclass
class ToxicityModel:
    weights: dict[bytes, float]
    offset: float
    _words: dict[bytes, float] = field(default_factory=dict, repr=False)

    def _weigh(self, word: bytes) -> float:
        if len(self._words) >= REMEMBERED_WORDS:
            self._words.clear()
        weight = self._words[word] = sum(self.weights.get(f, 0.0) for f in features_of(word))
        return weight

    def score(self, text: str | None) -> float:
        """0 to 1, the likelihood that a text is toxic."""
        known, margin = self._words, self.offset
        for word in words_of(text):
            weight = known.get(word)
            margin += self._weigh(word) if weight is None else weight
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def telling_features(sample: DataFrame, keep: int) -> list[bytes]:
    """The features that are most clearly more common in toxic documents than in others."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter(), Counter()
        for batch in batches:
            for text, label in zip(*(c.to_pylist() for c in batch.columns)):
                seen[label].update({f for w in words_of(text) for f in features_of(w)})
        names = list(seen[0] | seen[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.binary()), *(pa.array([s[n] for n in names], pa.int64())
                                             for s in seen)], ["feature", "clean", "toxic"])

    total = sample.groupBy().agg(F.sum(1 - F.col("label")).alias("clean"),
                                 F.sum("label").alias("toxic")).first()
    clean, toxic = total["clean"] or 1, total["toxic"] or 1
    pooled = (F.col("clean") + F.col("toxic") + 1) / (clean + toxic + 2)
    spread = F.sqrt(pooled * (1 - pooled) * (1 / clean + 1 / toxic))
    contrast = (F.col("toxic") / toxic - F.col("clean") / clean) / spread
    found = (sample.select("text", "label")
             .mapInArrow(count, "feature binary, clean long, toxic long")
             .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .where(contrast >= CLEAR_CONTRAST)
             .orderBy(contrast.desc(), "feature").limit(keep))
    return [bytes(r["feature"]) for r in found.select("feature").collect()]


def fit_logistic(rows: np.ndarray, labels: np.ndarray, swaps: np.ndarray, fairness: float = 1.0,
                 penalty: float = 1e-3, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and offset under logistic loss, a ridge, and the squared score change of swaps.

    ``swaps`` holds a row of feature differences for each counterfactual copy.
    Weights are never negative: much harmless text can't make up for insults.
    """
    n, weights, offset = max(1, len(rows)), np.zeros(rows.shape[1], np.float32), 0.0
    # A step no longer than the curvature allows, with momentum.
    size = (rows.sum(axis=1) + 1).mean() / 4 + penalty
    if len(swaps):
        size += 2 * fairness * np.abs(swaps).sum(axis=1).max()
    ahead, ahead_offset = weights, offset
    for step in range(steps):
        wrong = 1 / (1 + np.exp(-np.clip(rows @ ahead + ahead_offset, -30, 30))) - labels
        slope = rows.T @ wrong.astype(np.float32) / n + penalty * ahead
        if len(swaps):
            slope += 2 * fairness * swaps.T @ (swaps @ ahead) / len(swaps)
        next_weights = np.maximum(0, ahead - slope / size)
        next_offset = ahead_offset - wrong.mean() / size
        pace = step / (step + 3)
        ahead = next_weights + pace * (next_weights - weights)
        ahead_offset = next_offset + pace * (next_offset - offset)
        weights, offset = next_weights, next_offset
    return weights, float(offset)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic",
                 groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS, id_col: str = "doc_id",
                 text_col: str = "text") -> ToxicityModel:
    """Fit on at most ``ROWS_PER_CLASS`` labelled documents of each class.

    Without labels of both classes every document scores the share of toxic
    labels, or 0 if there are none.
    """
    sample, share = labelled_sample(docs, labels, label, ROWS_PER_CLASS, id_col, text_col)
    sample = sample.checkpoint()
    names = telling_features(sample, FEATURES)
    names += sorted({t.encode() for group in groups for t in group} - {*names})
    place = {name: i for i, name in enumerate(names)}

    def present(words: set[bytes]) -> list[int]:
        return sorted({place[f] for w in words for f in features_of(w) if f in place})

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, label in zip(*(c.to_pylist() for c in batch.columns)):
                words = words_of(text)
                found.append((label, present(words), [present(s) for s in swapped(words, groups)]))
            if found:
                kinds = pa.int32(), pa.list_(pa.int32()), pa.list_(pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)],
                                                 ["label", "on", "swaps"])

    found = sample.mapInArrow(rows, "label int, on array<int>, swaps array<array<int>>").collect()
    toxic = np.array([r["label"] for r in found], np.float32)
    if not len(found) or toxic.min() == toxic.max():
        rate = min(max(share if len(found) else 0.0, 1e-9), 1 - 1e-9)
        return ToxicityModel({}, float(np.log(rate / (1 - rate))))

    def dense(lists: list[list[int]]) -> np.ndarray:
        out = np.zeros((len(lists), len(names)), np.float32)
        for row, on in zip(out, lists):
            row[on] = 1
        return out

    changes = [(r["on"], s) for r in found for s in r["swaps"]]
    swaps = dense([a for a, _ in changes]) - dense([b for _, b in changes])
    weights, offset = fit_logistic(dense([r["on"] for r in found]), toxic, swaps)
    # The sample has more toxic texts than the corpus; move the offset to the corpus's odds.
    offset += np.log(share / (1 - share)) - np.log(toxic.mean() / (1 - toxic.mean()))
    return ToxicityModel({n: float(w) for n, w in zip(names, weights) if w}, float(offset))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Score column of whole texts; a missing text counts as empty."""
    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t) for t in texts.to_pylist()], pa.float64())
    return score(text)
