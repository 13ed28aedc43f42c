"""A document quality score learnt from preferences between pairs of documents.

The Bradley-Terry model says that a good document is preferred to a poor one
with probability ``sigmoid(s(good) - s(poor))``.  The score ``s`` is linear in
features of the text's surface, fitted by logistic loss on the feature
differences of labelled pairs.  The cut between good and poor is the score
quantile at the share of poor documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType

from ordermart.llm.labelled import labelled_sample
from ordermart.llm.text import is_held_out

# Labelled documents of each class that the model is fitted on.
ROWS_PER_CLASS = 4000
# Preferred documents that each poor one is compared with.
PAIRS_PER_ROW = 8
# Scores at the cut between good and poor documents.
CUT_SCORE = 0.7

# Kinds of bytes whose neighbourhoods describe a text's surface; the rest of ASCII is "control".
_KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ",
          b"\n\r\t", b".,;:?", b"'\"()-", b"!", b"|/\\_=~<>[]{}", b"#$%&*+@^`",
          bytes(range(0x80, 0xC0)), bytes(range(0xC0, 0x100)))
_KIND_OF = np.full(256, len(_KINDS), np.uint8)
for _kind, _bytes in enumerate(_KINDS):
    _KIND_OF[list(_bytes)] = _kind
_N = len(_KINDS) + 1


def surface_features(text: str | None) -> np.ndarray:
    """Shares of neighbouring byte kinds, word length, repeated words and lines, and text length."""
    data = (text or "").encode("utf-8", "surrogatepass")
    kinds = _KIND_OF[np.frombuffer(data, np.uint8)].astype(np.uint16)
    pairs = np.bincount(kinds[:-1] * _N + kinds[1:], minlength=_N * _N) if len(data) > 1 else \
        np.zeros(_N * _N)
    words, lines = data.split(), data.splitlines()
    rest = [len(set(words)) / max(1, len(words)), len(set(lines)) / max(1, len(lines)),
            np.log1p(len(data) / max(1, len(words))), np.log1p(len(words)), float(not words)]
    return np.concatenate((np.sqrt(pairs / max(1, len(data) - 1)), rest)).astype(np.float32)


@F.arrow_udf(ArrayType(FloatType()))
def surface_feature_list(texts: pa.Array) -> pa.Array:
    return pa.array([surface_features(t) for t in texts.to_pylist()], pa.list_(pa.float32()))


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    offset: float

    def margin(self, text: str | None) -> float:
        return float(surface_features(text) @ self.weights) + self.offset

    def score(self, text: str | None) -> float:
        """0 to 1; ``CUT_SCORE`` and above is good."""
        return float(1 / (1 + np.exp(-np.clip(self.margin(text), -30, 30))))


def fit_preferences(features: np.ndarray, good: np.ndarray, penalty: float = 1e-3,
                    steps: int = 12) -> np.ndarray:
    """Bradley-Terry weights by Newton steps on differences between good and poor rows."""
    better, worse = features[good], features[~good]
    if not len(better) or not len(worse):
        return np.zeros(features.shape[1])
    draw = np.random.default_rng(0)
    larger, smaller = max(len(better), len(worse)), PAIRS_PER_ROW
    order = [np.resize(draw.permutation(len(side)), larger * smaller) for side in (better, worse)]
    draw.shuffle(order[1])
    gaps = (better[order[0]] - worse[order[1]]).astype(np.float32)
    weights = np.zeros(gaps.shape[1])
    for _ in range(steps):
        lost = 1 / (1 + np.exp(np.clip(gaps @ weights.astype(np.float32), -30, 30)))
        slope = gaps.T @ lost / len(gaps) - penalty * weights
        curve = (gaps * (lost * (1 - lost))[:, None]).T @ gaps / len(gaps)
        weights += np.linalg.solve(curve + penalty * np.eye(len(weights)), slope)
    return weights


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality",
                id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Fit on at most ``ROWS_PER_CLASS`` labelled documents of each class.

    The cut is taken from all documents whose labels may be learnt from.
    Without labels of both classes every document scores ``CUT_SCORE``.
    Missing texts count as empty, repeated rows count each, and labels
    without a document are ignored.
    """
    sample, share = labelled_sample(docs, labels, label, ROWS_PER_CLASS, id_col, text_col)
    rows = sample.select(surface_feature_list("text").alias("x"), "label").toArrow()
    at_cut = float(np.log(CUT_SCORE / (1 - CUT_SCORE)))
    good = np.asarray(rows["label"]).astype(bool)
    if good.all() or not good.any():
        return QualityModel(np.zeros(len(surface_features(""))), at_cut)
    model = QualityModel(fit_preferences(np.array(rows["x"].to_pylist(), np.float32), good), 0.0)
    known = labels.where(F.col(label).isin(0, 1) & ~is_held_out(F.col(id_col))).select(id_col)
    margins = (docs.select(id_col, quality_margin(model, F.col(text_col)).alias("margin"))
               .join(known, id_col).select("margin").checkpoint())
    return QualityModel(model.weights, at_cut - share_quantile(margins, 1 - share))


def share_quantile(margins: DataFrame, share: float) -> float:
    """The midpoint between the values below and above which ``share`` and the rest of all rows lie."""
    below = margins.agg(F.percentile_approx("margin", share, 100_000)).first()[0]
    above = margins.where(F.col("margin") > below).agg(F.min("margin")).first()[0]
    return below if above is None else (below + above) / 2


def quality_margin(model: QualityModel, text: Column) -> Column:
    """Unbounded score column of whole texts; a missing text counts as empty."""
    @F.arrow_udf(DoubleType())
    def margin(texts: pa.Array) -> pa.Array:
        return pa.array([model.margin(t) for t in texts.to_pylist()], pa.float64())
    return margin(text)


def quality_score(model: QualityModel, text: Column) -> Column:
    """Score column of whole texts, 0 to 1; a missing text counts as empty."""
    return 1 / (1 + F.exp(-F.least(F.greatest(quality_margin(model, text), F.lit(-30.0)), F.lit(30.0))))
