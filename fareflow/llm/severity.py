"""Toxicity as graded severity: cumulative-link ordinal regression on sparse text features.

The probability that a text is at least as severe as grade k is ``sigmoid(w x - t_k)``.
All grades share the weights ``w`` and differ only in their thresholds ``t_k``, which
rise with k. The expected severity is the sum of these probabilities.

Features are lower-cased words and the first 4, 5 and 6 bytes of each word, hashed; the
model keeps the few that the labels tie to severity, so long harmless texts stay at zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.common import labelled_texts
from fareflow.llm.text_arrays import LOWER, mix, span_hashes, text_slices

_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
STEMS = (4, 5, 6)


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all features in a slice and the text that each belongs to."""
    inside = np.concatenate([[False], _IN_WORD[data], [False]])
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts], ends[cuts - 1] = inside[cuts + 1], inside[cuts]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    text = np.searchsorted(offsets, starts, side="right") - 1
    lowered = LOWER[data]
    found, owner = [span_hashes(lowered, starts, stops)], [text]
    for size in STEMS:
        longer = stops - starts > size
        found.append(mix(span_hashes(lowered, starts[longer], starts[longer] + size) + np.uint64(size)))
        owner.append(text[longer])
    return np.concatenate(found), np.concatenate(owner)


@dataclass
class SeverityModel:
    """Sorted feature hashes with their weights, and the rising thresholds of the grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Texts by grades: the probability of at least that grade (from 1)."""
        linear = np.zeros(len(offsets) - 1)
        if len(self.features):
            found, text = text_features(data, offsets)
            place = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
            known = self.features[place] == found
            pairs, counts = np.unique(np.stack([text[known], place[known]]), axis=1, return_counts=True)
            linear = np.bincount(pairs[0], np.log1p(counts) * self.weights[pairs[1]], len(linear))
        return 1 / (1 + np.exp(-np.clip(linear[:, None] - self.thresholds, -30, 30)))


def fit_ordinal(values: np.ndarray, grades: np.ndarray, levels: int, times: np.ndarray, steps: int = 300,
                rate: float = 0.1, penalty: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights and rising thresholds by gradient descent on the likelihood of every ``grade >= k``.

    ``times`` says how many examples each row stands for.
    Harmless and toxic examples weigh the same in total, however rare toxic ones are.
    """
    toxic = grades > 0
    importance = (times * np.where(toxic, 0.5 / times[toxic].sum(), 0.5 / times[~toxic].sum()))[:, None]
    weights, base, gaps = np.zeros(values.shape[1]), 1.0, np.zeros(levels - 1)
    reached = (grades[:, None] >= np.arange(1, levels + 1)).astype(float)
    moments = [0.0] * 6
    for turn in range(1, steps + 1):
        thresholds = base + np.concatenate([[0], np.cumsum(np.exp(gaps))])
        error = 1 / (1 + np.exp(-np.clip((values @ weights)[:, None] - thresholds, -30, 30))) - reached
        error *= importance
        by_threshold = -error.sum(axis=0)
        tail = np.cumsum(by_threshold[::-1])[::-1]
        gradients = [values.T @ error.sum(axis=1) + penalty * weights, tail[0], tail[1:] * np.exp(gaps)]
        moves = []
        for i, g in enumerate(gradients):
            moments[i] = 0.9 * moments[i] + 0.1 * g
            moments[i + 3] = 0.99 * moments[i + 3] + 0.01 * g * g
            moves.append(rate * moments[i] / (1 - 0.9 ** turn) / (np.sqrt(moments[i + 3] / (1 - 0.99 ** turn)) + 1e-8))
        weights, base, gaps = weights - moves[0], base - moves[1], gaps - moves[2]
    return weights, base + np.concatenate([[0], np.cumsum(np.exp(gaps))])


def _example_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct features and how often it has them, so that what a long text sends grows with its vocabulary."""
    for batch in batches:
        for first, data, offsets in text_slices(batch.column(0)):
            found, text = text_features(data, offsets)
            order = np.argsort(text, kind="stable")
            cuts = np.searchsorted(text[order], np.arange(len(offsets)))
            counted = [np.unique(found[order[a:b]], return_counts=True) for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.record_batch([pa.array([names.tobytes() for names, _ in counted], pa.binary()),
                                   pa.array([times.astype(np.int32).tobytes() for _, times in counted], pa.binary()),
                                   batch.column(1).slice(first, len(counted))], names=["features", "times", "label"])


def learn_severity(docs: DataFrame, labels: DataFrame, label: str = "toxic", most_documents: int = 8000,
                   most_features: int = 512) -> SeverityModel:
    """Fit severity grades on at most ``most_documents`` labelled texts, whole and of any length.

    Labels above 1 are taken as grades. Where the labels only say toxic or not (0 and 1),
    the toxic half with more toxic vocabulary becomes grade 2. Without toxic or without
    harmless examples the model rates everything alike.
    """
    examples = labelled_texts(docs, labels, label, most_documents).select("text", "label")
    rows = examples.mapInArrow(_example_features, "features binary, times binary, label int").toPandas()
    grades = rows["label"].to_numpy(dtype=np.int64) if len(rows) else np.zeros(0, np.int64)
    toxic = grades > 0
    if not toxic.any() or toxic.all():
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.array([-3.0 if toxic.any() else 3.0, 30.0]))
    lists = [np.frombuffer(x, np.uint64) for x in rows["features"]]
    names, place = np.unique(np.concatenate(lists), return_inverse=True)
    owner = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    with_toxic = np.bincount(place, toxic[owner], len(names))
    with_other = np.bincount(place, ~toxic[owner], len(names))
    a, b = (with_toxic + 0.5) / (toxic.sum() + 1), (with_other + 0.5) / ((~toxic).sum() + 1)
    evidence = np.where((a > 20 * b) & (with_toxic >= 4), with_toxic * np.log(a / b), 0)
    chosen = np.sort(np.argsort(-evidence, kind="stable")[:most_features])
    features = names[chosen[evidence[chosen] > 0]]
    values = np.zeros((len(lists), len(features)), dtype=np.float64)
    if len(features):
        for i, (x, times) in enumerate(zip(lists, rows["times"])):
            at = np.minimum(np.searchsorted(features, x), len(features) - 1)
            known = features[at] == x
            values[i, at[known]] = np.log1p(np.frombuffer(times, np.int32)[known])
    if grades.max() == 1:
        amount = values.sum(axis=1)
        grades = grades + (toxic & (amount > np.median(amount[toxic])))
    levels = max(2, int(grades.max()))
    plain = ~toxic & ~values.any(axis=1)  # harmless texts without any feature are alike: one row stands for all
    rows_used = np.concatenate([np.flatnonzero(~plain), np.flatnonzero(plain)[:1]])
    times = np.concatenate([np.ones((~plain).sum()), [float(plain.sum())] if plain.any() else []])
    weights, thresholds = fit_ordinal(values[rows_used], grades[rows_used], levels, times)
    return SeverityModel(features, weights, thresholds)


def rate_severity(docs: DataFrame, model: SeverityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, severity, grade, toxic) for every row of ``docs``, from its whole text.

    severity is the expected grade, grade the highest one that is likelier reached than
    not, and toxic says that it is at least 1. Null and empty texts have no features and
    rate as harmless. Rows that repeat an id are rated one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most most_features weights

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [shared.value.at_least(data, offsets) for _, data, offsets in text_slices(batch.column(1))]
            reached = np.concatenate(parts) if parts else np.zeros((0, 1))
            grade = (reached >= 0.5).sum(axis=1).astype(np.int32)
            yield pa.record_batch([batch.column(0), pa.array(reached.sum(axis=1)), pa.array(grade), pa.array(grade > 0)],
                                  names=[id_column, "severity", "grade", "toxic"])

    schema = docs.select(id_column).schema.add("severity", "double").add("grade", "integer").add("toxic", "boolean")
    return docs.select(id_column, F.col(text_column)).mapInArrow(rate, schema)
