"""Text quality from a small convolutional network over bytes.

Every byte becomes a learned vector, plus one plane that marks bytes repeating what
stood up to 24 bytes before. Filters of 12 bytes slide over the text in steps of 4.
The text is covered by chunks of 256 bytes whose last filters reach into the next
chunk; each filter's largest response in a chunk is kept, and a logistic layer turns
the mean and the maximum over all chunks into one probability. Texts are never cut.

The network is plain NumPy: three matrix products per slice of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.common import labelled_texts
from fareflow.llm.text_arrays import text_slices

STEP = 4
TAPS = 3
CHUNK_ROWS = 64
PLANES = 8
FILTERS = 16
LONGEST_LAG = 24
SLICE = 1 << 18


def _initial_planes() -> np.ndarray:
    """Starting byte vectors: one plane per kind of character, which training then adjusts."""
    planes = np.zeros((256, PLANES), dtype=np.float32)
    for code in range(256):
        char = chr(code)
        kind = (0 if char in "abcdefghijklmnopqrstuvwxyz" or code >= 128 else 1 if "A" <= char <= "Z"
                else 2 if "0" <= char <= "9" else 3 if char in " \t\r" else 4 if char == "\n"
                else 5 if char in ".,;:'\"-()" else 6 if char in "!?" else 7)
        planes[code, kind] = 1
    planes[0] = 0
    return planes


def repeats(data: np.ndarray) -> np.ndarray:
    """1 where the 4 bytes from here on also stand between 3 and LONGEST_LAG bytes before."""
    padded = np.concatenate([data, np.zeros(4, np.uint8)]).astype(np.uint32)
    n = len(data)
    four = padded[:n] | padded[1:n + 1] << 8 | padded[2:n + 2] << 16 | padded[3:n + 3] << 24
    found = np.zeros(n, dtype=bool)
    for lag in range(3, LONGEST_LAG + 1):
        found[lag:] |= four[lag:] == four[:-lag]
    return found


class ByteNetwork:
    """Weights and the forward pass; :meth:`fit` trains them by gradient descent with Adam steps."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        width = STEP * (PLANES + 1)
        self.weights = {
            "planes": _initial_planes(),
            "filters": rng.normal(0, 0.2, (TAPS, width, FILTERS)).astype(np.float32),
            "bias": np.zeros(FILTERS, np.float32),
            "out": rng.normal(0, 0.2, 2 * FILTERS).astype(np.float32),
            "prior": np.zeros(1, np.float32),
        }

    def _rows(self, data: np.ndarray, offsets: np.ndarray):
        """Lay texts out in rows of STEP bytes, each text followed by zero rows; returns bytes, repeats and chunk starts."""
        lengths = np.diff(offsets)
        rows = np.maximum(1, -(-lengths // STEP))
        starts = np.concatenate([[0], np.cumsum(rows + TAPS - 1)])
        laid = np.zeros(int(starts[-1]) * STEP, np.uint8)
        place = np.arange(len(data)) + np.repeat(starts[:-1] * STEP - offsets[:-1], lengths)
        laid[place] = data
        again = np.zeros(len(laid), np.float32)
        again[place] = repeats(laid)[place]
        chunks = -(-rows // CHUNK_ROWS)
        first = np.concatenate([[0], np.cumsum(chunks)])
        within = np.arange(first[-1]) - np.repeat(first[:-1], chunks)
        begin = np.repeat(starts[:-1], chunks) + within * CHUNK_ROWS
        end = np.minimum(begin + CHUNK_ROWS, np.repeat(starts[:-1] + rows, chunks))
        return laid, again, begin, end, first

    def _forward(self, data: np.ndarray, offsets: np.ndarray):
        w = self.weights
        laid, again, begin, end, first = self._rows(data, offsets)
        planes = np.concatenate([w["planes"][laid], again[:, None]], axis=1).reshape(-1, STEP * (PLANES + 1))
        n = len(planes) - TAPS + 1
        response = sum(planes[tap:tap + n] @ w["filters"][tap] for tap in range(TAPS)) + w["bias"]
        bounds = np.stack([begin, end], axis=1).ravel()
        padded = np.concatenate([response, np.full((TAPS, FILTERS), -1e9, np.float32)])
        top = np.maximum.reduceat(padded, bounds, axis=0)[::2]
        pooled = np.maximum(top, 0)
        counts = np.diff(first)[:, None]
        mean = np.add.reduceat(pooled, first[:-1], axis=0) / counts
        peak = np.maximum.reduceat(pooled, first[:-1], axis=0)
        hidden = np.concatenate([mean, peak], axis=1)
        return hidden @ w["out"] + w["prior"][0], (laid, planes, response, begin, end, first, top, pooled, counts, peak, hidden)

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._forward(data, offsets)[0].astype(np.float64), -30, 30)))

    def _gradients(self, data: np.ndarray, offsets: np.ndarray, target: np.ndarray, weight: np.ndarray):
        w = self.weights
        logit, (laid, planes, response, begin, end, first, top, pooled, counts, peak, hidden) = self._forward(data, offsets)
        error = ((1 / (1 + np.exp(-np.clip(logit, -30, 30))) - target) * weight / weight.sum()).astype(np.float32)
        inner = error[:, None] * w["out"]
        text = np.repeat(np.arange(len(counts)), counts[:, 0])
        at_chunk = inner[text, :FILTERS] / counts[text] + inner[text, FILTERS:] * (pooled == peak[text])
        at_chunk *= top > 0
        lengths = end - begin
        chunk = np.repeat(np.arange(len(begin)), lengths)
        row = np.arange(len(chunk)) + np.repeat(begin - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
        at_row = np.zeros_like(response)
        at_row[row] = at_chunk[chunk] * (response[row] == top[chunk])
        n = len(response)
        at_planes = np.zeros_like(planes)
        for tap in range(TAPS):
            at_planes[tap:tap + n] += at_row @ w["filters"][tap].T
        at_byte = at_planes.reshape(-1, PLANES + 1)
        return {
            "planes": np.stack([np.bincount(laid, at_byte[:, i], 256) for i in range(PLANES)], axis=1),
            "filters": np.stack([planes[tap:tap + n].T @ at_row for tap in range(TAPS)]),
            "bias": at_row.sum(axis=0),
            "out": hidden.T @ error,
            "prior": error.sum(keepdims=True),
        }

    def fit(self, texts: list[bytes], labels: np.ndarray, epochs: int = 6, batch: int = 48, rate: float = 0.01,
            seed: int = 1) -> ByteNetwork:
        """Train on whole texts; both classes weigh the same. Without two classes only the prior is set."""
        labels = np.asarray(labels, dtype=np.float32)
        share = float(labels.mean()) if len(labels) else 0.5
        if share in (0.0, 1.0) or not len(labels):
            self.weights["out"][:] = 0
            self.weights["prior"][:] = 0 if not len(labels) else 4 * (2 * share - 1)
            return self
        weight = np.where(labels > 0.5, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
        rng = np.random.default_rng(seed)
        moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.weights.items()}
        turn, turns = 0, epochs * -(-len(texts) // batch)
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for i in range(0, len(order), batch):
                picked = order[i:i + batch]
                joined = np.frombuffer(b"".join(texts[j] for j in picked), np.uint8)
                offsets = np.concatenate([[0], np.cumsum([len(texts[j]) for j in picked])])
                turn += 1
                step = rate * min(1.0, 2 * (1 - turn / (turns + 1)))
                for k, g in self._gradients(joined, offsets, labels[picked], weight[picked]).items():
                    first, second = moments[k]
                    first += 0.1 * (g - first)
                    second += 0.01 * (g * g - second)
                    self.weights[k] -= (step * (first / (1 - 0.9 ** turn))
                                        / (np.sqrt(second / (1 - 0.99 ** turn)) + 1e-6)).astype(np.float32)
        return self


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", most_documents: int = 1600,
                  longest: int = 8000) -> ByteNetwork:
    """Fit the network on at most ``most_documents`` labelled texts of any length.

    A text of more than ``longest`` characters teaches by a stretch of that length from
    anywhere in it, which bounds the memory of the training; scoring reads whole texts.
    """
    rows = labelled_texts(docs, labels, label, most_documents, longest=longest).where("text is not null")
    rows = rows.orderBy("document_id").toPandas()
    return ByteNetwork().fit([text.encode() for text in rows["text"]], rows["label"].to_numpy(dtype=np.float32))


def score_quality(docs: DataFrame, network: ByteNetwork, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score) for every row of ``docs``, from its whole text.

    The score is the probability of the label 1. Null and empty texts are scored as a
    single empty chunk. Repeated rows get equal scores; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(data, offsets) for _, data, offsets in text_slices(batch.column(1), SLICE)]
            yield pa.record_batch([batch.column(0), pa.array(np.concatenate(scores) if scores else np.zeros(0))],
                                  names=[id_column, "score"])

    schema = docs.select(id_column).schema.add("score", "double")
    return docs.select(id_column, F.col(text_column)).mapInArrow(score, schema)
