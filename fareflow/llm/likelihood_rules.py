"""Quality rules: counts per document and a log-likelihood ratio against trusted text.

Two multinomials over hashed one- and two-token features, one of trusted target texts
and one of the whole raw corpus, give every token a log ratio. A document's ratio is
their mean, so its length does not matter, and one threshold decides for every
document: no random draw, the same verdict on every run. Tokens are runs of letters,
of digits or of other signs, so a stray ``***`` counts wherever it is attached.

Before that, fixed rules reject very short texts and texts made of repetitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.common import labelled_texts
from fareflow.llm.text_arrays import IS_SPACE, LOWER, mix, span_hashes, text_slices, texts_of, word_bounds

BUCKETS = 1 << 15
_KIND = np.full(256, 3, dtype=np.uint8)
_KIND[IS_SPACE] = 0
_KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_KIND[48:58] = 2
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True


def _sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def feature_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all tokens and token pairs, and the text that each belongs to."""
    kind = _KIND[data]
    new = np.ones(len(data) + 1, dtype=bool)
    new[1:-1] = kind[1:] != kind[:-1]
    new[offsets] = True
    edges = np.flatnonzero(new)
    starts, stops = edges[:-1], edges[1:]
    solid = kind[starts] > 0 if len(data) else np.zeros(0, dtype=bool)
    starts, stops = starts[solid], stops[solid]
    hashes = span_hashes(LOWER[data], starts, stops)
    text = np.searchsorted(offsets, starts, side="right") - 1
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:])
    together = text[:-1] == text[1:]
    buckets = np.concatenate([hashes, pairs[together]]) & np.uint64(BUCKETS - 1)
    return buckets.astype(np.int64), np.concatenate([text, text[:-1][together]])


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for batch in batches:
        for _, data, offsets in text_slices(batch.column(0)):
            counts += np.bincount(feature_buckets(data, offsets)[0], minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])


def bucket_counts(texts: DataFrame, text_column: str = "text") -> np.ndarray:
    """How often each feature bucket occurs in all rows; the result has BUCKETS numbers at any corpus size."""
    rows = (texts.select(text_column).mapInArrow(_count_buckets, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(BUCKETS)
    counts[rows["bucket"].to_numpy(dtype=np.int64)] = rows["n"].to_numpy(dtype=np.float64)
    return counts


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log ratio per bucket of the two multinomials; both are smoothed towards the raw corpus.

    Without any target text every ratio is 0.
    """
    weight = 0.01 * BUCKETS
    background = (raw + 1) / (raw + 1).sum()
    return np.log((target + weight * background) / (target.sum() + weight)) - np.log(background)


def target_ratios(docs: DataFrame, labels: DataFrame, label: str = "quality", most_trusted: int = 20_000,
                  text_column: str = "text") -> np.ndarray:
    """Log ratios between trusted texts and all texts.

    The trusted model is fitted on at most ``most_trusted`` documents with label 1, chosen
    by a hash of their ids: their list is small enough for every task, so no text is moved
    to find them. The raw corpus is counted in full.
    """
    trusted = labelled_texts(docs, labels.where(F.col(label) == 1), label, most_trusted, text_column=text_column)
    return log_ratios(bucket_counts(trusted), bucket_counts(docs, text_column))


def _repeated_window_words(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text, the words that stand in a 3-word window found at least twice in that text."""
    covered = np.zeros(len(words), dtype=np.int64)
    if len(words) >= 3:
        text = texts_of(np.arange(len(words)), first)
        whole = np.flatnonzero(text[:-2] == text[2:])
        windows = mix(mix(words[whole] * np.uint64(3) + words[whole + 1]) * np.uint64(5) + words[whole + 2])
        windows = mix(windows + text[whole].astype(np.uint64))
        order = np.argsort(windows, kind="stable")
        same = windows[order][1:] == windows[order][:-1]
        often = np.zeros(len(whole), dtype=bool)
        often[order[1:][same]] = True
        often[order[:-1][same]] = True
        for i in range(3):
            covered[whole[often] + i] = 1
    sums = _sums(covered)
    return sums[first[1:]] - sums[first[:-1]]


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\n\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def document_measures(data: np.ndarray, offsets: np.ndarray, ratios: np.ndarray) -> list[np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and the mean log ratio of every text."""
    starts, stops, first = word_bounds(data, offsets)
    letters = _sums(((data & 0xC0) != 0x80) & ~IS_SPACE[data])
    symbols = _sums(_SYMBOL[data])
    per_text = lambda sums: sums[offsets[1:]] - sums[offsets[:-1]]
    joined = data.tobytes()
    repeated = [_repeated_lines(joined[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
    buckets, text = feature_buckets(data, offsets)
    n = len(offsets) - 1
    total, count = np.bincount(text, ratios[buckets], n), np.bincount(text, minlength=n)
    return [np.diff(first), per_text(letters), per_text(symbols), np.array(repeated, dtype=np.int64),
            _repeated_window_words(span_hashes(data, starts, stops), first), total / np.maximum(count, 1)]


def apply_rules(docs: DataFrame, ratios: np.ndarray, least_ratio: float = -0.5, least_words: int = 50,
                most_repeated_percent: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts, log ratio and verdict for every row of ``docs``, over its whole text.

    base_failed: fewer than ``least_words`` words, or more than the given percentage of
    them in repeated 3-word windows. kept: not base_failed and a mean log ratio of at
    least ``least_ratio``. Null and empty texts have zero counts and fail. Rows that
    repeat an id are judged one by one; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ratios)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [document_measures(data, offsets, shared.value) for _, data, offsets in text_slices(batch.column(1))]
            columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 5 + [np.zeros(0)]
            words, again, ratio = columns[0], columns[4], columns[5]
            failed = (words < least_words) | (100 * again > most_repeated_percent * words)
            yield pa.record_batch([batch.column(0), *[pa.array(x.astype(np.int64)) for x in columns[:5]], pa.array(failed),
                                   pa.array(~failed & (ratio >= least_ratio)), pa.array(ratio.astype(np.float64))],
                                  names=[id_column, *names, "base_failed", "kept", "log_ratio"])

    schema = docs.select(id_column).schema
    for name in names:
        schema = schema.add(name, "long")
    schema = schema.add("base_failed", "boolean").add("kept", "boolean").add("log_ratio", "double")
    return docs.select(id_column, F.col(text_column)).mapInArrow(judge, schema)
