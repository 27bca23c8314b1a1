"""Periodic runs: stretches of words that repeat with one period, and texts without the repetitions.

Machine-made text gets stuck: a phrase, a line or a page comes again and again. A run is
a stretch whose words equal those one period further on, at least LEAST_TURNS periods and
LEAST_WORDS words long, and as long as it can be.

Periods are searched by octaves. For each octave a document is covered by tiles around
evenly spaced boundaries; a run is so long that some boundary lies well inside it. The
prefix function of a tile (its Z-function) tells for every period how far the words match
from the boundary on, that of the reversed tile how far they match before it. Tiles know
nothing of each other, so those of one very long text spread over all tasks. What they
find are fragments of runs, which are put together by document and period.

A tile is only sent where the eight words after its boundary come again one period of its
octave later. Every run has such a boundary, and most texts have no such place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.llm.text_arrays import mix, span_hashes, text_slices, word_bounds

LEAST_WORDS = 24
LEAST_TURNS = 3
WINDOW = 8
GATHERED = 1 << 21
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def octaves(longest: int) -> Iterator[tuple[int, int, int]]:
    """(low, high, step): periods above low up to high, with a boundary every ``step`` words."""
    low, high = 0, WINDOW
    while LEAST_TURNS * (low + 1) <= longest:
        yield low, high, max(WINDOW, low)
        low, high = high, 2 * high


def _windows(words: np.ndarray) -> np.ndarray:
    """A hash of the WINDOW words from each word on; the last few of the slice are cut short and never looked at."""
    hashes = words.copy()
    for i in range(1, min(WINDOW, len(words))):
        hashes[:len(words) - i] = mix(hashes[:len(words) - i] * np.uint64(3) + words[i:])
    return hashes


def _boundaries(windows: np.ndarray, first: np.ndarray, low: int, high: int, step: int) -> np.ndarray:
    """Boundaries whose window comes again between ``low`` (excluded) and ``high`` words later in the same text."""
    sizes = np.diff(first)
    texts = np.flatnonzero(sizes >= max(LEAST_WORDS, LEAST_TURNS * (low + 1)))
    last = first[texts + 1] - WINDOW  # the last place where a whole window fits
    counts = (last - first[texts] - low - 1) // step + 1
    owner = np.repeat(np.arange(len(texts)), counts)
    place = first[texts][owner] + step * (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts))
    found = np.zeros(len(place), dtype=bool)
    lags = np.arange(low + 1, high + 1)
    for start in range(0, len(place), max(1, GATHERED // len(lags))):
        some = slice(start, start + max(1, GATHERED // len(lags)))
        later = place[some, None] + lags
        inside = later <= last[owner[some], None]
        same = windows[np.minimum(later, len(windows) - 1)] == windows[place[some], None]
        found[some] = (same & inside).any(axis=1)
    return place[found]


def _identity(name, text: bytes) -> bytes:
    """128 bits for a row's id and text; rows that repeat both have the same runs."""
    return xxhash.xxh3_128_digest(repr(name).encode() + b"\0" + text)


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc, low, high, boundary, before, words) of every tile of (id, text) rows that may hold a part of a run."""
    for batch in batches:
        for row, data, offsets in text_slices(batch.column(1)):
            starts, stops, first = word_bounds(data, offsets)
            words = span_hashes(data, starts, stops)
            windows = _windows(words)
            names: dict[int, bytes] = {}
            for low, high, step in octaves(int(np.diff(first).max(initial=0))):
                reach = step + WINDOW
                tiles = []
                for place in _boundaries(windows, first, low, high, step).tolist():
                    text = int(np.searchsorted(first, place, side="right")) - 1
                    if text not in names:
                        names[text] = _identity(batch.column(0)[row + text].as_py(),
                                                data[offsets[text]:offsets[text + 1]].tobytes())
                    begin, end = max(first[text], place - reach), min(first[text + 1], place + high + reach)
                    tiles.append((names[text], low, high, place - int(first[text]), place - int(begin),
                                  words[begin:end].tobytes()))
                if tiles:
                    kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                    yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*tiles), kinds)],
                                          names=["doc", "low", "high", "boundary", "before", "words"])


def z_function(items: list) -> list[int]:
    """For every place, how many items from there on equal those at the start."""
    n = len(items)
    z = [0] * n
    left = right = 0
    for i in range(1, n):
        size = min(right - i, z[i - left]) if i < right else 0
        while i + size < n and items[size] == items[i + size]:
            size += 1
        z[i] = size
        if i + size > right:
            left, right = i, i + size
    if n:
        z[0] = n
    return z


def _is_power(period: int, z: list[int]) -> bool:
    """Whether the first ``period`` items repeat a shorter stretch; then the shorter period has the run."""
    rest, factor = period, 2
    while factor * factor <= rest:
        if rest % factor == 0:
            if z[period // factor] >= period - period // factor:
                return True
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return rest > 1 and z[period // rest] >= period - period // rest if period > 1 else False


def tile_matches(words: list, before: int, low: int, high: int) -> Iterator[tuple[int, int, int]]:
    """(period, words matched before the boundary, words matched from it on) for the octave's periods."""
    ahead = z_function(words[before:])
    behind = None
    for period in range(low + 1, min(high, len(ahead) - WINDOW) + 1):
        if ahead[period] < WINDOW or _is_power(period, ahead):
            continue
        if behind is None:  # None parts the words before the boundary from the text that they are matched with
            back = words[:before + high][::-1]
            behind = z_function([*words[:before][::-1], None, *back])[before + 1:]
            turned = len(back) - before
        yield period, min(behind[turned - period], before) if before else 0, ahead[period]


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for doc, low, high, boundary, before, words in zip(*(column.to_pylist() for column in batch.columns)):
            for period, back, ahead in tile_matches(np.frombuffer(words, np.int64).tolist(), before, low, high):
                found.append((doc, period, boundary - back, boundary + ahead))
        columns = list(zip(*found)) or [(), (), (), ()]
        yield pa.record_batch([pa.array(columns[0], pa.binary()), *[pa.array(x, pa.int64()) for x in columns[1:]]],
                              names=["doc", "period", "low", "high"])


def _runs(texts: DataFrame) -> DataFrame:
    """(doc, runs) for every distinct row of (id, text) with a run; runs are sorted by start, then period."""
    tiles = texts.mapInArrow(_tiles, "doc binary, low long, high long, boundary long, before long, words binary")
    fragments = (tiles.repartition("doc", "low", "boundary")
                 .mapInArrow(_solve, "doc binary, period long, low long, high long").distinct())
    earlier = W.partitionBy("doc", "period").orderBy("low", "high")
    reached = F.max("high").over(earlier.rowsBetween(W.unboundedPreceding, -1))
    apart = fragments.withColumn("new", F.coalesce(F.col("low") > reached, F.lit(True)).cast("long"))
    joined = (apart.withColumn("run", F.sum("new").over(earlier)).groupBy("doc", "period", "run")
              .agg(F.min("low").alias("start"), (F.max("high") - F.min("low") + F.col("period")).alias("length")))
    long_enough = F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_TURNS * F.col("period"))
    return (joined.where(long_enough).groupBy("doc")
            .agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("sorted"))
            .select("doc", F.transform("sorted", lambda x: F.struct(x["start"].alias("start"), x["length"].alias("length"),
                                                                    x["period"].alias("period"))).alias("runs")))


def _marked(texts: DataFrame, may_repeat: bool) -> DataFrame:
    """(doc, id, text) of the rows that have a tile, or (id, text) of the others with one blank between words."""
    name = texts.columns[0]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                starts, stops, first = word_bounds(data, offsets)
                windows = _windows(span_hashes(data, starts, stops))
                places = [_boundaries(windows, first, *octave) for octave in octaves(int(np.diff(first).max(initial=0)))]
                chosen = np.zeros(len(offsets) - 1, dtype=bool)
                chosen[np.searchsorted(first, np.concatenate([np.zeros(0, np.int64), *places]), side="right") - 1] = True
                wanted = np.flatnonzero(chosen == may_repeat)
                names = batch.column(0).take(pa.array(row + wanted))
                bodies = [data[offsets[i]:offsets[i + 1]].tobytes() for i in wanted]
                if may_repeat:
                    keys = [_identity(key.as_py(), body) for key, body in zip(names, bodies)]
                    yield pa.record_batch([pa.array(keys, pa.binary()), names, pa.array(bodies, pa.binary()).cast(pa.string())],
                                          names=["doc", name, "text"])
                else:
                    yield pa.record_batch([names, pa.array([b" ".join(body.split()) for body in bodies],
                                                           pa.binary()).cast(pa.string())], names=[name, "text"])

    schema = T.StructType([T.StructField("doc", T.BinaryType()), *texts.schema]) if may_repeat else texts.schema
    return texts.mapInArrow(split, schema)


def repeated_words(n: int, runs: list[dict]) -> np.ndarray:
    """Which of ``n`` words a run contains after its first period."""
    edges = np.zeros(n + 1, dtype=np.int64)
    for run in runs:
        edges[run["start"] + run["period"]] += 1
        edges[run["start"] + run["length"]] -= 1
    return np.cumsum(edges[:-1]) > 0


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, runs in zip(batch.column(1), batch.column(2)):
            words = text.as_py().encode().split()
            drop = repeated_words(len(words), runs.as_py())
            texts.append(b" ".join(word for word, gone in zip(words, drop) if not gone))
        yield pa.record_batch([batch.column(0), pa.array(texts, pa.binary()).cast(pa.string()), batch.column(2)],
                              names=batch.schema.names)


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, text, runs) for every row of ``docs``: its runs, and its words without what they repeat.

    ``runs`` holds start (the number of the first word, from 0), length and period, all in
    words, sorted by start and period. Of every run the first period stays. Words are
    joined by one blank. Null, empty and blank texts have no words and no runs. Rows that
    repeat an id are searched one by one; other columns are not read.
    """
    texts = docs.select(F.col(id_column), F.col(text_column).alias("text"))
    plain = _marked(texts, False).withColumn("runs", F.array().cast(RUNS))
    mixed = (_marked(texts, True).join(_runs(texts), "doc", "left")
             .select(id_column, "text", F.coalesce("runs", F.array().cast(RUNS)).alias("runs")))
    return plain.unionByName(mixed.mapInArrow(_collapse, plain.schema))


def strongest_run(runs: Column) -> Column:
    """The run with the most turns (length over period, compared exactly); ties go to the first. Null without runs."""
    none = F.lit(None).cast(RUNS[6:-1])
    return F.aggregate(runs, none, lambda best, x: F.when(
        best.isNull() | (x["length"] * best["period"] > best["length"] * x["period"]), x).otherwise(best))
