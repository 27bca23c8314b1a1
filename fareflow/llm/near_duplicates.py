"""Near-duplicate documents: circulant MinHash, banding and exact verification.

One permutation scatters the word shingles of a text over a circle of 2**32 places; a
second one, shifted along the circle by one place per coordinate, gives every coordinate
of the signature its own order. So two permutations replace one per coordinate.

Texts that agree in all coordinates of a band meet in its bucket. With 32 bands of 4, two
texts of similarity 0.75 miss each other in every band once in 200,000 pairs. Copies with
the same shingle set are one node from the start. In each bucket every text is compared
with one pivot, the text whose shingles occur elsewhere most completely (the likely
original). Only texts that are still unconnected afterwards are compared with others of
their bucket, and only where their counts leave a link possible. All links are confirmed
on the full shingle sets, so a bucket never has to be compared pair by pair, and no link
between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.llm.common import stored
from fareflow.llm.components import connect
from fareflow.llm.text_arrays import LOWER, mix, span_hashes, text_slices, texts_of, word_bounds

WORDS = 5
BANDS = 32
ROWS = 4
SMALL_BUCKET = 16


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of the ``size``-word shingles of all texts in one array, and the place of each text's first one."""
    starts, stops, first = word_bounds(data, offsets)
    words = span_hashes(LOWER[data], starts, stops)
    counts = np.diff(first)
    shingles = words + np.uint64(size)
    for i in range(1, min(size, len(words))):
        shingles[:len(words) - i] = mix(shingles[:len(words) - i] * np.uint64(3) + words[i:])
    text = texts_of(np.arange(len(words)), first)
    whole = np.zeros(len(words), dtype=bool)
    if len(words) >= size:
        whole[:len(words) - size + 1] = text[:len(words) - size + 1] == text[size - 1:]
    for short in np.flatnonzero((counts > 0) & (counts < size)):
        value = counts[short:short + 1].astype(np.uint64)
        for word in words[first[short]:first[short + 1]]:
            value = mix(value * np.uint64(7) + word)
        shingles[first[short]] = value[0]
        whole[first[short]] = True
    shingles = shingles[whole]
    text = text[whole]
    order = np.argsort(shingles, kind="stable")
    order = order[np.argsort(text[order], kind="stable")]
    shingles, text = shingles[order], text[order]
    new = np.ones(len(shingles), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], np.searchsorted(text[new], np.arange(len(offsets)))


def _second_permutation(x: np.ndarray) -> np.ndarray:
    """A bijection of the 32-bit numbers."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    x ^= x >> np.uint32(16)
    return x


def band_keys(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Texts by bands: one 64-bit key for the coordinates of each band. Texts without shingles get zeros."""
    keys = np.zeros((len(first) - 1, BANDS), dtype=np.uint64)
    filled = np.flatnonzero(np.diff(first) > 0)
    if not len(filled):
        return keys
    circle = (mix(shingles ^ np.uint64(0x5DEECE66D)) >> np.uint64(32)).astype(np.uint32)
    for band in range(BANDS):
        key = np.full(len(filled), band + 1, dtype=np.uint64)
        for row in range(ROWS):
            shifted = _second_permutation(circle + np.uint32(band * ROWS + row))
            key = mix(key * np.uint64(5) + np.minimum.reduceat(shifted, first[filled]))
        keys[filled, band] = key
    return keys


def _set_names(shingles: np.ndarray, first: np.ndarray) -> list[bytes]:
    """128 bits for each text's shingle set; equal sets have equal names."""
    return [xxhash.xxh3_128_digest(shingles[a:b].tobytes()) for a, b in zip(first[:-1], first[1:])]


def _sketches(docs: DataFrame) -> DataFrame:
    """(doc, key, n, set, bands) for every row of (doc, key, text); set names the shingle set by 128 bits."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(2), 1 << 19):
                shingles, first = shingle_sets(data, offsets)
                sizes = np.diff(first)
                keys = band_keys(shingles, first).view(np.int64)
                bands = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), pa.array(keys.ravel()))
                yield pa.record_batch([batch.column(0).slice(row, len(sizes)), batch.column(1).slice(row, len(sizes)),
                                       pa.array(sizes.astype(np.int64)), pa.array(_set_names(shingles, first), pa.binary()), bands],
                                      names=["doc", "key", "n", "set", "bands"])

    return docs.mapInArrow(sketch, "doc long, key long, n long, set binary, bands array<long>")


def _full_sets(texts: DataFrame) -> DataFrame:
    """(set, shingles) for every row of (set, text) whose text has the set of that name."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                shingles, first = shingle_sets(data, offsets)
                names = batch.column(0).slice(row, len(first) - 1)
                right = pc.equal(names, pa.array(_set_names(shingles, first), pa.binary()))
                yield pa.record_batch([names, pa.ListArray.from_arrays(first.astype(np.int32), pa.array(shingles.view(np.int64)))],
                                      names=["set", "shingles"]).filter(right)

    return texts.mapInArrow(sets, "set binary, shingles array<long>")


def _can_reach(common: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    return 100 * common >= percent * (n_a + n_b - common)


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Distinct pairs (a, b, n_a, n_b) with ``common``, the exact number of shingles that both have."""
    left = sets.select(F.col("set").alias("a"), F.col("shingles").alias("shingles_a"))
    right = sets.select(F.col("set").alias("b"), F.col("shingles").alias("shingles_b"))
    return (pairs.distinct().join(left, "a").join(right, "b")
            .select("a", "b", "n_a", "n_b", F.size(F.array_intersect("shingles_a", "shingles_b")).cast("long").alias("common")))


def _links(texts: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """(node, root) of all shingle sets that have a link."""
    nodes = (sketches.where("n > 0").groupBy("set")
             .agg(F.min("key").alias("key"), F.first("n").alias("n"), F.first("bands").alias("bands")))
    in_bands = nodes.select("set", "key", "n", F.explode("bands").alias("bucket"))
    shared = in_bands.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(in_bands.join(shared, "bucket"), "bucket-members")
    wanted = members.select("key", "set").distinct()
    sets = stored(_full_sets(texts.join(wanted, "key").select("set", "text")).dropDuplicates(["set"]), "shingle-sets")

    # count the shingles of each text that no other one in large buckets has: they can't be common to any pair there,
    # but may be to a pair in a small bucket
    crowded = members.where(F.col("size") > SMALL_BUCKET).select("set").distinct()
    lonely = (sets.join(crowded, "set").select("set", F.explode("shingles").alias("shingle")).groupBy("shingle")
              .agg(F.count("*").alias("holders"), F.min("set").alias("set")).where("holders = 1")
              .groupBy("set").agg(F.count("*").alias("own")))
    large = F.col("size") > SMALL_BUCKET
    members = (members.join(lonely, "set", "left")
               .withColumn("most", F.col("n") - F.when(large, F.coalesce("own", F.lit(0))).otherwise(0))
               .where(100 * F.col("most") >= percent * F.col("n"))
               .select("bucket", "set", "n", "most", F.when(~large, F.col("bucket")).alias("small")))
    members = stored(members, "possible-members")
    pivots = members.groupBy("bucket").agg(F.max(F.struct(F.col("most") / F.col("n"), "n", "set")).alias("pivot")).select(
        "bucket", F.col("pivot.set").alias("a"), F.col("pivot.n").alias("n_a"))
    spokes = members.join(pivots, "bucket").where("set <> a").select("a", F.col("set").alias("b"), "n_a", F.col("n").alias("n_b"))
    spokes = stored(_verified(spokes, sets), "pivot-pairs")
    linked = _can_reach(F.col("common"), F.col("n_a"), F.col("n_b"), percent)
    labels = connect(spokes.where(linked).select("a", "b"))

    # what is still apart within a bucket: compare where the counts and the overlap with the pivot allow a link;
    # large buckets with the same pivot are compared as one, or their common pairs would come up once in each
    placed = (members.join(labels, members["set"] == labels["node"], "left")
              .select("bucket", "small", "set", "n", "most", F.coalesce("root", "set").alias("root")))
    apart = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                         F.count("*").alias("left")).where("low <> high and left > 2").select("bucket")
    overlap = spokes.select("a", F.col("b").alias("set"), "common")
    rows = (placed.join(apart, "bucket").join(pivots.select("bucket", "a"), "bucket").where("set <> a")
            .join(overlap, ["a", "set"]).select("a", "small", "set", "n", "most", "root", "common").distinct())
    rows = stored(rows, "unconnected-members")
    one, other = rows.alias("x"), rows.alias("y")
    bound = F.least("x.common", "y.common") + F.least(F.expr("x.most - x.common"), F.expr("y.most - y.common"))
    pairs = one.join(other, (F.col("x.a") == F.col("y.a")) & F.col("x.small").eqNullSafe(F.col("y.small"))
                     & (F.col("x.set") < F.col("y.set"))
                     & (F.col("x.root") != F.col("y.root")) & _can_reach(bound, F.col("x.n"), F.col("y.n"), percent))
    pairs = pairs.select(F.col("x.set").alias("a"), F.col("y.set").alias("b"), F.col("x.n").alias("n_a"),
                         F.col("y.n").alias("n_b"))
    return connect(_verified(pairs, sets).where(linked).select("a", "b"), labels)


def near_duplicates(docs: DataFrame, percent: int = 75, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of ``docs``.

    Two texts are linked when their sets of five-word shingles share at least ``percent``
    percent of their union. A text with fewer words is one shingle. component_id is the
    smallest id that links lead to; the document with that id is kept. Null, empty and
    blank texts link with nothing and are kept. Rows that repeat an id are judged by their
    own texts. Rows without an id take part in linking; one of a group without any id has
    a null component_id, and all rows without an id that belong to a group with ids go.
    """
    key = F.xxhash64(id_column, text_column).alias("key")  # an id alone may stand for several texts
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), key, F.col(text_column).alias("text"))
    sketches = stored(_sketches(texts), "signatures")
    labels = _links(texts.select("key", "text"), sketches.select("key", "n", "set", "bands"), percent)
    rooted = (sketches.select("doc", "n", "set").join(labels, sketches["set"] == labels["node"], "left")
              .select("doc", "n", F.coalesce("root", "set").alias("root")))
    rooted = stored(rooted, "rooted-documents")
    smallest = rooted.where("n > 0").groupBy("root").agg(F.min("doc").alias("component"))
    component = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc"))
    return (rooted.join(smallest, "root", "left")
            .select(F.col("doc").alias(id_column), F.col("n").alias("n_shingles"), component.alias("component_id"),
                    F.coalesce(F.col("doc") == component, component.isNull()).alias("kept")))
