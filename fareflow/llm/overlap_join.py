"""Exact similarity join of documents by their shared word n-grams, with T-occurrence search.

Two texts are linked when their sets of shingles share at least a given percentage of
their union. So a text has to occur in a known number T of the inverted lists of another
one's shingles. DivideSkip finds such texts without reading all lists: the longest T - 1
lists are left aside, a heap merges the short rest, and whatever turns up there is looked
up in the long lists by binary search.

An inverted index of a whole corpus fits no task, so clusters that hold all links are
formed first. Every text is listed under its rarest shingles, so many that linked texts
must meet in a known number of lists; a text that meets others in fewer has no link.
The rest meet in their very rarest lists. There, texts are near each other if the parities
of their shingles' bits allow a link; that never rules out a true one. Each cluster is then
searched by itself. Lists and clusters of more than BLOCK texts are cut into blocks, and
every pair of blocks meets in a task of its own.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.common import stored
from fareflow.llm.components import connect
from fareflow.llm.near_duplicates import shingle_sets
from fareflow.llm.text_arrays import text_slices

WORDS = 3
BUCKETS = 1 << 16
PARITY_BITS = 1024
BLOCK = 2048


def _names(shingles: np.ndarray, first: np.ndarray) -> pa.Array:
    """128 bits for each text's shingle set; equal sets have equal names."""
    return pa.array([xxhash.xxh3_128_digest(shingles[a:b].tobytes()) for a, b in zip(first[:-1], first[1:])], pa.binary())


def shingle_frequencies(texts: DataFrame, words: int = WORDS) -> np.ndarray:
    """How many texts hold the shingles of each hash bucket; a common passage stands out at any corpus size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                shingles, _ = shingle_sets(data, offsets, words)
                counts += np.bincount((shingles % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS, dtype=np.int64)
    counts[rows["bucket"].to_numpy(dtype=np.int64)] = rows["n"].to_numpy(dtype=np.int64)
    return counts


def spare(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles texts of these sizes may have that a linked text lacks."""
    return (100 - percent) * sizes // 100


def rarest(shingles: np.ndarray, first: np.ndarray, frequencies: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The 2 * spare + 1 rarest shingles of every text, rarest first, and the place of each text's first one.

    With any common order of shingles, two linked texts share one of their first spare + 1,
    and spare + 1 (of the smaller text) of their first 2 * spare + 1.
    """
    sizes = np.diff(first)
    listed = np.where(sizes > 0, 2 * spare(sizes, percent) + 1, 0)
    text = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((shingles, frequencies[(shingles % np.uint64(BUCKETS)).astype(np.int64)], text))
    place = np.arange(len(shingles)) - first[:-1][text]
    return shingles[order][place < listed[text]], np.concatenate([[0], np.cumsum(listed)])


def _sketches(texts: DataFrame, frequencies: np.ndarray, percent: int, words: int) -> DataFrame:
    """(doc, key, n, set, spare, least_spare, rare) for every row of (doc, key, text).

    least_spare is what the smallest text that may be linked can spare.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequencies)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(2)):
                shingles, first = shingle_sets(data, offsets, words)
                rare, begins = rarest(shingles, first, shared.value, percent)
                n, sizes = len(offsets) - 1, np.diff(first)
                extra = spare(sizes, percent)
                yield pa.record_batch([batch.column(0).slice(row, n), batch.column(1).slice(row, n), pa.array(sizes),
                                       _names(shingles, first), pa.array(extra), pa.array(spare(sizes - extra, percent)),
                                       pa.ListArray.from_arrays(begins.astype(np.int32), pa.array(rare.view(np.int64)))],
                                      names=["doc", "key", "n", "set", "spare", "least_spare", "rare"])

    return texts.mapInArrow(sketch, "doc long, key long, n long, set binary, spare long, least_spare long, rare array<long>")


def _full_sets(texts: DataFrame, words: int) -> DataFrame:
    """(set, n, parity, shingles) for every row of (set, text) whose text has the set of that name."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                shingles, first = shingle_sets(data, offsets, words)
                names = batch.column(0).slice(row, len(first) - 1)
                parity = [np.packbits(np.bincount((shingles[a:b] % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS)
                                      .astype(np.uint8) & 1).tobytes() for a, b in zip(first[:-1], first[1:])]
                yield pa.record_batch([names, pa.array(np.diff(first)), pa.array(parity, pa.binary()),
                                       pa.ListArray.from_arrays(first.astype(np.int32), pa.array(shingles.view(np.int64)))],
                                      names=["set", "n", "parity", "shingles"]).filter(pc.equal(names, _names(shingles, first)))

    return texts.mapInArrow(sets, "set binary, n long, parity binary, shingles array<long>")


def near_tree(parity: np.ndarray, sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs that join all texts of one list which may be linked, directly or over others.

    A shingle that only one of two texts holds turns one bit of its parity, so the bits in
    which two texts differ are at most as many as the shingles in which they do.
    """
    left, pairs, edge = np.arange(len(sizes)), [], []
    while len(left):
        if not edge:
            edge, left = [int(left[0])], left[1:]
            continue
        one = edge.pop()
        differ = np.bitwise_count(parity[left] ^ parity[one]).sum(axis=1, dtype=np.int64)
        both = sizes[left] + sizes[one]
        near = (((100 + percent) * differ <= (100 - percent) * both)
                & (100 * np.minimum(sizes[left], sizes[one]) >= percent * np.maximum(sizes[left], sizes[one])))
        pairs += [(one, int(other)) for other in left[near]]
        edge += left[near].tolist()
        left = left[~near]
    return pairs


def linking_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Linked pairs that join all texts which links connect; found by T-occurrence search over the given sets.

    Sets are asked in order of size, each for the larger ones. A text that is connected
    with the asking one already is not looked up again.
    """
    order = np.argsort([len(x) for x in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    first = np.concatenate([[0], np.cumsum(sizes)])
    owners = np.repeat(np.arange(len(sets)), sizes)
    shingles = np.concatenate([sets[i] for i in order]) if len(sets) else np.zeros(0, np.int64)
    by_list = np.lexsort((owners, shingles))
    ends = np.searchsorted(shingles[by_list], shingles, side="right")
    after = np.empty(len(by_list), dtype=np.int64)
    after[by_list] = np.arange(1, len(by_list) + 1)
    lists, group, pairs = owners[by_list], np.arange(len(sets)), []
    for asking, size in enumerate(sizes.tolist()):
        low, high = after[first[asking]:first[asking + 1]], ends[first[asking]:first[asking + 1]]
        least = -(-2 * percent * size // (100 + percent))  # T for the smallest sets that are still to come
        by_length = np.argsort(high - low, kind="stable")
        short, long = by_length[:size - least + 1], by_length[size - least + 1:]
        merged = heapq.merge(*(lists[low[i]:high[i]].tolist() for i in short if high[i] > low[i]))
        met = np.array([(text, sum(1 for _ in same)) for text, same in groupby(merged)], dtype=np.int64).reshape(-1, 2)
        met = met[(group[met[:, 0]] != group[asking]) & (percent * sizes[met[:, 0]] <= 100 * size)]
        texts, found = met[:, 0], met[:, 1]
        needed = -(-percent * (size + sizes[texts]) // (100 + percent))
        for done, i in enumerate(long, 1):
            if not len(texts):
                break
            run = lists[low[i]:high[i]]
            if len(run):
                found = found + (run[np.minimum(np.searchsorted(run, texts), len(run) - 1)] == texts)
            possible = found + len(long) - done >= needed
            texts, found, needed = texts[possible], found[possible], needed[possible]
        for text in texts[found >= needed].tolist():
            if group[text] != group[asking]:
                pairs.append((int(order[asking]), int(order[text])))
                group[group == group[text]] = group[asking]
    return pairs


def _in_blocks(members: DataFrame, group: str, block: int) -> DataFrame:
    """``members`` with ``one`` and ``other``: a group larger than a block comes in every pair of its blocks."""
    sizes = members.groupBy(group).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")).where("blocks > 1")
    own = F.pmod(F.xxhash64("set"), F.coalesce("blocks", F.lit(1))).cast("int")
    return (members.join(sizes, group, "left").withColumn("own", own)
            .withColumn("with", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
            .withColumn("one", F.least("own", "with")).withColumn("other", F.greatest("own", "with")).drop("own", "with", "blocks"))


def _pairs_table(names: pa.ChunkedArray, pairs: list[tuple[int, int]]) -> pa.Table:
    ends = np.array(pairs, dtype=np.int64).reshape(-1, 2)
    return pa.table({"a": names.take(pa.array(ends[:, 0])), "b": names.take(pa.array(ends[:, 1]))})


def _clusters(sets: DataFrame, members: DataFrame, percent: int, block: int) -> DataFrame:
    """(node, root) of all sets that may have a link."""

    def near(table: pa.Table) -> pa.Table:
        parity = np.frombuffer(b"".join(table.column("parity").to_pylist()), np.uint64).reshape(-1, PARITY_BITS // 64)
        return _pairs_table(table.column("set"), near_tree(parity, table.column("n").to_numpy(), percent))

    listed = _in_blocks(members, "shingle", block).join(sets.select("set", "n", "parity"), "set")
    return connect(listed.groupBy("shingle", "one", "other").applyInArrow(near, "a binary, b binary"))


def _links(texts: DataFrame, sketches: DataFrame, percent: int, words: int, block: int) -> DataFrame:
    """(node, root) of all sets that have a link; the sets of a root are connected."""
    # a set without a spare shingle has only equal ones within reach, and those share its name
    nodes = (sketches.where(F.col("spare") > 0).groupBy("set")
             .agg(F.min("key").alias("key"), F.first("spare").alias("spare"), F.first("least_spare").alias("least_spare"),
                  F.first("rare").alias("rare")))
    nodes = stored(nodes.withColumn("node", F.xxhash64("set")), "distinct-sets")
    postings = nodes.select("node", "least_spare", F.explode("rare").alias("shingle"))
    shared = postings.groupBy("shingle").agg(F.count("*").alias("size")).where("size > 1").select("shingle")
    possible = (postings.join(shared, "shingle").groupBy("node").agg(F.count("*").alias("met"), F.max("least_spare").alias("least_spare"))
                .where("met > least_spare").select("node"))
    listed = stored(nodes.join(possible, "node").select("set", "key", F.explode(F.slice("rare", 1, F.col("spare").cast("int") + 1))
                                                        .alias("shingle")), "rarest-lists")
    digests = [F.bit_xor(F.xxhash64("set", F.lit(i))).alias(f"digest{i}") for i in range(2)]
    # lists with the same members would all tell the same, so one of them stays
    lists = (listed.groupBy("shingle").agg(F.count("*").alias("size"), *digests).where("size > 1")
             .groupBy("size", "digest0", "digest1").agg(F.min("shingle").alias("shingle")).select("shingle"))
    members = stored(listed.join(lists, "shingle"), "shingle-lists")
    wanted = members.select("key", "set").distinct()
    sets = stored(_full_sets(texts.join(wanted, "key").select("set", "text"), words).dropDuplicates(["set"]), "full-sets")
    clusters = _clusters(sets, members.select("shingle", "set"), percent, block)

    def search(table: pa.Table) -> pa.Table:
        found = table.column("shingles").combine_chunks()
        values, ends = found.flatten().to_numpy(), np.concatenate([[0], np.cumsum(pc.list_value_length(found))])
        return _pairs_table(table.column("set"), linking_pairs([values[a:b] for a, b in zip(ends[:-1], ends[1:])], percent))

    clustered = _in_blocks(clusters.withColumnRenamed("node", "set"), "root", block).join(sets.select("set", "shingles"), "set")
    return connect(clustered.groupBy("root", "one", "other").applyInArrow(search, "a binary, b binary"))


def overlapping_documents(docs: DataFrame, percent: int = 90, words: int = WORDS, id_column: str = "doc_id",
                          text_column: str = "text", block: int = BLOCK) -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    Two texts are linked when their sets of ``words``-word shingles share at least
    ``percent`` percent (50 or more) of their union; case of A-Z does not matter. A text with fewer words
    is one shingle. component_id is the smallest id that links lead to. Null, empty and
    blank texts have no shingles and link with nothing. Rows that repeat an id are joined
    by their own texts; rows without an id take part and have a null component_id where
    their whole component has none. Other columns are not read.
    """
    key = F.xxhash64(id_column, text_column).alias("key")  # an id alone may stand for several texts
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), key, F.col(text_column).alias("text"))
    sketches = stored(_sketches(texts, shingle_frequencies(texts, words), percent, words), "rare-shingles")
    labels = _links(texts.select("key", "text"), sketches, percent, words, block)
    rooted = (sketches.select("doc", "n", "set").join(labels, sketches["set"] == labels["node"], "left")
              .select("doc", "n", F.coalesce("root", "set").alias("root")))
    smallest = rooted.where("n > 0").groupBy("root").agg(F.min("doc").alias("component"))
    return (rooted.join(smallest, "root", "left")
            .select(F.col("doc").alias(id_column), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc")).alias("component_id")))
