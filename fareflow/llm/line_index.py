"""Removal of lines that many documents share, by probing compact line arrays.

Every distinct line gets one place in the arrays of its shard through a minimal perfect
hash: no keys are stored, only a 32-bit fingerprint, the number of documents that hold
the line (up to 255) and the smallest id among them. A shard has a bounded number of
lines, so one task can build it and another can hold it while the line hashes of the
documents stream past. Shards of very common lines are copied, and their probes dealt
over the copies. Only the lines to drop travel back to the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.common import stored, unused_name
from fareflow.llm.text_arrays import mix

SHARD_LINES = 1 << 18
BLANKS = b" \t\n\x0b\x0c\r"
NO_ID = (1 << 63) - 1


class PerfectHash:
    """Maps n distinct 64-bit keys to 0..n-1. Each level keeps the keys that are alone at their place."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks = []
        below = 0
        for level in levels:
            ranks = np.cumsum(level, dtype=np.int64) - 1 + below
            below += int(level.sum())
            self.ranks.append(ranks)

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = -(-2 * len(keys) // 8) * 8
            places = cls._places(keys, len(levels), size)
            alone = np.bincount(places, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[places]]
        return cls(levels)

    def index(self, keys: np.ndarray) -> np.ndarray:
        """Place of every key; a key that was not built in may get any place or -1."""
        found = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for number, (level, ranks) in enumerate(zip(self.levels, self.ranks)):
            places = self._places(keys[left], number, len(level))
            hit = level[places]
            found[left[hit]] = ranks[places[hit]]
            left = left[~hit]
        return found

    def packed(self) -> list[bytes]:
        return [np.packbits(level).tobytes() for level in self.levels]

    @classmethod
    def unpacked(cls, parts: list[bytes]) -> PerfectHash:
        return cls([np.unpackbits(np.frombuffer(part, np.uint8)).astype(bool) for part in parts])


def line_hash(line: bytes, shortest: int) -> bytes | None:
    """128-bit hash of a lower-cased line without outer blanks; None if it has under ``shortest`` characters."""
    line = line.strip(BLANKS)
    if len(line) < shortest or len(line) < 4 * shortest and len(line.decode("utf-8", "replace")) < shortest:
        return None
    return xxhash.xxh3_128_digest(line)


def _line_hashes(docs: DataFrame, shortest: int) -> DataFrame:
    """(high, low, doc): the distinct line hashes of every row of (doc, text)."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, owner = [], []
            for row, text in enumerate(batch.column(1)):
                text = (text.as_py() or "").encode().lower()
                own = {h for h in (line_hash(line, shortest) for line in text.split(b"\n")) if h}
                found += own
                owner += [row] * len(own)
            both = np.frombuffer(b"".join(found), np.int64).reshape(-1, 2)
            yield pa.record_batch([pa.array(both[:, 0].copy()), pa.array(both[:, 1].copy()),
                                   batch.column(0).take(pa.array(owner, pa.int64()))], names=["high", "low", "doc"])

    return docs.mapInArrow(hashes, "high long, low long, doc long")


ARRAYS = "places array<binary>, fingerprints binary, counts binary, holders binary"


def _build_shard(table: pa.Table) -> pa.Table:
    high, low = (table.column(name).to_numpy().view(np.uint64) for name in ("high", "low"))
    keys = mix(high) ^ low
    places = PerfectHash.build(keys)
    at = places.index(keys)
    fingerprints, counts, holders = np.zeros(len(at), np.uint32), np.zeros(len(at), np.uint8), np.zeros(len(at), np.int64)
    fingerprints[at] = (high >> np.uint64(32)).astype(np.uint32)
    counts[at] = np.minimum(table.column("n").to_numpy(), 255)
    holders[at] = table.column("first").to_numpy()
    return pa.table({"shard": table.column("shard").slice(0, 1), "places": pa.array([places.packed()], pa.list_(pa.binary())),
                     "fingerprints": pa.array([fingerprints.tobytes()], pa.binary()),
                     "counts": pa.array([counts.tobytes()], pa.binary()),
                     "holders": pa.array([holders.tobytes()], pa.binary())})


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by shard, each shard's arrays before its probes."""
    shard, places, fingerprints, counts, holders = None, None, None, None, None
    for batch in batches:
        shards = batch.column("shard").to_numpy()
        arrays = np.asarray(batch.column("kind")) == 0
        cuts = np.unique(np.concatenate([[0], np.flatnonzero(arrays), np.flatnonzero(arrays) + 1, [len(shards)]]))
        for a, b in zip(cuts[:-1], cuts[1:]):
            if arrays[a]:
                shard, places = shards[a], PerfectHash.unpacked(batch.column("places")[a].as_py())
                fingerprints, counts, holders = (np.frombuffer(batch.column(name)[a].as_py(), kind) for name, kind in
                                                 (("fingerprints", np.uint32), ("counts", np.uint8), ("holders", np.int64)))
                continue
            if (shards[a:b] != shard).any():
                raise ValueError("line hashes arrived without the arrays of their shard")
            part = batch.slice(a, b - a)
            high, low = (part.column(name).to_numpy().view(np.uint64) for name in ("high", "low"))
            at = places.index(mix(high) ^ low)
            if (fingerprints[at] != (high >> np.uint64(32)).astype(np.uint32)).any():
                raise ValueError("a line hash is missing from the arrays of its shard")
            drop = (counts[at] > 1) & (holders[at] != part.column("doc").to_numpy())
            yield part.select(["doc", "low"]).filter(pa.array(drop))


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shortest: int = 10) -> DataFrame:
    """(doc, dropped): for each document the hashes of its lines that a document with a smaller id also holds."""
    texts = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("doc"), F.col(text_column))
    hashes = stored(_line_hashes(texts, shortest), "line-hashes")
    rows = hashes.count()
    shards = max(1, -(-rows // SHARD_LINES))
    shard = F.pmod(F.col("high"), F.lit(shards)).cast("int")
    lines = (hashes.groupBy("high", "low")
             .agg(F.min("doc").alias("first"), F.max("doc").alias("last"), F.count("*").alias("rows"))
             .select(shard.alias("shard"), "high", "low", "first", "rows",
                     F.when(F.col("first") == F.col("last"), 1).otherwise(F.col("rows")).alias("n")))
    arrays = stored(lines.groupBy("shard").applyInArrow(_build_shard, f"shard int, {ARRAYS}"), "line-arrays")
    # a line that a large part of all documents hold makes its shard's probes many: deal them over copies
    busy = (hashes.groupBy(shard.alias("shard")).agg(F.count("*").alias("n"))
            .where(F.col("n") > 4 * SHARD_LINES).collect())
    copies = F.lit(1)
    if busy:
        copies = F.coalesce(F.create_map(*[F.lit(x) for r in busy for x in (r["shard"], -(-r["n"] // SHARD_LINES))])
                            [F.col("shard")], F.lit(1))
    names = ["places", "fingerprints", "counts", "holders"]
    probes = hashes.withColumn("shard", shard).select(
        "shard", F.pmod(F.xxhash64("doc"), copies).cast("int").alias("copy"), F.lit(1).alias("kind"), "high", "low", "doc",
        *[F.lit(None).cast(arrays.schema[name].dataType).alias(name) for name in names])
    shelves = arrays.select("shard", F.explode(F.sequence(F.lit(0), (copies - 1).cast("int"))).alias("copy"),
                            F.lit(0).alias("kind"), *[F.lit(0).cast("long").alias(x) for x in ("high", "low", "doc")], *names)
    met = shelves.unionByName(probes).repartition("shard", "copy").sortWithinPartitions("shard", "copy", "kind")
    return met.mapInArrow(_probe, "doc long, low long").groupBy("doc").agg(F.collect_list("low").alias("dropped"))


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shortest: int = 10) -> DataFrame:
    """``docs`` without lines that another document holds already, plus n_lines and n_dropped.

    Lines are compared without outer blanks and without the case of A-Z. A line of at
    least ``shortest`` characters that two or more documents hold stays only in the one
    with the smallest id, there with all its repetitions. A null or empty text is one
    empty line; a text that loses every line becomes empty. Rows that share an id count
    as one document, and so do rows without an id, which come last. Other columns pass
    through, except that a column named n_lines or n_dropped is replaced.
    """
    drops = repeated_lines(docs, id_column, text_column, shortest)
    kept = [name for name in docs.columns if name not in ("n_lines", "n_dropped")]
    place = kept.index(text_column)
    key = F.coalesce(docs[id_column].cast("long"), F.lit(NO_ID))
    joined = docs.join(drops, key == drops["doc"], "left").select(*[docs[name] for name in kept], drops["dropped"].alias(unused_name(docs, "dropped")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, losses = [], [], []
            for text, dropped in zip(batch.column(place), batch.column(len(kept))):
                text, gone = text.as_py(), 0
                totals.append((text or "").count("\n") + 1)
                if dropped.is_valid and text is not None:  # another row with this id may have lost the lines
                    dropped = set(dropped.as_py())
                    lines = text.split("\n")
                    left = []
                    for line in lines:
                        found = line_hash(line.encode().lower(), shortest)
                        if not (found and int.from_bytes(found[8:], "little", signed=True) in dropped):
                            left.append(line)
                    text, gone = "\n".join(left), len(lines) - len(left)
                texts.append(text)
                losses.append(gone)
            columns = list(batch.columns[:-1])
            columns[place] = pa.array(texts, columns[place].type)
            yield pa.record_batch([*columns, pa.array(totals, pa.int64()), pa.array(losses, pa.int64())],
                                  names=[*kept, "n_lines", "n_dropped"])

    return joined.mapInArrow(cut, docs.select(*kept).schema.add("n_lines", "long").add("n_dropped", "long"))
