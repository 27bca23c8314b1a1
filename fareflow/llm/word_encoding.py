"""Byte-level BPE over a corpus: the distinct words of each block of texts are encoded once, ids return to their places.

A word is a blank with what follows up to the next blank that begins a word; the split
patterns of these vocabularies always begin a new match there. Texts are grouped in blocks
of some megabytes. A first pass sends each block's distinct words, dealt by hash, to be
encoded; every word of the corpus has one place where that happens. Only the ids return to
the block, which lists its words in the same order again and puts the ids together by their
positions in its texts. Blocks travel compressed, and so do the lists of words and ids, so
far less moves than one row per word would take.

Blocks are named by a hash of their content, so a recomputed task asks for the same words.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.llm.text_arrays import text_slices

BLOCK_BYTES = 1 << 23
SPARE_BYTES = 1 << 16  # blocks end between texts, so an equal share is rarely met exactly
CACHED_WORDS = 300_000
SLICE_IDS = 1 << 18
_SCHEMA = "block binary, bucket int, sizes binary, body binary"


@lru_cache(maxsize=2)
def ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def _id_width(path: str) -> type:
    """Ids travel as 16-bit numbers where the vocabulary allows."""
    return np.uint16 if max(ranks(path).values()) < 1 << 16 else np.uint32


@lru_cache(maxsize=2)
def encoder(path: str, pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(os.path.basename(path), pat_str=pattern, mergeable_ranks=ranks(path), special_tokens={})


def _packed(parts: list[bytes]) -> tuple[bytes, bytes]:
    squeeze = zstandard.ZstdCompressor(level=3).compress
    return squeeze(np.fromiter(map(len, parts), np.uint32, len(parts)).tobytes()), squeeze(b"".join(parts))


def _unpacked(sizes: bytes, body: bytes) -> list[bytes]:
    expand = zstandard.ZstdDecompressor().decompress
    ends = np.cumsum(np.frombuffer(expand(sizes), np.uint32), dtype=np.int64).tolist()
    body = expand(body)
    return [body[a:b] for a, b in zip([0, *ends], ends)]


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes, list[bytes]]]:
    """First row, name and texts of every block of a batch of (id, text).

    The blocks of a batch are about equally large. A small one left over would repeat most
    of the words of the others, and the largest one decides how much memory a task needs.
    """
    size = pc.sum(pc.binary_length(batch.column(1))).as_py() or 0
    for first, data, offsets in text_slices(batch.column(1), size // max(1, -(-size // BLOCK_BYTES)) + SPARE_BYTES):
        body = data.tobytes()
        texts = [body[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        yield first, xxhash.xxh3_128_digest(body + offsets.tobytes()), texts


_ODD_BLANK = re.compile(r" (?:\s|\Z)")
_WORD_BLANK = re.compile(r" (?=\S)")


def _words(text: bytes) -> list[str]:
    """A text cut at the blanks that begin a word; the blanks themselves are left out."""
    text = text.decode()
    return _WORD_BLANK.split(text) if _ODD_BLANK.search(text) else text.split(" ")


def _distinct_words(texts: list[bytes]) -> list[bytes]:
    """The distinct words of a block: the first ones of its texts as they are, all others with their blank."""
    openings: set[str] = set()
    others: set[str] = set()
    for text in texts:
        words = _words(text)
        openings.add(words[0])
        others.update(words[1:])
    return [word.encode() for word in openings] + [b" " + word.encode() for word in others]


def _shares(texts: list[bytes], buckets: int) -> list[list[bytes]]:
    """The distinct words of a block, dealt by hash; each share is in order, so that its ids can return without the words."""
    shares: list[list[bytes]] = [[] for _ in range(buckets)]
    for word in _distinct_words(texts):
        shares[zlib.crc32(word) % buckets].append(word)
    return [sorted(share) for share in shares]


def encode_documents(docs: DataFrame, ranks_path: str, pattern: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """(id, ids): the token ids of every whole text, each match of ``pattern`` encoded by itself.

    Null and empty texts have no ids. Rows that repeat an id are encoded one by one.
    No special tokens are recognized. A blank before a sign other than white space must begin
    a match of ``pattern``, as in all vocabularies of this kind. ``docs`` must read the same rows in the same order
    again, as a table scan does; otherwise the job stops with an error instead of
    returning wrong ids. Other columns are not read.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    id_type = docs.schema[id_column].dataType
    texts = docs.select(id_column, text_column)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, name, block in _blocks(batch):
                packed = [_packed(share) for share in _shares(block, buckets)]
                yield pa.record_batch([pa.array([name] * buckets, pa.binary()), pa.array(range(buckets), pa.int32()),
                                       *(pa.array(x, pa.binary()) for x in zip(*packed))],
                                      names=["block", "bucket", "sizes", "body"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks_path, pattern).encode_ordinary
        width = _id_width(ranks_path)
        known: dict[bytes, bytes] = {}
        for batch in batches:
            for block, bucket, sizes, body in zip(*(column.to_pylist() for column in batch.columns)):
                words, found = _unpacked(sizes, body), []
                for word in words:
                    ids = known.get(word)
                    if ids is None:
                        if len(known) > CACHED_WORDS:
                            known.clear()
                        ids = known[word] = np.array(encode(word.decode()), width).tobytes()
                    found.append(ids)
                sizes, body = _packed(found)
                yield pa.record_batch([pa.array([block], pa.binary()), pa.array([bucket], pa.int32()),
                                       pa.array([sizes], pa.binary()), pa.array([body], pa.binary())],
                                      names=["block", "bucket", "sizes", "body"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, name, block in _blocks(batch):
                sizes, body = _packed(block)
                yield pa.record_batch([pa.array([name], pa.binary()), pa.array([-1], pa.int32()), pa.array([sizes], pa.binary()),
                                       pa.array([body], pa.binary()),
                                       pa.array([batch.column(0).slice(first, len(block)).to_pylist()],
                                                pa.list_(batch.schema.field(0).type))],
                                      names=["block", "bucket", "sizes", "body", "names"])

    def assemble(table: pa.Table) -> pa.Table:
        width = _id_width(ranks_path)
        carried, openings, others, answers = [], {}, {}, {}
        for row in table.to_pylist():
            if row["bucket"] < 0:
                carried.append(row)
            else:
                answers[row["bucket"]] = row["sizes"], row["body"]
        if not carried or len(answers) != buckets:
            raise ValueError("a block of texts changed between two reads of the same table")
        encoded, texts = [], _unpacked(carried[0]["sizes"], carried[0]["body"])
        for bucket, share in enumerate(_shares(texts, buckets)):
            for word, ids in zip(share, _unpacked(*answers.pop(bucket)), strict=True):
                word = word.decode()
                if word[:1] == " ":
                    others[word[1:]] = ids
                else:
                    openings[word] = ids
        for text in texts:
            words = _words(text)
            opening = others[words[0][1:]] if words[0][:1] == " " else openings[words[0]]
            encoded.append(opening + b"".join(map(others.__getitem__, words[1:])))
        owners = [name for row in carried for name in row["names"]]
        encoded *= len(carried)
        ends = np.concatenate([[0], np.cumsum([len(ids) // width().itemsize for ids in encoded])]).astype(np.int32)
        return pa.table({id_column: pa.array(owners, table.schema.field("names").type.value_type),
                         "ids": pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(encoded), width).astype(np.int32)))})

    asked = texts.mapInArrow(ask, _SCHEMA)
    answered = asked.repartition(buckets, "bucket").mapInArrow(answer, _SCHEMA)
    names = f"names array<{id_type.simpleString()}>"
    blocks = texts.mapInArrow(send, f"{_SCHEMA}, {names}")
    met = blocks.unionByName(answered, allowMissingColumns=True)
    return met.groupBy("block").applyInArrow(assemble, docs.select(id_column).schema.add("ids", T.ArrayType(T.IntegerType())))


def decode_documents(encoded: DataFrame, ranks_path: str, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """``encoded`` plus ``decoded``, the bytes that the ids stand for, by joining them with the table of tokens.

    The table has one entry per token of the vocabulary and is read by each worker. A
    null list decodes to nothing; an id outside the vocabulary is an error.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [b""] * (max(ranks(ranks_path).values()) + 1)
        for token, rank in ranks(ranks_path).items():
            table[rank] = token
        sizes = np.fromiter(map(len, table), np.int64, len(table))
        begins, spelled = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(table), np.uint8)
        for batch in batches:
            lists = batch.column(place)
            ids = np.asarray(lists.flatten())
            ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0))])
            last = 0
            while last < len(lists):
                row = last
                last = min(len(lists), max(row + 1, int(np.searchsorted(ends, ends[row] + SLICE_IDS, side="right")) - 1))
                part = ids[ends[row]:ends[last]]
                size = sizes[part]
                after = np.concatenate([[0], np.cumsum(size)])
                body = spelled[np.arange(after[-1]) + np.repeat(begins[part] - after[:-1], size)].tobytes()
                cuts = after[ends[row:last + 1] - ends[row]].tolist()
                texts = pa.array([body[x:y] for x, y in zip(cuts, cuts[1:])], pa.binary())
                yield pa.record_batch([*batch.slice(row, last - row).columns, texts], names=names)

    place = encoded.columns.index(ids_column)
    names = [*encoded.columns, "decoded"]
    return encoded.mapInArrow(decode, encoded.select("*").schema.add("decoded", "binary"))


def encoding_digests(encoded: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """(id, n_tokens, ids_sha256, decoded_sha256) of encoded and decoded documents, to compare encodings by."""
    spelled = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select(id_column, F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(spelled.cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
