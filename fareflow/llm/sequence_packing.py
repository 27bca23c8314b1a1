"""Packing of tokenized documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum of
squared lengths, for kernels that attend within documents only). Documents are placed
longest first into the open sequence that fits them best in all three. Blocks of a few
thousand pieces are packed side by side, so the number of sequences is within one per
block of what one packer over the block size's mix of lengths would need.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.common import stored
from fareflow.llm.text_arrays import span_hashes, text_slices, word_bounds

BLOCK_PIECES = 1 << 14
CACHED_WORDS = 1_000_000  # a worker keeps them after the job, in arrays of about 35 bytes a word
CACHED_IDS = 8 * CACHED_WORDS
CACHED_RUNS = 100_000


def _byte_letters() -> dict[int, str]:
    """The letters that byte-level vocabularies write for bytes: printable ones stand for themselves, the rest follow 255."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {byte: chr(byte if byte in plain else next(others)) for byte in range(256)}


class WordIds:
    """Token ids of blank-separated words, each distinct word tokenized once per worker.

    The vocabulary drops white space and never merges across it, so the ids of a text
    are those of its words in order. Nor does it merge a run of letters with the signs
    after it, so ``word`` and ``word,`` share their work.
    """

    WORD = regex.compile(r"(\p{L}+)([^\s\p{L}\p{N}']*)")

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.runs: dict[str, bytes] = {"": b""}
        self.forget()

    def forget(self) -> None:
        """Start with no known words: their hashes in order, and where the ids of each begin and how many they are."""
        self.names = np.zeros(0, np.uint64)
        self.begins, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.uint32)
        self.ids = np.zeros(0, np.uint32)

    def of_run(self, run: str) -> bytes:
        ids = self.runs.get(run)
        if ids is None:
            spelled = run.encode().decode("latin-1").translate(self.letters)
            ids = self.runs[run] = array("I", [token.id for token in self.model.tokenize(spelled)]).tobytes()
        return ids

    def of_word(self, word: str) -> bytes:
        if word.isascii() or max(word) < "\u0250":
            match = self.WORD.fullmatch(unicodedata.normalize("NFC", word).lower())
            if match:
                return self.of_run(match[1]) + self.of_run(match[2])
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def learn(self, names: np.ndarray, text: bytes, starts: np.ndarray, stops: np.ndarray) -> None:
        """Tokenize the words not known yet. ``names`` are distinct hashes in order, each of the word between its bounds."""
        at = np.searchsorted(self.names, names)
        new = np.flatnonzero(np.searchsorted(self.names, names, side="right") == at)
        found = [self.of_word(text[a:b].decode()) for a, b in zip(starts[new].tolist(), stops[new].tolist())]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        begins = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), np.uint32)])
        self.names = np.insert(self.names, at[new], names[new])
        self.begins = np.insert(self.begins, at[new], begins)
        self.sizes = np.insert(self.sizes, at[new], sizes)

    def of_texts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a slice of texts, and the place of each text's first id (one more entry than texts)."""
        if len(self.names) > CACHED_WORDS or len(self.ids) > CACHED_IDS:
            self.forget()
        if len(self.runs) > CACHED_RUNS:
            self.runs = {"": b""}
        starts, stops, first = word_bounds(data, offsets)
        names, example, word = np.unique(span_hashes(data, starts, stops), return_index=True, return_inverse=True)
        self.learn(names, data.tobytes(), starts[example], stops[example])
        known = np.searchsorted(self.names, names)[word]
        size = self.sizes[known].astype(np.int64)
        ends = np.cumsum(size)
        places = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(self.begins[known] - (ends - size), size)
        return self.ids[places], np.concatenate([[0], ends])[first]


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """(id, piece, start, length, ids_crc32): every document's ids plus a closing 0, cut only where longer than ``capacity``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = word_ids(tokenizer)
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                ids, first = ids_of.of_texts(data, offsets)
                rows = []
                for text, (a, b) in enumerate(zip(first[:-1], first[1:])):
                    own = ids[a:b].astype("<u4").tobytes() + bytes(4)
                    for piece, start in enumerate(range(0, len(own), 4 * capacity)):
                        part = own[start:start + 4 * capacity]
                        rows.append((row + text, piece, start // 4, len(part) // 4, zlib.crc32(part)))
                owner, piece, start, length, crc = (np.array(x, dtype=np.int64) for x in zip(*rows))
                yield pa.record_batch([batch.column(0).take(pa.array(owner)), pa.array(piece.astype(np.int32)),
                                       pa.array(start), pa.array(length), pa.array(crc)],
                                      names=[id_column, "piece", "start", "length", "ids_crc32"])

    schema = docs.select(id_column).schema.add("piece", "integer")
    for name in ("start", "length", "ids_crc32"):
        schema = schema.add(name, "long")
    return docs.select(id_column, text_column).mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, capacity: int, most_documents: int, most_attention: float,
             weights: tuple[float, float, float] = (1.0, 0.1, 0.1), choose: str = "norm") -> np.ndarray:
    """The bin of every piece. Pieces go longest first, equal ones in their given order.

    Among the open bins that have room in all three capacities, ``norm`` takes the one
    with the smallest weighted norm of what would be left, ``dot`` the one whose free
    room points most in the piece's direction; ties go to the oldest bin.
    """
    limits = np.array([capacity, most_documents, most_attention], dtype=np.float64)
    weight = np.array(weights)
    bins = np.full(len(lengths), -1, dtype=np.int64)
    order = np.argsort(-lengths, kind="stable")
    room = np.zeros((3, 1024))
    names = np.zeros(1024, dtype=np.int64)
    opened = used = 0
    shortest = int(lengths.min()) if len(lengths) else 0
    for i in order:
        size = np.array([lengths[i], 1.0, float(lengths[i]) ** 2]) / limits
        free = room[:, :opened]
        best = -1
        if opened and lengths[i] < capacity:
            fits = (free >= (size - 1e-12)[:, None]).all(axis=0)
            if fits.any():
                cost = (weight @ (free - size[:, None]) ** 2 if choose == "norm" else -((weight * size) @ free))
                best = int(np.argmin(np.where(fits, cost, np.inf)))
        if best < 0:
            bins[i] = used
            left = 1 - size
            used += 1
            if left[0] * capacity < shortest - 1e-6:
                continue
            if opened == room.shape[1]:
                room = np.concatenate([room, np.zeros_like(room)], axis=1)
                names = np.concatenate([names, np.zeros_like(names)])
            room[:, opened], names[opened] = left, bins[i]
            opened += 1
        else:
            bins[i] = names[best]
            room[:, best] -= size
            if room[0, best] * capacity < shortest - 1e-6:
                opened -= 1
                room[:, best:opened] = room[:, best + 1:opened + 1].copy()
                names[best:opened] = names[best + 1:opened + 1].copy()
    return bins


def pack_pieces(pieces: DataFrame, capacity: int = 2048, most_documents: int | None = None,
                most_attention: int | None = None, choose: str = "norm", block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """Add sequence_id and offset to the rows of :func:`token_pieces`.

    Without explicit limits, the document and attention capacities are those that
    ``capacity`` tokens reach at most, so only tokens bind. A piece that alone breaks
    a tighter limit still gets a sequence of its own.
    """
    pieces = stored(pieces, "token-pieces")
    blocks = max(1, -(-pieces.count() // block_pieces))
    documents, attention = most_documents or capacity, most_attention or capacity ** 2

    def pack(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        bins = best_fit(lengths, capacity, documents, attention, choose=choose)
        order = np.argsort(bins, kind="stable")
        ends = np.cumsum(lengths[order])
        first = np.concatenate([[True], bins[order][1:] != bins[order][:-1]])
        begin = (ends - lengths[order])[np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
        offset = np.empty(len(order), dtype=np.int64)
        offset[order] = ends - lengths[order] - begin
        block = table.column("block").to_numpy()
        return (table.drop_columns(["block"]).append_column("sequence_id", pa.array((block << 32) + bins))
                .append_column("offset", pa.array(offset)))

    # the row's place in the stored table deals rows evenly, also those that repeat an id
    dealt = pieces.withColumn("block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)))
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return dealt.groupBy("block").applyInArrow(pack, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, id_column: str = "doc_id",
                   text_column: str = "text", **limits) -> DataFrame:
    """Tokenize and pack all rows of ``docs``; returns one row per piece.

    Columns: id, piece, start, length, ids_crc32, sequence_id, offset. A null or empty text
    is a document of one token, the closing 0. Rows that repeat an id are packed
    separately. Other columns are not read. ``tokenizer`` is the path of a word-level
    vocabulary file that every executor can read.
    """
    return pack_pieces(token_pieces(docs, tokenizer, capacity, id_column, text_column), capacity, **limits)
