"""Language identification with a bit-sliced Bloom filter of byte n-grams.

One table of bit masks answers for all languages at once: slot ``s`` holds one bit
per language, and an n-gram belongs to every language whose bit is set in all of
the n-gram's slots. A text's language is the one that knows the largest share of
its n-grams, after subtracting the hits that a filter this full gives by chance.

Only n-grams that make up at least ``min_share`` of a language's text enter the
filter, so a language has at most ``1 / min_share`` of them however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.text_arrays import LOWER, mix, text_slices

GRAM = 5
PROBES = 3
UNDETERMINED = "und"
SLICE = 1 << 18  # a dozen 8-byte arrays are held for every byte of a slice


def gram_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the windows of GRAM bytes at every byte, and which windows lie inside one text."""
    lowered = LOWER[data]
    padded = np.concatenate([lowered, np.zeros(GRAM, np.uint8)]).astype(np.uint64)
    grams = np.zeros(len(data), dtype=np.uint64)
    for i in range(GRAM):
        grams = (grams << np.uint64(8)) | padded[i:i + len(data)]
    inside = np.ones(len(data), dtype=bool)
    for end in offsets[1:]:
        inside[max(0, end - GRAM + 1):end] = False
    return mix(grams), inside


@dataclass
class LanguageFilter:
    """Languages in alphabetical order, and their filter: slots by 64-language groups."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray
    usual: int

    @classmethod
    def build(cls, languages: list[str], grams: np.ndarray, owner: np.ndarray, usual: str,
              bits_per_gram: int = 16) -> LanguageFilter:
        """grams[i] (a hash) occurs in languages[owner[i]]; ``usual`` is the language of most documents."""
        fullest = int(np.bincount(owner, minlength=1).max()) if len(owner) else 1
        size = 1 << max(10, (fullest * bits_per_gram - 1).bit_length())
        groups = (len(languages) + 63) // 64 or 1
        slots = np.zeros((groups, size), dtype=np.uint64)
        bits = np.uint64(1) << (owner % 64).astype(np.uint64)
        for probe in range(PROBES):
            np.bitwise_or.at(slots, (owner // 64, cls._slot(grams, probe, size)), bits)
        fill = [float(((slots[i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean()) for i in range(len(languages))]
        return cls(languages, slots, np.array(fill) ** PROBES, languages.index(usual) if usual in languages else 0)

    @staticmethod
    def _slot(grams: np.ndarray, probe: int, size: int) -> np.ndarray:
        return ((grams >> np.uint64(21 * probe)) & np.uint64(size - 1)).astype(np.int64)

    def shares(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Texts by languages: the share of a text's n-grams that the language knows, corrected for chance hits."""
        grams, inside = gram_hashes(data, offsets)
        total = self._per_text(inside, offsets)
        result = np.zeros((len(offsets) - 1, len(self.languages)))
        size = self.slots.shape[1]
        places = [self._slot(grams, probe, size) for probe in range(PROBES)]
        for group, slots in enumerate(self.slots):
            masks = slots[places[0]]
            for place in places[1:]:
                masks &= slots[place]
            masks[~inside] = 0
            for i in range(group * 64, min(len(self.languages), group * 64 + 64)):
                hits = self._per_text((masks >> np.uint64(i % 64)) & np.uint64(1), offsets)
                chance = self.chance[i]
                result[:, i] = (hits - total * chance) / np.maximum(total * (1 - chance), 1e-9)
        return np.clip(result, 0, 1)

    @staticmethod
    def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(flags) + 1, dtype=np.int64)
        np.cumsum(flags, dtype=np.int64, out=sums[1:])
        return sums[offsets[1:]] - sums[offsets[:-1]]

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score of every text; ``und`` and 0 where there is no letter."""
        names, scores = [], []
        for _, data, offsets in text_slices(texts, SLICE):
            if not self.languages:
                break
            shares = self.shares(data, offsets)
            best = np.where(shares.max(axis=1) > 0, shares.argmax(axis=1), self.usual)
            names += [self.languages[i] for i in best]
            scores.append(shares[np.arange(len(best)), best])
        names = names or [UNDETERMINED] * len(texts)
        score = np.concatenate(scores) if scores else np.zeros(len(texts))
        lettered = np.asarray(pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False))
        return [name if x else UNDETERMINED for name, x in zip(names, lettered)], np.where(lettered, score, 0.0)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = np.asarray(batch.column(1).to_pylist(), dtype=object)
        for first, data, offsets in text_slices(batch.column(0)):
            grams, inside = gram_hashes(data, offsets)
            of_text = languages[first:first + len(offsets) - 1]
            of_gram = np.repeat(np.arange(len(of_text)), np.diff(offsets))
            for language in set(of_text):
                kept = inside & (of_text == language)[of_gram]
                found, counts = np.unique(grams[kept], return_counts=True)
                yield pa.record_batch([pa.array([language] * len(found), pa.string()), pa.array(found.view(np.int64)),
                                       pa.array(counts)], names=["language", "gram", "n"])


def learn_languages(examples: DataFrame, text_column: str = "text", language_column: str = "lang",
                    id_column: str = "doc_id", examples_per_language: int = 3000, min_share: float = 2e-5) -> LanguageFilter:
    """Learn the n-grams of every language that occurs in ``examples``.

    About ``examples_per_language`` texts of each language are read, chosen by a hash
    of their ids; rarer languages are read whole. Rows without a language or text
    teach nothing. Without any example the filter knows no language.
    """
    known = examples.where(F.col(language_column).isNotNull() & F.col(text_column).isNotNull())
    sizes = {r["language"]: r["n"] for r in known.groupBy(F.col(language_column).alias("language"))
             .agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageFilter.build([], np.zeros(0, np.uint64), np.zeros(0, np.int64), "")
    place = F.pmod(F.xxhash64(F.col(id_column), F.lit(3)), F.lit(1_000_000))
    shares = F.create_map(*[F.lit(x) for name, n in sizes.items()
                            for x in (name, int(min(1.0, examples_per_language / n) * 1_000_000))])
    chosen = known.where(place < shares[F.col(language_column)]).select(text_column, language_column)
    counts = (chosen.mapInArrow(_count_grams, "language string, gram long, n long")
              .groupBy("language", "gram").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
    common = (counts.join(totals, "language").where((F.col("n") >= F.col("total") * min_share) & (F.col("n") > 1))
              .select("language", "gram").toPandas())
    languages = sorted(sizes)
    owner = common["language"].map({name: i for i, name in enumerate(languages)}).to_numpy(dtype=np.int64)
    return LanguageFilter.build(languages, common["gram"].to_numpy(dtype=np.int64).view(np.uint64), owner,
                                max(languages, key=lambda name: sizes[name]))


def predict_languages(docs: DataFrame, model: LanguageFilter, id_column: str = "doc_id", text_column: str = "text",
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """The language of every document's whole text.

    Returns one row per input row: the id, the columns named in ``keep``, lang_pred
    and score. Texts that are null, empty or without a letter get ``und`` and score
    0; a text too short for any n-gram gets the most frequent language and score 0.
    Ties go to the language first in the alphabet. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most 1 / min_share n-grams a language

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = shared.value.predict(batch.column(0))
            yield pa.record_batch([*batch.columns[1:], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                  names=[*fields, "lang_pred", "score"])

    fields = [id_column, *keep]
    schema = docs.select(*fields).schema.add("lang_pred", "string").add("score", "double")
    return docs.select(F.col(text_column), *fields).mapInArrow(predict, schema)


def keep_known_languages(docs: DataFrame, model: LanguageFilter, least: float = 0.1, text_column: str = "text") -> DataFrame:
    """The documents written in a known language, with all their columns.

    Goes: a text that is null or has no letter, and one that knows less than the
    share ``least`` of its best language's n-grams (unless it is too short to tell).
    A model without languages can't judge: then every text with a letter stays.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place)
            if not shared.value.languages:
                yield batch.filter(pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False))
                continue
            names, scores = shared.value.predict(texts)
            short = np.asarray(pc.fill_null(pc.utf8_length(texts), 0)) < 20
            known = np.array([name != UNDETERMINED for name in names], dtype=bool)
            yield batch.filter(pa.array(known & (short | (scores >= least))))

    return docs.mapInArrow(keep, docs.schema)
