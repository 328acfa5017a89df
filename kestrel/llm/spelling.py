"""Spelling variants: words one edit apart, and the usual form each rare spelling belongs to.

For each word of the vocabulary its edits are looked up in Bloom filters that all tasks hold. What the
filters let through is a short list; only that is joined with the vocabulary, which removes false hits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import scratch_path

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BITS_PER_WORD = 32
MAX_BLOCKS = 1 << 24  # of 64 bits: the filters take 128 MB at most, however large the vocabulary
SEGMENT_BLOCKS = 1 << 13
SLICE_EDITS = 1 << 21


def word_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, ``word``) per maximal run of Latin letters in the whole texts, with A-Z in lower case."""
    runs = F.regexp_extract_all(F.translate(text_col, UPPER, LOWER), F.lit(LETTERS), F.lit(0))
    return docs.select(id_col, F.explode(runs).alias("word"))


def _mixed(place: np.ndarray, letter: np.ndarray) -> np.ndarray:
    """A 64-bit hash of a letter at a place in its word; a word's hash is the exclusive or of these."""
    x = place.astype(np.uint64) << np.uint64(21) | letter.astype(np.uint64)
    x = (x + np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(32)


class Letters:
    """The letters of many words in one row, with the hashes of the words as they are and without each letter."""

    def __init__(self, words: list[str]):
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.letter = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        self.word = np.repeat(np.arange(len(words)), sizes)
        starts = np.cumsum(sizes) - sizes
        self.place = np.arange(len(self.letter)) - starts[self.word]
        self.size = sizes[self.word]
        self.own = _mixed(self.place, self.letter)
        # Hashes of the letters before each place, and of those after it when they move up by one.
        before = np.concatenate([[np.uint64(0)], np.bitwise_xor.accumulate(self.own)])
        moved = np.concatenate([[np.uint64(0)], np.bitwise_xor.accumulate(_mixed(self.place - 1, self.letter))])
        ends = starts + sizes
        self.whole = before[ends] ^ before[starts]
        at = np.arange(len(self.letter))
        self.without = before[at] ^ before[starts[self.word]] ^ moved[ends[self.word]] ^ moved[at + 1]
        # Of a run of equal letters any one may go; only the first does.
        self.first = np.ones(len(self.letter), bool)
        self.first[1:] = (self.letter[1:] != self.letter[:-1]) | (self.place[1:] == 0)


def _mask(hashes: np.ndarray) -> np.ndarray:
    """Five bits of a block."""
    one, low = np.uint64(1), np.uint64(63)
    mask = one << (hashes & low)
    for shift in (6, 12, 18, 24):
        mask |= one << (hashes >> np.uint64(shift) & low)
    return mask


class BloomFilters:
    """One blocked Bloom filter per word length, side by side in one row of blocks.

    A word sets its bits in a single block, so that a look-up reads one number.
    """

    def __init__(self, counts: dict[int, int]):
        """``counts``: words by length. Filters hold a power of two of blocks, and fewer bits a word beyond ``MAX_BLOCKS``."""
        self.lengths = np.array(sorted(counts), np.int64)
        wanted = np.array([counts[n] * BITS_PER_WORD / 64 for n in sorted(counts)])
        wanted *= min(1.0, MAX_BLOCKS / max(wanted.sum(), 1)) if len(wanted) else 1
        sizes = 2 ** np.floor(np.log2(np.maximum(wanted, 1))).astype(np.int64)
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        self.low = np.append(sizes - 1, 0).astype(np.uint64)
        self.blocks = np.zeros(0, np.uint64)

    def fill(self, segments: Iterable[tuple[int, bytes]]) -> None:
        """Take over the blocks of all segments. One more block stays empty, for lengths without words."""
        self.blocks = np.zeros(self.starts[-1] + 1, np.uint64)
        for segment, blocks in segments:
            part = self.blocks[segment * SEGMENT_BLOCKS:(segment + 1) * SEGMENT_BLOCKS]
            part[:] = np.frombuffer(blocks, np.uint64)[:len(part)]

    def block(self, lengths: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.lengths, lengths)
        known = self.lengths[np.minimum(at, len(self.lengths) - 1)] == lengths
        at = np.where(known, at, len(self.lengths))
        return self.starts[at] + (hashes >> np.uint64(30) & self.low[at]).astype(np.int64)

    def holds(self, lengths: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        mask = _mask(hashes)
        return self.blocks[self.block(lengths, hashes)] & mask == mask


def _filters(vocabulary: DataFrame) -> BloomFilters:
    """Filters over all words. Tasks set the bits, each for its own segment of blocks; the driver joins the segments."""
    counts = vocabulary.groupBy(F.char_length("word").cast("long").alias("length")).count()
    filters = BloomFilters({row["length"]: row["count"] for row in counts.collect()})
    if not len(filters.lengths):
        return filters

    def places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_pylist()
            hashes = Letters(words).whole
            blocks = filters.block(np.fromiter(map(len, words), np.int64, len(words)), hashes)
            yield pa.RecordBatch.from_arrays([pa.array(blocks // SEGMENT_BLOCKS), pa.array(blocks % SEGMENT_BLOCKS),
                                              pa.array(_mask(hashes).view(np.int64))], ["segment", "block", "mask"])

    def packed(segment: pa.Table) -> pa.Table:
        blocks = np.zeros(SEGMENT_BLOCKS, np.int64)
        np.bitwise_or.at(blocks, segment["block"].to_numpy(), segment["mask"].to_numpy())
        return pa.table({"segment": segment["segment"][:1], "blocks": pa.array([blocks.tobytes()], pa.binary())})
    marks = vocabulary.select("word").mapInArrow(places, "segment bigint, block bigint, mask bigint")
    filters.fill(tuple(row) for row in marks.groupBy("segment").applyInArrow(packed, "segment bigint, blocks binary").toLocalIterator())
    return filters


def probable_pairs(words: list[str], filters: BloomFilters, alphabet: np.ndarray) -> Iterator[tuple[int, str]]:
    """(index of a word, edited word) for every edit that the filters let through.

    Edits are each letter taken out and each replaced by a later one of ``alphabet``. Pairs that differ by
    an inserted or an earlier letter are found from their other word, so that each pair comes up once.
    """
    text = Letters(words)
    for at in np.flatnonzero(text.first & filters.holds(text.size - 1, text.without)):
        word, place = words[text.word[at]], text.place[at]
        yield text.word[at], word[:place] + word[place + 1:]
    step = max(SLICE_EDITS // max(len(alphabet), 1), 1)
    for start in range(0, len(text.letter), step):
        part = slice(start, start + step)
        rest = text.whole[text.word[part]] ^ text.own[part]
        at, new = np.nonzero(alphabet > text.letter[part, None])
        hashes = rest[at] ^ _mixed(text.place[part][at], alphabet[new])
        hit = filters.holds(text.size[part][at], hashes)
        for i, letter in zip(at[hit] + start, alphabet[new[hit]]):
            word, place = words[text.word[i]], text.place[i]
            yield text.word[i], word[:place] + chr(letter) + word[place + 1:]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of words of ``vocabulary`` (word, n) that differ by one inserted, deleted or replaced letter.

    Each pair comes both ways round, as ``word``, ``n``, ``near`` and ``near_n``. Every word must be there once.
    """
    spark = vocabulary.sparkSession
    letters = vocabulary.select(F.explode(F.split("word", "")).alias("letter")).distinct().collect()
    alphabet = np.array(sorted(ord(row["letter"]) for row in letters if row["letter"]), np.uint32)
    shared = spark.sparkContext.broadcast(_filters(vocabulary))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = batch.column(0).to_pylist(), batch.column(1)
            pairs = list(probable_pairs(words, shared.value, alphabet)) if len(shared.value.lengths) else []
            at = pa.array([i for i, _ in pairs], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at), counts.take(at), pa.array([near for _, near in pairs], pa.string())],
                                             ["word", "n", "near"])
    probable = vocabulary.select("word", "n").mapInArrow(run, "word string, n bigint, near string")
    pairs = probable.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    return pairs.select(F.inline(F.array(F.struct("word", "n", "near", "near_n"),
                                         F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"),
                                                  F.col("word").alias("near"), F.col("n").alias("near_n")))))


def _roots(forms: DataFrame) -> DataFrame:
    """For every word with a form, the last word that its forms lead to.

    Each round doubles the number of forms followed. A form is several times as usual as its word, so a few rounds do.
    """
    spark = forms.sparkSession
    roots = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while True:
        path = scratch_path(spark, "spelling-roots")
        roots.write.parquet(path)
        roots = spark.read.parquet(path)
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                           F.col("further").isNotNull().alias("moved"))


def spelling_variants(words: DataFrame, min_chars: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The usual spelling of every word of at least ``min_chars`` letters that occurs ``min_count`` times.

    ``words`` has one row per occurrence (``word``; null or empty ones do not count). ``form`` is the most
    frequent word one edit away (the first in code-point order among equals), if it is at least ``ratio`` times
    as frequent; ``root`` is the word at the end of the chain of forms, or the word itself. ``n`` and
    ``form_n`` are the occurrences of word and form, and ``n_near`` the number of words one edit away.
    """
    spark: SparkSession = words.sparkSession
    path = scratch_path(spark, "spelling-words")
    counts = words.where(F.char_length("word") >= max(min_chars, 1)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counts.where(F.col("n") >= min_count).write.parquet(path)
    vocabulary = spark.read.parquet(path)
    usual = F.min(F.when(F.col("near_n") >= ratio * F.col("n"), F.struct((-F.col("near_n")).alias("less"), "near")))
    near_path = scratch_path(spark, "spelling-near")
    near_words(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), usual.alias("usual")).select(
        "word", "n_near", F.col("usual.near").alias("form"), (-F.col("usual.less")).alias("form_n")).write.parquet(near_path)
    near = spark.read.parquet(near_path)
    roots = _roots(near.where("form IS NOT NULL"))
    return vocabulary.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
