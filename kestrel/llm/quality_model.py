"""Text quality scores from learned word and character n-gram vectors."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from kestrel.session import read_table

BUCKETS = 1 << 17
GRAMS = (2, 3)
SLICE = 1 << 16
# Words whose evidence is remembered: how many, and how long they may be.
KNOWN_WORDS, KNOWN_LENGTH = 300_000, 64
# Stands for a word that repeats the word before it.
AGAIN = ""


def features(word: str) -> tuple[int, Iterator[np.ndarray]]:
    """How many features a word has, and their buckets, a bounded number at a time.

    Features are the word, or the repeat mark, and its character n-grams with word ends marked.
    """
    data = f"<{word}>".encode("utf-8", "replace")

    def slices() -> Iterator[np.ndarray]:
        for begin in range(0, len(data), SLICE):
            grams = [data[i:i + n] for n in GRAMS for i in range(begin, min(begin + SLICE, len(data) - n + 1))]
            if begin == 0:
                grams.append(data)
            yield np.fromiter((crc32(gram) % BUCKETS for gram in grams), np.int64, len(grams))
    return 1 + sum(max(len(data) - n + 1, 0) for n in GRAMS), slices()


def _tokens(text: str | None) -> tuple[Counter, int]:
    """Words of the whole text with their counts, repeat marks included, and the number of all."""
    words = (text or "").split()
    counts = Counter(words)
    if again := sum(map(eq, words, words[1:])):
        counts[AGAIN] = again
    return counts, len(words) + again


def bag(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a whole text and the share of each in the text's average vector."""
    counts, total = _tokens(text)
    share = np.zeros(BUCKETS)
    for word, count in counts.items():
        size, slices = features(word)
        for places in slices:
            np.add.at(share, places, count / total / size)
    places = np.flatnonzero(share)
    return places, share[places]


@dataclass
class QualityModel:
    """Vectors per bucket and a softmax layer over their average in a text."""

    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(cls, bags: list[tuple[np.ndarray, np.ndarray]], labels: list[int], dims: int = 12, epochs: int = 3, rate: float = 0.5,
            seed: int = 7) -> QualityModel:
        """Stochastic gradient descent over the bags of whole texts, one text a step, with a falling rate."""
        rng = np.random.default_rng(seed)
        model = cls(rng.uniform(-1 / dims, 1 / dims, (BUCKETS, dims)).astype(np.float32), np.zeros((dims, 2)), np.zeros(2))
        steps = epochs * len(bags)
        for step in range(steps):
            if step % len(bags) == 0:
                order = rng.permutation(len(bags))
            chosen = order[step % len(bags)]
            places, share = bags[chosen]
            mean = share @ model.vectors[places]
            odds = np.exp(model.bias + mean @ model.weights)
            error = odds / odds.sum() - np.eye(2)[labels[chosen]]
            pace = rate * (1 - step / steps)
            pull = model.weights @ error
            model.weights -= pace * np.outer(mean, error)
            model.bias -= 0.1 * pace * error
            model.vectors[places] -= pace * 20 * np.outer(share, pull)
        return model

    def scorer(self) -> Scorer:
        """The same model with every bucket's vector already led through the softmax layer."""
        lean = self.weights[:, 1] - self.weights[:, 0]
        return Scorer((self.vectors @ lean).astype(np.float32), float(self.bias[1] - self.bias[0]))


class Scorer:
    """Scores texts by the average evidence of their words; known words are kept, up to a bound."""

    def __init__(self, evidence: np.ndarray, bias: float):
        self.evidence, self.bias = evidence, bias
        self.known: dict[str, float] = {}

    def lean(self, word: str) -> float:
        """The average evidence of a word's features."""
        if (found := self.known.get(word)) is None:
            size, slices = features(word)
            found = sum(float(self.evidence[places].sum()) for places in slices) / size
            if len(word) <= KNOWN_LENGTH:
                self.known[word] = found
        return found

    def score(self, text: str | None) -> float:
        """Probability of label 1. A text without words has only the bias to go by."""
        counts, total = _tokens(text)
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        mean = sum(self.lean(word) * count for word, count in counts.items()) / max(total, 1)
        return float(1 / (1 + np.exp(-np.clip(self.bias + mean, -50, 50))))


def _bags(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of an id, a text and a label, with the text's bag instead of the text."""
    for batch in batches:
        ids, texts, labels = batch.columns
        for at, text in enumerate(texts):
            places, share = bag(text.as_py())
            yield pa.RecordBatch.from_arrays(
                [ids.slice(at, 1), pa.array([places]), pa.array([share]), labels.slice(at, 1)], ["id", "places", "share", "label"])


def held_out(id_col: str) -> Column:
    """Whether a row is kept from learning: one in five, by the checksum of its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 2000, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> QualityModel:
    """Fit on at most ``max_rows`` labelled rows, chosen by a hash of the id, with their whole texts.

    Only the features of these texts are gathered, at most one number for every bucket a text.

    One row in five, by the checksum of its id, is held out and never learned from. Rows without a
    label, repeated ids and texts without a label do not matter; without any row the model is neutral.
    """
    learned = labels.where(F.col(label_col).isNotNull() & ~held_out(id_col)).groupBy(id_col).agg(F.max(label_col).alias("label"))
    chosen = learned.orderBy(F.xxhash64(id_col), id_col).limit(max_rows)
    texts = docs.select(id_col, F.col(text_col).alias("text")).join(chosen, id_col).select(F.col(id_col).alias("id"), "text", "label")
    schema = StructType([texts.schema["id"], StructField("places", ArrayType(LongType())),
                         StructField("share", ArrayType(DoubleType())), texts.schema["label"]])
    rows = texts.mapInArrow(_bags, schema).orderBy("id", "places", "share").limit(max_rows).collect()
    bags = [(np.array(row["places"], np.int64), np.array(row["share"], np.float64)) for row in rows]
    return QualityModel.fit(bags, [int(row["label"]) for row in rows])


def scored(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col``, the probability that the whole text is of good quality.

    Rows and other columns stay; null and empty texts get the score of a text without evidence.
    """
    scorer = model.scorer()
    docs = docs.drop(score_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col))
            scores = pa.array([scorer.score(text.as_py()) for text in texts], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, score_col])

    return docs.mapInArrow(run, StructType([*docs.schema, StructField(score_col, DoubleType())]))


def quality_scores(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Quality score and decision for every document, by a model fitted on the labelled ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    result = scored(docs, train(docs, read_table(spark, root, "labels")))
    return result.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
