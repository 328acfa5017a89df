"""Toxic passages and toxicity scores from the log-odds of words.

Some words, and some word beginnings, are far more usual in toxic texts than in others. Each gets a
log-odds score; every other word counts slightly against a passage. One linear scan per text finds all
stretches whose sum cannot be raised by making them longer or shorter. Long texts hold such stretches
by chance as well, so a stretch is judged by how many as good ones a harmless text of that length would have.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kestrel.session import read_table

WORD = re.compile(r"\w+")
END = "\n"  # closes a whole word, which no word holds
MAX_STEM = 24
KNOWN_WORDS = 300_000
FLUSH_WORDS = 200_000
NEUTRAL = 0.02  # what each word without a score of its own takes from a passage
AGAIN_AFTER = 50  # words until a repeated word counts again
PASSAGES = "array<struct<start: int, end: int, score: double, chance: double>>"


def words_of(text: str | None) -> list[str]:
    """The words of ``text``, lower-cased one by one, so that their number and places stay."""
    return "\n".join(found).lower().split("\n") if (found := WORD.findall(text or "")) else []


def stems(word: str) -> list[str]:
    """The beginnings of ``word`` from two letters on, and the whole word with its end marked."""
    marked = word[:MAX_STEM] + END if len(word) < MAX_STEM else word[:MAX_STEM]
    return [marked[:n] for n in range(2, len(marked) + 1)]


def passages(hits: list[tuple[int, float]]) -> list[tuple[float, int, int]]:
    """All maximal scoring stretches as (score, first word, word after the last).

    ``hits`` are the places of words with a (positive) score of their own, in order; others count
    ``-NEUTRAL`` each. A stretch is kept with the sums before and after it. A new one joins the nearest
    earlier one that begins lower, if that one also ends lower, and is then looked at again. Every
    stretch joins at most once, so the time is linear.
    """
    found: list[tuple[float, float, int, int]] = []
    total, last = 0.0, 0
    for at, score in hits:
        total -= NEUTRAL * (at - last)
        before, after, first = total, total + score, at
        total, last = after, at + 1
        while True:
            back = len(found) - 1
            while back >= 0 and found[back][0] >= before:
                back -= 1
            if back < 0 or found[back][1] >= after:
                found.append((before, after, first, at + 1))
                break
            before, first = found[back][0], found[back][2]
            del found[back:]
    return [(after - before, first, end) for before, after, first, end in found]


@dataclass
class ToxicityModel:
    """Scores of word stems, the chance of passages in harmless texts, and the odds they add up to.

    A harmless text of n words has about ``rate * n * exp(-decay * score)`` passages of ``score`` or more.
    """

    scores: dict[str, tuple[float, float]]  # stem -> its significance and its log-odds
    decay: float = 1.0
    rate: float = 0.01
    bias: float = -3.0
    slope: float = 1.0
    known: dict[str, float] = field(default_factory=dict)

    def word_score(self, word: str) -> float:
        """Log-odds of the most significant stem of ``word``; 0 if none is known."""
        word = word[:MAX_STEM]
        if word not in self.known:
            if len(self.known) > KNOWN_WORDS:
                self.known.clear()
            self.known[word] = max((self.scores[s] for s in stems(word) if s in self.scores), default=(0, 0.0))[1]
        return self.known[word]

    def scan(self, text: str | None) -> tuple[int, list[tuple[float, int, int]]]:
        """The number of words of the whole text and its maximal passages.

        A repeated word counts again only ``AGAIN_AFTER`` words later, so that mere repetition adds little.
        """
        words = words_of(text)
        telling = {word: score for word in set(words) if (score := self.word_score(word))}
        hits, counted = [], {}
        for at, word in enumerate(words) if telling else ():
            if word in telling and at - counted.get(word, -AGAIN_AFTER) >= AGAIN_AFTER:
                counted[word] = at
                hits.append((at, telling[word]))
        return len(words), passages(hits)

    def evidence(self, n_words: int, scores: Iterable[float]) -> float:
        """All passages of a text together: the log of one plus their summed rarity in harmless texts."""
        rarity = sum(np.exp(min(self.decay * score, 500.0)) for score in scores)
        return float(np.log1p(rarity / (self.rate * max(n_words, 1))))

    def probability(self, evidence: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.slope * evidence, -50, 50))))

    def calibrate(self, rows: list[tuple[int, int, list[float]]]) -> None:
        """Fit the chance of passages and the odds to texts the word scores were not learned from.

        ``rows`` are (label, number of words, passage scores). Passages of harmless texts over the lowest
        score set ``decay`` and ``rate``, as peaks over a threshold do; both start from one made-up
        peak, so that few rows, or none, give a usable model.
        """
        peaks = np.array([score for label, _, scores in rows if not label for score in scores])
        least = peaks.min() if len(peaks) else 1.0
        self.decay = float((len(peaks) + 1) / (np.sum(peaks - least) + 1))
        exposed = sum(n for label, n, _ in rows if not label)
        self.rate = float((len(peaks) + 1) / (exposed + 100) * np.exp(self.decay * least))
        given = np.array([[1.0, self.evidence(n, scores)] for _, n, scores in rows]).reshape(-1, 2)
        labels = np.array([label for label, _, _ in rows], float)
        start = fit = np.array([-3.0, 1.0])
        for _ in range(25):  # Newton steps, held near the start while there are few rows
            odds = 1 / (1 + np.exp(-np.clip(given @ fit, -30, 30)))
            pull = given.T @ (labels - odds) - 0.1 * (fit - start)
            fit = fit + np.linalg.solve((given.T * (odds * (1 - odds))) @ given + 0.1 * np.eye(2), pull)
        self.bias, self.slope = float(fit[0]), float(max(fit[1], 0.0))


def held_out(id_col: str) -> Column:
    """Whether a row is kept from learning: one in four, by the checksum of its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def _word_counts(texts: DataFrame) -> DataFrame:
    """For every lower-case word the number of toxic and of other texts that hold it. ``texts``: text, label."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(), Counter()

        def flush() -> pa.RecordBatch:
            words = list(counts[0].keys() | counts[1].keys())
            batch = pa.RecordBatch.from_arrays([pa.array(words, pa.string()), *(pa.array([counts[label][w] for w in words], pa.int64())
                                                                                for label in (1, 0))], ["word", "toxic", "other"])
            for count in counts:
                count.clear()
            return batch
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1)):
                counts[label.as_py()].update({word[:MAX_STEM] for word in words_of(text.as_py())})
                if len(counts[0]) + len(counts[1]) > FLUSH_WORDS:
                    yield flush()
        yield flush()
    return texts.mapInArrow(run, "word string, toxic bigint, other bigint").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def lexicon(texts: DataFrame, prior: float = 1000.0, least_z: float = 4.0, least_score: float = 1.5,
            max_stems: int = 100_000) -> DataFrame:
    """``stem``, ``z`` and ``score`` of the word stems that mark toxic texts. ``texts``: text, label (1 toxic).

    A stem's score is the difference of its log-odds in toxic and in other texts. Both counts are
    smoothed by a Dirichlet prior: ``prior`` pseudo-counts, dealt by each stem's share in all texts
    together, so that a rare word gets no extreme score. ``z`` says how clearly the two shares differ, in
    standard deviations (the root of the likelihood ratio, which also holds for a stem that one side
    lacks). Only clear (``least_z``) and strong (``least_score``) marks are kept, at most ``max_stems``.
    """
    words = _word_counts(texts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        toxic, other = words.agg(F.sum("toxic"), F.sum("other")).first()
        if not toxic or not other:
            return texts.sparkSession.createDataFrame([], "stem string, z double, score double")
        marked = F.when(F.length("word") < MAX_STEM, F.concat("word", F.lit(END))).otherwise(F.col("word"))
        each = F.explode(F.transform(F.sequence(F.lit(2), F.greatest(F.length(marked), F.lit(2))), lambda n: F.substring(marked, F.lit(1), n)))
        counts = words.select(each.alias("stem"), "toxic", "other").groupBy("stem").agg(F.sum("toxic").alias("t"), F.sum("other").alias("o"))
        t, o, both = F.col("t"), F.col("o"), F.col("t") + F.col("o")
        share = both * (prior / (toxic + other))

        def log_odds(count: Column, total: int) -> Column:
            return F.log((count + share) / (total + prior - count - share))

        def deviance(count: Column, total: int) -> Column:
            return F.when(count > 0, 2 * count * F.log(count / (both * (total / (toxic + other))))).otherwise(0)
        kept = counts.select("stem", F.sqrt(F.greatest(deviance(t, toxic) + deviance(o, other), F.lit(0.0))).alias("z"),
                             (log_odds(t, toxic) - log_odds(o, other)).alias("score")).where(
            (F.col("z") >= least_z) & (F.col("score") >= least_score)).orderBy(F.desc("z"), "stem").limit(max_stems)
        return texts.sparkSession.createDataFrame(kept.collect(), kept.schema)
    finally:
        words.unpersist()


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> ToxicityModel:
    """Learn from at most ``max_rows`` labelled rows, chosen by a hash of the id, with their whole texts.

    Two thirds of them set the word scores, the others the chances. One row in four, by the checksum of
    its id, is held out and never learned from. Repeated ids and labels without a text do not matter;
    without any row every text gets the same low score. The list of labels is sent to all tasks, so that no text is shuffled.

    With a few dozen labels the scores may fail to tell the other third apart: one text in a rare language has
    many words that begin alike. Then all rows set the scores, and of whole words only, which count once a text.
    """
    chosen = (labels.where(F.col(label_col).isNotNull() & ~held_out(id_col)).groupBy(id_col).agg(F.max(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64(id_col), id_col).limit(max_rows))
    rows = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col)
    fold = F.pmod(F.xxhash64(F.lit("fold"), id_col), F.lit(3))
    model = ToxicityModel({r["stem"]: (r["z"], r["score"]) for r in lexicon(rows.where(fold > 0).select("text", "label")).collect()})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scans = [model.scan(text.as_py()) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array([n for n, _ in scans], pa.int64()),
                                              pa.array([[p[0] for p in found] for _, found in scans], pa.list_(pa.float64()))],
                                             ["label", "n_words", "scores"])
    seen = rows.where(fold == 0).select("text", "label").mapInArrow(run, "label int, n_words bigint, scores array<double>")
    model.calibrate([tuple(row) for row in seen.collect()])
    model.known.clear()
    if not model.scores or model.slope <= 0:
        few = lexicon(rows.select("text", "label"), least_z=3.5).where(F.col("stem").endswith(END))
        return ToxicityModel({r["stem"]: (r["z"], r["score"]) for r in few.collect()})
    return model


def toxic_passages(docs: DataFrame, model: ToxicityModel, max_chance: float = 0.05, text_col: str = "text",
                   score_col: str = "score", passages_col: str = "passages") -> DataFrame:
    """``docs`` with the probability that the whole text is toxic, and every significant toxic passage in it.

    A passage has the character positions ``start`` and ``end`` (exclusive), its ``score``, and ``chance``,
    the number of as good ones to expect in a harmless text of that length; those up to ``max_chance``
    are listed, in order. Rows and other columns stay; existing result columns are replaced. Null, empty
    and wordless texts have no passages and the score of a text without evidence.
    """
    docs = docs.drop(score_col, passages_col)
    schema = StructType.fromDDL(f"`{score_col}` double, `{passages_col}` {PASSAGES}")
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64()), ("chance", pa.float64())]))

    def listed(text: str, n_words: int, found: list[tuple[float, int, int]]) -> list[dict]:
        chances = [model.rate * n_words * float(np.exp(-model.decay * score)) for score, _, _ in found]
        if not any(chance <= max_chance for chance in chances):
            return []
        spans = [match.span() for match in WORD.finditer(text)]
        return [{"start": spans[first][0], "end": spans[end - 1][1], "score": score, "chance": chance}
                for (score, first, end), chance in zip(found, chances) if chance <= max_chance]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, lists = [], []
            for value in batch.column(batch.schema.get_field_index(text_col)):
                text = value.as_py() or ""
                n_words, found = model.scan(text)
                scores.append(model.probability(model.evidence(n_words, (p[0] for p in found))))
                lists.append(listed(text, n_words, found))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64()), pa.array(lists, kind)],
                                             [*batch.schema.names, score_col, passages_col])
    return docs.mapInArrow(run, StructType([*docs.schema, *schema]))


def toxicity_scores(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity score and decision for every document, by a model fitted on the labelled ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = toxic_passages(docs, train(docs, read_table(spark, root, "labels")))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                        (F.col("score") >= threshold).cast("int").alias("predicted"), F.size("passages").alias("n_passages"))
