"""Benchmark passages in a corpus, found through a positional inverted index kept by Spark."""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.session import read_table, scratch_path

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _end_of_text() -> Column:
    """The term of the empty word that closes every text."""
    return F.xxhash64(F.lit(""))


def _words(text: str) -> Column:
    """Words between ASCII signs, closed by an empty word; a text that begins with a sign also opens with one."""
    return F.split(F.concat(F.coalesce(text, F.lit("")), F.lit(" ")), SEPARATORS)


def _term(word: str) -> Column:
    """The 64-bit term of a word with A-Z lower-cased; words with other letters take the slower exact way."""
    exact = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return F.xxhash64(F.when(F.octet_length(word) == F.char_length(word), F.lower(word)).otherwise(exact))


def _stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder: computed once, and of a size that Spark's join choice can see."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@dataclass(frozen=True)
class PositionalIndex:
    """Postings of a corpus for the words of a set of test items.

    ``postings`` has ``row``, ``term`` and ``position``. Each text also has a posting of the empty
    word at its end, which carries the document's id and key. ``items`` has each test item's
    ``item``, ``item_id``, ``term``, ``place`` and ``item_words``; ``counts`` has how often each
    of their terms occurs in the corpus.
    """

    postings: DataFrame
    items: DataFrame
    counts: DataFrame


def item_words(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """One row per word of each different test item; items without words have none."""
    rows = items.select(F.col(id_col).alias("item_id"), F.col(text_col).alias("text")).distinct()
    words = rows.select("item_id", F.xxhash64("item_id", "text").alias("item"),
                        F.posexplode(F.filter(_words("text"), lambda word: word != "")).alias("place", "word"))
    count = F.count(F.lit(1)).over(Window.partitionBy("item"))
    return words.select("item", "item_id", "place", _term("word").alias("term"), count.alias("item_words"))


def build_index(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> PositionalIndex:
    """Store where the words of ``items`` (from ``item_words``) occur in every whole text of ``docs``.

    One pass over the texts, without a shuffle: each task writes the postings of its own rows.
    The vocabulary is joined by broadcast only while it is below Spark's size threshold.
    """
    items = _stored(items, "item-words")
    vocabulary = _stored(items.select("term").union(items.sparkSession.range(1).select(_end_of_text())).distinct(), "terms")
    tokens = (docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                          F.col(text_col).alias("text"))
              .select("row", "id", F.xxhash64("text").alias("key"), F.posexplode(_words("text")).alias("position", "word"))
              .withColumn("term", _term("word")))
    closing = F.col("term") == _end_of_text()
    postings = _stored(tokens.join(vocabulary, "term").select(
        "row", "term", "position", F.when(closing, F.col("id")).alias("id"),
        F.when(closing, F.col("key")).alias("key")), "postings")
    counts = _stored(postings.groupBy("term").count(), "term-counts")
    return PositionalIndex(postings, items, counts)


def _by_rarity(index: PositionalIndex) -> DataFrame:
    return index.items.join(index.counts, "term", "left").na.fill(0, ["count"])


def phrase_matches(index: PositionalIndex, window: int = 13) -> DataFrame:
    """Exact phrases: ``row``, ``item_id``, ``start`` and ``end`` of every run of shared words.

    A run is a stretch of ``window`` or more consecutive words of an item; an item with fewer
    words must occur whole. The two rarest words of each item window are looked up first, and their
    positions are shifted to where the item would begin: only where two shifted lists meet can a
    window match. Each word of the item is then looked up at its own position there, so that the work
    grows with the number of places, also in a text that holds a passage thousands of times.
    """
    ahead = Window.partitionBy("item").orderBy("place").rowsBetween(0, window - 1)
    by_count = F.struct("count", "place", "term")
    windows = _by_rarity(index).select(
        "item", "item_words", "place", F.slice(F.sort_array(F.collect_list(by_count).over(ahead)), 1, 2).alias("rare"))
    whole = F.col("place") <= F.greatest(F.col("item_words") - window, F.lit(0))
    probes = (windows.where(whole).select("item", "item_words", F.explode("rare").alias("rare"))
              .select("item", "item_words", "rare.place", "rare.term").distinct())
    begin = (F.col("position") - F.col("place")).alias("begin")
    places = _stored(index.postings.join(_stored(probes, "probes"), "term")
                     .groupBy("row", "item", begin).agg(F.count(F.lit(1)).alias("met"), F.first("item_words").alias("item_words"))
                     .where(F.col("met") >= F.least(F.col("item_words"), F.lit(min(window, 2))))
                     .select("row", "item", "begin", "item_words"), "meeting-places")
    sought = (places.select("row", "item", "begin", F.explode(F.sequence(F.lit(0), F.col("item_words").cast("int") - 1)).alias("place"))
              .join(index.items, ["item", "place"]).withColumn("position", F.col("begin") + F.col("place")))
    shared = index.postings.select("row", "position", "term").join(sought, ["row", "position", "term"])
    along = Window.partitionBy("row", "item", "begin").orderBy("place")
    runs = (shared.withColumn("run", F.col("place") - F.row_number().over(along))
            .groupBy("row", "item", "item_id", "begin", "run")
            .agg(F.min("position").alias("start"), (F.max("position") + 1).alias("end"), F.first("item_words").alias("item_words")))
    return (runs.where(F.col("end") - F.col("start") >= F.least(F.col("item_words"), F.lit(window)))
            .select("row", "item_id", "start", "end"))


def proximity_matches(index: PositionalIndex, rare: int = 4, within: int = 30) -> DataFrame:
    """``row`` and ``item_id`` where the ``rare`` rarest words of a part of an item occur within ``within`` words, in any order.

    Finds reworded passages that share no exact phrase. An item is cut into equal parts of at most two
    thirds of ``within``, so that a part's words are found together even with some words put between them.
    Words that the corpus lacks are passed over; parts with fewer different words need them all.
    """
    longest = within * 2 // 3
    size = F.ceil(F.col("item_words") / F.ceil(F.col("item_words") / longest))
    terms = (_by_rarity(index).withColumn("part", F.floor(F.col("place") / size))
             .select("item", "item_id", "part", "term", "count").distinct())
    part = Window.partitionBy("item", "part")
    ranked = (terms.withColumn("needed", F.least(F.count(F.lit(1)).over(part), F.lit(rare))).where(F.col("count") > 0)
              .withColumn("rank", F.row_number().over(part.orderBy("count", "term"))))
    chosen = ranked.where(F.col("rank") <= rare).drop("count", "rank")
    near = Window.partitionBy("row", "item", "part").orderBy("position").rangeBetween(0, within - 1)
    found = index.postings.join(_stored(chosen, "rare-terms"), "term")
    return (found.withColumn("met", F.size(F.collect_set("term").over(near)))
            .where(F.col("met") == F.col("needed")).select("row", "item_id").distinct())


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, words_per_hit: int = 20,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How much of every document consists of benchmark passages.

    ``n_hit`` counts the words inside any shared run of ``window`` item words, each once;
    ``n_items`` and ``items_sha256`` tell the items, ``n_near_items`` those with a part whose
    rarest words stand close together. ``contaminated`` is true from one hit word in ``words_per_hit``. ``text_key``
    is the text's hash, to join the result back where ids repeat. A null or empty text has no words
    and is clean, repeated rows are each judged alike, a repeated item counts once, an item without
    an id counts in ``n_hit`` only, and without items every document is clean.
    """
    index = build_index(docs, item_words(benchmark, text_col=text_col), id_col, text_col)
    closing = index.postings.where(F.col("term") == _end_of_text())
    rows = closing.groupBy("row").agg(F.max("id").alias(id_col), F.max("key").alias("text_key"),
                                      (F.max("position") + 1 - F.count(F.lit(1))).cast("long").alias("n_words"))
    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0))), F.lit(0))
    hits = (phrase_matches(index, window).withColumn("fresh", fresh).groupBy("row")
            .agg(F.sum("fresh").alias("n_hit"), F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    near = proximity_matches(index).groupBy("row").agg(F.count("item_id").alias("n_near_items"))
    found = rows.join(hits, "row", "left").join(near, "row", "left")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return found.select(
        id_col, "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        ((n_hit > 0) & (words_per_hit * n_hit >= F.col("n_words"))).alias("contaminated"),
        F.coalesce("n_near_items", F.lit(0)).alias("n_near_items"), "text_key")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark words in every document, by phrases of 13 words; one word in 20 contaminates a document."""
    return contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
