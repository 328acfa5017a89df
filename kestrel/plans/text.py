"""Text jobs over the document corpus: cleaning, tokenising and word counts.

Texts are split by built-in expressions, the pieces exploded and empty pieces dropped by a
plain filter, all inside one code-generated stage (a filter after the explode is compiled, a
lambda over the array is not). The only shuffle is the final count per word, which combines
partial counts on the map side, so a very frequent word costs no more than a rare one.
"""

from __future__ import annotations

import math
import time

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import (ascii_clean, ascii_word_pieces, first_position, raw_tokens, unicode_lower,
                                   whitespace_pieces, whitespace_tokens, word_pieces, word_tokens)
from kestrel.operators.layout import spread_for_cpu
from kestrel.operators.udfs import apply_udf
from kestrel.session import read_table, scratch_path

# A common English stop-word list of 127 words, lowercase, in its customary order.
ENGLISH_STOPWORDS = [
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by", "for",
    "with", "about", "against", "between", "into", "through", "during", "before", "after",
    "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over", "under",
    "again", "further", "then", "once", "here", "there", "when", "where", "why", "how", "all",
    "any", "both", "each", "few", "more", "most", "other", "some", "such", "no", "nor", "not",
    "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will", "just", "don",
    "should", "now",
]

# Unicode White_Space characters, as a regular-expression class for engines without (?U)\s.
WHITE_SPACE_CLASS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def count_words(tokens: DataFrame, word: str = "word", name: str = "n") -> DataFrame:
    """Occurrences per word."""
    return tokens.groupBy(word).agg(F.count(F.lit(1)).alias(name))


def explode_words(docs: DataFrame, pieces, *keep: str) -> DataFrame:
    """One row per non-empty piece, with the ``keep`` columns."""
    return docs.select(*keep, F.explode(pieces).alias("word")).where(F.col("word") != "")


def _documents(spark: SparkSession, root: str) -> DataFrame:
    """The corpus, spread over the cores when it is stored in few splits (text work is CPU-bound)."""
    return spread_for_cpu(read_table(spark, root, "documents"))


# ---------------------------------------------------------------- cleaned words

def cleaned_words(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per cleaned word occurrence, with the document key."""
    return explode_words(docs, ascii_word_pieces(text), key)


def word_frequencies_of(docs: DataFrame, text: str = "text") -> DataFrame:
    """Cleaned words ranked by number of occurrences, most frequent first."""
    return count_words(explode_words(docs, ascii_word_pieces(text))).orderBy(F.desc("n"), "word")


def word_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned words ranked by frequency, the main word-count job."""
    return word_frequencies_of(_documents(spark, root))


_CLEAN_SQL = r"lower(regexp_replace(text, '[^A-Za-z0-9 \t\n\x0B\f\r]', '', 'g'))"
_CLEAN_WORDS_SQL = f"SELECT doc_id, unnest(string_split_regex({_CLEAN_SQL}, '[ \n]')) AS word FROM documents"

WORD_FREQUENCIES_SQL = f"""
SELECT word, COUNT(*) AS n FROM ({_CLEAN_WORDS_SQL}) WHERE word <> '' GROUP BY word ORDER BY n DESC
"""


def split_words(spark: SparkSession, root: str) -> DataFrame:
    """One row per cleaned word occurrence, with its document id."""
    return cleaned_words(_documents(spark, root))


SPLIT_WORDS_SQL = f"SELECT doc_id, word FROM ({_CLEAN_WORDS_SQL}) WHERE word <> ''"


def word_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Length of each distinct cleaned word."""
    words = cleaned_words(_documents(spark, root)).select("word").distinct()
    return words.select("word", F.length("word").cast("int").alias("length"))


WORD_LENGTHS_SQL = f"""
SELECT word, CAST(length(word) AS INTEGER) AS length
FROM (SELECT DISTINCT word FROM ({_CLEAN_WORDS_SQL}) WHERE word <> '')
"""


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    """Each document reduced to lowercase ASCII letters, digits and white space."""
    return _documents(spark, root).select("doc_id", ascii_clean("text").alias("clean"))


NORMALIZE_TEXT_SQL = f"SELECT doc_id, trim({_CLEAN_SQL}, ' ') AS clean FROM documents"


# ---------------------------------------------------------------- raw and white-space counts

def word_count_raw(spark: SparkSession, root: str) -> DataFrame:
    """Tokens split at line feeds and single spaces, as written; empty tokens counted as ''."""
    tokens = _documents(spark, root).select(F.explode(raw_tokens("text")).alias("word"))
    return count_words(tokens)


WORD_COUNT_RAW_SQL = """
SELECT word, COUNT(*) AS n FROM (SELECT unnest(string_split_regex(text, '[ \n]')) AS word FROM documents)
GROUP BY word
"""


def whitespace_word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Case-sensitive counts of maximal runs of non-white-space characters."""
    return count_words(explode_words(docs, whitespace_pieces(text)))


def word_count_whitespace(spark: SparkSession, root: str) -> DataFrame:
    """Case-sensitive counts of white-space separated tokens."""
    return whitespace_word_counts(_documents(spark, root))


WORD_COUNT_WHITESPACE_SQL = f"""
SELECT word, COUNT(*) AS n
FROM (SELECT unnest(regexp_split_to_array(text, '{WHITE_SPACE_CLASS}+')) AS word FROM documents)
WHERE word <> '' GROUP BY word
"""


def merge_counts(lines: DataFrame, col: str = "value") -> DataFrame:
    """Sum 'word<TAB>count' lines per word, skipping lines without a tab or whose count is not
    an optional sign followed by decimal digits (or does not fit in 64 bits)."""
    parts = F.split(F.col(col), "\t", 2)
    count = F.get(parts, 1)
    good = (F.size(parts) == 2) & count.rlike(r"^[+-]?[0-9]+$")
    parsed = (lines.where(good)
              .select(F.get(parts, 0).alias("word"), count.try_cast("bigint").alias("count"))
              .where(F.col("count").isNotNull()))
    return parsed.groupBy("word").agg(F.sum("count").cast("bigint").alias("total"))


# ---------------------------------------------------------------- Unicode words and stop words

def tokenize_turns(conversations: DataFrame) -> DataFrame:
    """Each conversation turn as a lowercase array of Unicode words."""
    return conversations.select("conv_id", "turn", word_tokens("text").alias("tokens"))


def tokenize_text(spark: SparkSession, root: str) -> DataFrame:
    """Conversation turns tokenised into lowercase Unicode words."""
    return tokenize_turns(spread_for_cpu(read_table(spark, root, "conversations")))


TOKENIZE_TEXT_SQL = r"""
SELECT conv_id, turn, list_filter(regexp_split_to_array(lower(text), '[^\p{L}\p{N}_]+'), lambda t: t <> '') AS tokens
FROM conversations
"""


def counts_without_stopwords(docs: DataFrame, stopwords: list[str], text: str = "text") -> DataFrame:
    """Lowercase Unicode words with stop words removed (order and repeats kept), counted."""
    words = explode_words(docs, word_pieces(text))
    if stopwords:
        words = words.where(~F.col("word").isin(*stopwords))
    return count_words(words)


def word_count_without_stopwords(spark: SparkSession, root: str) -> DataFrame:
    """Counts of lowercase Unicode words without common English stop words."""
    return counts_without_stopwords(_documents(spark, root), ENGLISH_STOPWORDS)


WORD_COUNT_WITHOUT_STOPWORDS_SQL = r"""
SELECT word, COUNT(*) AS n
FROM (SELECT unnest(regexp_split_to_array(lower(text), '[^\p{L}\p{N}_]+')) AS word FROM documents)
WHERE word <> '' AND word NOT IN (""" + ", ".join(f"'{w}'" for w in ENGLISH_STOPWORDS) + """)
GROUP BY word
"""


# ---------------------------------------------------------------- filters and positions

def filter_affix(spark: SparkSession, root: str, prefix: str = "https://", suffix: str = ".html") -> DataFrame:
    """Pages whose address starts with ``prefix`` or ends with ``suffix``."""
    pages = read_table(spark, root, "pages")
    return (pages.where(F.col("url").startswith(prefix) | F.col("url").endswith(suffix))
            .select("page_id", "url"))


FILTER_AFFIX_SQL = """
SELECT page_id, url FROM pages WHERE starts_with(url, 'https://') OR ends_with(url, '.html')
"""


def find_substring(spark: SparkSession, root: str, needle: str = "the") -> DataFrame:
    """Zero-based position of the first ``needle`` in each document, or -1."""
    return _documents(spark, root).select("doc_id", first_position("text", needle).alias("pos"))


FIND_SUBSTRING_SQL = "SELECT doc_id, CAST(instr(text, 'the') - 1 AS INTEGER) AS pos FROM documents"


# ---------------------------------------------------------------- vocabulary size

def vocabulary_size(docs: DataFrame, text: str = "text") -> DataFrame:
    """Distinct white-space tokens from one theta sketch: exact up to about 8,000, then within about one percent."""
    tokens = explode_words(docs, whitespace_pieces(text))
    return tokens.agg(F.theta_sketch_estimate(F.theta_sketch_agg("word", 13)).cast("bigint").alias("n"))


def approx_vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct white-space tokens in the corpus (estimated when large)."""
    return vocabulary_size(_documents(spark, root))


def counts_without_stopwords_udf(docs: DataFrame, stopwords: list[str], text: str = "text") -> DataFrame:
    """The same counts with stop words removed by an Arrow-batched Python function instead of
    a native filter; kept to compare the two paths. Python gets single words, not whole texts, so a batch
    is small however long the texts are."""
    stop = frozenset(stopwords)

    def telling(words: pd.Series) -> pd.Series:
        return words.map(lambda word: word not in stop).astype(bool)

    return count_words(apply_udf(explode_words(docs, word_pieces(text)), telling, "boolean", "word", name="telling").where("telling"))


def word_count_without_stopwords_udf(spark: SparkSession, root: str) -> DataFrame:
    """The stop-word-free counts with removal done by a vectorised Python function."""
    return counts_without_stopwords_udf(_documents(spark, root), ENGLISH_STOPWORDS)


WORD_COUNT_WITHOUT_STOPWORDS_UDF_SQL = WORD_COUNT_WITHOUT_STOPWORDS_SQL


# ---------------------------------------------------------------- stop-word removal, timed

def timed_stopword_removal(docs: DataFrame, stopwords: list[str], work: str, text: str = "text") -> DataFrame:
    """Remove stop words by built-in functions and by a Python function, and time both.

    The token lists are stored first, so that both times cover the same work: read them, remove, and
    write what is left. Raises an error if the two disagree on any document's words.
    """
    spark, stop = docs.sparkSession, frozenset(stopwords)
    docs.select(F.coalesce(word_tokens(text), F.array().cast("array<string>")).alias("tokens")).write.parquet(f"{work}/tokens")
    tokens = spark.read.parquet(f"{work}/tokens")

    def native(df: DataFrame) -> DataFrame:
        return df.withColumn("kept", F.filter("tokens", lambda word: ~word.isin(*stopwords)))

    def python(df: DataFrame) -> DataFrame:
        def remaining(lists: pd.Series) -> pd.Series:
            return lists.map(lambda words: [word for word in words if word not in stop])
        return apply_udf(df, remaining, "array<string>", "tokens", name="kept")

    rows, seen = [], set()
    for method, removal in (("native", native), ("python", python)):
        begin = time.perf_counter()
        removal(tokens).write.parquet(f"{work}/{method}")
        seconds = time.perf_counter() - begin
        sizes = [F.coalesce(F.sum(F.size(c)), F.lit(0)) for c in ("tokens", "kept")]
        content = F.sum(F.xxhash64("tokens", "kept").cast("decimal(38,0)"))
        before, after, mark = spark.read.parquet(f"{work}/{method}").agg(*sizes, content).first()
        seen.add((before, after, mark))
        rows.append((method, before, after, seconds))
    if len(seen) > 1:
        raise RuntimeError("the two ways of removing stop words kept different words")
    return spark.createDataFrame(rows, "method string, tokens bigint, kept bigint, seconds double")


def stopword_removal_timing(spark: SparkSession, root: str) -> DataFrame:
    """Seconds for stop-word removal over the corpus, inside Spark's engine and in Python."""
    return timed_stopword_removal(_documents(spark, root), ENGLISH_STOPWORDS, scratch_path(spark, "stopword-timing"))


# ---------------------------------------------------------------- term weights

# Text, in bytes, whose words a task counts, and the share of all rows from which a word is a common one.
TEXT_PER_TASK = 8_000_000
COMMON_SHARE = 1e-5


def term_weights(docs: DataFrame, work: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's words with their counts, the number of documents that hold them, and the
    weight ``n * ln(N / documents)``, where N counts the documents with a text.

    Texts are shuffled before they are split, since their words take several times the space. Words are counted
    once and stored under ``work``. Common words, which make up most rows but are at most ``1 / COMMON_SHARE``,
    reach every task with their document counts; only rows of the other words are shuffled to theirs.
    """
    spark = docs.sparkSession
    texts, size = docs.agg(F.count(text), F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()
    partitions = max(spark.sparkContext.defaultParallelism, math.ceil(size / TEXT_PER_TASK))
    words = explode_words(docs.select(key, text).repartition(partitions, key), word_pieces(text), key)
    words.groupBy(key, "word").agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{work}/terms")
    terms = spark.read.parquet(f"{work}/terms")
    count_words(terms, name="documents").write.parquet(f"{work}/words")
    held = spark.read.parquet(f"{work}/words")
    is_common = F.col("documents") > COMMON_SHARE * terms.count()
    common, rare = F.broadcast(held.where(is_common)), held.where(~is_common).hint("shuffle_hash")
    joined = terms.join(common, "word").unionByName(terms.join(common, "word", "left_anti").join(rare, "word"))
    return joined.select(key, "word", "n", "documents", (F.col("n") * (F.lit(math.log(max(texts, 1))) - F.log("documents"))).alias("weight"))


def document_term_weights(spark: SparkSession, root: str) -> DataFrame:
    """How much each word tells a document from the others."""
    return term_weights(_documents(spark, root), scratch_path(spark, "document-terms"))


DOCUMENT_TERM_WEIGHTS_SQL = r"""
WITH t AS (SELECT doc_id, word, COUNT(*) AS n
           FROM (SELECT doc_id, unnest(regexp_split_to_array(lower(text), '[^\p{L}\p{N}_]+')) AS word FROM documents)
           WHERE word <> '' GROUP BY 1, 2)
SELECT doc_id, word, n, COUNT(*) OVER (PARTITION BY word) AS documents,
       n * ln((SELECT COUNT(text) FROM documents) / COUNT(*) OVER (PARTITION BY word)) AS weight
FROM t
"""


# ---------------------------------------------------------------- frequent phrases

def frequent_phrases_of(docs: DataFrame, one_in: int = 10_000, text: str = "text") -> DataFrame:
    """Three-word phrases that make up at least one in ``one_in`` of all phrase occurrences, with estimated counts.

    Each task keeps a summary of a fixed number of phrases, and summaries are merged, so memory doesn't grow with
    the number of different phrases. A summary of n phrases overestimates by at most 3.5 / n of all
    occurrences. With twenty for each phrase that can be frequent, that is under a fifth of the share asked for:
    no frequent phrase is missed, and none of less than half that share is reported.
    """
    words = whitespace_tokens(unicode_lower(text))
    phrases = docs.select(words.alias("words")).where(F.size("words") >= 3).select(F.explode(F.transform(
        F.sequence(F.lit(1), F.size("words") - 2), lambda at: F.array_join(F.slice("words", at, 3), " "))).alias("phrase"))
    summary = phrases.agg(F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(phrase, {2 * one_in}, {20 * one_in})").alias("top"))
    return (summary.select("total", F.inline("top")).where(F.col("count") * one_in >= F.col("total") * 0.75)
            .select(F.col("item").alias("phrase"), F.col("count").cast("bigint").alias("occurrences")))


def frequent_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The three-word phrases that occur most often in all documents."""
    return frequent_phrases_of(_documents(spark, root))


# The exact counts of all phrases, for comparison.
PHRASE_COUNTS_SQL = r"""
WITH w AS (SELECT row_number() OVER () AS doc, list_filter(regexp_split_to_array(lower(text), '[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda x: x <> '') AS words
           FROM documents),
     p AS (SELECT unnest(list_transform(range(1, len(words) - 1), lambda i: array_to_string(words[i:i + 2], ' '))) AS phrase FROM w)
SELECT phrase, COUNT(*) AS occurrences FROM p GROUP BY 1
"""
