"""Text expressions checked against plain-Python versions of the same rules."""

from __future__ import annotations

import fnmatch
import re
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kestrel.functions.text import (ascii_clean, ascii_words, glob_regex, raw_tokens, whitespace_tokens,
                                    word_tokens)
from kestrel.plans.text import merge_counts

WHITE_SPACE = set("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
                  "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
ALPHABET = st.sampled_from(list("abcXYZ019_ .,;!?*[]-'\"\t\n\r")
                           + ["\u00e9", "\u00df", "\u03a9", "\u0434", "\xa0", "\u2003", "\u0301"])
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=25)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


def py_clean(s):
    kept = "".join(c for c in s if (c.isascii() and (c.isalnum() or c in " \t\n\x0b\x0c\r")))
    return kept.lower().strip(" ")


def py_whitespace_tokens(s):
    out, cur = [], []
    for c in s:
        if c in WHITE_SPACE:
            if cur:
                out.append("".join(cur))
            cur = []
        else:
            cur.append(c)
    if cur:
        out.append("".join(cur))
    return out


def py_word_tokens(s):
    def word_char(c):
        return c == "_" or unicodedata.category(c)[0] in "LN"
    out, cur = [], []
    for c in s.lower():
        if word_char(c):
            cur.append(c)
        else:
            if cur:
                out.append("".join(cur))
            cur = []
    if cur:
        out.append("".join(cur))
    return out


@SETTINGS
@given(TEXTS)
def test_cleaning_and_words(spark, texts):
    assert _column(spark, texts, ascii_clean("t")) == [py_clean(s) for s in texts]
    words = _column(spark, texts, ascii_words("t"))
    assert words == [[w for w in py_clean_lines(s) if w] for s in texts]


def py_clean_lines(s):
    out = []
    for line in s.split("\n"):
        out.extend(py_clean(line).split(" "))
    return out


@SETTINGS
@given(TEXTS)
def test_token_rules(spark, texts):
    assert _column(spark, texts, whitespace_tokens("t")) == [py_whitespace_tokens(s) for s in texts]
    assert _column(spark, texts, word_tokens("t")) == [py_word_tokens(s) for s in texts]
    assert _column(spark, texts, raw_tokens("t")) == [re.split("[ \n]", s) for s in texts]


GLOB_ALPHABET = st.sampled_from(list("abAB.+()$^|{}\\ER ") + ["\u00e9"])
PATTERN_PARTS = st.lists(st.one_of(st.sampled_from(["*", "?", "[ab]", "[!a]", "[a-c]", "ER ", ".", "+", "("]),
                                   st.text(alphabet=GLOB_ALPHABET, min_size=1, max_size=3)), max_size=5)


@SETTINGS
@given(PATTERN_PARTS, st.lists(st.text(alphabet=GLOB_ALPHABET, max_size=8), min_size=1, max_size=15))
def test_glob_matches_fnmatch(spark, parts, names):
    pattern = "".join(parts)
    got = _column(spark, names, F.col("t").rlike(glob_regex(pattern)))
    assert got == [fnmatch.fnmatchcase(n, pattern) for n in names]


def test_glob_ignoring_case(spark):
    names = ["SUPER HERO", "super hero", "superhero"]
    got = _column(spark, names, F.col("t").rlike(glob_regex("*er *", case_sensitive=False)))
    assert got == [True, True, False]


def test_merge_counts_skips_bad_lines(spark):
    # Made-up count lines, good and malformed.
    lines = ["a\t2", "b\t3", "a\t+5", "a\t-1", "c", "d\t", "e\t1.5", "f\tmany", "g\t1\t2", "h\t99999999999999999999"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = {r["word"]: r["total"] for r in merge_counts(df).collect()}
    assert got == {"a": 6, "b": 3}
