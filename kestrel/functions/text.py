"""Column expressions for text: cleaning, tokenising, wildcard matching and recasing.

All of them are built-in Spark expressions, so they run inside whole-stage code generation;
only Unicode normalisation, which Spark has no built-in for, is a vectorised pandas function.
Spark's regular expressions are Java's: ``\\s`` is ASCII white space unless ``(?U)`` is given,
in which case it is the Unicode White_Space property.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Runs of characters the ASCII cleaner deletes: all but letters, digits and ASCII white space.
NOT_ASCII_WORD_OR_SPACE = r"[^A-Za-z0-9 \t\n\x0B\f\r]+"
# Separators of the Unicode tokenizer: anything but letters, digits and underscore.
NON_WORD_RUN = r"[^\p{L}\p{N}_]+"
# Separators of the white-space tokenizer: runs of characters with the White_Space property.
WHITE_SPACE_RUN = r"(?U)\s+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_clean(text: str | Column) -> Column:
    """Delete all but ASCII letters, digits and white space, lowercase, strip U+0020 at both ends."""
    return F.trim(F.lower(F.regexp_replace(_col(text), NOT_ASCII_WORD_OR_SPACE, "")))


def ascii_word_pieces(text: str | Column) -> Column:
    """Cleaned text split at line feeds and single spaces; empty pieces are kept.

    Cleaning keeps line feeds and spaces and never creates one, so splitting the cleaned text at
    either gives the same pieces as cleaning and splitting line by line.
    """
    cleaned = F.lower(F.regexp_replace(_col(text), NOT_ASCII_WORD_OR_SPACE, ""))
    return F.split(cleaned, "[ \n]", -1)


def ascii_words(text: str | Column) -> Column:
    """Array of cleaned words: split into lines, clean each, split at single spaces, drop empties."""
    return F.filter(ascii_word_pieces(text), lambda w: w != "")


def raw_tokens(text: str | Column) -> Column:
    """Tokens split at every line feed and every single space, empty tokens kept."""
    return F.split(_col(text), "[ \n]", -1)


def whitespace_pieces(text: str | Column) -> Column:
    """Text split at runs of White_Space characters; leading/trailing runs give empty pieces."""
    return F.split(_col(text), WHITE_SPACE_RUN, -1)


def whitespace_tokens(text: str | Column) -> Column:
    """Maximal runs of characters without the Unicode White_Space property."""
    return F.filter(whitespace_pieces(text), lambda w: w != "")


def unicode_lower(text: str | Column) -> Column:
    """Lowercase character by character. Spark's own rule writes a capital sigma at the end of a
    word as a final one, so capital sigmas are replaced first."""
    return F.lower(F.replace(_col(text), F.lit("Σ"), F.lit("σ")))


def word_pieces(text: str | Column) -> Column:
    """Lowercased text split at runs of characters that are not letters, digits or underscore."""
    return F.split(unicode_lower(text), NON_WORD_RUN, -1)


def word_tokens(text: str | Column) -> Column:
    """Lowercased words split at runs of characters that are not letters, digits or underscore."""
    return F.filter(word_pieces(text), lambda w: w != "")


def split_on_any(text: str | Column, delimiters: str, max_splits: int = -1) -> Column:
    """Split at any single character of ``delimiters``, at most ``max_splits`` times."""
    cls = "[" + "".join("\\" + c if not c.isalnum() else c for c in delimiters) + "]"
    return F.split(_col(text), cls, max_splits + 1 if max_splits >= 0 else -1)


def glob_regex(pattern: str, case_sensitive: bool = True) -> str:
    """Java regular expression for a whole-string shell wildcard pattern.

    ``*`` is any run, ``?`` one character, ``[abc]`` / ``[a-z]`` one listed character and
    ``[!abc]`` one unlisted character; every other character stands for itself.
    """
    out, i, n = [], 0, len(pattern)
    while i < n:
        c = pattern[i]
        i += 1
        if c == "*":
            out.append(".*")
        elif c == "?":
            out.append(".")
        elif c == "[":
            j = i
            if j < n and pattern[j] == "!":
                j += 1
            if j < n and pattern[j] == "]":
                j += 1
            while j < n and pattern[j] != "]":
                j += 1
            if j >= n:
                out.append("\\[")
                continue
            body = pattern[i:j]
            i = j + 1
            negate = body.startswith("!")
            if negate:
                body = body[1:]
            escaped = "".join("\\" + ch if ch in "\\[]^&" else ch for ch in body)
            out.append("[" + ("^" if negate else "") + escaped + "]")
        elif c.isalnum():
            out.append(c)
        else:
            out.append("\\" + c)
    flags = "(?s)" if case_sensitive else "(?s)(?iu)"
    return flags + "^" + "".join(out) + "\\z"


def matches_glob(text: str | Column, pattern: str, case_sensitive: bool = True) -> Column:
    """True where the whole text matches the shell wildcard ``pattern``."""
    return _col(text).rlike(glob_regex(pattern, case_sensitive))


def initial_capital(text: str | Column) -> Column:
    """First character upper-cased, all following characters lower-cased ('ANA LU' -> 'Ana lu')."""
    c = _col(text)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 2147483647)))


def strip_unicode_space(text: str | Column) -> Column:
    """Remove surrounding characters with the Unicode White_Space property."""
    return F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", "")


@F.pandas_udf(StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode canonical composition (NFC), per value; NULL stays NULL."""
    return text.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


def first_position(text: str | Column, needle: str) -> Column:
    """Zero-based code-point index of the first occurrence of ``needle``, -1 if absent."""
    return (F.instr(_col(text), needle) - 1).cast("int")
