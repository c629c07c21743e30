"""Tokenising and text measures.

Words follow one rule throughout the library: trailing spaces are removed,
then the text is split on the single space character.  Empty pieces between
doubled spaces are kept as the empty word; an empty or all-space text has no
words.  Case, punctuation and non-ASCII letters are kept as stored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kestrel.functions.parsing import regex_literal


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def words(text) -> Column:
    """The array of words of ``text`` under the space rule (empty for no words)."""
    t = F.rtrim(_c(text))
    return F.when(F.length(t) > 0, F.split(t, " ", -1)).otherwise(F.array().cast("array<string>"))


def split_tokens(text, sep: str = " ") -> Column:
    """Tokens of ``text`` split on a literal separator after removing trailing
    copies of it; an empty separator gives the characters."""
    if sep == "":
        return characters(text)
    if sep == " ":
        return words(text)
    literal = regex_literal(sep)
    t = F.regexp_replace(_c(text), "(?:" + literal + ")+\\z", "")
    return F.when(F.length(t) > 0, F.split(t, literal, -1)).otherwise(F.array().cast("array<string>"))


def word_total(text) -> Column:
    """Number of words of ``text``."""
    return F.size(words(text))


def characters(text) -> Column:
    """The Unicode characters (code points) of ``text`` as an array."""
    return F.regexp_extract_all(_c(text), F.lit("(?s)(.)"), 1)


def char_length(text) -> Column:
    """Length in code points."""
    return F.length(_c(text))


def tokenize(df, col: str, sep: str = " ", flatten: bool = True, name: str = "token"):
    """Tokens of a text column: one row per token with its 1-based ``position``
    when ``flatten``, else an array column ``tokens``."""
    toks = split_tokens(col, sep)
    if not flatten:
        return df.withColumn("tokens", toks)
    return (df.select("*", F.posexplode(toks).alias("_pos", name))
            .withColumn("position", F.col("_pos") + 1).drop("_pos"))
