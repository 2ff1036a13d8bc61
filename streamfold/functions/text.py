"""Text columns: word tokens, blank checks, folded stack traces, address tails."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a run of ASCII letters, digits and underscores; any other
# character (accented or CJK letters included) separates tokens.
TOKEN_SEPARATOR = "[^a-z0-9_]+"


def word_tokens(text: Column) -> Column:
    """Lower-cased tokens of ``text`` as an array, empty tokens removed."""
    return F.filter(F.split(F.lower(text), TOKEN_SEPARATOR), lambda t: t != "")


def is_blank(text: Column) -> Column:
    """True for null text or text of white space only."""
    return text.isNull() | text.rlike(r"^\s*$")


def fold_lines(text: Column, limit: int = 500) -> Column:
    """Runs of CR, LF and tab become one space; trimmed; cut to ``limit`` characters."""
    return F.substring(F.trim(F.regexp_replace(text, r"[\r\n\t]+", " ")), 1, limit)


def last_token(text: Column, sep: str = "-") -> Column:
    """The part after the last ``sep`` (the whole text when there is none)."""
    return F.substring_index(text, sep, -1)


def first_line(text: Column) -> Column:
    """Text up to the first CR or LF."""
    return F.regexp_extract(text, r"^([^\r\n]*)", 1)


def lines(text: Column) -> Column:
    """Lines split at LF, CRLF or CR, terminators removed."""
    return F.split(text, r"\r\n|\r|\n")
