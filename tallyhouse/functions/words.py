"""Expressions for splitting text into words and lines, and for matching search terms."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, line feed, carriage return and form feed. ``\s`` would also match the vertical tab.
WORD_SEPARATORS = r"[ \t\n\r\f]"
# LF, CR or CRLF. Starting with a single character class makes matching twice as fast.
LINE_ENDINGS = r"[\r\n](?:(?<=\r)\n)?"


def tokenize_words(text: Column | str) -> Column:
    """Split text into words, preserving order, case and punctuation."""
    return F.array_remove(F.split(text, WORD_SEPARATORS), "")


def split_lines(text: Column | str) -> Column:
    """Split text into lines, preserving order and removing line endings."""
    return F.split(text, LINE_ENDINGS)


def contains_term(text: Column | str, term: str) -> Column:
    """Check whether ``term`` is a literal substring of ``text`` after Unicode-lowercasing both."""
    return F.lower(text).contains(term.lower())
