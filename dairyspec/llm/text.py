"""Text expressions shared by the corpus operators.

Two kinds of words occur: runs between ASCII white space, and runs of letters and digits
where every character outside ASCII counts as a letter.  Lower-casing touches A to Z only,
so results do not depend on a locale or on Unicode versions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
MARKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Every run of white space except a single blank, which needs no replacing.
UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words_between(text: Column, gaps: str) -> Column:
    """The non-empty pieces between matches of ``gaps``, in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), gaps), "")


def plain_words(text: Column) -> Column:
    """Lower-cased words of letters and digits, in order."""
    return words_between(ascii_lower(text), MARKS)


def collapse_spaces(text: Column) -> Column:
    """The text with each run of white space as one blank; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), UNEVEN_SPACE, " ")


def count_words(text: Column, gaps: str) -> Column:
    return F.size(words_between(text, gaps)).cast("long")
