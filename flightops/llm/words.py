"""Words of a text as Spark expressions: runs of characters other than the
blank and the controls from tab to carriage return."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
BETWEEN_WORDS = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The words of a text, none for NULL."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), lambda w: w != "")


def count_words(text: Column) -> Column:
    return F.size(words_of(text)).cast("bigint")
