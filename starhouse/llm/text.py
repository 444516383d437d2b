"""Column expressions that several corpus operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than space and the five ASCII controls from tab to carriage return.
GAP = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only, whatever the locale; NULL counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """The words of a text in order; none for NULL."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), GAP), lambda word: word != "")


def count_words(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def in_fold(identifier: Column, folds: int, fold: int) -> Column:
    """Whether a row falls in one of ``folds`` parts by its id's CRC-32; a NULL id falls in none."""
    return F.coalesce(F.crc32(identifier.cast("string")) % folds == fold, F.lit(False))
