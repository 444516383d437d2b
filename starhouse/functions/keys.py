"""Surrogate keys: Base64 of the SHA-256 digest of the parts' text.

Each part is rendered as text, NULL parts as the marker ``__NULL__``, and the
parts are joined with ``||`` before hashing.  The result is 44 characters.
Timestamps are rendered ``YYYY-MM-DD HH:MM:SS[.fraction]+00`` and dates
``YYYY-MM-DD`` so keys are stable across engines and session time zones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

# Text written for a NULL key part, and the separator between parts.
NULL_MARKER = "__NULL__"
SEPARATOR = "||"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def timestamp_key_text(c) -> Column:
    """``YYYY-MM-DD HH:MM:SS``, then ``.`` and the fraction without trailing
    zeros when there is one, then ``+00``.  Casting a ``timestamp_ntz`` to
    string already drops trailing zeros and never consults the session zone."""
    return F.concat(_as_col(c).cast(TimestampNTZType()).cast("string"), F.lit("+00"))


def date_key_text(c) -> Column:
    return _as_col(c).cast(DateType()).cast("string")


def key_text(c) -> Column:
    """Text of one key part: numbers in decimal, text as is."""
    return _as_col(c).cast("string")


def surrogate_key(*parts) -> Column:
    """Hash key over one or more parts (columns or names already rendered as text
    by the caller where a special format is needed)."""
    texts = [F.coalesce(key_text(p), F.lit(NULL_MARKER)) for p in parts]
    joined = texts[0] if len(texts) == 1 else F.concat_ws(SEPARATOR, *texts)
    return F.base64(F.unhex(F.sha2(joined, 256)))
