"""Text expressions.

Source systems compare text ignoring case and trailing spaces, so every business key,
group key and join key goes through :func:`text_key`; the original spelling is kept for
display (usually the smallest spelling of a group, ``F.min(col)``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from a stored phone number before its length is checked:
# dash, parentheses, space, slash, the letter x (either case) and star.
PHONE_SEPARATORS = "[-() /xX*]"
# Text removed after the separators, ignoring case.
PHONE_SUFFIX_WORD = "(?i)calls"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_key(c: Column | str) -> Column:
    """Comparison key: trailing spaces removed, lower-cased. NULL stays NULL."""
    return F.lower(F.rtrim(_col(c)))


def contains_ignore_case(c: Column | str, needle: str) -> Column:
    """True when ``c`` contains ``needle`` ignoring case (a literal match, no wildcards)."""
    return F.contains(F.lower(_col(c)), F.lower(F.lit(needle)))


def trimmed_length(c: Column | str) -> Column:
    """Length in characters after removing trailing spaces."""
    return F.length(F.rtrim(_col(c)))


def has_letter(c: Column | str) -> Column:
    """True when the text holds a letter a-z in either case."""
    return _col(c).rlike("[A-Za-z]")


def clean_phone(c: Column | str) -> Column:
    """Surrounding spaces trimmed, separators removed, then the word 'calls' removed."""
    stripped = F.regexp_replace(F.trim(_col(c)), PHONE_SEPARATORS, "")
    return F.regexp_replace(stripped, PHONE_SUFFIX_WORD, "")


def is_valid_phone(c: Column | str) -> Column:
    """A usable ten-character number: present, not blank, no letters, ten characters once cleaned."""
    phone = _col(c)
    ok = (
        phone.isNotNull()
        & (F.trim(phone) != "")
        & ~has_letter(phone)
        & (F.length(clean_phone(phone)) == 10)
    )
    return F.coalesce(ok, F.lit(False))


def format_phone(c: Column | str) -> Column:
    """NNN-NNN-NNNN for ten-character values; anything else (NULL included) unchanged."""
    p = _col(c)
    return F.when(
        F.length(p) == 10,
        F.concat(F.substring(p, 1, 3), F.lit("-"), F.substring(p, 4, 3), F.lit("-"), F.substring(p, 7, 4)),
    ).otherwise(p)
