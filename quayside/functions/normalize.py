"""Normalised keys for profile fields.

Case and surrounding white space of emails, names and titles vary between
producers, so people and titles are grouped by these keys. Nothing is mapped to
categories, and accents and other characters are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as in Unicode (Java's \s under UNICODE_CHARACTER_CLASS).
_SPACE = r"(?U)\s"


def strip_space(c: Column) -> Column:
    """Remove white space at both ends."""
    return F.regexp_replace(c, rf"^{_SPACE}+|{_SPACE}+$", "")


def squeeze_space(c: Column) -> Column:
    """Replace every run of white space by one space and trim both ends."""
    return strip_space(F.regexp_replace(c, rf"{_SPACE}+", " "))


def email_key(c: Column) -> Column:
    """Email trimmed at both ends and lower-cased; null when null or empty."""
    k = F.lower(strip_space(c))
    return F.when(k != "", k)


def title_norm(c: Column) -> Column:
    """Job title with white-space runs collapsed, trimmed and lower-cased; null when empty."""
    k = F.lower(squeeze_space(c))
    return F.when(k != "", k)


def name_norm(c: Column) -> Column:
    """Person name normalised like a title."""
    return title_norm(c)


def gender_norm(c: Column) -> Column:
    """Gender trimmed and lower-cased; null stays null, blank becomes ''."""
    return F.lower(strip_space(c))


def email_domain(key: Column) -> Column:
    """Text after '@' when the key has exactly one '@' with text on both sides."""
    parts = F.split(key, "@", -1)
    valid = (F.size(parts) == 2) & (F.get(parts, 0) != "") & (F.get(parts, 1) != "")
    return F.when(valid, F.get(parts, 1)).otherwise(F.lit("(invalid)"))
