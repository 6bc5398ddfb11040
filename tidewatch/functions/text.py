"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewatch.config import NULL_TOKENS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_token(c: Column | str) -> Column:
    """The cell, or null when its text is exactly one of the null tokens."""
    c = _col(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def is_blank_id(c: Column | str) -> Column:
    """True when an ID cell is missing: null, or nothing but white space."""
    c = _col(c)
    return c.isNull() | c.rlike(r"(?U)^\s*$")


def path_key(c: Column | str) -> Column:
    """Path-safe text: anything but a Unicode letter, digit, '_' or '-' becomes '_'."""
    return F.regexp_replace(_col(c), r"[^\p{L}\p{Nd}_\-]", "_")


def strip_upper(c: Column | str) -> Column:
    """Upper-cased text with surrounding white space (spaces, tabs, breaks) removed."""
    return F.upper(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))
