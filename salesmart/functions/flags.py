"""Boolean flags from text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_true_flag(c: Column) -> Column:
    """True only when the lower-cased text is exactly ``true``.

    ``' true'``, ``1``, ``yes``, blank and NULL all give false.
    """
    return F.coalesce(F.lower(c) == F.lit("true"), F.lit(False))


def fill_marker(c: Column, marker: str = "UNKNOWN") -> Column:
    """Replace a NULL with a marker value."""
    return F.coalesce(c, F.lit(marker))


def is_malformed_email(email: Column) -> Column:
    """True when an address does not look like ``local@domain.tld`` (empty included)."""
    return ~email.rlike(r"^[^@ ]+@[^@ ]+[.][^@ ]+$")
