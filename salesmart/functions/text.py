"""Text normalisation as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of word characters and runs of separators (space, hyphen) in a name.
_TITLE_TOKENS = r"([^ \-]+|[ \-]+)"


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing spaces (only the space character)."""
    return F.trim(c)


def trim_upper(c: Column) -> Column:
    """Normalise a code such as a status or region: trimmed, upper case."""
    return F.upper(F.trim(c))


def trim_lower(c: Column) -> Column:
    """Normalise a code such as a payment method or e-mail: trimmed, lower case."""
    return F.lower(F.trim(c))


def title_case(c: Column) -> Column:
    """Trim, lower-case, then capitalise the first letter after each space or hyphen.

    ``initcap`` only splits on spaces and would turn ``at-risk`` into
    ``At-risk``; here hyphens split words too, so it gives ``At-Risk``.
    """
    tokens = F.regexp_extract_all(F.lower(F.trim(c)), F.lit(_TITLE_TOKENS), 1)
    capitalised = F.transform(
        tokens, lambda t: F.concat(F.upper(F.substring(t, 1, 1)), F.substring(t, 2, 1 << 30)))
    return F.when(c.isNotNull(), F.array_join(capitalised, ""))


def full_name(first: Column, last: Column) -> Column:
    """``first last``; NULL when either part is NULL."""
    return F.concat(first, F.lit(" "), last)


def char_length(c: Column) -> Column:
    """Length in Unicode characters, not bytes."""
    return F.char_length(c)
