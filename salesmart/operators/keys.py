"""Stable surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of a timestamp inside a hashed key: fixed width, microseconds.
KEY_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def version_key(natural_key: Column, valid_from: Column) -> Column:
    """A BIGINT key for one dimension version: the first 64 bits of an MD5.

    It depends only on the member's natural key and the version's start, so
    a rebuild of the same data gives the same keys on any cluster, with no
    global numbering pass.  The formatted timestamp has a fixed width, so
    ``id|timestamp`` is unambiguous.  Keys are not dense; collisions are
    reported by the unique-key check (about 3 in 10,000 odds at 100 million
    versions).
    """
    text = F.concat(natural_key, F.lit("|"), F.date_format(valid_from, KEY_TIMESTAMP_FORMAT))
    return F.conv(F.substring(F.md5(text), 1, 16), 16, -10).cast("bigint")
