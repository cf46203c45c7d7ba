"""One row per key, chosen deterministically.

The choice is a ``row_number() == 1`` over the key, ordered by the given
columns and then every other column, descending with NULLs last.  Spark
plans this top-1 as a ``WindowGroupLimit`` on both sides of the shuffle:
each map task keeps one row per key before anything moves, so a key that
holds a large share of the rows reaches its reducer as one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"
_HASH = "__hash"


def greatest_per_key(df: DataFrame, keys: Sequence[str],
                     order_by: Sequence[str] | None = None, mostly_unique: bool = False) -> DataFrame:
    """Keep, per key, the row greatest on ``order_by`` then on every other column.

    Columns are compared in ``order_by`` order, then in table order, NULLs
    last.  Rows whose key holds a NULL form their own group, like any other
    key value.  The result has the input's columns and does not depend on
    partitioning or input order.

    ``mostly_unique`` is for keys that seldom repeat, where reducing rows
    before the shuffle gains nothing: they are sorted once, after it, and by a
    hash of the key first, since long keys often start alike.  The result is
    not partitioned by the keys, so a later join on them shuffles again.
    """
    keys = list(keys)
    first = list(order_by or [])
    rest = [c for c in df.columns if c not in keys and c not in first]
    groups, rows = keys, df
    if mostly_unique:
        groups, rows = [_HASH, *keys], df.withColumn(_HASH, F.xxhash64(*keys)).repartition(_HASH)
    w = Window.partitionBy(*groups).orderBy(*[F.desc_nulls_last(c) for c in first + rest])
    return rows.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK, _HASH)


def latest_per_key(df: DataFrame, keys: Sequence[str],
                   loaded_at: str = "_loaded_at") -> DataFrame:
    """The most recently loaded row per key; ties go to the row greatest on the other columns.

    Rows with a NULL key are dropped first: they can never be a key's
    latest row, and dropping them before the shuffle keeps a flood of
    keyless rows from landing in one task.
    """
    keyed = df
    for k in keys:
        keyed = keyed.filter(F.col(k).isNotNull())
    return greatest_per_key(keyed, keys, [loaded_at])
