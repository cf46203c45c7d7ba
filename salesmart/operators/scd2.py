"""Type 2 (versioned) dimensions: history from a load log, merge of one load, as-of lookup.

A version is valid on the half-open interval ``[_valid_from, _valid_to)``;
``_valid_to`` is NULL for the open (current) version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.keys import version_key

VALID_FROM = "_valid_from"
VALID_TO = "_valid_to"
IS_CURRENT = "_is_current"

# Start of the first version when it is treated as open towards the past.
_DAWN = "0001-01-01 00:00:00"


def _differs(a: Column, b: Column) -> Column:
    """NULL-safe inequality: NULL equals NULL and differs from any value."""
    return ~a.eqNullSafe(b)


def _changed(tracked: Sequence[str], prev: str) -> Column:
    flags = [_differs(F.col(c), F.col(f"{prev}{c}")) for c in tracked]
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out


def scd2_history(loads: DataFrame, key: str, tracked: Sequence[str], at: str,
                 key_name: str, columns: Sequence[str]) -> DataFrame:
    """Turn a log of loads into Type 2 versions.

    ``loads`` holds at most one row per (``key``, ``at``).  In each member's
    load order a version opens at the first load and at every load where a
    tracked column differs from the open version (NULL equals NULL);
    unchanged reloads open nothing.  Output: ``key_name``, ``columns``,
    ``_valid_from``, ``_valid_to``, ``_is_current``.

    Both windows are partitioned by the member key, so input already
    partitioned by it (as the dimension builds do) costs no further shuffle.
    A member's history is ordered within one task; its length is the number
    of loads that carried the member.
    """
    prev = "__prev_"
    by_load = Window.partitionBy(key).orderBy(F.col(at))
    with_prev = loads.select(
        "*", *[F.lag(c).over(by_load).alias(f"{prev}{c}") for c in tracked],
        F.row_number().over(by_load).alias("__n"))
    opened = with_prev.filter((F.col("__n") == 1) | _changed(tracked, prev))
    by_version = Window.partitionBy(key).orderBy(F.col(at))
    versions = opened.select(
        *[F.col(c) for c in columns if c != at],
        F.col(at).alias(VALID_FROM),
        F.lead(F.col(at)).over(by_version).alias(VALID_TO))
    return versions.select(
        version_key(F.col(key), F.col(VALID_FROM)).alias(key_name),
        *[F.col(c) for c in columns if c != at],
        VALID_FROM, VALID_TO, F.col(VALID_TO).isNull().alias(IS_CURRENT))


def scd2_apply(dim: DataFrame, update: DataFrame, key: str, tracked: Sequence[str],
               at: str, key_name: str) -> DataFrame:
    """Merge one load into a Type 2 dimension.

    ``update`` holds one cleaned row per member, all with the same load time
    in column ``at``, later than every version in ``dim``.  A member whose
    tracked columns differ from its current version (NULL-safe) gets that
    version closed at the load time and a new current version; a new member
    gets a first version; everything else, including members absent from
    the load, is kept as it is, with its key.

    Only the current versions meet the update (a shuffle join on the member
    key); closed history passes through untouched.
    """
    attrs = [c for c in dim.columns if c not in (key_name, VALID_FROM, VALID_TO, IS_CURRENT)]
    current = dim.filter(F.col(IS_CURRENT))
    history = dim.filter(~F.col(IS_CURRENT))
    upd = update.select(*[F.col(c).alias(f"__u_{c}") for c in attrs], F.col(at).alias("__u_at"))
    joined = current.join(upd, current[key] == upd[f"__u_{key}"], "full_outer")
    is_new = F.col(key).isNull()
    changed = F.col(key).isNotNull() & F.col(f"__u_{key}").isNotNull() & _any_differs(
        [(F.col(c), F.col(f"__u_{c}")) for c in tracked])
    kept = joined.filter(~is_new & ~changed).select(*dim.columns)
    closed = joined.filter(changed).select(
        *[F.col(c) for c in dim.columns if c not in (VALID_TO, IS_CURRENT)],
        F.col("__u_at").alias(VALID_TO), F.lit(False).alias(IS_CURRENT)).select(*dim.columns)
    opened = joined.filter(is_new | changed).select(
        version_key(F.col(f"__u_{key}"), F.col("__u_at")).alias(key_name),
        *[F.col(f"__u_{c}").alias(c) for c in attrs],
        F.col("__u_at").alias(VALID_FROM),
        F.lit(None).cast("timestamp_ntz").alias(VALID_TO),
        F.lit(True).alias(IS_CURRENT)).select(*dim.columns)
    return history.unionByName(kept).unionByName(closed).unionByName(opened)


def _any_differs(pairs: list[tuple[Column, Column]]) -> Column:
    out = _differs(*pairs[0])
    for a, b in pairs[1:]:
        out = out | _differs(a, b)
    return out


def with_effective_from(dim: DataFrame, key: str) -> DataFrame:
    """Add ``__eff_from``: ``_valid_from``, or the dawn of time for a member's first version.

    With it, the intervals of every member tile the whole time line, so an
    instant before the first version still finds that version.
    """
    w = Window.partitionBy(key)
    first = F.min(VALID_FROM).over(w)
    return dim.withColumn(
        "__eff_from",
        F.when(F.col(VALID_FROM) == first, F.lit(_DAWN).cast("timestamp_ntz"))
         .otherwise(F.col(VALID_FROM)))


def as_of_condition(dim: DataFrame, at: Column) -> Column:
    """Join condition selecting the version in force at instant ``at``."""
    return (dim["__eff_from"] <= at) & (dim[VALID_TO].isNull() | (at < dim[VALID_TO]))


def in_force_at(dim: DataFrame, at: Column) -> DataFrame:
    """Versions in force at one instant: ``_valid_from <= at < _valid_to`` (or still open)."""
    return dim.filter((F.col(VALID_FROM) <= at) &
                      (F.col(VALID_TO).isNull() | (F.col(VALID_TO) > at)))


def scd2_merge_loads(dim: DataFrame, loads: DataFrame, key: str, tracked: Sequence[str],
                     at: str, key_name: str) -> DataFrame:
    """Merge several loads, later than every version in ``dim``, one after another.

    Equal to applying :func:`scd2_apply` once per load time in ascending
    order: each member's current version and its new loads are ordered by
    time, and a version opens wherever a tracked column changes.  Current
    versions that stay current keep their key; closed history is untouched.
    """
    attrs = [c for c in dim.columns if c not in (key_name, VALID_FROM, VALID_TO, IS_CURRENT)]
    current = dim.filter(F.col(IS_CURRENT))
    history = dim.filter(~F.col(IS_CURRENT))
    seq = current.select(key_name, *attrs, F.col(VALID_FROM).alias("__t")).unionByName(
        loads.select(F.lit(None).cast("bigint").alias(key_name), *attrs, F.col(at).alias("__t")))
    w = Window.partitionBy(key).orderBy("__t")
    prev = "__prev_"
    with_prev = seq.select("*", *[F.lag(c).over(w).alias(f"{prev}{c}") for c in tracked],
                           F.row_number().over(w).alias("__n"))
    opened = with_prev.filter(F.col(key_name).isNotNull() | (F.col("__n") == 1)
                              | _changed(tracked, prev))
    out = opened.select(
        F.coalesce(F.col(key_name), version_key(F.col(key), F.col("__t"))).alias(key_name),
        *attrs, F.col("__t").alias(VALID_FROM), F.lead("__t").over(w).alias(VALID_TO))
    out = out.withColumn(IS_CURRENT, F.col(VALID_TO).isNull())
    return history.unionByName(out.select(*dim.columns))
