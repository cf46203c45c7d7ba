"""Relational building blocks: deduplication, Type 2 history, keys."""

from salesmart.operators.dedup import greatest_per_key, latest_per_key
from salesmart.operators.keys import version_key
from salesmart.operators.scd2 import (IS_CURRENT, VALID_FROM, VALID_TO, as_of_condition,
                                      in_force_at, scd2_apply, scd2_history,
                                      with_effective_from)

__all__ = [
    "IS_CURRENT", "VALID_FROM", "VALID_TO", "as_of_condition", "greatest_per_key",
    "in_force_at", "latest_per_key", "scd2_apply", "scd2_history", "version_key",
    "with_effective_from",
]
