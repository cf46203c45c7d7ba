"""Exact money arithmetic.

From staging on, money is ``decimal(18,2)`` and rates ``decimal(5,4)``:
doubles round 1.005 differently from engine to engine, decimals do not.
Ratios are rounded half away from zero in integer arithmetic, so a result
is never rounded twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
RATE = "decimal(5,4)"
TOTAL = "decimal(28,2)"
RATIO = "decimal(18,2)"

# Share of the list price taken as cost of goods when estimating margin.
COGS_RATE = 0.40

# Price tier bounds of the catalogue: below 30 Budget, below 150 Mid, else Premium.
BUDGET_BELOW = 30
MID_BELOW = 150


def to_money(c: Column) -> Column:
    """A raw double as exact cents, half away from zero; NaN, infinities and overflow give NULL."""
    return c.try_cast(MONEY)


def to_rate(c: Column) -> Column:
    """A raw fraction as an exact 4-place decimal."""
    return c.try_cast(RATE)


def _integral(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def half_away_quotient(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half away from zero to an integer, exactly.

    Both inputs must hold whole numbers.  Uses
    ``sign * floor((2|a| + |b|) / 2|b|)``, with the floor taken as
    ``(n - n mod d) / d`` so no decimal division ever rounds.  NULL when the
    denominator is 0 or NULL.
    """
    a = _integral(numerator)
    b = _integral(denominator)
    n = F.lit(2) * F.abs(a) + F.abs(b)
    d = F.lit(2) * F.abs(b)
    q = _integral((n - n % d) / d)
    sign = F.signum(a) * F.signum(b)
    return F.when(b != 0, _integral(q * sign.cast("decimal(1,0)")))


def cents(c: Column) -> Column:
    """Money as a whole number of cents."""
    return _integral(c * 100)


def money_ratio(total: Column, count: Column) -> Column:
    """``total / count`` to the cent, e.g. an average order value; NULL when count is 0."""
    return (half_away_quotient(cents(total), count) / 100).cast(RATIO)


def percent(part: Column, whole: Column, unit: int = 100) -> Column:
    """``100 * part / whole`` to 2 places, half away from zero; NULL when whole is 0.

    ``unit`` scales both sides to whole numbers: 100 for money, 1 for counts.
    """
    a = _integral(part * unit) * 10000
    b = _integral(whole * unit)
    return (half_away_quotient(a, b) / 100).cast(RATIO)


def round_money(c: Column) -> Column:
    """Round an exact decimal to the cent, half away from zero."""
    return F.round(c, 2).cast(MONEY)


def gross_margin(revenue: Column, price: Column, quantity: Column,
                 cogs_rate: float = COGS_RATE) -> Column:
    """``revenue - price * cogs_rate * quantity`` to the cent; NULL without a price."""
    rate = F.lit(cogs_rate).cast("decimal(6,4)")
    return round_money(revenue - price * rate * quantity)


def net_revenue(price: Column, quantity: Column, discount: Column) -> Column:
    """``price * quantity * (1 - discount)`` to the cent, computed exactly."""
    return round_money(price * quantity * (F.lit(1).cast("decimal(1,0)") - discount))


def price_tier(price: Column) -> Column:
    """Tier a price implies: Budget below 30, Mid below 150, else Premium; NULL stays NULL."""
    return (F.when(price < BUDGET_BELOW, F.lit("Budget"))
            .when(price < MID_BELOW, F.lit("Mid"))
            .when(price >= MID_BELOW, F.lit("Premium")))
