"""Scalar column expressions shared by every layer."""

from salesmart.functions.flags import fill_marker, is_malformed_email, parse_true_flag
from salesmart.functions.money import (COGS_RATE, MONEY, RATE, RATIO, TOTAL, cents,
                                       gross_margin, half_away_quotient, money_ratio,
                                       net_revenue, percent, price_tier, round_money,
                                       to_money, to_rate)
from salesmart.functions.temporal import (ISO_DATETIME_PATTERN, date_key, date_key_formatted,
                                          date_of, day_of_week, is_iso_timestamp, month_index,
                                          month_start, parse_iso_timestamp, start_of_day)
from salesmart.functions.text import (char_length, full_name, title_case, trim_lower,
                                      trim_spaces, trim_upper)

__all__ = [
    "COGS_RATE", "ISO_DATETIME_PATTERN", "MONEY", "RATE", "RATIO", "TOTAL", "cents",
    "char_length", "date_key", "date_key_formatted", "date_of", "day_of_week",
    "fill_marker", "full_name", "gross_margin", "half_away_quotient", "is_iso_timestamp",
    "is_malformed_email", "money_ratio", "month_index", "month_start", "net_revenue",
    "parse_iso_timestamp", "parse_true_flag", "percent", "price_tier", "round_money",
    "start_of_day", "title_case", "to_money", "to_rate", "trim_lower", "trim_spaces",
    "trim_upper",
]
