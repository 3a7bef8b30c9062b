"""Column-level helpers: date parsing and money rounding."""

from strata.functions.dates import date_layout, parse_mixed_date
from strata.functions.money import cents, from_cents, round_money, sum_money

__all__ = ["cents", "date_layout", "from_cents", "parse_mixed_date", "round_money", "sum_money"]
