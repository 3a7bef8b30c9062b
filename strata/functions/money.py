"""Money helpers.

Profit is rounded per line to cents, half away from zero, on the shortest
decimal form of the double (``1.005`` becomes ``1.01``). Spark's ``round`` on a
double does exactly that. Sums of rounded amounts are taken over integer cents,
so they are exact and do not depend on the order in which partitions are added.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_money(col: Column | str, scale: int = 2) -> Column:
    """Round half away from zero to ``scale`` places, NULL staying NULL."""
    return F.round(F.col(col) if isinstance(col, str) else col, scale)


def cents(col: Column | str) -> Column:
    """Exact integer cents of an amount that already has at most two decimals."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c * F.lit(100.0), 0).cast("long")


def from_cents(col: Column | str) -> Column:
    """Turn integer cents back into a double amount (correctly rounded)."""
    c = F.col(col) if isinstance(col, str) else col
    return (c.cast("double") / F.lit(100.0)).cast("double")


def sum_money(col: Column | str) -> Column:
    """Exact sum of two-decimal amounts, as a double; NULLs skipped, all-NULL gives NULL."""
    return from_cents(F.sum(cents(col)))
