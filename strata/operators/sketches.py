"""Approximate aggregates that stay small and mergeable at any scale.

* distinct counts use DataSketches HLL sketches (``hll_sketch_agg``): exact
  while a group is small (the sketch keeps exact coupons), about 1% relative
  error above, and sketches of partial data can be merged with
  ``hll_union_agg``;
* quantiles use ``percentile_approx`` (a Greenwald-Khanna summary per
  partition, merged), whose returned values are actual values of the group;
* heavy hitters are found with one partially aggregated count per item,
  which is exact, followed by a threshold on the total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(col: Column | str, lg_k: int = 14) -> Column:
    """Estimated number of distinct non-NULL values (HLL sketch, mergeable)."""
    c = F.col(col) if isinstance(col, str) else col
    empty = F.coalesce(F.max((c.cast("string") == "").cast("int")), F.lit(0))  # sketches skip empty text
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)), F.lit(0)) + empty


def approx_quantiles(col: Column | str, qs: Sequence[float], accuracy: int = 20_000) -> Column:
    """An array of approximate quantiles; rank error at most about 1/accuracy of the count."""
    c = F.col(col) if isinstance(col, str) else col
    return F.percentile_approx(c, list(qs), accuracy)


def heavy_hitters(df: DataFrame, col: str, support: float, floor: float | None = None) -> DataFrame:
    """Items carrying at least ``support`` of the non-NULL rows of ``col``, with line counts.

    Per-item counts are partially aggregated before the shuffle, so a hot item
    costs one row per map task. Items between ``floor`` and ``support`` may be
    reported too; the cut sits halfway between them. Only the grand total (one
    number) is collected to the Spark driver.
    """
    rows = df.filter(F.col(col).isNotNull())
    counts = rows.groupBy(col).agg(F.count(F.lit(1)).alias("lines"))
    total = rows.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    cut = support if floor is None else (support + floor) / 2
    return counts.filter(F.col("lines") >= F.lit(cut * total))
