"""File layout: Z-order clustering without a table format.

``zorder`` rewrites a DataFrame so that each output file covers narrow ranges
of several columns at once, which lets Parquet min/max statistics skip files
for a lookup on any of them:

1. each column is cut into ``2**bits`` range buckets, with boundaries taken from
   a bounded random sample (``approxQuantile`` for numbers, a sorted sample of
   at most ``sample_rows`` values for strings) or given by the caller, for
   instance from a small dimension - nothing unbounded reaches the Spark driver;
2. the bucket numbers are bit-interleaved into one Z-value, all with built-in
   expressions (a balanced ``CASE`` tree per column, ``shiftleft`` and
   ``bitwise or``), so the step stays inside whole-stage code generation;
3. rows are range-partitioned on (partition columns, Z-value) into the wanted
   number of files and sorted within each.

Rows and values are unchanged; only their placement moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from strata.operators.schema import quoted


def input_bytes(df: DataFrame) -> int:
    """Total size of the files ``df`` reads (the plan's own statistics, no data pass)."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    relations = [leaf for i in range(leaves.size()) if (leaf := leaves.apply(i)).getClass().getSimpleName() == "LogicalRelation"]
    return sum(int(str(r.stats().sizeInBytes())) for r in relations)


def files_for(df: DataFrame, bytes_per_file: int = 256 << 20) -> int:
    """A file count for writing ``df``: its input size over ``bytes_per_file``, at least one."""
    return max(1, -(-input_bytes(df) // bytes_per_file))


def range_boundaries(df: DataFrame, col: str, buckets: int = 64, sample_rows: int = 20_000,
                     row_bytes: int = 32) -> list:
    """Up to ``buckets - 1`` ascending cut points of ``col`` from a bounded sample.

    Numbers use ``approxQuantile``. Text uses a random sample of about
    ``sample_rows`` values from the whole table; its fraction comes from the input size (about
    ``row_bytes`` bytes per row), so no count pass is needed. Fewer distinct
    values give fewer cuts.
    """
    field = df.schema[col]
    if isinstance(field.dataType, NumericType):
        qs = [i / buckets for i in range(1, buckets)]
        vals = df.select(quoted(col).cast("double").alias("v")).filter("v IS NOT NULL")
        return sorted(set(vals.approxQuantile("v", qs, 0.001)))
    est_rows = max(1, input_bytes(df) // row_bytes)
    frac = min(1.0, sample_rows / est_rows)
    sample = (df.select(quoted(col).cast("string").alias("v")).filter("v IS NOT NULL")
                .sample(False, frac, seed=17).collect())
    values = sorted(r.v for r in sample)
    if not values:
        return []
    picks = [values[min(len(values) - 1, (i * len(values)) // buckets)] for i in range(1, buckets)]
    return sorted(set(picks))


def _bucket(c: Column, bounds: list, lo: int = 0, hi: int | None = None) -> Column:
    """Number of boundaries strictly below or equal to ``c``, as a balanced CASE tree."""
    if hi is None:
        hi = len(bounds)
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(c < F.lit(bounds[mid]), _bucket(c, bounds, lo, mid)).otherwise(_bucket(c, bounds, mid + 1, hi))


def zvalue(df: DataFrame, cols: Sequence[str], bits: int = 6,
           boundaries: dict[str, list] | None = None) -> Column:
    """An integer Z-value interleaving ``bits`` range-bucket bits of each column.

    ``boundaries`` may give precomputed cut points per column (for instance
    from a small dimension); others are sampled from ``df``.
    """
    buckets = 2 ** bits
    parts = []
    for c in cols:
        bounds = (boundaries or {}).get(c)
        if bounds is None:
            bounds = range_boundaries(df, c, buckets)
        bounds = bounds[: buckets - 1]
        is_num = isinstance(df.schema[c].dataType, NumericType)
        v = quoted(c).cast("double") if is_num else quoted(c).cast("string")
        # spread the column's buckets over its whole bit range, so a column with
        # few distinct values still sets the high bits of the Z-value
        spread = buckets // (len(bounds) + 1)
        parts.append((F.coalesce(_bucket(v, bounds), F.lit(0)) * F.lit(spread)).cast("long"))
    z = F.lit(0).cast("long")
    n = len(parts)
    for b in range(bits):
        for i, p in enumerate(parts):
            bit = F.shiftright(p, b).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(bit, b * n + (n - 1 - i)))
    return z


def zorder(
    df: DataFrame,
    cols: Sequence[str],
    num_files: int | None = None,
    partition_by: Sequence[str] = (),
    bits: int = 6,
    boundaries: dict[str, list] | None = None,
) -> DataFrame:
    """Cluster ``df`` on ``cols`` (one column: a plain range sort; several: Z-order).

    ``num_files`` defaults to the input size over 32 MiB (metadata only): one task
    sorts all rows of a file, which take many times the file's size in memory.
    With ``partition_by``, the range partitioning leads with those columns, so
    files never mix partition values when written with ``partitionBy``.
    Apart from small samples for missing ``boundaries``, ``df`` is computed
    once, by the write that follows.
    """
    if num_files is None:
        num_files = files_for(df, 32 << 20)
    lead = [quoted(c) for c in partition_by]
    # A deterministic hash of the whole row breaks ties, so a hot value (one
    # customer holding a large share of rows) is split over several files
    # instead of landing in one task.
    tie = F.xxhash64(*[quoted(c) for c in df.columns])
    if len(cols) == 1:
        key = [quoted(cols[0]), tie]
        return df.repartitionByRange(num_files, *lead, *key).sortWithinPartitions(*lead, *key)
    z = "__strata_z"
    with_z = df.withColumn(z, zvalue(df, cols, bits, boundaries))
    key = [F.col(z), tie]
    out = with_z.repartitionByRange(num_files, *lead, *key).sortWithinPartitions(*lead, *key)
    return out.drop(z)
