"""Schema alignment and column-name cleaning for raw deliveries.

Raw files drift: columns go missing, new ones appear, headers get reordered or
misspelt. :func:`align_columns` brings a delivery to the expected column list in
a single ``select`` (one projection, whatever the width), and
:func:`clean_column_names` turns source headers such as ``Sub-Category`` into
table-friendly names such as ``Sub_Category``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

EXTRA_MODES = ("null", "keep", "drop")


def quoted(name: str) -> Column:
    """A column reference that is safe for names with spaces, dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def align_columns(
    df: DataFrame,
    expected: Sequence[str] | StructType,
    extra: str = "null",
    missing_type: DataType | None = None,
) -> DataFrame:
    """Align ``df`` to the ``expected`` columns, matched by exact name.

    The expected columns come first, in expected order. An expected column the
    input lacks is added as a typed NULL: its type comes from ``expected`` when
    that is a ``StructType``, else ``missing_type`` (string by default).
    Columns that are not expected follow in input order, and ``extra`` decides
    their fate: ``"null"`` keeps the name and type but sets every value to NULL
    (the default bronze behaviour), ``"keep"`` keeps their values, ``"drop"``
    removes them. Aligning an aligned frame again changes nothing.
    """
    if extra not in EXTRA_MODES:
        raise ValueError(f"extra must be one of {EXTRA_MODES}, got {extra!r}")
    if isinstance(expected, StructType):
        names = [f.name for f in expected.fields]
        types = {f.name: f.dataType for f in expected.fields}
    else:
        names = list(expected)
        types = {}
    if len(set(names)) != len(names):
        raise ValueError(f"expected columns repeat a name: {names}")
    present = {f.name: f.dataType for f in df.schema.fields}
    fallback = missing_type or StringType()
    cols: list[Column] = []
    for name in names:
        if name in present:
            cols.append(quoted(name))
        else:
            cols.append(F.lit(None).cast(types.get(name, fallback)).alias(name))
    if extra != "drop":
        for f in df.schema.fields:
            if f.name in types or f.name in names:
                continue
            if extra == "keep":
                cols.append(quoted(f.name))
            else:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def with_optional_columns(df: DataFrame, optional: Sequence[str], dtype: DataType | None = None) -> DataFrame:
    """Append the ``optional`` columns ``df`` lacks, as typed NULLs (string by default)."""
    missing = [c for c in optional if c not in df.columns]
    if not missing:
        return df
    t = dtype or StringType()
    return df.select("*", *[F.lit(None).cast(t).alias(c) for c in missing])


def cleaned_name(name: str) -> str:
    """Replace every space and hyphen by an underscore, keeping case."""
    return name.replace(" ", "_").replace("-", "_")


def clean_column_names(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`cleaned_name`; fail if two names collide."""
    new = [cleaned_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, n in zip(df.columns, new):
        if n in seen:
            raise ValueError(f"columns {seen[n]!r} and {old!r} would both be named {n!r}")
        seen[n] = old
    if new == df.columns:
        return df
    return df.toDF(*new)


def schema_changes(actual: StructType, expected: Sequence[str]) -> list[tuple[str, str, str | None]]:
    """(column, change, detail) rows for columns missing from or extra to ``actual``."""
    names = [f.name for f in actual.fields]
    rows: list[tuple[str, str, str | None]] = []
    for name in expected:
        if name not in names:
            rows.append((name, "missing", None))
    for f in actual.fields:
        if f.name not in expected:
            rows.append((f.name, "extra", f.dataType.simpleString()))
    return rows
