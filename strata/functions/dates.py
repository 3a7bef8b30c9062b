"""Normalise order-date text typed by many source systems into a ``date``.

Accepted layouts, after trimming outer white space:

* ``yyyy/m/d`` with ``/``, ``.`` or ``-`` between the numbers;
* ``a/b/yyyy`` with the same separators, read month first (``5/6/2023`` is
  6 May) unless the first number exceeds 12, when it is the day (``17/5/2023``);
* ``yyyymmdd``;
* month names: ``May 17, 2023``, ``May 17 2023``, ``17-May-2023``, ``17 May 2023``;
* any of these layouts followed by a time of day, which is ignored.

Anything else, and impossible dates such as ``31/2/2023``, gives NULL. The
whole parse is a handful of built-in expressions, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A time of day after the date: "10:11", "10:11:12", "10:11:12.345", optional
# AM/PM and zone.
_TIME = r"(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?(?: ?[AaPp][Mm])?(?:Z|[+-]\d{2}:?\d{2})?)?"
_SEP = r"[/.\-]"
_YMD = rf"^(\d{{4}}){_SEP}(\d{{1,2}}){_SEP}(\d{{1,2}}){_TIME}$"
_XYY = rf"^(\d{{1,2}}){_SEP}(\d{{1,2}}){_SEP}(\d{{4}}){_TIME}$"
_COMPACT = rf"^(\d{{4}})(\d{{2}})(\d{{2}}){_TIME}$"
_MONTH_FIRST = rf"^([A-Za-z]{{3,9}})\.? (\d{{1,2}}),? (\d{{4}}){_TIME}$"
_DAY_FIRST = rf"^(\d{{1,2}})[ \-]([A-Za-z]{{3,9}})\.?[ \-](\d{{4}}){_TIME}$"

_MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october", "november", "december"]


def _num(text: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(text, pattern, group).try_cast("int")


def _clean(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c.cast("string"), r"^\s+|\s+$", "")


def _padded(pattern: str) -> str:
    """``pattern`` with white space allowed around it, and without a year 0."""
    return rf"^\s*{pattern[1:-1]}\s*$".replace(r"(\d{4})", r"((?!0000)\d{4})")


def _iso(c: Column, pattern: str, order: str) -> Column:
    """The date whose numbers ``pattern`` finds, in the ``order`` year, month, day; NULL if there is no such day."""
    return F.regexp_replace(c, _padded(pattern), order).try_cast("date")


def _named(c: Column, pattern: str, group: int, order: str) -> Column:
    """As :func:`_iso`, for a month given by its name or the name's first three letters."""
    names = F.array(*[F.lit(m[:n]) for n in (3, None) for m in _MONTHS])
    place = F.array_position(names, F.lower(F.regexp_extract(c, _padded(pattern), group)))
    month = F.when(place > 0, F.pmod(place - 1, F.lit(12)) + 1).cast("string")
    before, after = order.split("{}")
    return F.regexp_replace(c, F.lit(_padded(pattern)), F.concat(F.lit(before), month, F.lit(after))).try_cast("date")


def parse_mixed_date(col: Column | str, day_first: bool = False, latest: Column | None = None) -> Column:
    """Parse mixed-format date text into a ``date``; unreadable text gives NULL.

    Each layout is rewritten as ``yyyy-m-d`` and cast, which takes a small part of the
    time of parsing by a format, above all for text that a format doesn't fit.
    Trying the month first, then the day is exactly "month first unless the
    first number exceeds 12": when it does, only the day-first reading is a
    valid date. ``day_first=True`` swaps the two. A date that lies after
    ``latest`` takes the other reading if that one doesn't.
    """
    c = (F.col(col) if isinstance(col, str) else col).cast("string")
    usual, other = (_iso(c, _XYY, order) for order in (("$3-$2-$1", "$3-$1-$2") if day_first else ("$3-$1-$2", "$3-$2-$1")))
    either = F.coalesce(usual, other)
    if latest is not None:
        either = F.when((usual > latest) & (other <= latest), other).otherwise(either)
    return (
        F.when(c.rlike(_padded(_YMD)), _iso(c, _YMD, "$1-$2-$3"))
        .when(c.rlike(_padded(_XYY)), either)
        .when(c.rlike(_padded(_COMPACT)), _iso(c, _COMPACT, "$1-$2-$3"))
        .when(c.rlike(_padded(_MONTH_FIRST)), _named(c, _MONTH_FIRST, 1, "$3-{}-$2"))
        .when(c.rlike(_padded(_DAY_FIRST)), _named(c, _DAY_FIRST, 2, "$3-{}-$1"))
    )


# Layout names reported by :func:`date_layout`, in the order they are tested.
LAYOUTS = ["null", "iso_time", "iso", "ymd_slash", "numeric_slash", "numeric_dot", "compact", "month_name", "other"]


def date_layout(col: Column | str) -> Column:
    """Classify the textual layout of a date string (no trimming).

    ``null`` is NULL or empty text; ``ymd_slash`` is ``yyyy/m/d``;
    ``numeric_slash`` ``a/b/yyyy``; ``numeric_dot`` ``a.b.yyyy``; ``iso``
    ``yyyy-mm-dd``; ``iso_time`` that followed by a time; ``compact`` eight
    digits; ``month_name`` ``May 17, 2023`` or ``17-May-2023``; ``other``
    anything else.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (
        F.when(c.isNull() | (c == ""), "null")
        .when(c.rlike(r"^\d{4}-\d{2}-\d{2}[ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$"), "iso_time")
        .when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), "iso")
        .when(c.rlike(r"^\d{4}/\d{1,2}/\d{1,2}$"), "ymd_slash")
        .when(c.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), "numeric_slash")
        .when(c.rlike(r"^\d{1,2}\.\d{1,2}\.\d{4}$"), "numeric_dot")
        .when(c.rlike(_COMPACT), "compact")
        .when(c.rlike(_MONTH_FIRST) | c.rlike(_DAY_FIRST), "month_name")
        .otherwise("other")
    )


def ambiguous_day_month(col: Column | str) -> Column:
    """True for ``a/b/yyyy`` or ``a.b.yyyy`` text whose first two numbers are both 12 or less."""
    c = F.col(col) if isinstance(col, str) else col
    pat = r"^(\d{1,2})([/.])(\d{1,2})\2\d{4}$"
    a, b = _num(c, pat, 1), _num(c, pat, 3)
    return F.coalesce(c.rlike(pat) & (a <= 12) & (b <= 12), F.lit(False))


def reads_day_first(col: Column | str) -> Column:
    """Whether a numeric date with the year last can only be read day first (true) or month first (false).

    NULL for dates that fit both ways, other layouts and unreadable text.
    """
    t = _clean(col)
    a, b = _num(t, _XYY, 1) > 12, _num(t, _XYY, 2) > 12
    return F.when(t.rlike(_XYY) & (a != b) & parse_mixed_date(col).isNotNull(), a)
