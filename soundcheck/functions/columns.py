"""Scalar Column helpers.  All are built-in Spark expressions and stay inside codegen."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# English day names in calendar order from Monday, as clients send them.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
# Three-letter month abbreviations, January first.
MONTH_ABBRS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

MICROS_PER_DAY = 86_400_000_000


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_month(c: Column | str) -> Column:
    """``yyyy-MM`` month key; null stays null."""
    return F.date_format(_c(c), "yyyy-MM")


def calendar_part(c: Column | str, part: str) -> Column:
    """``year``, ``month``, ``day`` or ``hour`` of a timestamp as an integer."""
    parts = {"year": F.year, "month": F.month, "day": F.dayofmonth, "hour": F.hour}
    return parts[part](_c(c))


def month_abbr(c: Column | str) -> Column:
    """``Jan`` .. ``Dec`` of a timestamp."""
    return F.date_format(_c(c), "MMM")


def weekday_name(c: Column | str) -> Column:
    """``Monday`` .. ``Sunday`` of a timestamp."""
    return F.date_format(_c(c), "EEEE")


def week_start(c: Column | str) -> Column:
    """The Monday (a date) of the week holding the timestamp or date."""
    d = F.to_date(_c(c))
    return F.date_sub(d, F.weekday(d))


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, floored (negative when end is earlier).

    Unlike ``datediff`` (calendar days) or ``timestampdiff(DAY)`` (truncated toward zero),
    23:00 to 01:00 the next day is 0 days and two hours back is -1.
    """
    micros = F.timestamp_diff("MICROSECOND", _c(start), _c(end))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("long")


def bucketize(c: Column | str, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed bins ``(edges[i], edges[i+1]]`` labelled ``labels[i]``; outside or null is null.

    Spark's ``Bucketizer`` and ``width_bucket`` are left-closed, so they are not used here.
    """
    if len(edges) != len(labels) + 1:
        raise ValueError("need exactly one more edge than labels")
    x = _c(c)
    out = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (x > F.lit(lo)) & (x <= F.lit(hi))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def bucket_order(label: Column | str, labels: Sequence[str]) -> Column:
    """1-based position of a bucket label in ``labels`` (null when absent)."""
    pos = F.array_position(F.array(*[F.lit(v) for v in labels]), _c(label))
    return F.when(pos > 0, pos.cast("int"))


def round_even(c: Column | str, digits: int = 2) -> Column:
    """Round a double half to even on its binary value: ``rint(x * 10^d) / 10^d``.

    ``round`` (half up) and ``bround`` (on the decimal text) differ at values such as
    0.125, 1.015 and 0.545.
    """
    scale = float(10**digits)
    return F.rint(_c(c).cast("double") * F.lit(scale)) / F.lit(scale)


def rate(c: Column | str) -> Column:
    """Mean of a boolean as 1/0 over its non-null values (an aggregate)."""
    return F.avg(_c(c).cast("int"))


def in_list_flag(c: Column | str, values: Sequence) -> Column:
    """True when the value is one of ``values``; null counts as not in the list."""
    return F.coalesce(_c(c).isin(list(values)), F.lit(False))


def map_values(c: Column | str, mapping: Mapping) -> Column:
    """Map values to labels; unmapped values and null become null."""
    x = _c(c)
    out = None
    for key, label in mapping.items():
        cond = x == F.lit(key)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def scale_measure(c: Column | str, factor: float = 1.0, absolute: bool = False) -> Column:
    """Multiply a measure by ``factor``, optionally taking its absolute value first."""
    x = _c(c)
    if absolute:
        x = F.abs(x)
    return x * F.lit(factor)


def label_text(c: Column | str, capitalize: bool = False) -> Column:
    """A category as text, optionally with a capital first letter."""
    x = _c(c).cast("string")
    return F.initcap(x) if capitalize else x
