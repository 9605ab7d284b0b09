"""Scalar column expressions used throughout the event log build.

All are native Spark expressions (no Python UDFs), so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Month abbreviations accepted in day-month-year schedule dates, January first.
MONTH_ABBREVIATIONS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")

# An ISO date, optionally followed by a space or 'T' and a time with optional fraction.
_ISO_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$"
_DMY_PATTERN = r"^([0-9]{2})-(" + "|".join(MONTH_ABBREVIATIONS) + r")-([0-9]{2})$"
_EDGE_SPACE = r"^\s+|\s+$"

def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_key(c: str | Column) -> Column:
    """Turn key text such as ``'1000017.0'`` (or a number) into an exact bigint.

    Empty text is null. The value goes through ``decimal(38,10)`` so keys above
    2^53 keep every digit, which a cast through double would not.
    """
    text = F.trim(_col(c).cast("string"))
    return F.when(text != "", text.cast(T.DecimalType(38, 10)).cast("bigint"))


def object_ref(prefix: str, key: str | Column) -> Column:
    """Object id: the type prefix followed by the decimal key; null when the key is null."""
    return F.concat(F.lit(prefix), _col(key).cast("string"))


def ref_list(prefix: str, key: str | Column) -> Column:
    """A one-element id list, or an empty list when the key is null."""
    return F.array_compact(F.array(object_ref(prefix, key)))


def empty_ids() -> Column:
    """An empty object id list."""
    return F.array().cast(T.ArrayType(T.StringType()))


def id_list(c: str | Column) -> Column:
    """Normalize an id list: no nulls, distinct, sorted as text, empty rather than null."""
    return F.coalesce(F.sort_array(F.array_distinct(F.array_compact(_col(c)))), empty_ids())


def activity_label(*parts: Column) -> Column:
    """Join constants and codes with one space; any null part makes the label null.

    This is ``concat``, not ``concat_ws``: the latter would skip a null code.
    """
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(" "))
        pieces.append(p)
    return F.concat(*pieces)


def pack_objects(c: str | Column) -> Column:
    """Write an id list as ``'A AND B'`` in list order; an empty list is null."""
    arr = _col(c)
    return F.when(F.size(arr) > 0, F.array_join(arr, " AND "))


def unpack_objects(c: str | Column) -> Column:
    """Read packed ids back: split on ``' AND '``, drop blanks and repeats, sort.

    Null or empty text gives an empty list.
    """
    parts = F.split(F.coalesce(_col(c), F.lit("")), " AND ")
    return F.sort_array(F.array_distinct(F.filter(parts, lambda x: F.trim(x) != "")))


def parse_time(c: str | Column) -> Column:
    """Strict parse of time text; malformed text is an error under ANSI mode."""
    return _col(c).cast(T.TimestampNTZType())


def _trim_space(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_SPACE, "")


def try_parse_time(c: str | Column) -> Column:
    """Lenient parse of ISO schedule text; anything malformed becomes null.

    After trimming white space at both ends the text must be ``YYYY-MM-DD``
    naming a real calendar day, optionally followed by a space or ``T`` and
    ``HH:MM:SS`` with an optional fraction. Empty text, ``TBD`` and
    ``27-MAR-21`` give null.
    """
    text = _trim_space(_col(c))
    # The pattern fixes the layout; the cast then rejects days and times that do not exist.
    return F.when(text.rlike(_ISO_TIME_PATTERN), text.try_cast(T.TimestampNTZType()))


def try_parse_dmy(c: str | Column) -> Column:
    """Parse ``DD-MON-YY`` text (upper-case month, year 20YY) as midnight; else null."""
    text = _trim_space(_col(c))
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.regexp_extract(text, _DMY_PATTERN, 2))
    iso = F.concat(
        F.lit("20"),
        F.regexp_extract(text, _DMY_PATTERN, 3),
        F.lit("-"),
        F.lpad(month.cast("string"), 2, "0"),
        F.lit("-"),
        F.regexp_extract(text, _DMY_PATTERN, 1),
    )
    return F.when(text.rlike(_DMY_PATTERN), iso.try_cast(T.TimestampNTZType()))


def deadline_time(c: str | Column) -> Column:
    """Add 23 hours 59 minutes without truncating to the day (10:00 becomes 09:59 next day)."""
    return _col(c) + F.make_dt_interval(F.lit(0), F.lit(23), F.lit(59))


def ts_text(c: str | Column) -> Column:
    """Timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` text; a zoneless one is written as it is in any session."""
    text = _col(c).cast("string")
    return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))


def zoneless_micros(c: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 on the timestamp's own clock, whatever the session time zone."""
    ts = _col(c)
    seconds = F.unix_date(ts.cast("date")) * F.lit(86_400).cast("long") + F.hour(ts) * 3600 + F.minute(ts) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def value_text(c: str | Column, dtype: T.DataType) -> Column:
    """A typed value as change-history text.

    Integers as decimal digits, decimals in plain notation with ten fraction
    digits, timestamps as ``yyyy-MM-dd HH:mm:ss.SSSSSS``, strings unchanged,
    null kept as null.
    """
    col = _col(c)
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return ts_text(col)
    if isinstance(dtype, T.DecimalType):
        return col.cast(T.DecimalType(38, 10)).cast("string")
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")
