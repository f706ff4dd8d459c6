"""Date and time-of-day parsing for the history files and change requests.

Dates arrive in three shapes, mixed even within one file: ``yyyy-m-d``,
``d/m/yyyy`` and ``d/m/yy``; day and month may have one or two digits.  The
shape is recognised by a regular expression first and only then handed to
``try_to_date``, so a value never matches a looser pattern by accident.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltaic.functions.text import strip_ws

ISO_DATE = r"^\d{4}-\d{1,2}-\d{1,2}$"
DMY4_DATE = r"^\d{1,2}/\d{1,2}/\d{4}$"
DMY2_DATE = r"^\d{1,2}/\d{1,2}/\d{2}$"
# Time of day as hours, minutes and seconds with one or two digits each.
HMS_TIME = r"^(\d{1,2}):(\d{1,2}):(\d{1,2})$"


def _two_digit_year(text: Column, pivot: int) -> Column:
    """Read ``d/m/yy``; years ``pivot``..99 are 19xx, the rest 20xx."""
    d = F.try_to_date(text, "d/M/yy")  # reads yy as 20yy
    yy = F.regexp_extract(text, r"(\d{2})$", 1).cast("int")
    return F.when(yy >= pivot, F.add_months(d, -1200)).otherwise(d)


def parse_any_date(c: Column) -> Column:
    """Date text in any accepted form to a date, or null.

    The text is trimmed; the first of ``yyyy-m-d``, ``d/m/yyyy`` and
    ``d/m/yy`` (00-68 as 20xx, 69-99 as 19xx) that yields a real calendar
    date wins.
    """
    t = strip_ws(c)
    return (
        F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-M-d"))
        .when(t.rlike(DMY4_DATE), F.try_to_date(t, "d/M/yyyy"))
        .when(t.rlike(DMY2_DATE), _two_digit_year(t, 69))
    )


def migrate_legacy_date(c: Column) -> Column:
    """A legacy text date to a date, as the schema migration reads it.

    Text ending in a four-digit year is read as ``d/m/yyyy``; anything else as
    ``d/m/yy`` with 70-99 as 19xx.  There is no ISO branch and no trimming.
    """
    return (
        F.when(c.rlike(r"\d{4}$"), F.when(c.rlike(DMY4_DATE), F.try_to_date(c, "d/M/yyyy")))
        .when(c.rlike(DMY2_DATE), _two_digit_year(c, 70))
    )


def legacy_date_text(c: Column) -> Column:
    """A date as unpadded ``d/m/yyyy`` text, the inverse of the migration."""
    return F.concat(
        F.dayofmonth(c).cast("string"), F.lit("/"), F.month(c).cast("string"), F.lit("/"),
        F.lpad(F.year(c).cast("string"), 4, "0"),
    )


def strict_iso_date(c: Column) -> Column:
    """Year-month-day text with hyphens, padded or not, to a real date, or null."""
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-M-d"))


def time_of_day_ok(c: Column) -> Column:
    """True when the trimmed text is H:M:S with hour 0-23, minute and second 0-59."""
    t = strip_ws(c)
    h = F.regexp_extract(t, HMS_TIME, 1).cast("int")
    m = F.regexp_extract(t, HMS_TIME, 2).cast("int")
    s = F.regexp_extract(t, HMS_TIME, 3).cast("int")
    return F.coalesce(t.rlike(HMS_TIME) & (h <= 23) & (m <= 59) & (s <= 59), F.lit(False))


def combine_date_time(date: Column, time: Column) -> Column:
    """Date plus H:M:S text as a zone-less timestamp; null when the time is bad."""
    t = strip_ws(time)
    h = F.regexp_extract(t, HMS_TIME, 1).cast("int")
    m = F.regexp_extract(t, HMS_TIME, 2).cast("int")
    s = F.regexp_extract(t, HMS_TIME, 3).cast("int")
    ts = date.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), h, m, s.cast("decimal(8,6)"))
    return F.when(time_of_day_ok(time) & date.isNotNull(), ts)


def parse_date_param(value) -> "datetime.date":
    """A date parameter (date object or text in any accepted form) as a date.

    Raises ``ValueError`` when the text is not a real date.  This reads one
    scalar argument on the driver; table columns go through
    :func:`parse_any_date`.
    """
    import datetime
    import re

    if isinstance(value, datetime.datetime):
        return value.date()
    if isinstance(value, datetime.date):
        return value
    text = str(value).strip()
    try:
        if re.match(ISO_DATE, text):
            y, m, d = (int(x) for x in text.split("-"))
            return datetime.date(y, m, d)
        if re.match(DMY4_DATE, text):
            d, m, y = (int(x) for x in text.split("/"))
            return datetime.date(y, m, d)
        if re.match(DMY2_DATE, text):
            d, m, yy = (int(x) for x in text.split("/"))
            return datetime.date(1900 + yy if yy >= 69 else 2000 + yy, m, d)
    except ValueError:
        pass
    raise ValueError(f"not a date: {value!r}")


def whole_units_between(unit: str, start: str, end: str) -> Column:
    """Whole ``unit``s (MICROSECOND, SECOND or MINUTE) from column ``start`` to ``end``, as bigint.

    Exact on zone-less timestamps: their difference never passes through the
    session time zone.
    """
    micros = {"MICROSECOND": 1, "SECOND": 1_000_000, "MINUTE": 60_000_000}[unit]
    gap = f"(`{end}` - `{start}`)"
    minutes = f"((extract(DAY FROM {gap}) * 24L + extract(HOUR FROM {gap})) * 60 + extract(MINUTE FROM {gap}))"
    total = f"({minutes} * 60000000 + CAST(extract(SECOND FROM {gap}) * 1000000 AS BIGINT))"
    return F.expr(f"{total} div {micros}L")


def wall_clock(value) -> Column:
    """A zone-less timestamp literal for a Python datetime (or None).

    Built from ISO text, so the value is the same whatever the session or
    driver time zone; a Python datetime literal would pass through both.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
