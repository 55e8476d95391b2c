"""Date expressions shared by every layer.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation, and none depends on ANSI mode or the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierflow.functions.columns import as_column

#: Day-first layout of the export's date fields.
DAY_FIRST = "dd/MM/yyyy"
#: Layout of silver's date text.
ISO_DATE = "yyyy-MM-dd"
#: Exactly two digits, '/', two digits, '/', four digits; year 0000 names no real day.
DAY_FIRST_SHAPE = r"^[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"
#: The same for silver's date text.
ISO_SHAPE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
#: Microseconds in one day.
MICROS_PER_DAY = 86_400_000_000


def parse_day_first(col: Column | str) -> Column:
    """``dd/MM/yyyy`` text as a date; NULL unless the text has exactly that shape
    and names a real calendar day.  Nothing is trimmed: padded, unpadded, ISO and
    impossible values all give NULL instead of an error."""
    c = as_column(col)
    # A cast reads ISO text several times faster than a pattern reads any text.
    iso = F.concat(c.substr(7, 4), F.lit("-"), c.substr(4, 2), F.lit("-"), c.substr(1, 2))
    return F.when(c.rlike(DAY_FIRST_SHAPE), iso.try_cast("date"))


def day_first_is_calendar_error(col: Column | str) -> Column:
    """True when the text has the ``dd/MM/yyyy`` digit shape but names no real day."""
    c = as_column(col)
    return c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z") & parse_day_first(c).isNull()


def iso_text(date_col: Column | str) -> Column:
    """A date rendered ``yyyy-MM-dd`` (NULL stays NULL)."""
    return as_column(date_col).cast("string")


def day_first_to_iso(col: Column | str) -> Column:
    """Rewrite day-first text as ISO text, NULL when it does not parse."""
    return iso_text(parse_day_first(col))


def parse_iso(col: Column | str) -> Column:
    """``yyyy-MM-dd`` text (as silver stores it) back to a date."""
    c = as_column(col)
    return F.when(c.rlike(ISO_SHAPE), c.try_cast("date"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(as_column(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def in_trailing_window(date_col: Column | str, anchor: Column, days: int) -> Column:
    """True when the date lies from ``anchor - days`` to ``anchor``, both ends included."""
    d = as_column(date_col)
    return d.between(F.date_sub(anchor, days), anchor)


def month_end(date_col: Column | str) -> Column:
    """Last day of the date's month."""
    return F.last_day(as_column(date_col))
