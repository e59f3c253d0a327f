"""Column expressions for keys, codes and text normalisation.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def closing_id(closed: Column | str, localid: Column | str, pos: Column | str) -> Column:
    """Closing id: `closed` as yyMMddHHmmss, then store and register, no separators.

    Example: closed 2024-03-05 20:15:09 at store 101 register 1 gives
    '2403052015091011'.  NULL when any part is NULL.
    """
    return F.concat(
        F.date_format(F.col(closed) if isinstance(closed, str) else closed, "yyMMddHHmmss"),
        _col(localid).cast("string"),
        _col(pos).cast("string"),
    )


def line_code(
    opendate: Column | str,
    ticketnumber: Column | str,
    localid: Column | str,
    pos: Column | str,
    item: Column | str,
) -> Column:
    """Ticket line code: opendate as MMddyyyyHHmmss, then '.'-separated ticket
    number, store, register and item.  NULL when any part is NULL."""
    return F.concat(
        F.date_format(_col(opendate), "MMddyyyyHHmmss"),
        F.lit("."), _col(ticketnumber).cast("string"),
        F.lit("."), _col(localid).cast("string"),
        F.lit("."), _col(pos).cast("string"),
        F.lit("."), _col(item).cast("string"),
    )


def day_key(ts: Column | str) -> Column:
    """Calendar day of a timestamp."""
    return F.to_date(_col(ts))


def date_and_hour(ts: Column | str) -> tuple[Column, Column]:
    """Calendar day and 'HH:mm:ss' time of day of a timestamp."""
    return day_key(ts), hour_text(ts)


def default_if_null(col: Column | str, value) -> Column:
    """The column, or `value` where it is NULL."""
    return F.coalesce(_col(col), F.lit(value))


def hour_text(ts: Column | str) -> Column:
    """Time of day as 'HH:mm:ss' on a 24-hour clock."""
    return F.date_format(_col(ts), "HH:mm:ss")


def ticket_number(col: Column | str) -> Column:
    """Ticket number as a long when the text is an integer written in decimal
    digits only; NULL otherwise (manual numbers such as 'M123456')."""
    c = _col(col)
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("long"))


def address_key(col: Column | str) -> Column:
    """Address normalised for matching: upper-cased, trailing blanks removed.
    Leading and inner blanks are kept."""
    return F.rtrim(F.upper(_col(col)))


def whole_amount(col: Column | str) -> Column:
    """Amount truncated toward zero to a whole number."""
    return _col(col).cast("long")


def ntz_literal(value) -> Column:
    """A timestamp_ntz literal for a date or naive datetime, independent of
    the session and process time zones (a string cast, folded at planning so
    that filters on it still reach the scan)."""
    import datetime as dt

    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
