"""Column expressions shared by the operators.

All of them are Spark built-ins composed in Python, so they compile into the
JVM's generated code and never call back into Python per row.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum lengths, in characters, of the stored text columns and of the
# procedure arguments they are copied from.
CARD_ISSUER_MAX = 35
CARDHOLDER_MAX = 55
MANIFEST_RECORD_MAX = 255
PERSON_NAME_MAX = 75
PERSON_ID_MAX = 35
EMPLOYEE_NAME_MAX = 35
POSITION_MAX = 45

# Seat placement code of an aisle seat.
AISLE = "a"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_case(c: str | Column) -> Column:
    """Text as compared without letter case (accents stay significant)."""
    return F.lower(col(c))


def fold_trim(c: str | Column) -> Column:
    """Text as compared without case and surrounding spaces."""
    return F.lower(F.trim(col(c)))


def iso_weekday(d: str | Column) -> Column:
    """Weekday of a date numbered Monday = 1 .. Sunday = 7."""
    return F.weekday(col(d)) + 1


def month_start(d: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(col(d), "month")


def midnight(d: str | Column) -> Column:
    """A date as the timestamp at the start of that day."""
    return col(d).cast("timestamp_ntz")


def ntz_literal(ts: str | datetime | date) -> Column:
    """A zone-less timestamp literal, independent of the session time zone."""
    if isinstance(ts, (datetime, date)):
        ts = ts.isoformat(sep=" ") if isinstance(ts, datetime) else ts.isoformat()
    return F.lit(str(ts)).cast("timestamp_ntz")


def microseconds(ts: str | Column) -> Column:
    """A zone-less timestamp as microseconds since 1970, independent of the
    session time zone."""
    ts = col(ts)
    minutes = F.unix_date(F.to_date(ts)).cast("bigint") * 1440 + F.hour(ts) * 60 + F.minute(ts)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")


def all_true(*conds: Column) -> Column:
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out


def is_true(c: Column) -> Column:
    """SQL ``c IS TRUE``: NULL counts as false."""
    return c.eqNullSafe(F.lit(True))


def digits_bigint(c: str | Column) -> Column:
    """A text of ASCII digits, optionally surrounded by spaces, as a bigint.

    NULL for anything else, including signs, decimals and values that do not
    fit a bigint. ``try_cast`` alone would accept ``'+1'`` or other blanks, so
    the text is checked against the digits-only pattern first.
    """
    c = col(c)
    return F.when(c.rlike(r"^ *[0-9]+ *\z"), F.trim(c).try_cast("bigint"))


def duration_minutes(c: str | Column) -> Column:
    """A typed duration ``H:MM`` or ``HH:MM``, optionally followed by ``:00``,
    as whole minutes; NULL when the text does not parse.

    Surrounding spaces are ignored; hours run 0-23 and minutes 00-59.
    """
    t = F.trim(col(c))
    pattern = r"^([0-9]{1,2}):([0-5][0-9])(:00)?\z"
    hours = F.regexp_extract(t, pattern, 1)
    minutes = F.regexp_extract(t, pattern, 2)
    ok = t.rlike(pattern) & (hours.cast("int") <= 23)
    return F.when(ok, hours.cast("int") * 60 + minutes.cast("int"))


def booking_key(flight_code: str | Column, time_of_booking: str | Column, issuer: str | Column,
                holder: str | Column) -> list[Column]:
    """The natural key of a booking, card fields compared without case."""
    return [
        col(flight_code).alias("key_flight"),
        col(time_of_booking).alias("key_time"),
        fold_case(issuer).alias("key_issuer"),
        fold_case(holder).alias("key_holder"),
    ]


BOOKING_KEY_COLS = ["key_flight", "key_time", "key_issuer", "key_holder"]


def complete(cols: list[str]) -> Column:
    """True when none of the columns is NULL."""
    return all_true(*[F.col(c).isNotNull() for c in cols])
