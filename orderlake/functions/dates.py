"""Date parsing that never raises, and date keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def iso_date(c: Column) -> Column:
    """Date of text that is exactly yyyy-MM-dd and a real calendar date, else null."""
    return F.when(c.rlike(ISO_DATE), c.try_cast("date"))


def date_key(d: Column) -> Column:
    """yyyyMMdd integer of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_to_date(k: Column) -> Column:
    return F.make_date((k / 10000).cast("int"), ((k / 100) % 100).cast("int"), (k % 100).cast("int"))


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def tidy_date(c: Column) -> Column:
    """ISO text of a date written yyyy-MM-dd, dd/MM/yyyy, d/M/yyyy, dd-MM-yyyy or yyyy-M-d.

    Day comes before month where the form is ambiguous. Text matching none of
    the forms, or naming an impossible day, is returned unchanged.
    """
    dmy_slash = F.when(c.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(c, "d/M/yyyy"))
    dmy_dash = F.when(c.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"), F.try_to_date(c, "dd-MM-yyyy"))
    ymd_loose = F.when(c.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(c, "yyyy-M-d"))
    parsed = F.coalesce(iso_date(c), dmy_slash, dmy_dash, ymd_loose)
    return F.when(iso_date(c).isNotNull(), c).when(
        parsed.isNotNull(), F.date_format(parsed, "yyyy-MM-dd")).otherwise(c)
