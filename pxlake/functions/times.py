"""FHIR date and dateTime text to timestamps and normalised text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A full date, optionally followed by a space or 'T', a time of day with minutes,
# seconds or fractional seconds, and an optional offset that needs a time of day.
DATETIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2})(?:(:\d{2})(?:\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?$"
)


def _parts(s: Column):
    date = F.regexp_extract(s, DATETIME_PATTERN, 1)
    hm = F.regexp_extract(s, DATETIME_PATTERN, 2)
    sec = F.regexp_extract(s, DATETIME_PATTERN, 3)
    zone = F.regexp_extract(s, DATETIME_PATTERN, 4)
    return date, hm, sec, zone


def _offset(zone: Column) -> Column:
    """'Z', '+HHMM', '+HH:MM' or '' to '+HH:MM' ('' and 'Z' give '+00:00')."""
    return (F.when((zone == "") | (zone == "Z"), F.lit("+00:00"))
            .when(F.length(zone) == 5,
                  F.concat(F.substring(zone, 1, 3), F.lit(":"), F.substring(zone, 4, 2)))
            .otherwise(zone))


def _clock(hm: Column, sec: Column) -> Column:
    return F.when(hm == "", F.lit("00:00:00")).otherwise(
        F.concat(hm, F.when(sec == "", F.lit(":00")).otherwise(sec)))


def _fraction(s: Column) -> Column:
    return F.regexp_extract(s, r"T?\d{2}:\d{2}:\d{2}(\.\d+)", 1)


def parse_fhir_datetime(text: Column) -> Column:
    """Instant of a FHIR dateTime; a date alone is midnight UTC, no offset is UTC.

    Minutes without seconds and fractional seconds are accepted; anything
    else (partial dates, junk, impossible calendar dates) gives NULL.
    """
    s = text
    date, hm, sec, zone = _parts(s)
    iso = F.concat(date, F.lit("T"), _clock(hm, sec), _fraction(s), _offset(zone))
    return F.when(s.rlike(DATETIME_PATTERN), iso.try_cast("timestamp"))


def normalize_datetime_text(text: Column, as_of: Column):
    """(text, fallback) for a free-form authored time, keeping its offset.

    Accepted values become 'YYYY-MM-DDTHH:MM:SS+HH:MM' (fraction dropped, no
    offset means +00:00); anything else becomes ``as_of`` in UTC and is
    flagged as a fallback.
    """
    s = F.regexp_replace(text, r"^\s+|\s+$", "")
    date, hm, sec, zone = _parts(s)
    formatted = F.concat(date, F.lit("T"), _clock(hm, sec), _offset(zone))
    valid = F.coalesce(s.rlike(DATETIME_PATTERN) & formatted.try_cast("timestamp").isNotNull(),
                       F.lit(False))
    return F.when(valid, formatted).otherwise(utc_text(as_of)), ~valid


def utc_text(ts: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS+00:00' of an instant, whatever the session zone."""
    return F.concat(F.date_format(zone_clock(ts, "UTC"), "yyyy-MM-dd'T'HH:mm:ss"),
                    F.lit("+00:00"))


def zone_clock(ts: Column, zone: str) -> Column:
    """Wall-clock time of an instant in ``zone``, as ``timestamp_ntz``.

    Casting an instant to timestamp_ntz reads it in the session zone, and
    convert_timezone with two arguments converts from the session zone, so
    the pair gives the wall clock in ``zone`` for any session zone.
    """
    return F.convert_timezone(None, F.lit(zone), ts.cast("timestamp_ntz"))


def month_in_zone(ts: Column, zone: str = "Europe/Zurich") -> Column:
    """'YYYY-MM' of an instant in a reporting zone."""
    return F.date_format(zone_clock(ts, zone), "yyyy-MM")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(zone_clock(ts, "UTC"))


def partial_date_start(text: Column) -> Column:
    """First day of a FHIR date that may be YYYY, YYYY-MM or YYYY-MM-DD."""
    s = F.substring(text, 1, 10)
    full = F.when(s.rlike(r"^\d{4}$"), F.concat(s, F.lit("-01-01"))) \
        .when(s.rlike(r"^\d{4}-\d{2}$"), F.concat(s, F.lit("-01"))) \
        .when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), s)
    return full.try_cast("date")


def whole_years(born: Column, on: Column) -> Column:
    """Completed years from date ``born`` to date ``on`` (age in years)."""
    before_birthday = (F.month(on) < F.month(born)) | (
        (F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born)))
    return (F.year(on) - F.year(born) - F.when(before_birthday, 1).otherwise(0)).cast("int")
