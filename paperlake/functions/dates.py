"""Date and time-key expressions.

Dates are taken from the wall-clock text as written, never shifted to UTC:
2022-01-31T23:30:00-05:00 is a January paper.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 2822 as the snapshot writes it: optional day name, day, English month,
# four-digit year, HH:MM:SS and a zone (GMT, UT, Z or a numeric offset). Hour,
# minute, second and offset ranges are checked by the pattern itself.
RFC2822 = (
    r"^\s*(?:[A-Za-z]+,\s*)?([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})\s+"
    r"([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\s+(GMT|UT|Z|[+-](?:[01][0-9]|2[0-3])[0-5][0-9])\s*$"
)

ISO_MINUTE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2})"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def rfc2822_to_iso(col) -> Column:
    """RFC 2822 text to YYYY-MM-DDTHH:MM:SS+HH:MM with its own offset; null if unparseable.

    The time is kept as written, never shifted to UTC. Impossible dates such
    as 30 Feb give null. The pattern's groups are rearranged with
    back-references, which keeps the expression small enough for whole-stage
    code generation even when a filter inlines it.
    """
    s = _c(col)

    def groups(template: str) -> Column:
        return F.regexp_replace(s, RFC2822, template)

    date = F.try_to_date(groups("$3-$2-$1"), "yyyy-MMM-d")
    zone = groups("$7")
    offset = F.when(zone.isin("GMT", "UT", "Z"), F.lit("+00:00")).otherwise(
        F.regexp_replace(zone, r"^([+-][0-9]{2})([0-9]{2})$", "$1:$2")
    )
    iso = F.concat(F.date_format(date, "yyyy-MM-dd"), F.lit("T"), groups("$4:$5:$6"), offset)
    return F.when(s.rlike(RFC2822) & date.isNotNull(), iso)


def first_created(versions) -> Column:
    """The created text of the first listed version; null when versions is null or empty."""
    return F.get(_c(versions), 0)["created"]


def published_from_versions(versions) -> Column:
    return rfc2822_to_iso(first_created(versions))


def period_of(iso) -> Column:
    """year*100+month of the date written at the start of an ISO time."""
    s = _c(iso)
    return (F.substring(s, 1, 4).cast("int") * 100 + F.substring(s, 6, 2).cast("int")).cast("int")


def minute_key(iso) -> Column:
    """YYYYMMDDHHMM of the first 16 characters of an ISO time; zone ignored."""
    s = _c(iso)
    return F.when(
        s.rlike(ISO_MINUTE),
        F.concat(*[F.regexp_extract(s, ISO_MINUTE, i) for i in range(1, 6)]),
    )


def month_key(iso) -> Column:
    """YYYYMM of an ISO time as an integer."""
    return F.substring(minute_key(iso), 1, 6).cast("int")


def leading_date(col) -> Column:
    """The date in the first 10 characters, null when it is not a real date."""
    return F.try_to_date(F.substring(_c(col), 1, 10), "yyyy-MM-dd")


def published_date(published, run_date) -> Column:
    """Publication date as written; ``run_date`` stands in when the text is null or empty."""
    p = _c(published)
    rd = F.lit(as_date(run_date))
    return F.when(p.isNull() | (p == ""), rd).otherwise(leading_date(p))


def utc_midnight(date) -> Column:
    """TIMESTAMP at 00:00:00 UTC of a DATE, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(_c(date)).cast("long") * F.lit(86400))


def pub_month(date) -> Column:
    """Partition key year*100+month of a DATE."""
    d = _c(date)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_utc_timestamp(value) -> dt.datetime:
    """A timezone-aware UTC datetime from text or a datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def utc_iso_seconds(ts) -> Column:
    """An instant as YYYY-MM-DDTHH:MM:SS+00:00 in UTC, independent of the session zone."""
    t = _c(ts)
    utc_wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), t.cast("timestamp_ntz"))
    return F.when(t.isNotNull(), F.concat(F.date_format(utc_wall, "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+00:00")))
