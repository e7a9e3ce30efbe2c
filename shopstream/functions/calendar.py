"""Days and hours as text, computed without the session time zone.

Launch times are epoch milliseconds; order times are zone-less text.  Both are
turned into ``yyyy-MM-dd`` days and two-digit hours with integer arithmetic or
substrings, so results never depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
# epoch milliseconds of the years 1 to 9999, the days that a date column can hold
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999

# create_time as written by the shop database: yyyy-MM-dd HH:mm:ss
CREATE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# a bare ISO day
DAY_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day_number(ts_ms: Column | str) -> Column:
    """Days since 1970-01-01 of an epoch-millisecond instant, in UTC."""
    return F.floor(_col(ts_ms) / F.lit(MS_PER_DAY)).cast("int")


def utc_day(ts_ms: Column | str) -> Column:
    """UTC calendar day of epoch milliseconds as ``yyyy-MM-dd``."""
    return F.date_from_unix_date(utc_day_number(ts_ms)).cast("string")


def utc_hour(ts_ms: Column | str) -> Column:
    """UTC hour of epoch milliseconds as two digits."""
    hour = F.floor(F.pmod(_col(ts_ms), F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int")
    return F.lpad(hour.cast("string"), 2, "0")


def utc_day_start_ms(ts_ms: Column | str) -> Column:
    """Epoch milliseconds of the start of the UTC day holding ``ts_ms``."""
    return utc_day_number(ts_ms).cast("bigint") * F.lit(MS_PER_DAY)


def local_day(ts_ms: Column | str, tz: str) -> Column:
    """Calendar day of epoch milliseconds in the IANA zone ``tz``.

    The instant is built as a UTC wall-clock value and shifted with that zone's
    rules at that instant (``convert_timezone``), independent of the session.
    """
    ts = _col(ts_ms)
    days = F.floor(ts / F.lit(MS_PER_DAY))
    rest_seconds = (F.pmod(ts, F.lit(MS_PER_DAY)) / F.lit(1000)).cast("decimal(18,6)")
    utc_wall = (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
                + F.make_dt_interval(days.cast("int"), F.lit(0), F.lit(0), rest_seconds))
    local_wall = F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)
    return F.to_date(local_wall).cast("string")


def is_create_time(text: Column | str) -> Column:
    """True when text has the form ``yyyy-MM-dd HH:mm:ss``."""
    return F.coalesce(_col(text).rlike(CREATE_TIME_PATTERN), F.lit(False))


def text_day(create_time: Column | str) -> Column:
    """Day part of a zone-less ``yyyy-MM-dd HH:mm:ss`` text: no zone shift."""
    return F.substring(_col(create_time), 1, 10)


def text_ms(create_time: Column | str) -> Column:
    """Epoch milliseconds of a ``yyyy-MM-dd HH:mm:ss`` text read as UTC; NULL when it is no real date and time."""
    c = _col(create_time)
    day = F.unix_date(F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")).cast("bigint")
    hour, minute, second = (F.substring(c, at, 2).try_cast("int") for at in (12, 15, 18))
    seconds = (hour * 60 + minute) * 60 + second
    return F.when((hour < 24) & (minute < 60) & (second < 60), day * F.lit(MS_PER_DAY) + seconds * 1000)


def parse_day(text: Column | str) -> Column:
    """A ``yyyy-MM-dd`` text as DATE; NULL when malformed or not a real date."""
    c = _col(text)
    return F.when(c.rlike(DAY_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def whole_years(born: Column | str, on: Column | str) -> Column:
    """Completed years of age on day ``on`` for a birthday ``born`` (DATEs)."""
    b, d = _col(born), _col(on)
    before_birthday = ((F.month(d) < F.month(b))
                       | ((F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b))))
    return (F.year(d) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def hours_of_day() -> list[str]:
    """The 24 two-digit hours."""
    return [f"{h:02d}" for h in range(24)]
