"""Column functions for epochs, wall-clock time and day windows.

All of them avoid the session time zone: instants are carried as epoch seconds or as
UTC wall clocks in ``TIMESTAMP_NTZ`` and converted with ``convert_timezone``, so results
are the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.schemas import FIXED_OFFSET_HOURS, LOCAL_TZ


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


# A wall clock written exactly as 'YYYY-MM-DD HH:MM:SS'.
WALL_CLOCK_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_utc_ntz(epoch_seconds: Column | str) -> Column:
    """Unix seconds as the UTC wall clock, zone-less."""
    return F.timestamp_add("SECOND", _col(epoch_seconds), _epoch_ntz())


def utc_ntz_to_epoch(ntz: Column | str) -> Column:
    """Inverse of :func:`epoch_to_utc_ntz` (whole seconds)."""
    return F.timestamp_diff("SECOND", _epoch_ntz(), _col(ntz))


def local_wall_clock(epoch_seconds: Column | str, tz: str = LOCAL_TZ) -> Column:
    """Wall clock of an instant in ``tz`` with daylight saving, as TIMESTAMP_NTZ."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), epoch_to_utc_ntz(epoch_seconds))


def wall_clock_string(ntz: Column | str) -> Column:
    """'YYYY-MM-DD HH:MM:SS' of a zone-less timestamp; any fraction of a second is dropped."""
    return F.substring(_col(ntz).cast("string"), 1, 19)


def wall_clock_day(ntz: Column | str) -> Column:
    """'YYYY-MM-DD' of a zone-less timestamp."""
    return F.substring(_col(ntz).cast("string"), 1, 10)


def parse_wall_clock(text: Column | str) -> Column:
    """Read 'YYYY-MM-DD HH:MM:SS' exactly; malformed text or impossible dates give NULL."""
    t = _col(text)
    return F.when(t.rlike(WALL_CLOCK_PATTERN), t.try_cast("timestamp_ntz"))


def with_local_time(df, epoch_col: str = "dt", tz: str = LOCAL_TZ, prefix: str = ""):
    """Add ``ts_local``, ``ts_local_str`` and ``day_local`` computed once from ``epoch_col``."""
    ts = f"{prefix}ts_local"
    return (
        df.withColumn(ts, local_wall_clock(epoch_col, tz))
        .withColumn(f"{prefix}ts_local_str", wall_clock_string(ts))
        .withColumn(f"{prefix}day_local", wall_clock_day(ts))
    )


def fixed_window_start(day: Column | str, offset_hours: int = FIXED_OFFSET_HOURS) -> Column:
    """First second of ``day`` when local midnight is taken at a fixed UTC+offset."""
    return F.unix_date(_col(day)).cast("bigint") * 86400 - offset_hours * 3600


def zoned_day_start(day: Column | str, tz: str = LOCAL_TZ) -> Column:
    """Unix second at which ``day`` begins in ``tz``."""
    midnight = _col(day).cast("timestamp_ntz")
    return utc_ntz_to_epoch(F.convert_timezone(F.lit(tz), F.lit("UTC"), midnight))


def zoned_window(day: Column | str, tz: str = LOCAL_TZ) -> tuple[Column, Column]:
    """(first, last) Unix second of the local day ``day`` in ``tz``: 23, 24 or 25 hours."""
    start = zoned_day_start(day, tz)
    end = zoned_day_start(F.date_add(_col(day), 1), tz) - 1
    return start, end


def local_hours_of_day(day_text: Column | str, tz: str = LOCAL_TZ) -> Column:
    """Number of distinct wall-clock hours of a 'YYYY-MM-DD' local day (23 on the spring
    change, 24 otherwise; the repeated autumn hour is one wall-clock hour)."""
    d = _col(day_text).try_cast("date")
    start, end = zoned_window(d, tz)
    seconds = end - start + 1
    return F.when(seconds <= 23 * 3600, F.lit(23)).otherwise(F.lit(24))


def elapsed_seconds(before: Column | str, after: Column | str, tz: str = LOCAL_TZ) -> Column:
    """Seconds from one wall clock to a later one, where the hour that ``tz`` skips in spring
    takes no time, and the one that it repeats in autumn is one hour."""
    a, b = _col(before), _col(after)
    utc = [F.convert_timezone(F.lit(tz), F.lit("UTC"), x) for x in (a, b)]
    seconds = [F.timestamp_diff("MICROSECOND", x, y) / 1e6 for x, y in ((a, b), utc)]
    return F.least(*seconds)


def steady_seconds(wall: Column | str) -> Column:
    """A wall clock as seconds on a line on which the hour that European clocks skip in spring
    (from 03:00 in Kyiv, on the last Sunday of March) takes no time."""
    w = _col(wall)
    skipped = F.timestamp_add("HOUR", F.lit(3), F.next_day(F.make_date(F.year(w), F.lit(3), F.lit(24)), "Sun").cast("timestamp_ntz"))
    seconds = lambda since: F.timestamp_diff("MICROSECOND", since, w) / 1e6
    return seconds(_epoch_ntz()) - F.greatest(F.least(seconds(skipped), F.lit(3600.0)), F.lit(0.0)) - F.year(w) * 3600


def exists_locally(wall: Column | str, tz: str = LOCAL_TZ) -> Column:
    """Whether ``tz`` has this wall clock; in spring, it skips an hour."""
    utc = F.convert_timezone(F.lit(tz), F.lit("UTC"), _col(wall))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc) == _col(wall)


def day_window(
    day: Column | str, tz: str = LOCAL_TZ, fixed_offset_hours: int | None = None
) -> tuple[Column, Column]:
    """(first, last) Unix second of a day: the true local day in ``tz`` by default, or
    the request window that takes local midnight at a fixed UTC+offset all year (as the
    daily requests do, ``fixed_offset_hours=3``)."""
    if fixed_offset_hours is None:
        return zoned_window(day, tz)
    start = fixed_window_start(day, fixed_offset_hours)
    return start, start + 86399
