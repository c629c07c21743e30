"""Date parts, period labels, relative periods, calendar fields and durations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# period labels: name -> UTC fields joined by "-"
PERIOD_LABELS = {
    "ts_label": ("dd", "MM", "yyyy", "HH", "mm", "ss"),
    "day_label": ("dd",),
    "hour_label": ("HH",),
    "minute_label": ("mm",),
    "minute_folder": ("yyyy", "MM", "dd", "HH", "mm"),
    "hour_folder": ("yyyy", "MM", "dd", "HH"),
    "date_folder": ("yyyy", "MM", "dd"),
}

# English weekday names, Sunday first (the order of dayofweek)
WEEKDAYS = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_wall(ts) -> Column:
    """The UTC wall-clock time of an instant, as a timestamp without time zone.

    Fields taken from it (``year``, ``hour``, ``to_date`` ...) are those of UTC
    whatever the session's time zone, also in an hour that its clocks repeat.
    Labels are assembled from such fields rather than with ``date_format``,
    which would read the wall clock back through the session's zone.
    """
    return F.timestamp_add("MICROSECOND", F.unix_micros(_c(ts).cast("timestamp")),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def _pad(col: Column, width: int) -> Column:
    return F.lpad(col.cast("string"), width, "0")


def wall_field(t: Column, name: str) -> Column:
    """One zero-padded field of a wall-clock time or date: yyyy, MM, dd, HH, mm or ss."""
    fields = {"yyyy": lambda: _pad(F.year(t), 4), "MM": lambda: _pad(F.month(t), 2),
              "dd": lambda: _pad(F.dayofmonth(t), 2), "HH": lambda: _pad(F.hour(t), 2),
              "mm": lambda: _pad(F.minute(t), 2), "ss": lambda: _pad(F.second(t), 2)}
    return fields[name]()


def dash_label(t: Column, fields) -> Column:
    """Wall-clock fields joined by ``-``, such as ``yyyy-MM-dd-HH``."""
    return F.concat_ws("-", *[wall_field(t, f) for f in fields])


def utc_datetime_text(ts) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of an instant in UTC."""
    t = utc_wall(ts)
    return F.concat(dash_label(t, ("yyyy", "MM", "dd")), F.lit(" "),
                    F.concat_ws(":", *[wall_field(t, f) for f in ("HH", "mm", "ss")]))


def utc_day_text(ts) -> Column:
    """``yyyy-MM-dd`` of an instant in UTC."""
    return dash_label(utc_wall(ts), ("yyyy", "MM", "dd"))


def us_short_datetime(t: Column) -> Column:
    """``M/d/yy h:mm AM`` of a wall-clock time: month, day and 12-hour clock unpadded."""
    hour = F.hour(t)
    return F.concat(F.month(t).cast("string"), F.lit("/"), F.dayofmonth(t).cast("string"), F.lit("/"),
                    _pad(F.pmod(F.year(t), F.lit(100)), 2), F.lit(" "),
                    (F.pmod(hour + 11, F.lit(12)) + 1).cast("string"), F.lit(":"),
                    _pad(F.minute(t), 2), F.lit(" "), F.when(hour < 12, "AM").otherwise("PM"))


def add_date_parts(df: DataFrame, ts: str, prefix: str = "") -> DataFrame:
    """Adds the UTC ``year``, ``month``, ``day``, ``hour`` and ``minute`` of ``ts``."""
    t = utc_wall(ts)
    return df.withColumns({
        f"{prefix}year": F.year(t), f"{prefix}month": F.month(t),
        f"{prefix}day": F.dayofmonth(t), f"{prefix}hour": F.hour(t),
        f"{prefix}minute": F.minute(t),
    })


def whole_seconds_text(ts) -> Column:
    """Whole seconds since the epoch (truncated) as decimal text."""
    return F.floor(F.unix_micros(_c(ts)) / F.lit(1_000_000)).cast("string")


def epoch_to_text(epoch_text) -> Column:
    """Epoch-seconds text as a US short date-time in UTC (``3/7/26 4:05 PM``);
    null or non-numeric text gives null."""
    secs = F.trim(_c(epoch_text)).try_cast("bigint")
    return us_short_datetime(utc_wall(F.timestamp_seconds(secs)))


def add_period_labels(df: DataFrame, ts: str, labels: dict | None = None) -> DataFrame:
    """Adds UTC folder and period labels of ``ts`` (see ``PERIOD_LABELS``)."""
    t = utc_wall(ts)
    return df.withColumns({name: dash_label(t, fields)
                           for name, fields in (labels or PERIOD_LABELS).items()})


def add_relative_periods(df: DataFrame, ts: str, days: int = 7) -> DataFrame:
    """UTC labels of the hours, days and month around ``ts``."""
    t = utc_wall(ts)
    d = F.to_date(t)
    hour = F.expr("INTERVAL 1 HOUR")
    ymdh = ("yyyy", "MM", "dd", "HH")
    ymd = ("yyyy", "MM", "dd")
    return df.withColumns({
        "prev_hour": dash_label(t - hour, ymdh),
        "two_days_ago": dash_label(t - F.expr("INTERVAL 48 HOURS"), ymdh),
        "next_hour": wall_field(t + hour, "HH"),
        "next_hour_folder": dash_label(t + hour, ymdh),
        "prev_day": dash_label(F.date_sub(d, 1), ymd),
        "days_ago": dash_label(F.date_sub(d, days), ymd),
        "prev_month": dash_label(F.add_months(d, -1), ("yyyy", "MM")),
    })


def weekday_upper(d) -> Column:
    """English weekday name of a date in upper case, such as ``MONDAY``."""
    return F.upper(F.element_at(F.array(*[F.lit(n) for n in WEEKDAYS]), F.dayofweek(_c(d))))


def week_of_month(d) -> Column:
    """Week of the month with weeks starting on Sunday (1 to 6).

    The days up to the first Saturday are week 1.  ``dayofweek`` numbers Sunday
    as 1, so the first of the month sits at offset ``dayofweek - 1`` in its week.
    """
    d = _c(d)
    return ((F.dayofmonth(d) + F.dayofweek(F.trunc(d, "MM")) - 2) / 7).cast("int") + 1


def add_calendar_fields(df: DataFrame, ts: str) -> DataFrame:
    d = F.to_date(utc_wall(ts))
    return df.withColumns({"weekday": weekday_upper(d), "week_of_month": week_of_month(d)})


def span_millis(earliest, latest) -> Column:
    """Whole milliseconds from ``earliest`` to ``latest``."""
    return F.floor((F.unix_micros(_c(latest)) - F.unix_micros(_c(earliest))) / F.lit(1000)).cast("bigint")


def format_duration(millis) -> Column:
    """``HH hours, mm mins, ss seconds``; hours are total hours modulo 24."""
    ms = _c(millis)
    hours = F.pmod(F.floor(ms / 3_600_000), F.lit(24))
    mins = F.pmod(F.floor(ms / 60_000), F.lit(60))
    secs = F.pmod(F.floor(ms / 1000), F.lit(60))
    return F.format_string("%02d hours, %02d mins, %02d seconds",
                           hours.cast("int"), mins.cast("int"), secs.cast("int"))
