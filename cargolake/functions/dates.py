"""Time parsing and arithmetic as column expressions.

Times are ``TimestampNTZType`` (wall-clock without zone) throughout, so results
never depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# English month abbreviations used by Java's Date.toString layout "EEE MMM dd HH:mm:ss zzz yyyy".
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Offset of China Standard Time (CST in the exports) and of epoch-second values, in seconds.
EXPORT_ZONE_OFFSET_SECONDS = 8 * 3600

_EPOCH_NTZ = "1970-01-01 00:00:00"


def _ntz(text: Column) -> Column:
    return text.try_cast("timestamp_ntz")


def _stamp(y: Column, mo: Column, d: Column, h: Column | None = None, mi: Column | None = None,
           s: Column | None = None, frac: Column | None = None) -> Column:
    """Builds ``yyyy-MM-dd[ HH:mm:ss[.SSS]]`` text from parts and casts it; impossible dates give NULL."""
    parts = [y, F.lit("-"), F.lpad(mo, 2, "0"), F.lit("-"), F.lpad(d, 2, "0")]
    if h is not None:
        parts += [F.lit(" "), F.lpad(h, 2, "0"), F.lit(":"), F.lpad(mi, 2, "0"), F.lit(":"),
                  F.lpad(s, 2, "0") if s is not None else F.lit("00")]
    if frac is not None:
        parts += [F.lit("."), frac]
    return _ntz(F.concat(*parts))


def parse_mixed_timestamp(raw: Column) -> Column:
    """Parses time text written in one of the export layouts; NULL where no layout fits.

    Layouts: ``yyyy-MM-dd HH:mm:ss`` (19 characters), ``yyyy-MM-dd HH:mm:ss.SSS`` (23),
    ``yyyyMMddHHmmssSSS`` (17 digits), ``yyyyMMddHHmmss`` (14), ``yyyyMMdd`` (8),
    epoch seconds (10 digits), ``yyyy-MM-dd`` (10), ``yyyy/M/d H:mm`` with one- or
    two-digit parts, and ``EEE MMM dd HH:mm:ss CST yyyy``. Epoch seconds and CST
    are read in UTC+08:00 and returned as wall-clock time in that zone.
    """
    t = F.trim(raw)

    def grp(pattern: str, i: int) -> Column:
        return F.regexp_extract(t, pattern, i)

    slash = r"^(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2})$"
    java = r"^[A-Za-z]{3} ([A-Za-z]{3}) (\d{1,2}) (\d{2}):(\d{2}):(\d{2}) CST (\d{4})$"
    months = F.create_map(*[x for i, m in enumerate(MONTH_ABBREVIATIONS) for x in (F.lit(m), F.lit(f"{i + 1:02d}"))])
    epoch = F.timestamp_add(
        "SECOND", t.try_cast("bigint") + F.lit(EXPORT_ZONE_OFFSET_SECONDS), F.lit(_EPOCH_NTZ).cast("timestamp_ntz")
    )
    return (
        F.when(t.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), _ntz(t))
        .when(t.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$"), _ntz(t))
        .when(t.rlike(r"^\d{17}$"), _stamp(t.substr(1, 4), t.substr(5, 2), t.substr(7, 2), t.substr(9, 2),
                                          t.substr(11, 2), t.substr(13, 2), t.substr(15, 3)))
        .when(t.rlike(r"^\d{14}$"), _stamp(t.substr(1, 4), t.substr(5, 2), t.substr(7, 2), t.substr(9, 2),
                                          t.substr(11, 2), t.substr(13, 2)))
        .when(t.rlike(r"^\d{10}$"), epoch)
        .when(t.rlike(r"^\d{8}$"), _stamp(t.substr(1, 4), t.substr(5, 2), t.substr(7, 2)))
        .when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), _ntz(t))
        .when(t.rlike(slash), _stamp(grp(slash, 1), grp(slash, 2), grp(slash, 3), grp(slash, 4), grp(slash, 5)))
        .when(
            t.rlike(java),
            _stamp(grp(java, 6), F.try_element_at(months, grp(java, 1)), grp(java, 2), grp(java, 3), grp(java, 4),
                   grp(java, 5)),
        )
    )


def _ms_of_day(t: Column) -> Column:
    return (F.hour(t) * 3_600_000 + F.minute(t) * 60_000
            + F.floor(F.date_part(F.lit("SECOND"), t) * 1000)).cast("bigint")


def elapsed_ms(start: Column, end: Column) -> Column:
    """Milliseconds from ``start`` to ``end`` on the wall clock, whatever the session time zone.

    Built from the calendar-day difference and the time of day, so daylight-saving
    changes of the session zone never add or remove an hour.
    """
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("bigint")
    return days * 86_400_000 + _ms_of_day(end) - _ms_of_day(start)


def with_elapsed(df: DataFrame, start: str, end: str, as_of: dt.datetime) -> DataFrame:
    """Adds elapsed time between two times, their earlier/later, an in-effect flag and shifted times.

    ``elapsed_ms`` and ``elapsed_days`` (whole days, truncated toward zero) are
    ``end - start``; ``earlier``/``later`` ignore a NULL side; ``in_effect`` is
    ``start <= as_of <= end``; ``start_plus_1d`` and ``arrival_minus_30m`` shift
    the two times. All but earlier/later are NULL when either time is NULL.
    """
    s, p = F.col(start), F.col(end)
    known = s.isNotNull() & p.isNotNull()
    at = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    ms = elapsed_ms(s, p)
    return df.select(
        "*",
        ms.alias("elapsed_ms"),
        F.when(known, (ms / F.lit(86_400_000)).cast("bigint")).alias("elapsed_days"),
        F.least(s, p).alias("earlier"),
        F.greatest(s, p).alias("later"),
        F.when(known, (s <= at) & (at <= p)).alias("in_effect"),
        F.when(known, F.timestamp_add("DAY", F.lit(1), s)).alias("start_plus_1d"),
        F.when(known, F.timestamp_add("MINUTE", F.lit(-30), p)).alias("arrival_minus_30m"),
    )


def calendar_table(days: DataFrame, day: str = "day") -> DataFrame:
    """Calendar attributes of each date in ``days``: week (ISO, Monday-based), month, quarter and year bounds.

    The date spine comes from the data, so the table covers exactly the days in use.
    """
    d = F.col(day)
    return days.select(d.alias("day")).distinct().select(
        "day",
        F.date_trunc("week", "day").cast("date").alias("week_start"),
        F.date_add(F.date_trunc("week", "day").cast("date"), 6).alias("week_end"),
        F.weekofyear("day").alias("iso_week"),
        F.trunc("day", "month").alias("month_start"),
        F.last_day("day").alias("month_end"),
        F.trunc("day", "quarter").alias("quarter_start"),
        F.trunc("day", "year").alias("year_start"),
        ((F.dayofweek("day") + 5) % 7 + 1).alias("weekday"),
        F.add_months(F.trunc("day", "month"), -1).alias("previous_month_start"),
        F.date_sub(F.date_trunc("week", "day").cast("date"), 7).alias("previous_week_start"),
        (F.dayofmonth(F.last_day(F.make_date(F.year("day"), F.lit(2), F.lit(1)))) == 29).alias("leap_year"),
    )
