import datetime as dt

from pyspark.sql import functions as F

from cargolake.functions.dates import parse_mixed_timestamp, with_elapsed


def test_every_export_layout_parses_and_impossible_dates_give_null(spark):
    cases = {
        "2024-05-05 12:30:02": dt.datetime(2024, 5, 5, 12, 30, 2),
        " 2024-05-05 12:30:02": dt.datetime(2024, 5, 5, 12, 30, 2),
        "2024-04-06 23:55:51.926": dt.datetime(2024, 4, 6, 23, 55, 51, 926000),
        "20240406235551926": dt.datetime(2024, 4, 6, 23, 55, 51, 926000),
        "20240406235551": dt.datetime(2024, 4, 6, 23, 55, 51),
        "20240406": dt.datetime(2024, 4, 6),
        "2024-04-06": dt.datetime(2024, 4, 6),
        "1704257338": dt.datetime(2024, 1, 3, 12, 48, 58),
        "2024/8/20 3:47": dt.datetime(2024, 8, 20, 3, 47),
        "2024/10/1 0:26": dt.datetime(2024, 10, 1, 0, 26),
        "Wed Jan 03 12:48:58 CST 2024": dt.datetime(2024, 1, 3, 12, 48, 58),
        "2024-02-30 10:00:00": None,
        "20241332": None,
        "n/a": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "raw string")
    got = {r.raw: r.ts for r in df.select("raw", parse_mixed_timestamp(F.col("raw")).alias("ts")).collect()}
    assert got == cases


def test_elapsed_truncates_toward_zero_and_handles_nulls(spark):
    base = dt.datetime(2026, 2, 28, 12)
    rows = [(1, base, base + dt.timedelta(hours=23)), (2, base, base - dt.timedelta(hours=25)), (3, None, base), (4, base, None)]
    df = spark.createDataFrame(rows, "id bigint, s timestamp_ntz, p timestamp_ntz")
    out = {r.id: r for r in with_elapsed(df, "s", "p", dt.datetime(2026, 3, 1)).collect()}
    assert (out[1].elapsed_days, out[1].elapsed_ms, out[1].in_effect) == (0, 23 * 3600 * 1000, True)
    assert (out[2].elapsed_days, out[2].earlier, out[2].later) == (-1, base - dt.timedelta(hours=25), base)
    assert (out[3].earlier, out[3].later, out[3].in_effect, out[3].start_plus_1d) == (base, base, None, None)
    assert (out[4].elapsed_ms, out[4].arrival_minus_30m) == (None, None)


def test_calendar_attributes_of_known_days(spark):
    from cargolake.functions.dates import calendar_table

    df = spark.createDataFrame([(dt.date(2024, 2, 29),), (dt.date(2026, 1, 4),), (dt.date(2026, 1, 4),)], "day date")
    out = {r.day: r for r in calendar_table(df).collect()}
    assert len(out) == 2
    leap = out[dt.date(2024, 2, 29)]
    assert (leap.week_start, leap.month_end, leap.quarter_start, leap.weekday, leap.leap_year) == (
        dt.date(2024, 2, 26), dt.date(2024, 2, 29), dt.date(2024, 1, 1), 4, True)
    sunday = out[dt.date(2026, 1, 4)]
    assert (sunday.iso_week, sunday.weekday, sunday.week_end, sunday.previous_month_start) == (
        1, 7, dt.date(2026, 1, 4), dt.date(2025, 12, 1))


def test_elapsed_ignores_daylight_saving_of_the_session_zone(spark):
    s, p = dt.datetime(2026, 3, 8, 1, 30, 0, 250000), dt.datetime(2026, 3, 8, 3, 45)
    df = spark.createDataFrame([(1, s, p)], "id bigint, s timestamp_ntz, p timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = with_elapsed(df, "s", "p", dt.datetime(2026, 3, 1)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r.elapsed_ms == int((p - s).total_seconds() * 1000)
