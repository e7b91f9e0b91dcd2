"""Time windows and arithmetic helpers."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from wlmlens.functions import timeutil as tu

AS_OF = datetime(2026, 11, 14, 15, 30, tzinfo=timezone.utc)


def test_windows():
    assert tu.hour_window(AS_OF) == (datetime(2026, 11, 14, 14, 30, tzinfo=timezone.utc), AS_OF)
    assert tu.day_window(AS_OF)[0] == datetime(2026, 11, 13, 15, 30, tzinfo=timezone.utc)
    assert tu.week_window(AS_OF)[0] == datetime(2026, 11, 7, tzinfo=timezone.utc)
    assert tu.utc("2026-11-14T10:30:00-05:00") == AS_OF


def test_truncated_mean_and_boundaries(spark):
    row = spark.range(1).select(
        tu.truncated_mean(F.lit(-7).cast("long"), F.lit(2).cast("long")).alias("neg"),
        tu.truncated_mean(F.lit(7).cast("long"), F.lit(2).cast("long")).alias("pos"),
        tu.truncated_mean(F.lit(7).cast("long"), F.lit(0).cast("long")).alias("none"),
    ).first()
    assert (row.neg, row.pos, row.none) == (-3, 3, None)
    df = spark.createDataFrame(
        [(datetime(2026, 11, 14, 10, 0, 0, 900_000, tzinfo=timezone.utc),
          datetime(2026, 11, 14, 10, 0, 1, 100_000, tzinfo=timezone.utc))], "a timestamp, b timestamp")
    r = df.select(tu.seconds_between("a", "b").alias("s"), tu.millis_between("a", "b").alias("ms"),
                  tu.exact_seconds("a", "b").alias("x")).first()
    assert (r.s, r.ms, round(r.x, 6)) == (1, 200, 0.2)


def test_buckets_ignore_session_zone(spark):
    df = spark.createDataFrame([(datetime(2026, 11, 14, 23, 59, 59, tzinfo=timezone.utc),)], "t timestamp")
    cols = [F.unix_micros(tu.utc_hour("t")).alias("h"), tu.utc_date("t").alias("d"),
            F.unix_micros(tu.utc_minute("t")).alias("m")]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        a = df.select(*cols).first()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        b = df.select(*cols).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert a == b
    assert str(a.d) == "2026-11-14"
    assert a.h == int(datetime(2026, 11, 14, 23, tzinfo=timezone.utc).timestamp()) * 1_000_000
