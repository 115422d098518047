"""Column expressions: integer pieces, UTC buckets and exact rounding."""

import datetime
import random
import time

from pyspark.sql import functions as F

from ledgerlens.functions.calendar import month_week_label, utc_day
from ledgerlens.functions.pieces import as_bigint, as_timestamp, as_wei


def test_integer_pieces_are_strict(spark):
    # Made-up pieces covering padding, signs, float notation, overflow and a carriage return.
    texts = [" +12 ", "1.5", "1e3", "-0", "0" * 40 + "5", "9" * 39, "12\r", "", None, "1_000", "9" * 20]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(
        as_bigint(F.col("t")).alias("b"), as_wei(F.col("t")).alias("w"), as_timestamp(F.col("t")).alias("s")
    ).collect()
    assert [r.b for r in rows] == [12, None, None, 0, 5, None, 12, None, None, None, None]
    assert [None if r.w is None else int(r.w) for r in rows] == [12, None, None, 0, 5, None, 12, None, None, None, 10**20 - 1]
    assert rows[0].s == 12 and rows[3].s == 0


def test_month_week_matches_strftime(spark):
    rng = random.Random(3)
    seconds = [0, 1451606399, 1451606400, 1441065599, 1441065600, 253402300799]
    seconds += [rng.randrange(0, 253402300799) for _ in range(3000)]
    df = spark.createDataFrame([(s,) for s in seconds], "s bigint")
    got = [r.label for r in df.select(month_week_label(utc_day("s")).alias("label")).collect()]
    expected = [time.strftime("%Y-%m W%W", time.gmtime(s)) for s in seconds]
    assert got == expected


def test_days_do_not_depend_on_session_time_zone(spark):
    df = spark.createDataFrame([(1451606399,), (1451606400,)], "s bigint")
    for zone in ["UTC", "Pacific/Kiritimati", "America/Los_Angeles"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        days = [r.d for r in df.select(utc_day("s").alias("d")).collect()]
        assert days == [datetime.date(2015, 12, 31), datetime.date(2016, 1, 1)]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
