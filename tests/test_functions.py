"""Column helpers and the bucketed window helpers against plain window functions."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from comparing import rows_of
from shelfspark.functions import month_start, normal_email, utc_date
from shelfspark.functions.prefix import neighbour_value, running_sum


def _frame(spark, seed: int):
    rnd = random.Random(seed)
    rows = [(rnd.choice(["a", "b", None]), rnd.choice([1, 2]), seq, rnd.randint(-3, 5), rnd.random() < 0.5)
            for seq in rnd.sample(range(1000), 300)]
    return spark.createDataFrame(rows, "k STRING, j INT, seq BIGINT, v BIGINT, flag BOOLEAN")


def test_neighbour_value_equals_lag_and_lead(spark):
    df = _frame(spark, 5)
    w = Window.partitionBy("k", "j").orderBy("seq")
    want = df.select("k", "j", "seq", F.lag("flag").over(w).alias("prev"), F.lead("seq").over(w).alias("nxt"))
    for bits in (0, 3, 12):
        got = neighbour_value(df, ["k", "j"], "seq", "flag", F.shiftright("seq", bits), "prev", "previous")
        got = neighbour_value(got, ["k", "j"], "seq", "seq", F.shiftright("seq", bits), "nxt", "next")
        assert rows_of(got.select("k", "j", "seq", "prev", "nxt")) == rows_of(want)


def test_running_sum_equals_window_sum(spark):
    df = _frame(spark, 9).filter(F.col("k").isNotNull())
    w = Window.partitionBy("k", "j").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("k", "j", "seq", F.sum("v").over(w).alias("total"))
    for bits in (0, 4, 20):
        got = running_sum(df, ["k", "j"], ["seq"], "v", F.shiftright("seq", bits), "total")
        assert rows_of(got.select("k", "j", "seq", "total")) == rows_of(want)


def test_utc_calendar_ignores_the_session_time_zone(spark):
    ts = dt.datetime(2024, 1, 31, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t TIMESTAMP")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = df.select(utc_date("t").alias("d"), month_start(utc_date("t")).alias("m")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert (row.d, row.m) == (dt.date(2024, 1, 31), dt.date(2024, 1, 1))


def test_normal_email(spark):
    # Made-up addresses for the test.
    df = spark.createDataFrame([(" A@B.org\t",), ("",), ("   ",), (None,)], "e STRING")
    assert [r[0] for r in df.select(normal_email("e")).collect()] == ["a@b.org", None, None, None]
