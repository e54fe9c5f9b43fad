"""Days and hours are those of UTC, whatever the session's time zone."""

import datetime

import pytest

from pomona.plans.transfers import utc_day, utc_hour


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_utc_day_and_hour(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.range(1).selectExpr("timestamp'2026-03-01 00:40:00Z' AS t")
        row = df.select(utc_day("t").alias("day"), utc_hour("t").cast("long").alias("hour")).first()
        assert row["day"] == datetime.date(2026, 3, 1)
        assert row["hour"] == int(datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
