"""Time helpers answer in UTC whatever the session time zone is."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tierflow.functions.casts import epoch_to_utc_text, hours_between, parse_utc_strict, utc_date, utc_hour


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Singapore", "UTC"])
def test_helpers_ignore_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([("2026-01-07 23:30:00", 1767828600.0)], "c string, e double")
        row = df.select(
            utc_date(parse_utc_strict("c")).alias("d"),
            utc_hour(parse_utc_strict("c")).alias("h"),
            epoch_to_utc_text("e").alias("t"),
            F.unix_seconds(parse_utc_strict("c")).alias("s"),
            hours_between(parse_utc_strict("c"), F.timestamp_seconds(F.lit(1767744000))).alias("hb"),
        ).first()
        assert row["d"] == dt.date(2026, 1, 7)
        assert row["h"] == 23
        assert row["t"] == "2026-01-07 23:30:00"
        assert row["s"] == 1767828600
        assert row["hb"] == pytest.approx(23.5)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
