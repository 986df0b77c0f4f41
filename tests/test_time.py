"""Zone-free timestamps keep their microseconds whatever the session time zone."""

import datetime as dt

from pyspark.sql import functions as F

from changeflow.operators.ordering import ntz_micros


def test_ntz_micros_ignore_the_session_zone(spark):
    values = [dt.datetime(2024, 3, 10, 2, 30, 0, 123456), dt.datetime(2024, 7, 1, 12, 0), dt.datetime(1969, 12, 31, 23, 59, 59)]
    df = spark.createDataFrame([(v.isoformat(sep=" "),) for v in values], "t string").select(
        F.col("t").cast("timestamp_ntz").alias("t")
    )
    epoch = dt.datetime(1970, 1, 1)
    want = [(v - epoch) // dt.timedelta(microseconds=1) for v in values]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [r[0] for r in df.select(ntz_micros(F.col("t"))).collect()] == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
