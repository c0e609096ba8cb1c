"""The interval store keeps its outputs apart, and bounds hold in any time zone."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from roadwatch.functions.columns import parse_speed
from roadwatch.sources.passages import filter_ingest_interval

DAY = 86_400


def test_partition_dates_follow_the_instant(spark):
    zone = timezone(timedelta(hours=8))
    rows = spark.sql("select timestamp_seconds(1714953600 + id * 600) ingested_at from range(-200, 200)")
    dated = rows.withColumn("ingest_date", F.date_from_unix_date(F.floor(F.unix_seconds("ingested_at") / DAY).cast("int")))
    begin = datetime(2024, 5, 6, 1, tzinfo=zone)
    plain = filter_ingest_interval(rows, begin, begin + timedelta(hours=1)).count()
    assert plain == filter_ingest_interval(dated, begin, begin + timedelta(hours=1)).count() == 6


def test_speed_texts(spark):
    texts = [" 61", "5.5", "1e2", ".5", "61d", "5F", "0x1p3", "NaN", "Infinity", "", None, "1e999", "\t62\u3000"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_speed("t").alias("v")).collect()
    assert [r["v"] for r in rows] == [61, 5.5, 100, 0.5] + [None] * 8 + [62]
