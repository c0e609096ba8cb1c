"""Traffic flow: mean measured speed and vehicle count per camera and time bucket.

Only a speed text of exactly ``"0"`` is taken as a stopped or mis-triggered
reading and left out of flow (from the mean and the count). ``"0.0"``, NULL and
other texts stay; non-numeric speeds are skipped by the mean. The count is of
rows with a non-NULL plate, placeholders included, so it can be 0.

All aggregates here are decomposable (sum, count), so Spark combines them
map-side before the shuffle, and interval partials add up to the full result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.columns import hour_of, is_valid_plate, minute_of, utc_date, utc_hour_of_day
from roadwatch.operators.sequence import top_k_per_key


def is_moving(speed_raw: str | Column = "speed_raw") -> Column:
    c = F.col(speed_raw) if isinstance(speed_raw, str) else speed_raw
    return ~c.eqNullSafe(F.lit("0"))


def moving(clean_passages: DataFrame) -> DataFrame:
    return clean_passages.where(is_moving())


def _flow_aggs() -> list[Column]:
    return [
        F.avg("speed").alias("avg_speed"),
        F.count("plate").alias("vehicle_count"),
    ]


def flow_by(clean_passages: DataFrame, bucket: Column, bucket_name: str) -> DataFrame:
    """Flow per device and an arbitrary time bucket of ``passed_at``."""
    return (
        moving(clean_passages)
        .groupBy("device_id", bucket.alias(bucket_name))
        .agg(*_flow_aggs())
    )


def traffic_flow(clean_passages: DataFrame) -> DataFrame:
    """(device_id, minute, avg_speed, vehicle_count) per event minute."""
    return flow_by(clean_passages, minute_of("passed_at"), "minute")


def flow_partials(clean_passages: DataFrame, extra_keys: list[str | Column] | None = None) -> DataFrame:
    """Flow per device and minute with the sums behind the mean, mergeable across intervals.

    ``speed_sum`` and ``speed_n`` are the sum and count of non-NULL speeds;
    ``extra_keys`` (such as an interval column) are grouped on as well.
    """
    keys = list(extra_keys or [])
    return (
        moving(clean_passages)
        .groupBy(*keys, "device_id", minute_of("passed_at").alias("minute"))
        .agg(
            F.avg("speed").alias("avg_speed"),
            F.count("plate").alias("vehicle_count"),
            F.coalesce(F.sum("speed"), F.lit(0.0)).alias("speed_sum"),
            F.count("speed").alias("speed_n"),
        )
    )


def add_partials(partials: DataFrame) -> DataFrame:
    """Stored partials added up to one row per device and minute, which can be added to again."""
    added = partials.groupBy("device_id", "minute").agg(*[F.sum(c).alias(c) for c in ("vehicle_count", "speed_sum", "speed_n")])
    mean = F.when(F.col("speed_n") > 0, F.col("speed_sum") / F.col("speed_n"))
    return added.select("device_id", "minute", mean.alias("avg_speed"), "vehicle_count", "speed_sum", "speed_n")


def merge_partials(partials: DataFrame) -> DataFrame:
    """Camera-minute flow from stored partials."""
    return add_partials(partials).select("device_id", "minute", "avg_speed", "vehicle_count")


def flow_hourly(clean_passages: DataFrame) -> DataFrame:
    """Flow per device and event hour (a mean over rows, not over minute means)."""
    return flow_by(clean_passages, hour_of("passed_at"), "hour")


def device_daily(clean_passages: DataFrame) -> DataFrame:
    """Per device and UTC day: flow totals over moving rows and distinct valid plates over all rows."""
    mov = is_moving()
    return (
        clean_passages.groupBy("device_id", utc_date("passed_at").alias("day"))
        .agg(
            F.count(F.when(mov, F.col("plate"))).alias("vehicle_count"),
            F.avg(F.when(mov, F.col("speed"))).alias("avg_speed"),
            F.count_distinct(F.when(is_valid_plate("plate"), F.col("plate"))).alias("distinct_plates"),
        )
    )


def flow_peak_minutes(flow: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest minutes of each camera (ties by earlier minute)."""
    ranked = top_k_per_key(
        flow, "device_id", [F.col("vehicle_count").desc(), F.col("minute").asc()], k
    )
    return ranked.select("device_id", F.col("rank").cast("int"), "minute", "vehicle_count")


def flow_hour_of_day(hourly: DataFrame) -> DataFrame:
    """Daily profile per camera: for each UTC hour of day, days seen, mean and max hourly count.

    Each hourly row is one (date, hour), so the number of days is the number of rows.
    """
    return hourly.groupBy("device_id", utc_hour_of_day("hour").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("vehicle_count").alias("mean_vehicle_count"),
        F.max("vehicle_count").alias("max_vehicle_count"),
    )


def speed_quantiles(clean_passages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 85th percentile of measured speed per camera (moving rows)."""
    rows = moving(clean_passages).where(F.col("speed").isNotNull())
    return rows.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("speed", [0.5, 0.85], accuracy).alias("q"),
    ).select("device_id", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p85"))


def distinct_plates_approx(clean_passages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct valid plates per camera and UTC day.

    The groups are those of :func:`device_daily` (any passage that day), so a
    day with only placeholder plates gives 0.
    """
    valid_plate = F.when(is_valid_plate("plate"), F.col("plate"))
    return clean_passages.groupBy("device_id", utc_date("passed_at").alias("day")).agg(
        F.approx_count_distinct(valid_plate, rsd).alias("approx_plates")
    )


def dense_hourly_counts(hourly: DataFrame) -> DataFrame:
    """Hourly vehicle counts with every hour of every day a camera was seen, missing hours as 0.

    Days come from the camera's own hourly rows; the 24 hours of each are
    generated per row (an explode, not a join with a calendar), and the
    observed counts are joined back on (camera, hour).
    """
    days = hourly.select("device_id", utc_date("hour").alias("day")).distinct()
    grid = days.select(
        "device_id",
        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h"),
        "day",
    ).select(
        "device_id",
        F.timestamp_seconds(F.unix_date("day").cast("long") * 86400 + F.col("h") * 3600).alias("hour"),
    )
    return grid.join(hourly.select("device_id", "hour", "vehicle_count"), ["device_id", "hour"], "left").select(
        "device_id", "hour", F.coalesce("vehicle_count", F.lit(0)).cast("long").alias("vehicle_count")
    )


def flow_anomalies(hourly: DataFrame, z: float = 3.0, min_days: int = 3) -> DataFrame:
    """Camera-hours whose count is more than ``z`` standard deviations from the camera's other days.

    Each camera-hour is compared with the same UTC hour of day on the other
    days the camera was seen (counts zero-filled): ``expected`` is their mean
    and the spread their population standard deviation, both derived from one
    grouped sum, sum of squares and count per (camera, hour of day). Leaving
    the hour itself out lets one unusual hour stand out even in a short
    history. Hours with fewer than ``min_days`` other days or no spread are
    not judged. A missing hour (count 0) where traffic is expected is reported
    too, which is how a closed road or a dead camera shows.
    """
    dense = dense_hourly_counts(hourly).withColumn("hod", utc_hour_of_day("hour"))
    profile = dense.groupBy("device_id", "hod").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("vehicle_count").cast("double").alias("s"),
        F.sum(F.col("vehicle_count") * F.col("vehicle_count")).cast("double").alias("ss"),
    )
    x = F.col("vehicle_count").cast("double")
    others = F.col("n") - 1
    mean_o = (F.col("s") - x) / others
    var_o = (F.col("ss") - x * x) / others - mean_o * mean_o
    scored = (
        dense.join(profile, ["device_id", "hod"])
        .where(others >= min_days)
        .withColumn("expected", mean_o)
        .withColumn("sd", F.sqrt(F.greatest(var_o, F.lit(0.0))))
        .where(F.col("sd") > 1e-9)
        .withColumn("z_score", (x - F.col("expected")) / F.col("sd"))
    )
    return scored.where(F.abs("z_score") > F.lit(z)).select(
        "device_id", "hour", "vehicle_count", "expected", "z_score"
    )
