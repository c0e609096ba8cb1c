"""Reading and normalising the passage log.

The log is read with a fixed schema. Normalisation turns the event-time text
into a timestamp and the speed text into a double; rows whose event time cannot
be read are kept aside (quarantined) with a reason instead of being lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.columns import parse_event_time, parse_speed
from roadwatch.settings import CLEAN_COLUMNS, PASSAGES_SCHEMA

QUARANTINE_COLUMNS = [
    "passage_id",
    "plate",
    "passed_at",
    "direction",
    "device_id",
    "lane",
    "speed_raw",
    "ingested_at",
    "reason",
]


def read_passages(spark: SparkSession, path: str) -> DataFrame:
    """The stored passage log at ``path`` (Parquet), read with its fixed schema."""
    return spark.read.schema(PASSAGES_SCHEMA).parquet(path)


def filter_ingest_interval(passages: DataFrame, begin, end) -> DataFrame:
    """Rows stored in the half-open ingest interval ``[begin, end)``.

    The bounds are typed values, so the predicate reaches the Parquet scan (or
    the database) as a pushed filter. ``begin >= end`` is rejected.

    When the log is stored partitioned by an ``ingest_date`` column (UTC date
    of ``ingested_at``), the matching date range is added so only the
    interval's partitions are listed and read.
    """
    if begin >= end:
        raise ValueError(f"empty or inverted interval: begin={begin!r} end={end!r}")
    rows = passages.where((F.col("ingested_at") >= F.lit(begin)) & (F.col("ingested_at") < F.lit(end)))
    if "ingest_date" in passages.columns:
        # The instant decides, whatever zone the bounds are given in.
        first_day, last_day = (F.date_from_unix_date(F.floor(F.unix_seconds(F.lit(t)) / 86_400).cast("int")) for t in (begin, end))
        rows = rows.where((F.col("ingest_date") >= first_day) & (F.col("ingest_date") <= last_day))
    return rows


def with_event_time(passages: DataFrame) -> DataFrame:
    """Adds ``event_time`` (parsed ``passed_at``) and ``speed`` without dropping rows."""
    return passages.withColumn("event_time", parse_event_time("passed_at")).withColumn(
        "speed", parse_speed("speed_raw")
    )


def normalise(passages: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Typed passages: valid event times only, ``passed_at`` as a timestamp, ``speed`` added.

    Text columns are copied unchanged (no trimming or case change); repeated rows stay.
    With an ``Observation`` the number of dropped rows is counted while the
    job runs (metric ``dropped_rows``), with no extra pass over the data.
    """
    typed = with_event_time(passages)
    if observation is not None:
        typed = typed.observe(
            observation,
            F.count_if(F.col("event_time").isNull()).alias("dropped_rows"),
            F.count(F.lit(1)).alias("stored_rows"),
        )
    return (
        typed
        .where(F.col("event_time").isNotNull())
        .drop("passed_at")
        .withColumnRenamed("event_time", "passed_at")
        .select(*CLEAN_COLUMNS)
    )


def quarantine(passages: DataFrame) -> DataFrame:
    """Stored rows whose event time cannot be read, unchanged, with a reason."""
    return (
        passages.withColumn("event_time", parse_event_time("passed_at"))
        .where(F.col("event_time").isNull())
        .withColumn(
            "reason",
            F.when(F.col("passed_at").isNull(), F.lit("null_time")).otherwise(F.lit("bad_time")),
        )
        .select(*QUARANTINE_COLUMNS)
    )


def count_unreadable_times(passages: DataFrame) -> int:
    """Number of stored rows that normalisation drops (one small aggregate job)."""
    return quarantine(passages).count()
