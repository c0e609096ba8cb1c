"""The stored last sighting per plate, as a key/value dump ``plate -> plate|time|device``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.columns import parse_event_time
from roadwatch.settings import STATE_DUMP_SCHEMA


def read_state_dump(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STATE_DUMP_SCHEMA).parquet(path)


def decode_state(dump: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Typed (plate, passed_at, device_id) rows from the dump.

    The plate is the row key; the value's second field is the time (first 19
    characters, UTC) and its third the device, kept even when no device file
    lists it. Values with fewer than three fields or an unreadable time are
    skipped; with an ``Observation`` they are counted as ``skipped_rows``.
    """
    fields = F.split(F.col("value"), r"\|")
    parsed = dump.select(
        F.col("row_key").alias("plate"),
        F.when(F.size(fields) >= 3, parse_event_time(F.get(fields, 1))).alias("passed_at"),
        F.get(fields, 2).alias("device_id"),
    )
    if observation is not None:
        parsed = parsed.observe(
            observation, F.count_if(F.col("passed_at").isNull()).alias("skipped_rows")
        )
    return parsed.where(F.col("passed_at").isNotNull())
