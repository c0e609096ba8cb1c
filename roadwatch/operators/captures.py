"""One row per capture, from the rows that cameras store and send again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.columns import parse_speed
from roadwatch.operators.joins import is_small, lookup

FACT_COLUMNS = ["passage_id", "plate", "passed_at", "direction", "device_id", "device_name", "x", "y", "lane", "speed", "ingested_at"]


def normal_plate(plate: str) -> Column:
    """Plate text without surrounding white space and in upper case."""
    return F.upper(F.regexp_replace(F.col(plate), r"(?U)^\s+|\s+$", ""))


def first_captures(clean_passages: DataFrame) -> DataFrame:
    """The copy of each passage_id that was stored first; the least one of copies stored at the same instant."""
    order = ["ingested_at", "plate", "passed_at", "direction", "device_id", "lane", "speed_raw"]
    return clean_passages.groupBy("passage_id").agg(F.min(F.struct(*order)).alias("first")).select("passage_id", "first.*")


def facts(captures: DataFrame, dimension: DataFrame) -> DataFrame:
    """Captures with repaired plate text, typed speed and their camera's name and location.

    A plate that is empty or stands for "not read" becomes NULL. Cameras that
    the dimension lacks give NULLs; no capture is dropped.
    """
    plate = normal_plate("plate")
    read = captures.withColumn("plate", F.when(~plate.isin("", "00000000", "NULL"), plate)).withColumn("speed", parse_speed("speed_raw"))
    return lookup(read, dimension, "device_id", "device_id", "", is_small(dimension)).select(*FACT_COLUMNS)
