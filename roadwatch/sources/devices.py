"""The camera dimension, built from the two tab-separated device files.

Each file arrives one text line per row with its 1-based line number. A device
listed twice keeps its later line. A malformed location line fails the load,
because a wrong coordinate would silently change every distance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.settings import DEVICE_FILE_SCHEMA


def read_device_file(spark: SparkSession, path: str) -> DataFrame:
    """A device file stored as (line_no, line) rows in Parquet."""
    return spark.read.schema(DEVICE_FILE_SCHEMA).parquet(path)


def read_device_text(spark: SparkSession, path: str) -> DataFrame:
    """A raw headerless TSV device file as (line_no, line) rows.

    ``line_no`` grows with the position in the file (split order, then row
    order), which is all the later-line-wins rule needs. Lines end with a line
    feed; a carriage return before it is removed.
    """
    return spark.read.text(path, lineSep="\n").select(
        F.monotonically_increasing_id().alias("line_no"),
        F.regexp_replace("value", "\r$", "").alias("line"),
    )


def parse_locations(location_lines: DataFrame) -> DataFrame:
    """(device_id, x, y), one row per device, its latest line winning.

    x and y are read as numbers ignoring surrounding white space; extra fields
    are ignored. A line with fewer than three fields or a non-numeric coordinate
    raises an error when the job runs.
    """
    fields = F.split(F.col("line"), "\t")
    x = F.trim(F.get(fields, 1)).try_cast("double")
    y = F.trim(F.get(fields, 2)).try_cast("double")
    bad = (F.size(fields) < 3) | x.isNull() | y.isNull()
    checked = location_lines.select(
        "line_no",
        F.get(fields, 0).alias("device_id"),
        F.when(
            bad, F.raise_error(F.concat(F.lit("malformed location line "), F.col("line_no").cast("string")))
        )
        .otherwise(x)
        .alias("x"),
        y.alias("y"),
    )
    return checked.groupBy("device_id").agg(
        F.max_by(F.struct("x", "y"), "line_no").alias("loc")
    ).select("device_id", "loc.x", "loc.y")


def parse_names(name_lines: DataFrame) -> DataFrame:
    """(device_id, device_name), one row per device, its latest line winning; names kept as written."""
    fields = F.split(F.col("line"), "\t")
    return (
        name_lines.select(
            "line_no",
            F.get(fields, 0).alias("device_id"),
            F.get(fields, 1).alias("device_name"),
        )
        .groupBy("device_id")
        .agg(F.max_by("device_name", "line_no").alias("device_name"))
    )


def device_dimension(location_lines: DataFrame, name_lines: DataFrame) -> DataFrame:
    """One row per device found in either file: location (or NULLs) and name (or NULL)."""
    return parse_locations(location_lines).join(
        parse_names(name_lines), "device_id", "full_outer"
    ).select("device_id", "x", "y", "device_name")


def located_devices(dimension: DataFrame) -> DataFrame:
    return dimension.where(F.col("x").isNotNull()).select("device_id", "x", "y")


def named_devices(dimension: DataFrame) -> DataFrame:
    return dimension.where(F.col("device_name").isNotNull()).select("device_id", "device_name")
