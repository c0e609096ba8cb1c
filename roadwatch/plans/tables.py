"""The stored inputs of one deployment, and writing results as tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators.detection import Cameras
from roadwatch.sources.devices import device_dimension, read_device_file
from roadwatch.sources.passages import normalise, read_passages
from roadwatch.sources.state import decode_state, read_state_dump


@dataclass(frozen=True)
class Tables:
    """The input tables under one folder: ``<root>/<name>.parquet``."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def stream_source(self, name: str = "passages") -> str:
        """A glob naming the table whether it is stored as one file or as a folder of files."""
        return self.path(name) + "*"

    def passages(self) -> DataFrame:
        return read_passages(self.spark, self.path("passages"))

    def clean(self, observation: Observation | None = None) -> DataFrame:
        return normalise(self.passages(), observation)

    def location_lines(self) -> DataFrame:
        return read_device_file(self.spark, self.path("location_file"))

    def name_lines(self) -> DataFrame:
        return read_device_file(self.spark, self.path("name_file"))

    def dimension(self) -> DataFrame:
        return device_dimension(self.location_lines(), self.name_lines())

    def cameras(self) -> Cameras:
        return Cameras.from_dimension(self.dimension())

    def state(self, observation: Observation | None = None) -> DataFrame:
        return decode_state(read_state_dump(self.spark, self.path("prior_state")), observation)


def store(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> DataFrame:
    """Writes ``df`` as Parquet at ``path`` and returns the stored table read back.

    Reading back from storage also cuts the lineage, so a lost executor never
    recomputes the upstream job.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def end_of_last_ingest_minute(passages: DataFrame):
    """The end of the minute holding the latest stored row: the natural detection time of a run."""
    row = passages.agg(F.max("ingested_at").alias("m")).first()
    latest = row["m"] if row else None
    if latest is None:
        return None
    return latest.replace(second=0, microsecond=0) + timedelta(minutes=1)
