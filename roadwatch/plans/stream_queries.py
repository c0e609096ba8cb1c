"""Registered continuous jobs over the passage table of one folder.

Each reads the stored passages as a file stream, runs it over every file
available now (the same code runs continuously with a processing-time
trigger), keeps its checkpoint and outputs in a fresh folder under the
session's checkpoint folder, and returns the final stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch.plans.tables import Tables
from roadwatch.session import new_work_dir
from roadwatch.streaming import jobs


def stream_passages(spark: SparkSession, root: str) -> DataFrame:
    clean, _ = jobs.stream_passages(spark, Tables(spark, root).stream_source(), new_work_dir(spark, "stream-passages"))
    return clean


def stream_traffic_flow(spark: SparkSession, root: str) -> DataFrame:
    return jobs.stream_traffic_flow(spark, Tables(spark, root).stream_source(), new_work_dir(spark, "stream-flow"))


def stream_companion_index(spark: SparkSession, root: str) -> DataFrame:
    return jobs.stream_companion_index(
        spark, Tables(spark, root).stream_source(), new_work_dir(spark, "stream-companion")
    )


def stream_last_seen(spark: SparkSession, root: str) -> DataFrame:
    tables = Tables(spark, root)
    return jobs.stream_last_seen(spark, tables.stream_source(), new_work_dir(spark, "stream-state"), tables.state())


def stream_clone_alerts(spark: SparkSession, root: str) -> DataFrame:
    tables = Tables(spark, root)
    return jobs.stream_clone_alerts(
        spark, tables.stream_source(), new_work_dir(spark, "stream-alerts"), tables.state(), tables.cameras()
    )


def stream_passage_quality(spark: SparkSession, root: str) -> DataFrame:
    return jobs.stream_passage_quality(
        spark, Tables(spark, root).stream_source(), new_work_dir(spark, "stream-quality")
    )
