"""Writing intermediate tables to the folder the whole cluster shares."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import roadwatch
from roadwatch.session import new_work_dir


def share_package(spark: SparkSession) -> None:
    """Let Python workers on this machine import the package from where the driver did.

    On a cluster the package travels with ``--py-files``, and this changes nothing.
    """
    home = str(Path(roadwatch.__file__).resolve().parents[1])
    spark.sparkContext.environment.setdefault("PYTHONPATH", home)


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once and return it as read back.

    The table lies under ``spark.checkpoint.dir``, so it cuts the lineage and
    survives lost executors. Spark also knows its true size, and so broadcasts
    it in later joins only while it is small.
    """
    share_package(df.sparkSession)
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
