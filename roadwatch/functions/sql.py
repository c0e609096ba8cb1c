"""SQL surface: the flow key as a SQL function and flow as a SQL statement over views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# ``device-yyyy-MM-dd-HH-mm``: the time text's first 16 characters, ':' and ' ' made '-'.
FLOW_KEY_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION flow_key(device STRING, time_text STRING)
RETURNS STRING
RETURN concat(device, '-', substring(translate(time_text, ': ', '--'), 1, 16))
"""

# Camera-minute flow grouped on the key text; only speed text exactly '0' is left out.
TRAFFIC_FLOW_STATEMENT = """
SELECT flow_key(device_id, passed_at_text) AS flow_key,
       AVG(speed) AS avg_speed,
       COUNT(plate) AS vehicle_count
FROM {view}
WHERE NOT (speed_raw <=> '0')
GROUP BY flow_key(device_id, passed_at_text)
"""


def register_flow_key(spark: SparkSession) -> None:
    """Defines ``flow_key(device, time_text)`` for SQL in this session (a SQL function, no Python)."""
    spark.sql(FLOW_KEY_FUNCTION)


def register_passages_view(passages_with_text: DataFrame, name: str = "passages_clean") -> str:
    passages_with_text.createOrReplaceTempView(name)
    return name


def sql_traffic_flow(spark: SparkSession, view: str) -> DataFrame:
    register_flow_key(spark)
    return spark.sql(TRAFFIC_FLOW_STATEMENT.format(view=view))
