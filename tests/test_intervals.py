"""The interval job: reruns, resume, and equality with the one-pass minute replay."""

import datetime as dt
import os

import pytest


def _write_tables(spark, folder, passages, locations, names, state):
    from roadwatch.settings import DEVICE_FILE_SCHEMA, PASSAGES_SCHEMA, STATE_DUMP_SCHEMA

    spark.createDataFrame(passages, PASSAGES_SCHEMA).write.parquet(f"{folder}/passages.parquet")
    spark.createDataFrame(locations, DEVICE_FILE_SCHEMA).write.parquet(f"{folder}/location_file.parquet")
    spark.createDataFrame(names, DEVICE_FILE_SCHEMA).write.parquet(f"{folder}/name_file.parquet")
    spark.createDataFrame(state, STATE_DUMP_SCHEMA).write.parquet(f"{folder}/prior_state.parquet")


def test_there_and_back_is_a_confirmed_alert(spark, scratch_dir):
    from roadwatch.plans import detection_jobs

    t = dt.datetime
    folder = f"{scratch_dir}/tables"
    _write_tables(
        spark,
        folder,
        [
            (1, "P1", "2024-01-01 08:00:00", "0", "A", "1", "50", t(2024, 1, 1, 8, 0, 2)),
            (2, "P1", "2024-01-01 08:01:00", "0", "C", "1", "50", t(2024, 1, 1, 8, 1, 2)),
            (3, "P1", "2024-01-01 08:02:00", "0", "A", "1", "50", t(2024, 1, 1, 8, 2, 2)),
            (4, "P2", "2024-01-01 08:00:00", "0", "A", "1", "50", t(2024, 1, 1, 8, 0, 2)),
            (5, "P2", "2024-01-01 08:01:00", "0", "C", "1", "50", t(2024, 1, 1, 8, 1, 2)),
            (6, "P2", "2024-01-01 09:30:00", "0", "A", "1", "50", t(2024, 1, 1, 9, 30, 2)),
        ],
        [(1, "A\t116.00\t39.00"), (2, "C\t116.03\t39.02")],
        [(1, "A\tNorth Gate"), (2, "C\tBridge")],
        [("P9", "P9|2024-01-01 07:00:00|A")],
    )
    got = detection_jobs.alert_confirmations(spark, folder).collect()
    assert [(r.plate, r.a_device_id, r.b_device_id, r.c_device_id) for r in got] == [("P1", "A", "C", "A")]
    assert round(got[0].away_speed_mps, 6) == round(got[0].back_speed_mps, 6) == 69.496829
