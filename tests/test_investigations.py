"""Cars behind cloned plates, the table of captures, estimated camera places and the forecast's backtest."""

import datetime as dt
import math
import random

import pytest
from oracle import compare
from pyspark.sql import functions as F
from tables import data_dir

from roadwatch.operators import sequence, tracks
from roadwatch.operators.detection import Cameras
from roadwatch.plans import detection_jobs, fact_job, reference_sql, report_jobs
from roadwatch.plans.interval_store import IntervalStore
from roadwatch.plans.tables import Tables


def plain_tracks(sightings, places):
    """Each sighting's car, found by trying every car."""
    out = {}
    for plate in {s[0] for s in sightings}:
        cars, given = [], {}
        for _, at, device in sorted(s for s in set(sightings) if s[0] == plate):
            if device not in places:
                given[at, device] = None
                continue
            options = []
            for k, (seen, where) in enumerate(cars):
                km = (abs(where[0] - places[device][0]) + abs(where[1] - places[device][1])) * math.pi * 6371 / 180
                if km <= 3 or km * 1000 / ((at - seen).total_seconds() + 20) <= 30:
                    options.append((km, -seen.timestamp(), k))
            k = min(options)[2] if options else len(cars)
            cars[k : k + 1] = [(at, places[device])]
            given[at, device] = k + 1
        if len(cars) > 1:
            out |= {(plate, at, device): (k, len(cars)) for (at, device), k in given.items()}
    return out


@pytest.mark.parametrize("hot_rows", [sequence.HOT_KEY_ROWS, 50])
def test_tracks_match_brute_force(spark, monkeypatch, hot_rows):
    monkeypatch.setattr(sequence, "HOT_KEY_ROWS", hot_rows)
    rng = random.Random(4)
    places = {f"C{k}": (116 + rng.random() / 2, 39 + rng.random() / 2) for k in range(12)}
    begin = dt.datetime(2024, 5, 6)
    rows = [(f"P{rng.randint(1, 9) if k % 3 else 1}", begin + dt.timedelta(seconds=rng.randint(0, 40_000)), f"C{rng.randint(0, 13)}") for k in range(700)]
    table = spark.createDataFrame(rows + rows[:50], "plate string, passed_at timestamp, device_id string")
    dimension = spark.createDataFrame([(k, *xy, None) for k, xy in places.items()], "device_id string, x double, y double, device_name string")
    found = tracks.clone_tracks(table, Cameras.from_dimension(dimension)).collect()
    expected = plain_tracks(rows, places)
    assert len(found) == len(expected) and {(r[0], r[1], r[2]): (r[3], r[4]) for r in found} == expected


def test_tracks_of_the_log(spark):
    root = data_dir("odd")
    tables = Tables(spark, root)
    places = {r["device_id"]: (r["x"], r["y"]) for r in tables.dimension().where("x is not null").collect()}
    rows = [tuple(r) for r in tables.clean().where("plate not in ('00000000', 'null')").select("plate", "passed_at", "device_id").collect()]
    found = {(r[0], r[1], r[2]): (r[3], r[4]) for r in detection_jobs.clone_tracks(spark, root).collect()}
    assert found and found == plain_tracks(rows, places)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_facts_match_reference_sql(spark, scale):
    ok, message = compare(fact_job.passage_facts(spark, data_dir(scale)), data_dir(scale), reference_sql.PASSAGE_FACTS_SQL)
    assert ok, message


def test_cameras_are_found_from_transits(spark):
    rows = [r for r in report_jobs.locate_devices(spark, data_dir("sf0.01")).collect()]
    assert all(r["x"] is not None and r["y"] is not None for r in rows)
    errors = sorted(r["error_km"] for r in rows if r["known_x"] is not None and r["legs"] >= 100)
    # The cameras lie some 20 km from their common centre.
    assert len(errors) > 10 and errors[len(errors) // 2] < 2


def test_own_location_has_no_influence(spark, scratch_dir):
    tables = Tables(spark, data_dir("sf0.001"))
    before = {r["device_id"]: (r["x"], r["y"]) for r in report_jobs.locate_devices(spark, tables.root).collect()}
    moved = next(r["device_id"] for r in tables.dimension().where("x is not null").orderBy("device_id").collect() if r["device_id"] in before)
    tables.passages().write.parquet(f"{scratch_dir}/passages.parquet")
    tables.name_lines().write.parquet(f"{scratch_dir}/name_file.parquet")
    wrong = spark.createDataFrame([(10**6, f"{moved}\t100.0\t20.0")], tables.location_lines().schema)
    tables.location_lines().union(wrong).write.parquet(f"{scratch_dir}/location_file.parquet")
    after = {r["device_id"]: (r["x"], r["y"]) for r in report_jobs.locate_devices(spark, scratch_dir).collect()}
    assert after[moved] == before[moved]


def test_backtest_beats_yesterday_and_knows_no_future(spark, scratch_dir):
    root = data_dir("sf0.01")
    full = report_jobs.flow_forecast_backtest(spark, root).toPandas().sort_values(["device_id", "hour"])
    assert (full.groupby("device_id").size() == 24).all() and full["predicted_count"].min() >= 0
    assert (full.predicted_count - full.actual_count).abs().sum() <= (full.naive_count - full.actual_count).abs().sum()
    day = full["hour"].min().to_pydatetime().replace(tzinfo=dt.timezone.utc)
    passages = Tables(spark, root).passages()
    # Of what was stored from that day on, only the very last row is left.
    last = passages.agg(F.max("ingested_at")).first()[0]
    passages.where((F.col("ingested_at") < F.lit(day)) | (F.col("ingested_at") == F.lit(last))).write.parquet(f"{scratch_dir}/passages.parquet")
    less = report_jobs.flow_forecast_backtest(spark, scratch_dir).toPandas().sort_values(["device_id", "hour"])
    for column in ("device_id", "hour", "naive_count", "predicted_count"):
        assert less[column].tolist() == full[column].tolist()
