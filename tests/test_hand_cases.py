"""Hand-built cases for the detection rule, flow, companion index and the key/value renderings."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadwatch.operators import companion, detection, flow
from roadwatch.operators.detection import Cameras
from roadwatch.plans import operator_jobs, report_jobs
from roadwatch.settings import DEVICE_FILE_SCHEMA, PASSAGES_SCHEMA
from roadwatch.sources.devices import device_dimension
from roadwatch.sources.passages import normalise, quarantine
from tables import data_dir

# Camera A at the origin; distances from A: B 2.223899 km, C 5.559746 km, D 22.238985 km.
LOCATIONS = [
    (1, "A\t116.00\t39.00"),
    (2, "B\t116.02\t39.00"),
    (3, "C\t116.03\t39.02"),
    (4, "D\t116.10\t39.10"),
]
NAMES = [(1, "A\tNorth Gate"), (2, "B\tMarket"), (3, "C\tBridge"), (4, "Z\tDepot")]


def cameras(spark):
    loc = spark.createDataFrame(LOCATIONS, DEVICE_FILE_SCHEMA)
    names = spark.createDataFrame(NAMES, DEVICE_FILE_SCHEMA)
    return Cameras.from_dimension(device_dimension(loc, names))


def passages(spark, rows):
    """rows: (plate, 'HH:MM:SS', device[, direction, speed_raw]) on 2024-01-01."""
    out = []
    for i, r in enumerate(rows):
        plate, hms, dev = r[:3]
        direction = r[3] if len(r) > 3 else "0"
        speed = r[4] if len(r) > 4 else "50"
        ts = f"2024-01-01 {hms}"
        ing = dt.datetime.fromisoformat(ts) + dt.timedelta(seconds=2)
        out.append((i, plate, ts, direction, dev, "1", speed, ing))
    return normalise(spark.createDataFrame(out, PASSAGES_SCHEMA))


def alerts_of(spark, rows, state=None):
    cams = cameras(spark)
    return (
        detection.clone_alerts(passages(spark, rows), cams, state, F.lit(None).cast("timestamp"))
        .orderBy("passed_at")
        .collect()
    )


CASES = [
    ("plain alert", [("P1", "08:00:00", "A"), ("P1", "08:01:00", "C")], [69.496829]),
    ("just over", [("P1", "08:00:00", "A"), ("P1", "08:02:45", "C")], [30.052683]),
    ("just under", [("P1", "08:00:00", "A"), ("P1", "08:02:46", "C")], []),
    ("fast but near", [("P1", "08:00:00", "A"), ("P1", "08:00:01", "B")], []),
    ("same second", [("P1", "08:00:00", "A"), ("P1", "08:00:00", "C")], []),
    ("unknown between", [("P1", "08:00:00", "A"), ("P1", "08:00:10", "Z"), ("P1", "08:00:20", "C")], []),
    ("unnamed device", [("P1", "08:00:00", "A"), ("P1", "08:01:00", "D")], [277.987317]),
    ("there and back", [("P1", "08:00:00", "A"), ("P1", "08:01:00", "C"), ("P1", "08:02:00", "A")], [69.496829, 69.496829]),
    ("first sighting", [("P1", "08:00:00", "A")], []),
    ("placeholder plate", [("00000000", "08:00:00", "A"), ("00000000", "08:01:00", "C")], []),
    ("null text plate", [("null", "08:00:00", "A"), ("null", "08:01:00", "C")], []),
    ("missing plate", [(None, "08:00:00", "A"), (None, "08:01:00", "C")], []),
    ("unordered input", [("P1", "08:01:00", "C"), ("P1", "08:00:00", "A")], [69.496829]),
]


@pytest.mark.parametrize("name,rows,speeds", CASES, ids=[c[0] for c in CASES])
def test_detection_cases(spark, name, rows, speeds):
    got = alerts_of(spark, rows)
    assert [round(r.speed_mps, 6) for r in got] == speeds


def test_alert_names_and_null_name(spark):
    got = alerts_of(spark, [("P1", "08:00:00", "A"), ("P1", "08:01:00", "D")])
    assert got[0].prev_device_name == "North Gate" and got[0].device_name is None


def test_case_and_space_make_different_plates(spark):
    assert alerts_of(spark, [("P1", "08:00:00", "A"), ("p1", "08:01:00", "C"), ("P1 ", "08:02:00", "C")]) == []


def test_stored_sighting_comes_first(spark):
    # The stored sighting is later than the log row, but the log is applied after it.
    state = spark.createDataFrame(
        [("P1", dt.datetime(2024, 1, 1, 8, 5, 0), "C")], "plate string, passed_at timestamp, device_id string"
    )
    got = alerts_of(spark, [("P1", "08:04:00", "A")], state)
    assert [round(r.speed_mps, 6) for r in got] == [69.496829]
    assert got[0].prev_device_id == "C" and got[0].device_id == "A"


def test_distances_of_the_camera_grid(spark):
    cams = cameras(spark)
    legs = detection.plate_legs(
        detection.sightings(passages(spark, [("P", "08:00:00", "A"), ("P", "09:00:00", "B"), ("P", "10:00:00", "C"), ("P", "11:00:00", "D")]))
    )
    scored = detection.score_legs(legs, cams).orderBy("passed_at").collect()
    assert [round(r.distance_km, 6) for r in scored] == [2.223899, 3.335848, 16.679239]


FLOW_ROWS = [
    ("V1", "09:00:01", "A", "0", "40"),
    ("V1", "09:00:02", "A", "0", "60"),
    ("00000000", "09:00:03", "A", "0", "50"),
    (None, "09:00:04", "A", "0", "70"),
    ("V2", "09:00:05", "A", "0", "0"),
    ("V3", "09:00:06", "A", "0", "0.0"),
    ("V4", "09:00:07", "A", "0", "abc"),
    ("V5", "09:00:08", "A", "0", None),
]


def test_flow_partials_add_up_across_intervals(spark):
    first = flow.flow_partials(passages(spark, FLOW_ROWS))
    second = flow.flow_partials(passages(spark, [("V6", "09:00:30", "A", "0", "80")]))
    (row,) = flow.merge_partials(first.unionByName(second)).collect()
    assert row.avg_speed == 50.0 and row.vehicle_count == 7


def test_event_time_parsing(spark):
    raw = spark.createDataFrame(
        [
            (1, "P", "2024-01-01 08:00:00.0", "0", "A", "1", "1", dt.datetime(2024, 1, 1, 8)),
            (2, "P", "garbage", "0", "A", "1", "1", dt.datetime(2024, 1, 1, 8)),
            (3, "P", None, "0", "A", "1", "1", dt.datetime(2024, 1, 1, 8)),
            (4, "P", "0000-00-00 00:00:00", "0", "A", "1", "1", dt.datetime(2024, 1, 1, 8)),
            (5, "P", "2024/01/01 08:00:00", "0", "A", "1", "1", dt.datetime(2024, 1, 1, 8)),
            (6, "P", "2000-01-01 00:12:34", "0", "A", "1", " 61", dt.datetime(2024, 1, 1, 8)),
        ],
        PASSAGES_SCHEMA,
    )
    kept = {r.passage_id: r for r in normalise(raw).collect()}
    assert sorted(kept) == [1, 6]
    assert kept[1].passed_at == dt.datetime(2024, 1, 1, 8, 0, 0)
    assert kept[6].speed == 61.0
    reasons = {r.passage_id: r.reason for r in quarantine(raw).collect()}
    assert reasons == {2: "bad_time", 3: "null_time", 4: "bad_time", 5: "bad_time"}


def test_later_device_line_wins_and_bad_line_fails(spark):
    loc = spark.createDataFrame([(1, "A\t1.0\t2.0"), (2, "A\t3.0\t4.0\textra"), (3, "B\t5.0\t6.0\r")], DEVICE_FILE_SCHEMA)
    names = spark.createDataFrame([(1, "A\told "), (2, "A\tnew ")], DEVICE_FILE_SCHEMA)
    dim = {r.device_id: r for r in device_dimension(loc, names).collect()}
    assert (dim["A"].x, dim["A"].y, dim["A"].device_name) == (3.0, 4.0, "new ")
    assert (dim["B"].x, dim["B"].y, dim["B"].device_name) == (5.0, 6.0, None)
    bad = spark.createDataFrame([(1, "A\tnorth\t2.0")], DEVICE_FILE_SCHEMA)
    with pytest.raises(Exception, match="malformed location line"):
        device_dimension(bad, names).collect()
    short = spark.createDataFrame([(1, "A\t1.0")], DEVICE_FILE_SCHEMA)
    with pytest.raises(Exception, match="malformed location line"):
        device_dimension(short, names).collect()


def test_dropped_and_skipped_rows_are_counted(spark):
    from pyspark.sql import Observation

    from roadwatch.settings import STATE_DUMP_SCHEMA
    from roadwatch.sources.state import decode_state

    raw = spark.createDataFrame(
        [
            (1, "P", "2024-01-01 08:00:00", "0", "A", "1", "1", dt.datetime(2024, 1, 1, 8)),
            (2, "P", "--", "0", "A", "1", "1", dt.datetime(2024, 1, 1, 8)),
            (3, "P", None, "0", "A", "1", "1", dt.datetime(2024, 1, 1, 8)),
        ],
        PASSAGES_SCHEMA,
    )
    seen = Observation("clean")
    assert normalise(raw, seen).count() == 1
    assert seen.get == {"dropped_rows": 2, "stored_rows": 3}
    # Made-up state values: a good one, one without device, one with a bad time.
    dump = spark.createDataFrame(
        [("P1", "P1|2024-01-01 08:00:00.0|A"), ("P2", "P2|2024-01-01 08:00:00"), ("P3", "P3|yesterday|A")],
        STATE_DUMP_SCHEMA,
    )
    skipped = Observation("state")
    rows = decode_state(dump, skipped).collect()
    assert [(r.plate, r.device_id) for r in rows] == [("P1", "A")]
    assert skipped.get == {"skipped_rows": 2}


@pytest.mark.parametrize(
    "job",
    [
        operator_jobs.filter_ingest_interval,
        report_jobs.traffic_flow_interval,
        report_jobs.run_counts,
    ],
)
def test_an_interval_needs_both_bounds(spark, job):
    with pytest.raises(ValueError):
        job(spark, data_dir("sf0.001"), end=dt.datetime(2024, 5, 6, 1))
