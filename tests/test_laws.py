"""Laws the results must obey, checked on the dirty sample tables and on small built rows."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from tables import data_dir
from oracle import multiset
from roadwatch.functions.columns import minute_number
from roadwatch.operators import companion, detection
from roadwatch.operators.sequence import pair_with_previous, running_count
from roadwatch.plans import report_jobs
from roadwatch.plans.tables import Tables
from roadwatch.sources.passages import quarantine


@pytest.fixture(scope="module")
def odd(spark):
    return Tables(spark, data_dir("odd"))


@pytest.mark.parametrize("hot_rows", [0, 1, 40])
def test_hot_key_paths_equal_the_plain_window(spark, odd, hot_rows):
    """Bucketing hot keys (all of them, or those over 40 rows) changes nothing."""
    rows = detection.sightings(odd.clean()).select("plate", "passed_at", "device_id").withColumn(
        "bucket", minute_number("passed_at")
    )
    order, carry = ["passed_at", "device_id"], ["passed_at", "device_id"]
    plain = pair_with_previous(rows, "plate", "bucket", order, carry, hot_rows=10**12)
    split = pair_with_previous(rows, "plate", "bucket", order, carry, hot_rows=hot_rows)
    assert multiset(split.collect()) == multiset(plain.collect())
    flag = F.col("device_id") > F.lit("93")
    c_plain = running_count(rows, "plate", "bucket", order, flag, "n", hot_rows=10**12)
    c_split = running_count(rows, "plate", "bucket", order, flag, "n", hot_rows=hot_rows)
    assert multiset(c_split.collect()) == multiset(c_plain.collect())


def test_legs_do_not_depend_on_partitioning(spark, odd):
    base = detection.plate_legs(detection.sightings(odd.clean()), odd.state())
    shuffled = detection.plate_legs(
        detection.sightings(odd.clean().repartition(13, F.rand(7))), odd.state().repartition(3)
    )
    assert multiset(base.collect()) == multiset(shuffled.collect())


def test_clean_and_quarantine_partition_the_log(spark, odd):
    stored = odd.passages().count()
    assert odd.clean().count() + quarantine(odd.passages()).count() == stored


def test_distance_matrix_laws(spark):
    m = report_jobs.device_distance_matrix(spark, data_dir("odd")).collect()
    d = {(r.from_device_id, r.to_device_id): r.distance_km for r in m}
    devices = {a for a, _ in d}
    assert len(d) == len(devices) ** 2
    assert all(d[(a, a)] == 0.0 for a in devices)
    assert all(abs(d[(a, b)] - d[(b, a)]) < 1e-12 for a, b in d)


def test_alerts_are_the_alerting_legs(spark, odd):
    from roadwatch.plans import detection_jobs

    legs = detection_jobs.scored_legs(spark, data_dir("odd")).where("is_alert")
    alerts = detection_jobs.clone_alerts_no_state(spark, data_dir("odd"))
    cols = ["plate", "prev_passed_at", "prev_device_id", "passed_at", "device_id"]
    with_state = detection_jobs.clone_alerts(spark, data_dir("odd"))
    assert multiset(legs.select(*cols).collect()) == multiset(with_state.select(*cols).collect())
    # Alerts of a run without state whose earlier sighting is in the log also alert with state.
    assert not (multiset(alerts.select(*cols).collect()) - multiset(with_state.select(*cols).collect()))


def _union_find_groups(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for x in list(parent):
        members.setdefault(find(x), []).append(x)
    out = {}
    for ms in members.values():
        gid = min(ms)
        for m in ms:
            out[m] = (gid, len(ms))
    return out


def test_companion_groups_equal_union_find(spark):
    # Made-up plate pairs: two chains, a star and a lone pair.
    pairs = [("a", "b"), ("b", "c"), ("c", "d"), ("x", "y"), ("y", "z"), ("m", "n"), ("m", "o"), ("m", "p"), ("q", "r")]
    random.Random(3).shuffle(pairs)
    edges = spark.createDataFrame(pairs, "plate_a string, plate_b string")
    got = {r.plate: (r.group_id, r.group_size) for r in companion.connected_groups(edges).collect()}
    assert got == _union_find_groups(pairs)


def test_companion_pairs_equal_brute_force(spark, odd):
    index = companion.companion_index(odd.clean())
    cells = [(r.device_id, r.direction, r.minute, tuple(r.plates)) for r in index.collect()]
    counts = {}
    for dev, direction, minute, ps in cells:
        for a, b in itertools.combinations(sorted(set(ps)), 2):
            c = counts.setdefault((a, b), [0, minute, minute])
            c[0] += 1
            c[1], c[2] = min(c[1], minute), max(c[2], minute)
    expected = {k: tuple(v) for k, v in counts.items() if v[0] >= 3}
    for block in (2, 256):
        got = {
            (r.plate_a, r.plate_b): (r.shared_cells, r.first_minute, r.last_minute)
            for r in companion.companion_pairs(index, block=block).collect()
        }
        assert got == expected


def test_crowded_cell_pairs_are_split_but_complete(spark):
    # A made-up cell of 23 plates (a stuck camera clock) cut into blocks of 4.
    plates_ = [f"P{i:02d}" for i in range(23)]
    index = spark.createDataFrame(
        [("D", "0", None, plates_)], "device_id string, direction string, minute timestamp, plates array<string>"
    )
    got = {(r.plate_a, r.plate_b) for r in companion.cell_pairs(index, block=4).collect()}
    assert got == set(itertools.combinations(plates_, 2))


def test_flow_anomalies_flag_a_dead_hour(spark):
    import datetime as dt

    from roadwatch.operators import flow as flow_ops

    # Made-up hourly counts: steady traffic at 09:00 on six days, nothing on the seventh.
    rows = []
    for day in range(7):
        base = dt.datetime(2024, 5, 6 + day)
        for h in range(24):
            n = 40 + (day % 3) if h == 9 else 5 + (h + day) % 2
            if h == 9 and day == 6:
                continue
            rows.append(("CAM", base + dt.timedelta(hours=h), n))
    hourly = spark.createDataFrame(rows, "device_id string, hour timestamp, vehicle_count bigint")
    got = flow_ops.flow_anomalies(hourly).collect()
    assert [(r.hour, r.vehicle_count) for r in got if r.vehicle_count == 0] == [(dt.datetime(2024, 5, 12, 9), 0)]
