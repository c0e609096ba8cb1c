"""The log of changed alerts against the batch result after every ingest minute."""

import random
from datetime import datetime, timedelta

import pytest
from oracle import compare, multiset
from tables import data_dir

from roadwatch.operators import changelog, sequence
from roadwatch.plans import changelog_job, detection_jobs
from roadwatch.plans.interval_store import IntervalStore
from roadwatch.plans.reference_sql import ALERT_CHANGELOG_SQL

NOON = datetime(2024, 3, 1, 12)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql_and_adds_up_to_the_batch_result(spark, scale):
    root = data_dir(scale)
    log = changelog_job.alert_changelog(spark, root)
    ok, msg = compare(log, root, ALERT_CHANGELOG_SQL)
    assert ok, msg
    latest = {}
    for row in sorted(log.collect(), key=lambda r: r["changed_at"]):
        key = tuple(row[c] for c in changelog.ALERT_KEY)
        assert row["change"] == ("withdrawn" if latest.get(key) == "added" else "added")
        latest[key] = row["change"]
    batch = detection_jobs.clone_alerts(spark, root).select(*changelog.ALERT_KEY).distinct().collect()
    assert {k for k, change in latest.items() if change == "added"} == {tuple(r) for r in batch}


def test_log_grows_by_appending(spark, scratch_dir):
    root = data_dir("sf0.001")
    whole = changelog_job.alert_changelog(spark, root)
    days = sorted({r["changed_at"].replace(hour=0, minute=0) for r in whole.select("changed_at").distinct().collect()})
    middle = days[len(days) // 2]
    changelog_job.log_changes(spark, root, scratch_dir, middle)
    store = IntervalStore(spark, scratch_dir)
    before = multiset(store.read_all(changelog_job.OUTPUT).collect())
    assert before == multiset(whole.where(whole.changed_at <= middle).collect())
    for _ in range(2):
        grown = changelog_job.alert_changelog(spark, root, scratch_dir)
        assert multiset(grown.collect()) == multiset(whole.collect())


@pytest.mark.parametrize("hot_rows", [1000, 5])
def test_legs_of_late_sightings_equal_brute_force(spark, monkeypatch, hot_rows):
    monkeypatch.setattr(sequence, "HOT_KEY_ROWS", hot_rows)
    rng = random.Random(5)
    rows = [(f"P{p}", NOON + timedelta(seconds=20 * k), f"D{k % 4}", rng.randrange(9)) for p in range(30) for k in range(rng.randrange(1, 12))]
    stored = spark.createDataFrame(rows, "plate string, passed_at timestamp, device_id string, stored long")
    prior = [(f"P{p}", NOON + timedelta(hours=1), "D9") for p in range(0, 30, 3)]
    state = spark.createDataFrame(prior, "plate string, passed_at timestamp, device_id string")
    found = changelog.leg_lifetimes(stored, state).collect()
    first = {p[0]: p for p in prior}
    for minute in range(9):
        expected = set()
        for plate in {r[0] for r in rows}:
            seen = [first[plate]] if plate in first else []
            seen += sorted(r[:3] for r in rows if r[0] == plate and r[3] <= minute)
            expected |= {(plate, *a[1:], *b[1:]) for a, b in zip(seen, seen[1:], strict=False)}
        now = [tuple(r)[:5] for r in found if r["since"] <= minute and (r["until"] is None or r["until"] > minute)]
        assert sorted(now) == sorted(expected)
