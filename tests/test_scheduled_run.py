"""The scheduled job from a database and raw files, its stored state, and compaction of the store."""

import datetime as dt
import os
import uuid

import pytest
from oracle import multiset
from pyspark.sql import functions as F

from roadwatch.plans import interval_store

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


def test_a_minute_reads_little_of_the_state(spark, scratch_dir, monkeypatch):
    """Looking up some plates reads only the sorted parts that can hold them."""
    monkeypatch.setattr(interval_store, "BUCKET_PLATES", 50_000)
    monkeypatch.setattr(interval_store, "PART_BYTES", 1 << 16)
    prior = spark.range(200_000).select(
        F.concat(F.lit("P"), F.conv(F.col("id") * 7919, 10, 36)).alias("plate"), F.timestamp_seconds(F.lit(10**9) + F.col("id")).alias("passed_at"), F.lit("C").alias("device_id")
    )
    store = interval_store.IntervalStore(spark, scratch_dir)
    interval_store.compact(store, prior, 10**9 + 86_400 * 10, ("last_seen",))
    names = prior.where("id in (5, 777, 150000)")
    found = interval_store.stored_state(store, None, plates=names.select("plate"))
    assert multiset(found.collect()) == multiset(names.collect())
    plan = found._jdf.queryExecution().executedPlan()
    leaves = plan.executedPlan().collectLeaves() if "Adaptive" in plan.nodeName() else plan.collectLeaves()
    read = 0
    todo = [leaves.apply(i) for i in range(leaves.size())]
    while todo:
        leaf = todo.pop()
        if "QueryStage" in leaf.nodeName():
            inner = leaf.plan().collectLeaves()
            todo += [inner.apply(i) for i in range(inner.size())]
        elif leaf.nodeName().startswith("Scan parquet") or "FileScan" in leaf.nodeName():
            read += leaf.metrics().get("numOutputRows").get().value()
    assert 3 <= read < 20_000
