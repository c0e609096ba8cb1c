"""Spark results against the reference SQL, run by DuckDB over the same tables."""

import pytest

from tables import data_dir
from oracle import compare
from roadwatch.plans import detection_jobs as d
from roadwatch.plans import operator_jobs as steps
from roadwatch.plans import reference_sql as r
from roadwatch.plans import report_jobs as rep

EXTRA = {name: getattr(r, name.upper() + "_SQL") for name in r.ANALYTIC_QUERIES}
STEPS = {name: getattr(r, name.upper() + "_SQL") for name in r.STEP_QUERIES}


@pytest.mark.parametrize("name", sorted(EXTRA))
def test_reports_match_reference_sql(spark, name):
    fn = getattr(rep, name, None) or getattr(d, name)
    root = data_dir("odd")
    ok, msg = compare(fn(spark, root), root, EXTRA[name])
    assert ok, msg


def test_sf001_flagship_matches(spark):
    root = data_dir("sf0.01")
    ok, msg = compare(d.clone_alerts(spark, root), root, r.CLONE_ALERTS_SQL)
    assert ok, msg


@pytest.mark.parametrize("name", sorted(STEPS))
def test_steps_match_reference_sql(spark, name):
    root = data_dir("odd")
    ok, msg = compare(getattr(steps, name)(spark, root), root, STEPS[name])
    assert ok, msg
