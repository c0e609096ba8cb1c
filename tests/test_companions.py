"""Plates that travel together, where some cells hold very many plates."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from roadwatch.operators import companion

NOON = datetime(2024, 3, 1, 12)


@pytest.fixture(scope="module")
def cells(spark):
    """Small cells, three that hold nearly all plates, and one without a direction."""
    rng = random.Random(8)
    plates = [f"P{k:03}" for k in range(120)]
    rows = [(f"D{k % 7}", "N", NOON + timedelta(minutes=k), sorted(rng.sample(plates, rng.randrange(1, 9)))) for k in range(150)]
    rows += [("D8", "S", NOON + timedelta(minutes=k), sorted(rng.sample(plates, 110 - k))) for k in range(3)]
    rows.append(("D8", None, NOON, sorted(rng.sample(plates, 60))))
    return spark.createDataFrame(rows, "device_id string, direction string, minute timestamp, plates array<string>").checkpoint()


@pytest.mark.parametrize("min_cells", [1, 2, 3, 5])
def test_pairs_equal_brute_force_with_crowded_cells(cells, min_cells):
    shared = defaultdict(list)
    for row in cells.collect():
        for pair in combinations(row["plates"], 2):
            shared[pair].append(row["minute"])
    expected = {(*pair, len(m), min(m), max(m)) for pair, m in shared.items() if len(m) >= min_cells}
    found = companion.companion_pairs(cells, min_cells, block=16, crowded=20).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_crowded_cells_enumerate_few_pairs(cells, monkeypatch):
    enumerated = []
    every_pair = companion.cell_pairs
    monkeypatch.setattr(companion, "cell_pairs", lambda index, block: enumerated.append(every_pair(index, block)) or enumerated[-1])
    for crowded in (1000, 20):
        companion.companion_pairs(cells, crowded=crowded)
    plain, pruned = (pairs.count() for pairs in enumerated)
    assert pruned < plain / 2


def test_pairs_are_added_up_without_a_shuffle(cells, capsys):
    """The rows of one pair lie together, so only plates are sent to other tasks, and pairs below the limit go nowhere."""
    found = companion._pair_counts(companion.cell_pairs(cells, block=40), 3)
    found.explain()
    plan = capsys.readouterr().out
    assert plan.index("plate_a") < plan.index("Exchange") and plan.count("Exchange") == 1
    pairs = [(r["plate_a"], r["plate_b"]) for r in found.collect()]
    assert len(pairs) == len(set(pairs)) > 0


@pytest.mark.parametrize("job", [companion.top_companions, companion.connected_groups])
def test_pairs_are_made_once(spark, job):
    """Both plates of a pair get their row from one reading of the pairs, which are costly to make."""
    made = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    pairs = spark.createDataFrame([("a", "b", 4), ("b", "c", 3), ("x", "y", 5)], "plate_a string, plate_b string, shared_cells long")
    found = job(pairs.mapInArrow(count, pairs.schema)).collect()
    assert made.value == 3 and {r["plate"] for r in found} == set("abcxy")
