"""The companion index and mining of plates that travel together.

A *cell* is one camera, lane direction and event minute. The index lists the
distinct valid plates of each cell. Plates sharing at least three cells are
companions; connected groups of companions are convoys.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.columns import is_valid_plate, minute_of
from roadwatch.operators.sequence import top_k_per_key

CELL = ["device_id", "direction", "minute"]

PAIR_COLUMNS = ["plate_a", "plate_b", "shared_cells", "first_minute", "last_minute"]

# A task lists about PAIR_BLOCK * PAIR_BLOCK pairs, a chunk at a time. Every plate of a
# cell is sent once per block, so their number has a limit; beyond it tasks list more pairs.
PAIR_BLOCK = 3000
MOST_BLOCKS = 32
CHUNK_PAIRS = 1 << 21
BATCH_PAIRS = 1 << 16

# Plates above which a cell is crowded: far more than pass one camera in a minute,
# unless its clock is stuck.
CROWDED = 10_000

LAST = np.iinfo(np.int64).max


def companion_index(clean_passages: DataFrame) -> DataFrame:
    """(device_id, direction, minute, plates): distinct valid plates per cell, sorted by code point.

    A NULL direction forms its own cell. ``collect_set`` is combined map-side,
    so repeated rows are removed before the shuffle.
    """
    valid = clean_passages.where(is_valid_plate("plate"))
    return valid.groupBy("device_id", "direction", minute_of("passed_at").alias("minute")).agg(
        F.sort_array(F.collect_set("plate")).alias("plates")
    )


def merge_cells(cells: DataFrame) -> DataFrame:
    """Union of the plates of stored cells with the same key, distinct and sorted."""
    return cells.groupBy(*CELL).agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("plates")))).alias("plates")
    )


def cell_sizes(index: DataFrame) -> DataFrame:
    """Number of cells per number of plates in a cell."""
    return index.groupBy(F.size("plates").cast("int").alias("plates_in_cell")).agg(
        F.count(F.lit(1)).alias("cells")
    )


def packed(columns: dict[str, pa.Array | np.ndarray]) -> bytes:
    """Columns as one compressed Arrow stream."""
    batch, sink = pa.RecordBatch.from_pydict(columns), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def grid_members(blocks: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns cells (cell, minute, plates) into packed (cell, minute, plate) rows for each of ``blocks`` blocks of plates."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plates = batch.column(2)
            of = pc.list_parent_indices(plates)
            coded = plates.flatten().dictionary_encode()
            block_of = np.array([zlib.crc32(p.encode()) % blocks for p in coded.dictionary.to_pylist()], np.int64)
            block = block_of[coded.indices.to_numpy()]
            made = []
            for b in np.unique(block).tolist():
                at = pa.array(np.flatnonzero(block == b))
                rows = of.take(at)
                made.append((b, packed({"cell": batch.column(0).take(rows), "minute": batch.column(1).take(rows), "plate": coded.take(at).cast(pa.string())})))
            yield pa.RecordBatch.from_arrays([pa.array([b for b, _ in made], pa.int32()), pa.array([m for _, m in made], pa.binary())], names=["block", "members"])

    return run


def square_pairs(first: list[bytes], second: list[bytes] | None) -> Iterator[pa.RecordBatch]:
    """Pairs of a plate in ``first`` and one in ``second`` (None: both in ``first``) that share a cell, once per cell; those of one pair in a row."""
    unpack = lambda parts: pa.concat_tables(pa.ipc.open_stream(part).read_all() for part in parts)
    left, right = unpack(first), unpack(second or first)
    names = pc.unique(pa.concat_tables([left, right]).column("plate")).cast(pa.binary())
    names = names.take(pc.sort_indices(names))
    left_plate, right_plate = (pc.index_in(t.column("plate").cast(pa.binary()), names).to_numpy() for t in (left, right))
    left_cell, right_cell = left.column("cell").to_numpy(), right.column("cell").to_numpy()
    order = np.lexsort((right_plate, right_cell))
    right_cell, right_plate = right_cell[order], right_plate[order].astype(np.int64)
    if second is None:
        left_cell, left_plate, minutes = right_cell, right_plate, left.column("minute").take(pa.array(order))
        begin = np.arange(1, len(order) + 1)
    else:
        minutes, begin = left.column("minute"), np.searchsorted(right_cell, left_cell)
    n = np.searchsorted(right_cell, left_cell, "right") - begin
    by_plate = np.argsort(left_plate, kind="stable")
    by_plate = by_plate[n[by_plate] > 0]
    upto = np.concatenate([[0], np.cumsum(n[by_plate])])
    plate_ends = np.append(np.flatnonzero(np.diff(left_plate[by_plate])) + 1, len(by_plate))
    start = 0
    while start < len(by_plate):
        # Whole plates, so that all cells of a pair are listed together.
        end = int(plate_ends[max(np.searchsorted(upto[plate_ends], upto[start] + CHUNK_PAIRS, "right") - 1, np.searchsorted(plate_ends, start, "right"))])
        rows, start = by_plate[start:end], end
        member = np.repeat(rows, n[rows])
        partner = np.arange(len(member)) + np.repeat(begin[rows] - np.cumsum(n[rows]) + n[rows], n[rows])
        a, b = left_plate[member].astype(np.int64), right_plate[partner]
        order = np.argsort(a * len(names) + b, kind="stable")
        for k in range(0, len(order), BATCH_PAIRS):
            at = order[k : k + BATCH_PAIRS]
            plates = [names.take(pa.array(pick(a[at], b[at]))).cast(pa.string()) for pick in (np.minimum, np.maximum)]
            minute = minutes.take(pa.array(member[at]))
            yield pa.RecordBatch.from_arrays([*plates, minute.combine_chunks() if isinstance(minute, pa.ChunkedArray) else minute], names=["plate_a", "plate_b", "minute"])


def grid_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of each square of the grid, from rows (i, j, block, members)."""
    squares: dict[tuple[int, int], dict[int, list[bytes]]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            squares.setdefault((row["i"], row["j"]), {}).setdefault(row["block"], []).append(row["members"])
    while squares:
        (i, j), parts = squares.popitem()
        if i in parts and j in parts:
            yield from square_pairs(parts[i], None if i == j else parts[j])


def cell_pairs(index: DataFrame, block: int = PAIR_BLOCK) -> DataFrame:
    """Every unordered pair of distinct plates within a cell: (plate_a, plate_b, minute).

    Plates fall into blocks by their hash, and each pair of blocks is one square of
    a grid. A square gets the cells' plates of its two blocks and lists their
    pairs itself, about ``block * block`` of them. So only plates are shuffled, not
    pairs, and a crowded cell (for instance a camera whose clock is stuck) is
    spread over all squares. All rows of one pair follow each other in one partition.
    """
    size = F.size("plates").cast("double")
    pairs = index.agg(F.sum(size * (size - 1) / 2)).first()[0] or 0
    blocks = min(max(math.ceil(math.sqrt(2 * pairs) / block), 1), MOST_BLOCKS)
    cells = index.where(F.size("plates") > 1).select(F.monotonically_increasing_id().alias("cell"), F.unix_micros("minute").alias("minute"), "plates")
    members = cells.mapInArrow(grid_members(blocks), "block int, members binary")
    other = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    squares = other.select(F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "members")
    number = (F.col("j") * (F.col("j") + 1) / 2 + F.col("i")).cast("int")
    dealt = squares.repartitionById(blocks * (blocks + 1) // 2, number)
    found = dealt.mapInArrow(grid_pairs, "plate_a string, plate_b string, minute long")
    return found.withColumn("minute", F.timestamp_micros("minute"))


def companion_pairs(index: DataFrame, min_cells: int = 3, block: int = PAIR_BLOCK, crowded: int = CROWDED) -> DataFrame:
    """Plate pairs sharing at least ``min_cells`` cells, with the first and last shared minute.

    Of the cells with more than ``crowded`` plates, each plate leaves out its
    ``min_cells - 1`` largest when pairs are enumerated. Companions still meet:
    the smallest of the cells they share is left out by neither. Only for pairs that
    met are the left-out cells then looked up. ``index`` is read several times, so
    it should be a stored table.
    """
    large = index.where(F.size("plates") > crowded)
    if min_cells < 2 or large.isEmpty():
        return _pair_counts(cell_pairs(index, block), min_cells)
    cell = F.struct(*CELL)
    members = large.select(F.size("plates").alias("n"), cell.alias("cell"), F.explode("plates").alias("plate"))
    largest_first = Window.partitionBy("plate").orderBy(F.col("n").desc(), F.col("cell").desc())
    members = members.withColumn("rank", F.row_number().over(largest_first)).drop("n").checkpoint()
    thinned = members.where(F.col("rank") >= min_cells).groupBy("cell").agg(F.sort_array(F.collect_list("plate")).alias("plates"))
    few = index.where(F.size("plates") <= crowded).select(*CELL, "plates").unionByName(thinned.select("cell.*", "plates"))
    met = _pair_counts(cell_pairs(few, block))

    left_out = members.where(F.col("rank") < min_cells).groupBy("plate").agg(F.collect_list("cell").alias("out"))
    for side in ("a", "b"):
        met = met.join(left_out.select(F.col("plate").alias(f"plate_{side}"), F.col("out").alias(f"out_{side}")), f"plate_{side}", "left")
    none = F.array().cast(left_out.schema["out"].dataType)
    met = met.withColumn("out", F.array_union(F.coalesce("out_a", none), F.coalesce("out_b", none)))
    met = met.where(F.col("shared_cells") + F.size("out") >= min_cells)
    looked_up = met.select("plate_a", "plate_b", "shared_cells", "first_minute", "last_minute", F.explode_outer("out").alias("cell"))
    for side in ("a", "b"):
        there = members.select(F.col("plate").alias(f"plate_{side}"), "cell", F.lit(True).alias(f"has_{side}"))
        looked_up = looked_up.join(there, [f"plate_{side}", "cell"], "left")
    also = F.when(F.col("has_a") & F.col("has_b"), F.col("cell.minute"))
    return (
        looked_up.groupBy("plate_a", "plate_b")
        .agg(
            (F.first("shared_cells") + F.count(also)).alias("shared_cells"),
            F.least(F.first("first_minute"), F.min(also)).alias("first_minute"),
            F.greatest(F.first("last_minute"), F.max(also)).alias("last_minute"),
        )
        .where(F.col("shared_cells") >= min_cells)
    )


def add_up(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums rows (plate_a, plate_b, minute) in which those of one pair follow each other; keeps pairs with at least ``least`` rows."""

    def sums(rows: pa.Table) -> pa.Table:
        first = np.ones(rows.num_rows, bool)
        for name in ("plate_a", "plate_b"):
            plate = rows.column(name)
            changed = pc.not_equal(plate.slice(1), plate.slice(0, len(plate) - 1)).to_numpy()
            first[1:] = changed if name == "plate_a" else first[1:] | changed
        at = np.flatnonzero(first)
        known = rows.column("first_minute").is_valid().to_numpy()
        low, high = rows.column("first_minute").fill_null(LAST).to_numpy(), rows.column("last_minute").fill_null(-LAST).to_numpy()
        none = ~np.logical_or.reduceat(known, at)
        return pa.table(
            {
                "plate_a": rows.column("plate_a").take(pa.array(at)),
                "plate_b": rows.column("plate_b").take(pa.array(at)),
                "shared_cells": pa.array(np.add.reduceat(rows.column("shared_cells").to_numpy(), at)),
                "first_minute": pa.array(np.minimum.reduceat(low, at), mask=none),
                "last_minute": pa.array(np.maximum.reduceat(high, at), mask=none),
            }
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_pair = None
        for batch in batches:
            if batch.num_rows:
                plate_a, plate_b, minute = batch.columns
                rows = pa.table([plate_a, plate_b, pa.array(np.ones(len(minute), np.int64)), minute, minute], names=PAIR_COLUMNS)
                found = sums(pa.concat_tables([open_pair, rows]) if open_pair else rows)
                open_pair = found.slice(found.num_rows - 1)
                done = found.slice(0, found.num_rows - 1)
                yield from done.filter(pc.greater_equal(done.column("shared_cells"), least)).to_batches()
        if open_pair and open_pair.column("shared_cells")[0].as_py() >= least:
            yield from open_pair.to_batches()

    return run


def _pair_counts(pairs: DataFrame, least: int = 1) -> DataFrame:
    """(plate_a, plate_b, shared_cells, first_minute, last_minute) of the rows of :func:`cell_pairs`, added up where they are listed."""
    rows = pairs.select("plate_a", "plate_b", F.unix_micros("minute").alias("minute"))
    found = rows.mapInArrow(add_up(least), "plate_a string, plate_b string, shared_cells long, first_minute long, last_minute long")
    return found.select("plate_a", "plate_b", "shared_cells", *[F.timestamp_micros(c).alias(c) for c in ("first_minute", "last_minute")])


def both_ways(pairs: DataFrame, plate: str, other: str, *keep: str) -> DataFrame:
    """Each pair once for either of its plates, from one reading of ``pairs``."""
    ways = [F.struct(F.col(a).alias(plate), F.col(b).alias(other)) for a, b in (("plate_a", "plate_b"), ("plate_b", "plate_a"))]
    return pairs.select(F.explode(F.array(*ways)).alias("way"), *keep).select("way.*", *keep)


def top_companions(pairs: DataFrame, k: int = 5) -> DataFrame:
    """Each plate's ``k`` most frequent companions (ties by companion), ranked 1..k."""
    both = both_ways(pairs, "plate", "companion", "shared_cells")
    ranked = top_k_per_key(both, "plate", [F.col("shared_cells").desc(), F.col("companion").asc()], k)
    return ranked.select("plate", F.col("rank").cast("int"), "companion", "shared_cells")


def connected_groups(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(plate, group_id, group_size): connected components of an undirected plate graph.

    ``edges`` has columns ``plate_a``, ``plate_b``. Labels start as the plate
    itself and every round each plate takes the smallest label among itself and
    its neighbours (min-label propagation), until no label changes; the group
    id is then the smallest plate of the component. Each round's labels are
    checkpointed to the shared checkpoint folder, which keeps the lineage short
    and lets a lost executor recover from the last round.
    """
    both = both_ways(edges, "src", "dst")
    both = both.checkpoint()
    labels = both.groupBy("src").agg(F.min("dst").alias("m")).select(
        F.col("src").alias("plate"), F.least("src", "m").alias("label")
    ).checkpoint()
    rounds = 0
    while True:
        rounds += 1
        offers = both.join(labels.withColumnRenamed("plate", "src"), "src").select(
            F.col("dst").alias("plate"), "label"
        )
        new = (
            labels.unionByName(offers)
            .groupBy("plate")
            .agg(F.min("label").alias("label"))
            .checkpoint()
        )
        changed = (
            new.join(labels.withColumnRenamed("label", "old"), "plate")
            .where(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = new
        if changed == 0 or (max_rounds is not None and rounds >= max_rounds):
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        "plate", F.col("label").alias("group_id"), "group_size"
    )
