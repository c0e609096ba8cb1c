"""Near-duplicate texts by the Jaccard similarity of their word n-grams.

Texts with equal n-gram sets count as one node. Two sets can reach the wanted
similarity only if they share one of their first few n-grams in a common order,
so only those are compared. The order puts frequent n-grams last. Pairs that
meet there are dropped unless the number of shared n-grams, with all that
the sizes still allow, can suffice. Exact overlaps settle the rest.

N-grams that are too frequent even so (many near copies of one text) tie their
texts into clusters. The texts of a cluster are compared in blocks, by a product
of the block's text by n-gram incidence with itself or another block's. No list
of all pairs is ever made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.llm.components import connected
from roadwatch.llm.store import share_package, stored
from roadwatch.llm.text import U64, map_texts, mixed, slices, texts_of, window_hashes, words_of

# N-grams per cell of the frequency table, and the table's largest size (as a power of two).
GRAMS_PER_CELL = 32
MOST_CELLS = 24
# An n-gram is frequent if its cell holds this many, beyond what all cells hold on average.
FREQUENT = 64
BLOCK_TEXTS = 512
COLUMNS_AT_ONCE = 4096
FILTER_BITS = 24

HASH_BITS = 52
LOW = U64((1 << HASH_BITS) - 1)
CELL_SLICE = 1 << 12


def gram_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, sorted, and where each text's begin.

    A text with fewer than ``size`` words has its whole sequence as its one n-gram.
    """
    words = words_of(texts_of(column, lower=True))
    values, at = window_hashes(words.hashes, words.bounds, size)
    owner = words.text_of_each()[at]
    for few in range(1, size):
        short = np.flatnonzero(words.counts == few)
        if len(short):
            total = np.full(len(short), few, np.uint64)
            for k in range(few):
                total = mixed(total * U64(31) + words.hashes[words.bounds[short] + k])
            values, owner = np.concatenate([values, total]), np.concatenate([owner, short])
    keys = np.unique((owner.astype(np.uint64) << U64(HASH_BITS)) | (values & LOW))
    return keys & LOW, np.searchsorted(keys, np.arange(len(column) + 1, dtype=np.uint64) << U64(HASH_BITS))


def set_nodes(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 63-bit number for each text's n-gram set, the same for equal sets."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(grams), dtype=np.uint64)])[bounds]
    return (mixed(np.diff(total) + np.diff(bounds).astype(np.uint64)) >> U64(1)).astype(np.int64)


# Column that tells rows apart which share a key.
ROW = "row identity"


def text_nodes(df: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """(key, n_grams, node) of every row; the node is null for a text without words."""

    def features(column: pa.Array) -> list[pa.Array]:
        grams, bounds = gram_sets(column, size)
        n = np.diff(bounds)
        return [pa.array(n), pa.array(set_nodes(grams, bounds), mask=n == 0)]

    fields = [T.StructField("n_grams", T.LongType()), T.StructField("node", T.LongType())]
    return map_texts(df, [key], text, fields, features).withColumnRenamed(key, "key")


def frequency_table(df: DataFrame, text: str, size: int, total: int) -> tuple[np.ndarray, int]:
    """How many n-grams fall into each hash cell, over all texts, and the count from which a cell is frequent.

    A cell holds at least as many as any n-gram in it occurs, so an n-gram that
    is not frequent by this table truly is not. The table's size is bounded.
    """
    share_package(df.sparkSession)
    cells = 1 << min(MOST_CELLS, max(12, (total // GRAMS_PER_CELL).bit_length()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(cells, np.uint32)
        for batch in batches:
            for lo, hi in slices(batch.column(0)):
                grams, _ = gram_sets(batch.column(0).slice(lo, hi - lo), size)
                found += np.bincount((grams & U64(cells - 1)).astype(np.int64), minlength=cells).astype(np.uint32)
        parts = found.reshape(-1, CELL_SLICE)
        used = np.flatnonzero(parts.any(1))
        packed = [parts[i].astype(np.uint8 if parts[i].max() < 256 else np.uint32).tobytes() for i in used]
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(packed, pa.binary())], names=["part", "counts"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(CELL_SLICE, np.int64)
        for batch in batches:
            for packed in batch.column("counts"):
                data = packed.as_py()
                found += np.frombuffer(data, np.uint8 if len(data) == CELL_SLICE else np.uint32)
        packed = np.minimum(found, 0xFFFFFFFF).astype(np.uint32).tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([packed], pa.binary())], names=["part", "counts"])

    texts = df.select(F.col(f"`{text}`").cast("string"))
    counted = texts.mapInArrow(count, "part int, counts binary").groupBy("part").applyInArrow(add, "part int, counts binary")
    table = np.zeros((cells // CELL_SLICE, CELL_SLICE), np.uint32)
    for row in counted.toLocalIterator():
        table[row["part"]] = np.frombuffer(row["counts"], np.uint32)
    return table.ravel(), FREQUENT + 4 * total // cells


def compared_grams(df: DataFrame, text: str, size: int, percent: int, table: np.ndarray, frequent: int) -> DataFrame:
    """(gram, node, n, n_frequent, is_frequent): the n-grams by which each set is compared.

    They are the first n - ceil(n * percent / 100) + 1 in the common order.
    """
    ranks = np.where(table < frequent, 0, np.minimum(15, 1 + np.log2(np.maximum(table, 1) / frequent).clip(0).astype(int))).astype(np.uint8)
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    names = ["gram", "node", "n", "n_frequent", "is_frequent"]

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank_of = shared.value
        for batch in batches:
            for lo, hi in slices(batch.column(0)):
                grams, bounds = gram_sets(batch.column(0).slice(lo, hi - lo), size)
                n = np.diff(bounds)
                owner = np.repeat(np.arange(len(n)), n)
                rank = rank_of[(grams & U64(len(rank_of) - 1)).astype(np.int64)].astype(np.uint64)
                ordered = np.sort((owner.astype(np.uint64) << U64(52)) | (rank << U64(48)) | (grams >> U64(HASH_BITS - 48)))
                first = n - -(-n * percent // 100) + 1
                chosen = np.arange(len(grams)) - bounds[:-1][owner] < first[owner]
                owner, ordered = owner[chosen], ordered[chosen]
                often = (ordered >> U64(48) & U64(15)) > 0
                columns = [
                    (ordered & U64((1 << 48) - 1)).astype(np.int64),
                    set_nodes(grams, bounds)[owner],
                    n[owner].astype(np.int32),
                    np.bincount(owner[often], minlength=len(n))[owner].astype(np.int32),
                    often,
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    texts = df.select(F.col(f"`{text}`").cast("string"))
    return texts.mapInArrow(pick, "gram long, node long, n int, n_frequent int, is_frequent boolean")


def meeting_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """(a, b): pairs of nodes that share enough rare n-grams for their sizes."""
    names = ["a", "b", "n_a", "n_b", "f_a", "f_b"]

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])
            rows = rows if held is None else np.concatenate([held, rows], 1)
            last = int(np.searchsorted(rows[0], rows[0][-1]))  # the last n-gram may go on in the next batch
            held = rows[:, last:]
            yield from meet(rows[:, :last])
        if held is not None:
            yield from meet(held)

    def meet(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        gram, node, n, _ = rows
        step, at = 1, np.arange(rows.shape[1])
        while len(at := at[at + step < rows.shape[1]]) and len(at := at[gram[at] == gram[at + step]]):
            # Sorted by node within an n-gram, so that a < b.
            small, large = np.minimum(n[at], n[at + step]), np.maximum(n[at], n[at + step])
            fit = at[(node[at] != node[at + step]) & (small * 100 >= large * percent)]
            if len(fit):
                columns = [c for r in rows[1:] for c in (r[fit], r[fit + step])]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)
            step += 1

    rare = entries.where("not is_frequent").select("gram", "node", "n", "n_frequent")
    ordered = rare.repartition("gram").sortWithinPartitions("gram", "node")
    met = ordered.mapInArrow(pairs, "a long, b long, n_a long, n_b long, f_a long, f_b long")
    # Copies of a text repeat its n-grams; a count that is too high only lets a pair through to the exact check.
    counted = met.groupBy(*names).agg(F.count(F.lit(1)).alias("shared"))
    needed = (F.col("n_a") + F.col("n_b")) * percent / (100 + percent)
    later = F.floor(F.greatest("n_a", "n_b") * percent / 100)
    return counted.where(F.col("shared") + F.least("f_a", "f_b") + later >= needed - 1).select("a", "b")


def incidence_links(sets: list[np.ndarray], others: list[np.ndarray], percent: int) -> np.ndarray:
    """Whether each set of one block links with each of another.

    Overlaps add up over slices of the n-grams that occur in both blocks.
    """
    left, right = np.concatenate(sets), np.concatenate(others)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    column = np.repeat(np.arange(len(others)), [len(s) for s in others])
    grams = np.intersect1d(left, right)
    overlap = np.zeros((len(sets), len(others)), np.float32)
    for at in range(0, len(grams), COLUMNS_AT_ONCE):
        part = grams[at : at + COLUMNS_AT_ONCE]
        blocks = []
        for values, of, n in ((left, row, len(sets)), (right, column, len(others))):
            place = np.minimum(np.searchsorted(part, values), len(part) - 1)
            hit = part[place] == values
            block = np.zeros((n, len(part)), np.float32)
            block[of[hit], place[hit]] = 1
            blocks.append(block)
        overlap += blocks[0] @ blocks[1].T
    sizes = np.add.outer([len(s) for s in sets], [len(s) for s in others])
    return 100 * overlap >= percent * (sizes - overlap)


def spanning(links: np.ndarray) -> np.ndarray:
    """The smallest member of each one's component, for a symmetric matrix of links."""
    label = np.arange(len(links))
    while True:
        new = np.minimum(label, np.where(links, label[None, :], len(links)).min(1))
        new = new[new]
        if (new == label).all():
            return label
        label = new


def block_links(members: DataFrame, percent: int) -> DataFrame:
    """(a, b, links): a spanning set of the links within each cluster, and numbers of links.

    ``members`` has (cluster, node, copies, grams). Each pair of blocks of a
    cluster is one group. Row (a, b, links) says that a and b are connected and
    that a links with ``links`` further texts of the block pair.
    """

    def link(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        _, i, j = (k.as_py() for k in key)
        node, copies, block = (table[c].to_numpy() for c in ("node", "copies", "block"))
        sets = [np.asarray(s.values) for s in table["grams"]]
        ones, others = np.flatnonzero(block == i), np.flatnonzero(block == j)
        links = np.zeros((len(node), len(node)), bool)
        if len(ones) and len(others):
            links[np.ix_(ones, others)] = incidence_links([sets[k] for k in ones], [sets[k] for k in others], percent)
        links |= links.T
        np.fill_diagonal(links, False)
        label = spanning(links)
        found = np.flatnonzero(links.any(1))
        columns = [node[found], node[label[found]], links[found] @ copies]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["a", "b", "links"])

    sizes = members.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS).cast("int").alias("blocks"))
    dealt = members.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    paired = dealt.withColumn("other", other)
    paired = paired.withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other"))
    return paired.groupBy("cluster", "i", "j").applyInArrow(link, "a long, b long, links long")


def needed_sets(df: DataFrame, text: str, size: int, nodes: DataFrame) -> DataFrame:
    """(node, grams) of the given nodes; a bitmap of fixed size keeps most others from being sent."""
    bits = 1 << FILTER_BITS
    wanted = nodes.select(F.pmod("node", F.lit(bits)).alias("bit"))
    by_part = wanted.groupBy(F.shiftright("bit", 12).alias("part")).agg(F.collect_set(F.col("bit").cast("int")).alias("bits"))
    bitmap = np.zeros(bits, bool)
    for row in by_part.toLocalIterator():
        bitmap[row["bits"]] = True
    shared = df.sparkSession.sparkContext.broadcast(np.packbits(bitmap, bitorder="little"))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        bitmap = shared.value
        for batch in batches:
            for lo, hi in slices(batch.column(0)):
                grams, bounds = gram_sets(batch.column(0).slice(lo, hi - lo), size)
                node = set_nodes(grams, bounds)
                bit = node & (bits - 1)
                chosen = np.flatnonzero((bitmap[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool) & (np.diff(bounds) > 0))
                chosen = [i for i in chosen.tolist() if not (node[i] in sent or sent.add(node[i]))]
                if chosen:
                    sets = [grams[bounds[i] : bounds[i + 1]].astype(np.int64) for i in chosen]
                    yield pa.RecordBatch.from_arrays([pa.array(node[chosen]), pa.array(sets, pa.list_(pa.int64()))], names=["node", "grams"])

    texts = df.select(F.col(f"`{text}`").cast("string"))
    sets = texts.mapInArrow(collect, "node long, grams array<long>")
    return sets.join(nodes.select("node"), "node").dropDuplicates(["node"])


def linked(df: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """(key, n_grams, component, links) of every row.

    Texts link when their n-gram sets have a Jaccard similarity of at least
    ``percent`` / 100. ``component`` is the smallest key reachable by links and
    ``links`` the number of rows that a row links with. Null and empty texts
    have no n-grams and link with nothing.
    """
    rows = stored(text_nodes(df, key, text, size), "text-nodes")
    total = rows.agg(F.coalesce(F.sum("n_grams"), F.lit(0))).first()[0]
    nodes = rows.where("node is not null").groupBy("node").agg(F.min("key").alias("first_key"), F.count(F.lit(1)).alias("copies"))
    nodes = stored(nodes, "nodes")

    table, frequent = frequency_table(df, text, size, total)
    entries = stored(compared_grams(df, text, size, percent, table, frequent), "compared-grams")
    often = entries.where("is_frequent").select("gram", "node").distinct()
    stars = often.join(often.groupBy("gram").agg(F.min("node").alias("center")), "gram")
    clusters = connected(stars.select(F.col("center").alias("a"), F.col("node").alias("b")))

    of = lambda side: clusters.select(F.col("node").alias(side), F.col("component").alias(f"cluster_{side}"))
    pairs = meeting_pairs(entries, percent).join(of("a"), "a", "left").join(of("b"), "b", "left")
    pairs = stored(pairs.where("cluster_a is null or cluster_b is null or cluster_a <> cluster_b").select("a", "b"), "pairs")

    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).union(clusters.select("node")).distinct()
    sets = stored(needed_sets(df, text, size, wanted), "gram-sets")
    left = pairs.join(sets.select(F.col("node").alias("a"), F.col("grams").alias("grams_a")), "a")
    both = left.join(sets.select(F.col("node").alias("b"), F.col("grams").alias("grams_b")), "b")
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    close = shared * 100 >= (F.size("grams_a") + F.size("grams_b") - shared) * percent
    close = stored(both.where(close).select("a", "b"), "links")

    members = clusters.select("node", F.col("component").alias("cluster")).join(sets, "node").join(nodes.select("node", "copies"), "node")
    dense = stored(block_links(members, percent), "block-links")
    groups = connected(close.union(dense.select("a", "b")))

    weight = nodes.select(F.col("node").alias("b"), F.col("copies").alias("links"))
    each_way = close.union(close.select("b", "a")).join(weight, "b").select("a", "links")
    links = each_way.union(dense.select("a", "links")).groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("others"))
    placed = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = placed.groupBy("component").agg(F.min("first_key").alias("smallest"))
    verdicts = placed.join(smallest, "component").join(links, "node", "left")
    verdicts = verdicts.select("node", "smallest", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"))
    # Most texts stand alone; the rest meet their verdict by node, in as many parts as a node has copies.
    apart = stored(verdicts.where("links > 0"), "verdicts")
    return rows.join(apart, "node", "left").select(
        "key", "n_grams", F.coalesce("smallest", "key").alias("component"), F.coalesce("links", F.lit(0)).cast("long").alias("links")
    )


def one_of_each(df: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """The rows of ``df`` without those that have a near copy with a smaller key.

    Rows may share a key: each is judged by its own text, and of equal keys the
    text's hash decides which is smaller. Exact repeats of key and text stay
    once. Rows without a key stay.
    """
    named = df.withColumn(ROW, F.struct(F.col(f"`{key}`").alias("key"), F.xxhash64(F.col(f"`{text}`")).alias("text")))
    verdicts = stored(linked(named, ROW, text, size, percent), "near-copies")
    counts = verdicts.where("key.key is not null").groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.bool_and(F.col("component") < F.col("key")).alias("copy")
    )
    odd = stored(counts.where("copy or n > 1").withColumnRenamed("key", ROW), "dropped-keys")
    alone = named.join(odd.select(ROW), ROW, "left_anti").select(*df.columns)
    repeated = named.join(odd.where("not copy").select(ROW), ROW, "left_semi").dropDuplicates([ROW])
    return alone.union(repeated.select(*df.columns))


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies of every document: 4-word n-grams, similarity of at least 0.85."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return linked(docs, "doc_id", "text", 4, 85).select(
        F.col("key").alias("doc_id"), F.col("n_grams").alias("n_shingles"), F.col("component").alias("component_id"), F.col("links").alias("n_links")
    )
