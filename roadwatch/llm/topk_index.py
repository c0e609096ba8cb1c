"""Exact inner-product search over a bit-sliced index.

Vectors are turned into small integers and stored in blocks. For each dimension
and bit, a block holds one bitmap over its rows. A query adds the bitmaps of all
dimensions with carry-save arithmetic, which yields the bitmaps of every row's
score. The top rows are then selected from the most significant score bit
downward, and rows that tie at the boundary are settled by id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.llm.store import stored

BLOCK_ROWS = 16384
QUERY_ROWS = 512
SCALE = 64

INDEX_SCHEMA = "block int, ids binary, low long, bits int, slices binary"
FOUND_SCHEMA = "query_id long, vec_id long, score long"


def quantised(vector: Column, scale: int = SCALE) -> Column:
    """floor(scale * x) of every component, or null if the vector or a component is null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(vector.isNotNull() & ~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def blocks_for(rows: int, size: int) -> int:
    return max(1, -(-rows // size))


def _packed(bits: np.ndarray) -> np.ndarray:
    """Bitmaps (as 64-bit words) of 0/1 values along the last axis, a multiple of 64 long."""
    return np.packbits(bits, axis=-1, bitorder="little").view(np.uint64)


def build_block(key: tuple, table: pa.Table) -> pa.Table:
    ids = table["id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    values = np.stack(table["vector"].to_numpy(zero_copy_only=False))[order].T.astype(np.int64)
    low = int(values.min()) if values.size else 0
    values -= low
    bits = int(values.max()).bit_length() if values.size else 0
    padded = np.zeros((len(values), -(-len(ids) // 64) * 64), np.int64)
    padded[:, : len(ids)] = values
    slices = np.stack([_packed(((padded >> k) & 1).astype(np.uint8)) for k in range(bits)], 1) if bits else np.zeros(0, np.uint64)
    return pa.table(
        {
            "block": pa.array([key[0].as_py()], pa.int32()),
            "ids": [ids[order].astype(np.int64).tobytes()],
            "low": pa.array([low], pa.int64()),
            "bits": pa.array([bits], pa.int32()),
            "slices": [slices.tobytes()],
        }
    )


def build_index(vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per block of about ``block_rows`` vectors, from columns (id, vector of integers)."""
    blocks = blocks_for(vectors.count(), block_rows)
    placed = vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    return placed.groupBy("block").applyInArrow(build_block, INDEX_SCHEMA)


def score_slices(slices: np.ndarray, query: np.ndarray) -> tuple[np.ndarray, int]:
    """Bitmaps of every row's score plus a constant, and that constant.

    ``slices`` is (dimension, bit, word). A negative weight adds the complement,
    so that all terms are non-negative.
    """
    dims, bits, words = slices.shape
    top = (1 << bits) - 1
    width = max(1, int(np.abs(query).sum() * top).bit_length())
    total, carry = np.zeros((width, words), np.uint64), np.zeros((width + 1, words), np.uint64)
    term, half, new = np.zeros_like(total), np.zeros_like(total), np.zeros_like(carry)
    for d in np.flatnonzero(query):
        weight = abs(int(query[d]))
        rows = slices[d] if query[d] > 0 else ~slices[d]
        for shift in range(weight.bit_length()):
            if weight >> shift & 1:
                term[:] = 0
                term[shift : shift + bits] = rows
                np.bitwise_xor(total, carry[:-1], out=half)
                np.bitwise_and(total, carry[:-1], out=new[1:])
                np.bitwise_xor(half, term, out=total)
                np.bitwise_and(half, term, out=half)
                np.bitwise_or(new[1:], half, out=new[1:])
                carry, new = new, carry
                carry[0] = 0
    over = np.zeros(words, np.uint64)
    for k in range(width):
        a, b = total[k].copy(), carry[k]
        total[k] = a ^ b ^ over
        over = (a & b) | (over & (a ^ b))
    return total, int(np.abs(query[query < 0]).sum()) * top


def top_rows(scores: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Row numbers of the ``k`` highest scores among the candidate bitmap; ties go to the lowest row."""
    sure, open_rows = np.zeros_like(candidates), candidates
    for bitmap in scores[::-1]:
        better = open_rows & bitmap
        if int(np.bitwise_count(sure | better).sum()) > k:
            open_rows = better
        else:
            sure, open_rows = sure | better, open_rows & ~bitmap
    rows = np.flatnonzero(np.unpackbits(sure.view(np.uint8), bitorder="little"))
    ties = np.flatnonzero(np.unpackbits(open_rows.view(np.uint8), bitorder="little"))
    return np.concatenate([rows, ties[: k - len(rows)]])


def searcher(k: int):
    def search(index: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for block in index.to_pylist():
            ids = np.frombuffer(block["ids"], np.int64)
            words = -(-len(ids) // 64)
            every = _packed((np.arange(words * 64) < len(ids)).astype(np.uint8))
            for query_id, vector in zip(queries["id"].to_pylist(), queries["vector"].to_pylist(), strict=True):
                query = np.array(vector, np.int64)
                slices = np.frombuffer(block["slices"], np.uint64).reshape(len(query), block["bits"], words)
                scores, shift = score_slices(slices, query)
                candidates = every.copy()
                for own in range(*np.searchsorted(ids, [query_id, query_id + 1])):
                    candidates[own >> 6] &= ~np.uint64(1 << (own & 63))
                rows = top_rows(scores, candidates, k)
                bits = (scores[:, rows >> 6] >> (rows & 63).astype(np.uint64)) & np.uint64(1)
                value = (bits.astype(np.int64) << np.arange(len(scores))[:, None]).sum(0) - shift + block["low"] * int(query.sum())
                found.append((np.full(len(rows), query_id), ids[rows], value))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    return search


def search_index(index: DataFrame, queries: DataFrame, k: int, query_rows: int = QUERY_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` best rows of the whole index.

    Every query block meets every index block, in one task each. A query is not
    matched with rows of its own id. With fewer than ``k`` rows, all are listed.
    """
    parts = blocks_for(queries.count(), query_rows)
    blocks = index.agg(F.max("block")).first()[0]
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks or 0)))
    left = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    right = queries.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")).withColumn("block", every_block)
    found = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(searcher(k), FOUND_SCHEMA)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 rows with the highest integer inner product for every embedding whose id is divisible by 20.

    Vectors that are null, or hold null or non-finite components, take no part.
    Rows without an id take no part. Ties go to the smaller id.
    """
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    vectors = table.select(F.col("vec_id").cast("long").alias("id"), quantised(F.col("embedding")).alias("vector"))
    vectors = stored(vectors.where("id is not null and vector is not null"), "quantised-vectors")
    index = stored(build_index(vectors), "bit-sliced-index")
    return search_index(index, vectors.where("id % 20 = 0"), 20)
