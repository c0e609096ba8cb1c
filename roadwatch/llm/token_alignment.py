"""Alignment of the tokens that two tokenizers cut from the same text.

One tokenizer is a byte-level BPE, the other a piece model with byte fallback.
Which token overlaps which follows from sparse matrices of tokens by bytes: the
product of one with the other's transpose has an entry for every overlapping
pair. Neither tokenizer has a token that runs from a word into a following
space, so a text falls into chunks that are aligned apart, and each distinct
chunk of a slice of texts is aligned once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from roadwatch.llm.bpe import distinct_values, packed_ids, regrouped
from roadwatch.llm.store import stored
from roadwatch.llm.text import map_texts, range_hashes, texts_of

# Most id pairs whose counts every task holds; rarer pairs get theirs through a join.
SHARED_PAIRS = 1 << 18

# How the byte-level vocabulary splits a text before it merges bytes.
WORD_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Bytes that begin no white space in UTF-8: printable ASCII, and leading bytes of letters and signs.
SOLID = np.zeros(256, bool)
SOLID[[*range(0x21, 0x7F), *range(0xC3, 0xE0), *range(0xE4, 0xF5)]] = True


@dataclass
class Incidence:
    """A sparse 0/1 matrix by compressed rows: row i has ones in columns[starts[i]:starts[i + 1]]."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    def row_of_each(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self) -> Incidence:
        order = np.argsort(self.columns, kind="stable")
        starts = np.searchsorted(self.columns[order], np.arange(self.width + 1))
        return Incidence(starts, self.row_of_each()[order], len(self.starts) - 1)


def runs_of(bounds: np.ndarray) -> Incidence:
    """The matrix whose row i has ones in the columns from bounds[i] to bounds[i + 1]."""
    return Incidence(bounds, np.arange(bounds[-1]), int(bounds[-1]))


def product(left: Incidence, right: Incidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of each entry of left · right, in order of row and column.

    Row i of the product is the sum of those rows of ``right`` that row i of
    ``left`` has ones for.
    """
    sizes = np.diff(right.starts)[left.columns]
    firsts = right.starts[left.columns] - np.cumsum(sizes) + sizes
    columns = right.columns[np.arange(sizes.sum()) + np.repeat(firsts, sizes)]
    cells = np.repeat(left.row_of_each(), sizes) * max(right.width, 1) + columns
    if (cells[1:] < cells[:-1]).any():
        cells.sort()
    first = np.flatnonzero(np.diff(cells, prepend=-1))
    values = np.diff(np.append(first, len(cells)))
    return cells[first] // max(right.width, 1), cells[first] % max(right.width, 1), values


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where chunks begin: at a text's start, and at a lone space or the first of a word after a letter."""
    begins = np.zeros(len(data), bool)
    begins[1:-1] = (data[1:-1] == 32) & (data[:-2] != 32) & SOLID[data[2:]]
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(begins)


def byte_letters() -> dict[str, int]:
    """The characters by which a byte-level vocabulary spells bytes: printing Latin-1 as is, the others from U+0100 on."""
    printing = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printing]
    return {chr(b): b for b in printing} | {chr(256 + k): b for k, b in enumerate(rest)}


def spaced(column: pa.Array) -> pa.Array:
    """Every text with a space before it. Null and empty texts, and those that aren't valid UTF-8, become empty."""
    column = column.cast(pa.binary())
    try:
        column.cast(pa.string())
    except pa.ArrowInvalid:
        column = pa.array([t if t is None or t.decode(errors="replace").encode() == t else None for t in column.to_pylist()], pa.binary())
    filled = pc.fill_null(column, b"")
    return pc.if_else(pc.equal(pc.binary_length(filled), 0), b"", pc.binary_join_element_wise(b" ", filled, b"")).cast(pa.string())


def total_before(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


class Aligner:
    """Both tokenizers, the bytes of their tokens, and the alignment of texts between them."""

    def __init__(self, byte_level: str, pieces: bytes):
        definition = json.loads(byte_level)
        letters = byte_letters()
        special = {t["content"] for t in definition["added_tokens"]}
        ranks = {bytes(letters[c] for c in name): i for name, i in definition["model"]["vocab"].items() if name not in special}
        # Special tokens are left out, so their names in a text are plain text.
        self.a = tiktoken.Encoding("byte level", pat_str=WORD_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=pieces)
        self.size_a = max(ranks.values()) + 1
        self.size_b = self.b.get_piece_size()
        if self.size_a * self.size_b >= 1 << 32:
            raise ValueError("the vocabularies are too large to pack a pair of ids in 32 bits")
        names = dict(zip(ranks.values(), ranks, strict=True))
        self.bytes_a = pa.array([names.get(i, b"") for i in range(self.size_a)], pa.large_binary())
        self.bytes_b = pa.array(
            [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(map(self.b.id_to_piece, range(self.size_b)))],
            pa.large_binary(),
        )
        self.lengths_a, self.lengths_b = (pc.binary_length(names).to_numpy() for names in (self.bytes_a, self.bytes_b))
        # An id in decimal with what follows it in a list of groups: a further id, the other side or the next group.
        self.decimals_size = max(self.size_a, self.size_b)
        self.decimals = pa.array([b"%d%c" % (i, end) for end in b",|;" for i in range(self.decimals_size)], pa.large_binary())

    def encoded(self, chunks: list[bytes], plain: int) -> tuple[np.ndarray, list[list[int]]]:
        """Token ids of all chunks by the first tokenizer, and of each one by the second, which adds the leading space itself.

        The first ``plain`` chunks have a lone space before a word and none at their end, so they stay apart when joined.
        """
        texts = [b"".join(chunks[:plain]), *chunks[plain:]]
        a = np.concatenate([np.asarray(self.a.encode_ordinary(t.decode()), np.int64) for t in texts])
        return a, self.b.encode([c[1:].decode() for c in chunks], num_threads=1)

    def align(self, column: pa.Array) -> list[pa.Array]:
        """Per text: n_a, n_b, n_groups, n_links, n_shared, groups, pairs, times."""
        texts = texts_of(spaced(column))
        begins = chunk_starts(texts.data, texts.offsets)
        ends = np.append(begins[1:], len(texts.data))
        codes, _, first = distinct_values(range_hashes(texts.data, begins, ends)) if len(begins) else (begins, [], begins)
        odd = (ends[first] - begins[first] < 2) | (texts.data[ends[first] - 1] == 32)
        odd[~odd] = ~SOLID[texts.data[begins[first[~odd]] + 1]]
        order = np.argsort(odd, kind="stable")
        codes = np.argsort(order)[np.asarray(codes)]
        first = first[order]
        bounds = np.searchsorted(begins, texts.offsets)
        data = texts.data.tobytes()
        chunks = [data[i:j] for i, j in zip(begins[first].tolist(), ends[first].tolist(), strict=True)]
        parts, valid = self.align_chunks(chunks, int((~odd).sum()))

        text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))
        whole = np.bincount(text_of, ~valid[codes], len(texts)) == 0
        codes = codes[whole[text_of]]
        bounds = total_before(np.where(whole, np.diff(bounds), 0))
        sums = [np.diff(total_before(part[codes])[bounds]) for part in parts["numbers"]]
        groups = regrouped(parts["groups"].take(pa.array(codes)), bounds)
        groups = pc.binary_slice(groups.cast(pa.binary()), 0, -1)
        pairs, times, at = self.text_pairs(parts["links"], parts["link_bounds"], codes, bounds)
        return [*[pa.array(s) for s in sums], groups.cast(pa.string()), packed_lists(pairs, at), packed_lists(times, at)]

    def align_chunks(self, chunks: list[bytes], plain: int) -> tuple[dict, np.ndarray]:
        """The alignment of each chunk, and whether the second tokenizer gives back its bytes."""
        a, ids_b = self.encoded(chunks, plain)
        chunk_ends = total_before(np.fromiter(map(len, chunks), np.int64, len(chunks)))
        at_a = np.searchsorted(total_before(self.lengths_a[a]), chunk_ends)
        b = np.fromiter(chain.from_iterable(ids_b), np.int64)
        at_b = total_before(np.fromiter(map(len, ids_b), np.int64, len(ids_b)))
        spelled = regrouped(self.bytes_b.take(pa.array(b)), at_b)
        valid = pc.equal(spelled, pa.array(chunks, pa.large_binary())).to_numpy(zero_copy_only=False)
        if not valid.all():
            # Chunks that don't come back whole count as empty here; their texts are left out.
            a, b = a[np.repeat(valid, np.diff(at_a))], b[np.repeat(valid, np.diff(at_b))]
            at_a, at_b = (total_before(np.where(valid, np.diff(at), 0)) for at in (at_a, at_b))
        ends_a, ends_b = total_before(self.lengths_a[a]), total_before(self.lengths_b[b])
        row, col, _ = product(runs_of(ends_a), runs_of(ends_b).transposed())

        # Groups end where tokens of both end; a group's tokens follow one another.
        common = ends_a[ends_b[np.searchsorted(ends_b, ends_a)] == ends_a]
        groups_a, groups_b = np.searchsorted(ends_a, common), np.searchsorted(ends_b, common)
        in_a, in_b = np.diff(groups_a), np.diff(groups_b)
        group_bounds = np.searchsorted(common, ends_a[at_a])
        link_bounds = np.searchsorted(row, at_a)
        per_chunk = [np.diff(x) for x in (at_a, at_b, group_bounds, link_bounds)]
        # The pairs of a group are the entries of the product of both group matrices. Row sums count them unlisted.
        shared = np.diff(total_before(in_a * in_b)[group_bounds])

        # Each group lists its tokens of a, then those of b.
        named = np.empty(len(a) + len(b), np.int64)
        size = self.decimals_size
        ending_a, ending_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        ending_a[groups_a[1:] - 1], ending_b[groups_b[1:] - 1] = size, 2 * size
        named[np.arange(len(a)) + np.repeat(groups_b[:-1], in_a)] = a + ending_a
        named[np.arange(len(b)) + np.repeat(groups_a[1:], in_b)] = b + ending_b
        listed = regrouped(self.decimals.take(pa.array(named)), at_a + at_b)
        return {"numbers": [*per_chunk, shared], "groups": listed, "links": a[row] * self.size_b + b[col], "link_bounds": link_bounds}, valid

    def text_pairs(self, links: np.ndarray, link_bounds: np.ndarray, codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct id pairs linked in each text, how often each is, and where each text's pairs begin."""
        sizes = np.diff(link_bounds)[codes]
        firsts = link_bounds[codes] - total_before(sizes)[:-1]
        every = links[np.arange(sizes.sum()) + np.repeat(firsts, sizes)]
        text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(total_before(sizes)[bounds]))
        size = self.size_a * self.size_b
        cells = text_of * size + every
        cells.sort()
        first = np.flatnonzero(np.diff(cells, prepend=-1))
        times = np.diff(np.append(first, len(cells)))
        cells = cells[first]
        at = np.searchsorted(cells, np.arange(len(bounds)) * size)
        return (cells % size).astype("<u4"), times.astype("<u4"), at


def packed_lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Slices of ``values`` as binary strings."""
    offsets = pa.py_buffer((bounds * values.itemsize).astype(np.int64))
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


@lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


ALIGNED = [T.StructField(n, T.LongType()) for n in ("n_a", "n_b", "n_groups", "n_links", "n_shared")] + [
    T.StructField("groups", T.StringType()),
    T.StructField("pairs", T.BinaryType()),
    T.StructField("times", T.BinaryType()),
]


def aligned(df: DataFrame, keep: list[str], text: str, byte_level_path: str, pieces_path: str) -> DataFrame:
    """The columns ``keep`` and the alignment of every text, with a space put before it.

    ``n_a`` and ``n_b`` count the tokens of the byte-level and the piece
    tokenizer, ``n_groups`` the groups between places where tokens of both end,
    ``n_links`` the overlapping pairs and ``n_shared`` the pairs within one group.
    ``groups`` reads ``a1,a2|b1;a3|b2,b3``. ``pairs`` packs the distinct linked id
    pairs (id of a times the size of b's vocabulary, plus id of b) and ``times``
    how often each is linked. Null and empty texts, and texts that a tokenizer
    doesn't give back byte by byte, have no tokens.
    """
    with open(byte_level_path, encoding="utf-8") as a, open(pieces_path, "rb") as b:
        files = df.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    return map_texts(df, keep, text, ALIGNED, lambda column: aligner(*files.value).align(column))


def pair_counts(alignments: DataFrame, size_b: int) -> DataFrame:
    """(pair, texts, is_best): how many texts link each id pair, and whether no pair with the same id of a has more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, texts = np.unique(packed_ids(batch.column(0)).data.view("<u4"), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(texts)], names=["pair", "texts"])

    counts = alignments.select("pairs").mapInArrow(count, "pair long, texts long").groupBy("pair").agg(F.sum("texts").alias("texts"))
    counts = stored(counts.withColumn("id_a", F.expr(f"pair div {size_b}")), "pair-counts")
    most = counts.groupBy("id_a").agg(F.max("texts").alias("most"))
    return stored(counts.join(most, "id_a").select("pair", "texts", (F.col("texts") == F.col("most")).alias("is_best")), "ranked-pairs")


def frequent_pairs(counts: DataFrame, most: int) -> DataFrame:
    """The pairs linked in the most texts: all those above a threshold that at most ``most`` pairs pass."""
    level = F.floor(F.log2("texts") * 8).cast("int")
    held, least = 0, None
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        held += row["count"]
        if held > most:
            break
        least = row["level"]
    return counts.where(F.lit(False) if least is None else level >= least)


def link_counts(alignments: DataFrame, row: str, size_b: int) -> DataFrame:
    """(row, count_sum, n_best) of every alignment.

    ``count_sum`` adds up, over a text's links, how many texts link the same id
    pair. ``n_best`` counts the links whose pair no other pair with the same id
    of a exceeds. Every task holds the most frequent pairs; the others are joined.
    """
    counts = pair_counts(alignments, size_b)
    table = frequent_pairs(counts, SHARED_PAIRS).orderBy("pair").toPandas()
    shared = alignments.sparkSession.sparkContext.broadcast(tuple(table[c].to_numpy() for c in ("pair", "texts", "is_best")))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, texts, best = shared.value
        for batch in batches:
            packed = packed_ids(batch.column(1))
            pairs, times = packed.data.view("<u4").astype(np.int64), packed_ids(batch.column(2)).data.view("<u4").astype(np.int64)
            bounds = packed.offsets // 4
            place = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            found = known[place] == pairs if len(known) else np.zeros(len(pairs), bool)
            place, weight = place * found, times * found
            sums = [np.diff(total_before(weight * v[place] if len(known) else weight)[bounds]) for v in (texts, best)]
            rare = np.flatnonzero(~found)
            rows = batch.column(0).take(pa.array(np.searchsorted(bounds, rare, "right") - 1))
            none = pa.nulls(batch.num_rows, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, sums), none, none], names=names)
            empty = pa.nulls(len(rare), pa.int64())
            yield pa.RecordBatch.from_arrays([rows, empty, empty, pa.array(pairs[rare]), pa.array(times[rare])], names=names)

    names = ["row", "count_sum", "n_best", "pair", "times"]
    parts = stored(alignments.select(row, "pairs", "times").mapInArrow(add_up, ", ".join(f"{n} long" for n in names)), "link-counts")
    rare = parts.where("pair is not null").join(counts, "pair")
    joined = rare.select("row", (F.col("times") * F.col("texts")).alias("count_sum"), (F.col("times") * F.col("is_best").cast("long")).alias("n_best"))
    sums = parts.where("pair is null").select("row", "count_sum", "n_best").union(joined)
    return sums.groupBy("row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))


def document_alignments(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers align in every document, and how common its links are.

    One row per document: tokens of both sides, groups, links, links whose id
    pair is the commonest of its first id, the summed number of documents that
    hold each link's pair, and a digest of the groups. Null and empty texts, and
    texts that a tokenizer doesn't give back byte by byte, have zeros and an
    empty digest. Repeated rows count apart. ``folder`` holds the vocabularies; by
    default it is the one that TOKENIZER_DIR names.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    pieces = os.path.join(folder, "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = aligned(docs, ["doc_id"], "text", os.path.join(folder, "byte_bpe_50k.json"), pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = found.select(F.monotonically_increasing_id().alias("row"), "*", digest.alias("groups_sha256")).drop("groups")
    found = stored(found, "alignments")
    counts = link_counts(found, "row", SentencePieceProcessor(model_file=pieces).get_piece_size())
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_shared"]
    return found.drop("pairs", "times").join(counts, "row").select(*columns)
