"""Grouping the spelling variants of a corpus: words one inserted, deleted or replaced letter apart.

Two words are one edit apart if what they share at the start and at the end
reaches the longer one's length less one. That is tested densely, for all pairs
of a tile of words laid out as a matrix of code points. Words meet in a tile if
they agree outside one of a few stretches of the longer word, since a single
edit lies within one of them. A tile holds a bounded number of words: larger
sets are cut into blocks, and every pair of blocks makes a tile of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.bpe import distinct_values
from roadwatch.llm.store import share_package, stored
from roadwatch.llm.text import range_hashes, runs, slices, texts_of

# Stretches of a word, one of which holds the edit. Words must have at least as many letters.
STRETCHES = 4
# Words in a block; a tile holds the words of one or two blocks.
BLOCK = 240
# Pairs compared at a time.
PAIRS = 1 << 18


def counted_words(column: pa.Array, shortest: int) -> pa.RecordBatch:
    """(word, n) of some texts: runs of at least ``shortest`` letters, in lower case as to A-Z."""
    texts = texts_of(column, lower=True)
    data = texts.data
    # In UTF-8 the letters from U+00C0 to U+00FF are the byte C3 and one more.
    wide = data == 0xC3
    inside = ((data - np.uint8(97)) < 26) | wide
    inside[1:] |= wide[:-1]
    starts, ends = runs(inside, texts.offsets)
    before = np.concatenate([[0], np.cumsum(wide)])
    long = ends - starts - (before[ends] - before[starts]) >= shortest
    starts, ends = starts[long], ends[long]
    codes, _, first = distinct_values(range_hashes(data, starts, ends))
    n = np.bincount(np.asarray(codes), minlength=len(first))
    text = data.tobytes()
    words = [text[i:j].decode() for i, j in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(n, pa.int64())], names=["word", "n"])


def word_counts(df: DataFrame, text: str, shortest: int, least: int) -> DataFrame:
    """(word, n) of the words of ``shortest`` letters that occur ``least`` times in all texts."""
    share_package(df.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch.column(0)):
                yield counted_words(batch.column(0).slice(lo, hi - lo), shortest)

    counts = df.select(F.col(f"`{text}`").cast("string")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def meeting_keys(word: str) -> Column:
    """For both lengths that the longer word of a pair may have, and each stretch: what must agree around it."""
    size = F.length(word)
    keys = []
    for longer in (size, size + 1):
        for k in range(STRETCHES):
            start, end = (F.floor(longer * i / STRETCHES).cast("int") for i in (k, k + 1))
            around = F.xxhash64(longer, F.lit(k), F.substring(word, F.lit(1), start), F.right(F.col(word), longer - end))
            keys.append(F.struct(longer.cast("int").alias("longer"), F.lit(k).alias("stretch"), around.alias("key")))
    return F.array(*keys)


def code_points(words: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The words as rows of code points, padded with zeros at the end and at the start."""
    left = np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    place = np.arange(width) - (width - sizes)[:, None]
    return left, np.where(place >= 0, np.take_along_axis(left, np.maximum(place, 0), 1), 0)


def shared_length(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading columns agree, for each row of ``a`` with each row of ``b``, tile by tile."""
    alive = np.ones((a.shape[0], a.shape[1], b.shape[1]), bool)
    length = np.zeros(alive.shape, np.int32)
    for column in range(a.shape[2]):
        alive &= a[:, :, None, column] == b[:, None, :, column]
        if not alive.any():
            break
        length += alive
    return length


def near_pairs(words: list[str], longer: np.ndarray, stretch: np.ndarray, side: np.ndarray, apart: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the words one edit apart. Tile i has rows bounds[i] to bounds[i + 1].

    A tile of two blocks is marked ``apart``: only words of different sides are compared. A
    pair is found only in the tile of the stretch in which its words first
    differ, so it is found once in each direction.
    """
    sizes, firsts = np.diff(bounds), bounds[:-1]
    lengths = np.fromiter(map(len, words), np.int32, len(words))
    found = [(np.zeros(0, int), np.zeros(0, int))]
    kind = np.ceil(np.log2(sizes)).astype(int) * 64 + np.ceil(np.log2(longer[firsts])).astype(int)
    for k in np.unique(kind):
        room = 1 << int(k // 64)
        tiles = np.flatnonzero(kind == k)
        for part in np.array_split(tiles, len(tiles) * room * room // PAIRS + 1):
            if not len(part):
                continue
            first = firsts[part][:, None]
            real = np.arange(room) < sizes[part][:, None]
            rows = np.where(real, first + np.arange(room), first)
            left, right = code_points([words[i] for i in rows.ravel().tolist()], int(lengths[rows].max()))
            shape = (len(part), room, -1)
            size = lengths[rows]
            top = longer[first][:, :, None]
            shorter = np.minimum(size[:, :, None], size[:, None, :])
            start = np.minimum(shared_length(left.reshape(shape), left.reshape(shape)), shorter)
            end = np.minimum(shared_length(right.reshape(shape)[:, :, ::-1], right.reshape(shape)[:, :, ::-1]), shorter)
            near = (start + end >= top - 1) & (np.maximum(size[:, :, None], size[:, None, :]) == top)
            # The stretch that holds the first place where the words differ.
            near &= ((np.minimum(start, top - 1) + 1) * STRETCHES - 1) // top == stretch[first][:, :, None]
            near &= (side[rows][:, :, None] != side[rows][:, None, :]) | ~apart[first][:, :, None]
            near &= real[:, :, None] & real[:, None, :] & ~np.eye(room, dtype=bool)
            tile, a, b = np.nonzero(near)
            found.append((rows[tile, a], rows[tile, b]))
    one, other = zip(*found, strict=True)
    return np.concatenate(one), np.concatenate(other)


def tile_starts(rows: pa.RecordBatch) -> np.ndarray:
    """First row of each tile; rows of a tile follow one another."""
    new = np.zeros(rows.num_rows, bool)
    new[:1] = True
    for name in ("key", "low", "high"):
        values = rows.column(name).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def compared(rows: pa.RecordBatch) -> pa.RecordBatch:
    """(word, near, near_n) of whole tiles."""
    sizes = np.diff(np.append(tile_starts(rows), rows.num_rows))
    rows = rows.filter(pa.array(np.repeat(sizes > 1, sizes)))
    bounds = np.concatenate([[0], np.cumsum(sizes[sizes > 1])])
    numbers = [rows.column(name).to_numpy() for name in ("longer", "stretch", "side")]
    apart = rows.column("low").to_numpy() != rows.column("high").to_numpy()
    one, other = near_pairs(rows.column("word").to_pylist(), *numbers, apart, bounds)
    word, n = rows.column("word"), rows.column("n")
    return pa.RecordBatch.from_arrays([word.take(pa.array(one)), word.take(pa.array(other)), n.take(pa.array(other))], names=["word", "near", "near_n"])


def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares the sorted tiles of a partition; what a batch has of its last tile waits for the next one."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
        last = int(tile_starts(rows)[-1]) if rows.num_rows else 0
        yield compared(rows.slice(0, last))
        rest = rows.slice(last)
    if rest is not None:
        yield compared(rest)


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for every two distinct words (word, n) one edit apart, in both directions."""
    share_package(words.sparkSession)
    met = words.select("word", "n", F.inline(meeting_keys("word")))
    crowded = stored(met.groupBy("key").count().where(F.col("count") > BLOCK), "crowded-keys")
    blocks = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1)).cast("int")
    cut = met.join(crowded, "key", "left").withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
    other = cut.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    tiles = other.select(
        "key",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        (F.col("block") > F.col("other")).cast("int").alias("side"),
        "longer",
        "stretch",
        "word",
        "n",
    )
    dealt = tiles.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    return dealt.mapInArrow(compare_tiles, "word string, near string, near_n long")


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of forms (word, form) that begins at a word ends.

    Chains must not be circular. Each round doubles how far every word looks, so
    the number of rounds grows with the logarithm of the longest chain.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(reached.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        reached = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return reached


def variants(df: DataFrame, text: str, shortest: int = 5, least: int = 3, dominance: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word of the texts.

    Words are the longest runs of Latin letters with at least ``shortest`` letters
    (4 or more) that occur at least ``least`` times. ``n_near`` counts a word's
    variants one edit away. Its ``form`` is the commonest of them, the first in
    code-point order among equals, if that occurs ``dominance`` times as often
    (2 or more); ``root`` is where following the forms ends. Null and empty texts
    have no words; repeated rows count each time; other columns are not read.
    """
    if shortest < STRETCHES or dominance < 2:
        raise ValueError("words need at least 4 letters, and a form must be at least twice as common")
    words = stored(word_counts(df, text, shortest, least), "words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    common = -F.col("best.col1") >= dominance * F.col("n")
    formed = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.col1")).alias("form_n")
    )
    formed = stored(formed, "word-forms")
    found = formed.join(roots(formed.where("form is not null")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
