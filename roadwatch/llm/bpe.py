"""Encoding whole texts with a public BPE vocabulary, and decoding them.

White space always separates tokens, so each distinct word is encoded once and
its ids are copied to wherever it stands. A long run without any split point is
encoded as a tree. Its halves are encoded apart, and a growing window around
each join is encoded again until it agrees with both sides.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from roadwatch.llm.text import Texts, Words, give_back_memory, map_texts, texts_of, words_of

# Spark already runs a task on every core; the tokenizer's own threads would only get in their way.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

# Words longer than this are encoded as trees with leaves of LEAF characters.
LONG_WORD = 2048
LEAF = 1024
# Bytes that a task keeps of the ids of distinct words, and as many of word parts, between slices
# of text, and what an entry takes besides its ids.
REMEMBERED = 24_000_000
ENTRY = 160
# Hashes of distinct words in order, where the ids of each begin, how many there are, and all ids.
NO_WORDS = (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32))
# Words of printable ASCII and composed Latin-1 letters, which need no normalising beyond
# lower case, and where the tokenizer splits them.
PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
PLAIN_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
# What ends a part of a word and a word where many plain words are encoded in one go. Plain words hold neither.
PART_END, WORD_END = "\x01", "\x02"
JOINED_PARTS = re.compile(f"({PLAIN_PARTS.pattern.replace('[^', f'[^{WORD_END}')})")


def join_tokens(tokenize, left: list, right: list, text: str) -> list:
    """The tokens of a run from those of its two halves.

    Tokens are (id, length). ``tokenize`` encodes a part of ``text``. BPE tokens
    are right if every neighbouring pair is. So it suffices that the window
    starts with a token of the left half and shares an inner token with the
    right half. The last token of an encoded part may be wrong, since it counts
    as a word's end.
    """
    border = sum(n for _, n in left)
    right_starts = np.concatenate([[0], np.cumsum([n for _, n in right])]) + border
    size = 4
    while True:
        first = max(0, len(left) - size)
        begin = border - sum(n for _, n in left[first:])
        last = min(len(right), size)
        end = int(right_starts[last])
        window = tokenize(text[begin:end])
        if first == 0 or (window[0] == left[first] and len(window) > 1):
            if last == len(right):
                return left[:first] + window
            at = begin
            places = {int(p): k for k, p in enumerate(right_starts[:last])}
            for j, token in enumerate(window[:-1]):
                k = places.get(at)
                if k is not None and right[k] == token and j:
                    return left[:first] + window[:j] + right[k:]
                at += token[1]
        size *= 2


def tokenize_run(tokenize, text: str, leaf: int = LEAF) -> list:
    """(id, length) tokens of one long run without a split point."""
    if len(text) <= leaf:
        return tokenize(text)
    half = len(text) // 2
    return join_tokens(tokenize, tokenize_run(tokenize, text[:half], leaf), tokenize_run(tokenize, text[half:], leaf), text)


def packed(encoding) -> bytes:
    return array("I", encoding.ids).tobytes()


class Vocabulary:
    """A tokenizer with a memory of encoded words."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.memory: dict[int, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.held = 0
        self.coded = NO_WORDS
        self.model = Tokenizer(self.tokenizer.model)
        # The model spells bytes beyond ASCII as characters: those of Latin-1 that print, the others from U+0100 on.
        printing = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in printing]
        self.letters = {b: chr(b) for b in printing} | {b: chr(256 + k) for k, b in enumerate(rest)}
        size = max(self.tokenizer.get_vocab().values()) + 1
        names = [(self.tokenizer.id_to_token(i) or "").encode() for i in range(size)]
        # First the tokens as they open a text, then with the space that parts them from the one before.
        self.names = pa.array(names + [b" " + n for n in names], pa.large_binary())
        self.size = size

    def forget(self) -> None:
        """Drop what was remembered of earlier texts."""
        self.memory, self.parts, self.held, self.coded = {}, {}, 0, NO_WORDS
        give_back_memory()

    def encode_long(self, word: str) -> bytes:
        if any(s in word for s in self.special):
            return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        model = self.tokenizer.model

        def tokenize(part: str) -> list:
            # The model's own offsets count bytes. Only the last token bears the mark of a word's end.
            tokens = [(t.id, len(t.value)) for t in model.tokenize(part)]
            return [*tokens[:-1], (tokens[-1][0], len(part) - sum(n for _, n in tokens[:-1]))]

        parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(word))
        return np.array([i for part, _ in parts for i, _ in tokenize_run(tokenize, part)], "<u4").tobytes()

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The packed ids of each word. Plain words are put together from parts that are encoded once."""
        out: list = [None] * len(words)
        split, other = [], []
        for k, word in enumerate(words):
            if len(word) > LONG_WORD:
                out[k] = self.encode_long(word)
            elif PLAIN.fullmatch(word) and not any(s in word for s in self.special):
                split.append((k, PLAIN_PARTS.findall(word.lower())))
            else:
                other.append(k)
        if ENTRY * len(self.parts) > REMEMBERED:
            self.parts = {}
        new = list({part for _, parts in split for part in parts if part not in self.parts})
        spelled = [p if p.isascii() else "".join(self.letters[b] for b in p.encode()) for p in new]
        self.parts.update(zip(new, map(packed, self.model.encode_batch_fast(spelled, add_special_tokens=False)), strict=True))
        for k, parts in split:
            out[k] = b"".join([self.parts[p] for p in parts])
        for k, coded in zip(other, self.tokenizer.encode_batch_fast([words[k] for k in other], add_special_tokens=False), strict=True):
            out[k] = packed(coded)
        return out

    @cached_property
    def joined(self) -> tiktoken.Encoding:
        """The same merges for many plain words in one go; PART_END stands for the mark that the last token of a part bears."""
        letters, ranks = {c: b for b, c in self.letters.items()}, {}
        for name, i in self.tokenizer.get_vocab(with_added_tokens=False).items():
            bare = name.removesuffix("</w>")
            ranks[bytes(letters[c] for c in bare) + PART_END.encode() * (bare != name)] = i
        return tiktoken.Encoding("joined words", pat_str=f"[^{PART_END}{WORD_END}]*{PART_END}|{WORD_END}", mergeable_ranks=ranks, special_tokens={})

    def tokens_of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and how many each word has. Distinct words are remembered until ``forget``."""
        if not len(words.hashes):
            return np.zeros(0, np.int32), np.zeros(0, np.int32)
        coded = pa.array(words.hashes).dictionary_encode().indices.to_numpy()
        first = np.flatnonzero(np.diff(np.maximum.accumulate(coded), prepend=-1))
        hashes = words.hashes[first]
        if sum(part.nbytes for part in self.coded) > REMEMBERED:
            self.coded = NO_WORDS
        known, begin, counts, ids = self.coded
        at = np.searchsorted(known, hashes)
        new = known.take(at, mode="clip") != hashes if len(known) else np.ones(len(hashes), bool)
        if new.any():
            more, each = self.distinct_tokens(words, first[new])
            order = np.argsort(hashes[new])
            added, before = hashes[new][order], at[new][order]
            begin = np.insert(begin, before, (len(ids) + np.cumsum(each) - each)[order])
            counts = np.insert(counts, before, each[order])
            ids = np.concatenate([ids, more])
            self.coded = np.insert(known, before, added), begin, counts, ids
            at += np.searchsorted(added, hashes)
        begin, each = begin[at][coded], counts[at][coded]
        places = np.arange(each.sum()) + np.repeat(begin - np.cumsum(each) + each, each)
        return ids[places], each.astype(np.int32)

    def distinct_tokens(self, words: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some words, one word after the other, and how many each has."""
        starts, ends, data = words.starts[which], words.ends[which], words.texts.data.tobytes()
        spelled = [data[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        odd = np.concatenate([[0], np.cumsum(~plain_bytes(words.texts.data))])
        plain = (odd[ends] == odd[starts]) & (ends - starts <= LONG_WORD)
        for name in self.special:
            if name.encode() in data:
                plain &= [name.encode() not in word for word in spelled]
        end = WORD_END.encode()
        text = b"".join([spelled[k] + end for k in np.flatnonzero(plain)]).decode().lower()
        ids = self.joined.encode_to_numpy(JOINED_PARTS.sub(rf"\1{PART_END}", text), disallowed_special=()).astype(np.int32)
        borders = np.flatnonzero(ids == self.joined.encode_single_token(end))
        others = self.encode_words([spelled[k].decode(errors="replace") for k in np.flatnonzero(~plain)])
        # Where the ids of each word begin, and how many there are; those of plain words come first.
        begin, counts = np.zeros((2, len(which)), np.int64)
        begin[plain] = np.concatenate([[0], borders + 1])[:-1]
        counts[plain] = borders - begin[plain]
        counts[~plain] = [len(c) // 4 for c in others]
        begin[~plain] = len(ids) + np.cumsum(counts[~plain]) - counts[~plain]
        ids = np.concatenate([ids, np.frombuffer(b"".join(others), np.int32)])
        at = np.arange(counts.sum()) + np.repeat(begin - np.cumsum(counts) + counts, counts)
        return ids[at], counts

    def word_ids(self, words: Words) -> pa.Array:
        """The packed ids of each word; each distinct word is encoded once."""
        codes, distinct, first = distinct_values(words.hashes)
        new = [i for i, h in enumerate(distinct) if h not in self.memory]
        if self.held + ENTRY * len(new) > REMEMBERED:
            self.memory, self.held, new = {}, 0, list(range(len(distinct)))
        data = words.texts.data.tobytes()
        places = first[new]
        strings = [data[a:b].decode(errors="replace") for a, b in zip(words.starts[places].tolist(), words.ends[places].tolist(), strict=True)]
        encoded_words = self.encode_words(strings)
        self.held += sum(map(len, encoded_words)) + ENTRY * len(new)
        self.memory.update(zip([distinct[i] for i in new], encoded_words, strict=True))
        return pa.array([self.memory[h] for h in distinct], pa.large_binary()).take(codes)

    def encode(self, column: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Packed ids (little-endian unsigned 32-bit) and their number, per text."""
        words = words_of(texts_of(column))
        ids = regrouped(self.word_ids(words), words.bounds)
        return ids, pc.divide(pc.binary_length(ids), 4).cast(pa.int64())

    def decode(self, column: pa.Array) -> pa.Array:
        """The text of packed ids, as the tokenizer's own decoder gives it."""
        texts = packed_ids(column)
        ids = texts.data.view("<u4").astype(np.int64)
        bounds = texts.offsets // 4
        spaced = np.ones(len(ids), np.int64)
        spaced[bounds[:-1][bounds[:-1] < bounds[1:]]] = 0
        return regrouped(self.names.take(pa.array(ids + spaced * self.size)), bounds)


def plain_bytes(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to characters that plain words are made of."""
    after = np.append(data[1:], np.uint8(0))
    pair = (data == 0xC3) & (after >= 0x80) & (after < 0xC0) & (after != 0x97) & (after != 0xB7)
    out = ((data > 32) & (data < 127)) | pair
    out[1:] |= pair[:-1]
    return out


def packed_ids(column: pa.Array) -> Texts:
    column = pc.fill_null(column, b"").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return Texts(np.ascontiguousarray(data), offsets - offsets[0])


def distinct_values(values: np.ndarray) -> tuple[pa.Array, list[int], np.ndarray]:
    """Codes of the values, the distinct values in order of appearance, and where each first stands."""
    coded = pa.array(values).dictionary_encode()
    codes = coded.indices.to_numpy()
    reached = np.maximum.accumulate(codes) if len(codes) else codes
    return coded.indices, coded.dictionary.to_pylist(), np.flatnonzero(np.diff(reached, prepend=-1))


def regrouped(pieces: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Join consecutive pieces: text i gets pieces bounds[i] to bounds[i + 1]."""
    if isinstance(pieces, pa.ChunkedArray):
        pieces = pieces.combine_chunks()
    offsets = np.frombuffer(pieces.buffers()[1] or bytes(8), np.int64)[pieces.offset :]
    grouped = np.ascontiguousarray(offsets[bounds])
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(grouped), pieces.buffers()[2]])


def vocabulary_size(definition: str) -> int:
    """One more than the largest id, without building the tokenizer."""
    read = json.loads(definition)
    return max([*read["model"]["vocab"].values(), *(token["id"] for token in read.get("added_tokens", []))]) + 1


@lru_cache(maxsize=1)
def vocabulary(definition: str) -> Vocabulary:
    """The worker's copy of the tokenizer; tasks of one worker share its memory."""
    return Vocabulary(definition)


def encoded(df: DataFrame, keep: list[str], text: str, tokenizer_path: str) -> DataFrame:
    """The columns ``keep``, ``n_tokens`` and ``ids`` of every text.

    ``ids`` holds the token ids packed as little-endian unsigned 32-bit
    integers. Null and empty texts have no tokens. Special tokens are not added.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = df.sparkSession.sparkContext.broadcast(file.read())

    def encode(column: pa.Array) -> list[pa.Array]:
        ids, counts = vocabulary(definition.value).encode(column)
        return [counts, ids.cast(pa.binary())]

    fields = [T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())]
    return map_texts(df, keep, text, fields, encode, lambda: vocabulary(definition.value).forget())


def decoded(df: DataFrame, keep: list[str], ids: str, tokenizer_path: str, text: str = "decoded") -> DataFrame:
    """The columns ``keep`` and the text that the packed ids stand for."""
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = df.sparkSession.sparkContext.broadcast(file.read())
    schema = T.StructType([df.schema[c] for c in keep] + [T.StructField(text, T.StringType())])

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                made = vocabulary(definition.value).decode(part.columns[-1])
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], made.cast(pa.binary()).cast(pa.string())], names=schema.names)

    return df.select(*[F.col(f"`{c}`") for c in [*keep, ids]]).mapInArrow(run, schema)


def word_vocabulary(folder: str | None = None) -> str:
    """Path of the word-end BPE vocabulary in ``folder``, by default the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    tokenizer_path = tokenizer_path or word_vocabulary()
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    coded = encoded(docs, ["doc_id"], "text", tokenizer_path).withColumn("ids_sha256", F.sha2("ids", 256))
    texts = decoded(coded, ["doc_id", "n_tokens", "ids_sha256"], "ids", tokenizer_path)
    return texts.select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
