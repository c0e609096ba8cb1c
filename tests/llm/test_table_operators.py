"""Operators on whole tables against brute force, laws and round trips."""

import gzip
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from samples import ODD_TEXTS

from roadwatch.llm import components, jaccard_join, mixing, sharding, topk_index, warc
from roadwatch.llm.text import SLICE_ROWS


def near_copies(texts, size, percent):
    """Component and number of links of each text, by comparing all pairs."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set()))
    label, links = list(range(len(texts))), Counter()
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                links.update([i, j])
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return {k: (len(s), label[k], links[k]) for k, s in enumerate(sets)}


@pytest.mark.parametrize("frequent", [2, 64])
def test_near_copies_match_brute_force(documents, monkeypatch, frequent):
    monkeypatch.setattr(jaccard_join, "FREQUENT", frequent)
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 16)
    rng = random.Random(2)
    base = [rng.choice("abcdefghijkl") * rng.randint(1, 4) for _ in range(60)]
    texts = list(ODD_TEXTS)
    for _ in range(120):
        words = list(base)
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(60)] = str(rng.random())
        texts.append(" ".join(words))
    rows = jaccard_join.linked(documents(texts), "doc_id", "text", 4, 85).collect()
    assert {r["key"]: (r["n_grams"], r["component"], r["links"]) for r in rows} == near_copies(texts, 4, 85)


def test_one_of_each_keeps_one(documents):
    text = " ".join(f"w{k}" for k in range(50))
    table = documents([text, text + " end", "something else entirely here now", None, None])
    table = table.union(table.where("doc_id = 0"))
    kept = jaccard_join.one_of_each(table, "doc_id", "text", 5, 80)
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3, 4] and kept.columns == table.columns
    assert jaccard_join.one_of_each(table.limit(0), "doc_id", "text", 5, 80).count() == 0


def test_texts_that_share_a_key_stay(documents):
    text = [" ".join(f"{w}{k}" for k in range(50)) for w in "abc"]
    table = documents([*text, text[0] + " end", text[1]]).withColumn("doc_id", F.when(F.col("doc_id") < 4, 1).otherwise(2).cast("long"))
    kept = jaccard_join.one_of_each(table, "doc_id", "text", 5, 80).collect()
    # One of the two versions of the first text stays, and the second text's row with the smaller key.
    assert len(kept) == 3 and {r["text"][:2] for r in kept} == {"a0", "b0", "c0"} and {r["doc_id"] for r in kept} == {1}


def test_full_slices_keep_their_last_set():
    import pyarrow as pa

    _, bounds = jaccard_join.gram_sets(pa.array(["a b c d e"] * SLICE_ROWS), 4)
    assert np.diff(bounds).tolist() == [2] * SLICE_ROWS


def test_components_of_a_path(spark):
    path = spark.range(60).select(F.xxhash64("id").alias("a"), F.xxhash64(F.col("id") + 1).alias("b"))
    found = components.connected(path)
    assert found.count() == 61 and found.select("component").distinct().count() == 1


def test_shards_are_even_and_gapless(documents, scratch_dir):
    table = documents([*ODD_TEXTS[:8], *["text " * (k % 30) for k in range(400)]])
    rows = sharding.sharded(table, "doc_id", "text", 5, f"{scratch_dir}/map").toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(rows) == 408 and sizes.max() - sizes.min() <= rows["size"].max()
    for _, part in rows.groupby("shard"):
        assert sorted(part["position"]) == list(range(len(part)))


def test_rebalancing_moves_little():
    rng = random.Random(1)
    weights = [rng.randint(1, 100) for _ in range(1000)]
    even = sharding.rebalanced([k % 10 for k in range(1000)], weights, 10)
    grown = sharding.rebalanced(even, weights, 11)
    loads = [sum(w for w, s in zip(weights, grown, strict=True) if s == k) for k in range(11)]
    assert max(loads) - min(loads) <= 100
    assert sum(a != b for a, b in zip(even, grown, strict=True)) < 400


def test_mix_reaches_targets(documents):
    rng = random.Random(4)
    texts = ["w " * rng.randint(0, 40) for _ in range(3000)]
    sources = [rng.choice(["a", "b", "b", "c", "c", "c", None]) for _ in texts]
    table = documents(texts, sources)
    rows, plan = mixing.mix_plan(table, "doc_id", "text", "source")
    targets = {r["source"]: r for r in plan.collect()}
    total = sum(r["source_size"] for r in targets.values())
    assert sum(r["target"] for r in targets.values()) == pytest.approx(1.5 * total)
    taken = Counter()
    for r in mixing.mixed_rows(table, "doc_id", "text", "source").collect():
        taken[r["source"]] += len(r["text"].split())
    for source, row in targets.items():
        assert row["target"] <= 2 * row["source_size"]
        assert abs(taken[source] - row["target"]) <= 40


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    values = rng.integers(-9, 9, (300, 7))
    values[50:60] = values[40]  # ties
    rows = [(int(i), [int(x) for x in v]) for i, v in enumerate(values)]
    vectors = spark.createDataFrame(rows, "id long, vector array<long>")
    index = topk_index.build_index(vectors, 64)
    got = topk_index.search_index(index, vectors.where("id % 20 = 0"), 5).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, 300, 20):
        scores = values @ values[q]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert [tuple(r) for r in got] == expected


def test_vectors_with_odd_components(spark):
    rows = [(1, [0.5, -0.01]), (2, None), (3, [1.0, None]), (4, [float("nan"), 0.0]), (5, [float("inf"), 0.0])]
    table = spark.createDataFrame(rows, "id long, v array<float>")
    got = {r["id"]: r["q"] for r in table.select("id", topk_index.quantised(F.col("v")).alias("q")).collect()}
    assert got == {1: [32, -1], 2: None, 3: None, 4: None, 5: None}


def arc(version, bodies):
    """An ARC file made up for the tests."""
    names = "URL IP-address Archive-date Content-type" + (" Result-code Checksum Location Offset Filename" if version == 2 else "") + " Archive-length"
    about = f"{version} 0 Test\n{names}\n"
    out = f"filedesc://t.arc 0.0.0.0 20240102030405 text/plain {len(about)}\n{about}".encode()
    for k, body in enumerate(bodies):
        block = b"HTTP/1.1 200 OK\r\nX-Id: %d\r\n\r\n" % k + body
        out += f"\nhttp://x.org/a b {k} 0.0.0.0 2024010203 text/html{' 200 - - 0 t.arc' if version == 2 else ''} {len(block)}\n".encode() + block
    return out


@pytest.mark.parametrize("version", [1, 2])
def test_archives_round_trip(spark, scratch_dir, version):
    same = b"WARC/1.1\r\n\r\nsame " * 20
    bodies = [b"", same, "größer\n".encode() * 30, same, b"short", b"short"]
    archives = spark.createDataFrame([(bytearray(arc(version, bodies)),)], "content binary")
    records = warc.converted(archives).withColumn("id", F.regexp_extract("http_header", r"X-Id: (\d+)", 1).cast("long"))
    warc.write_warc(warc.with_types(records, "id"), "id", f"{scratch_dir}/warc")
    rows = {int(r["record_key"]): r for r in warc.read_warc(spark, f"{scratch_dir}/warc").collect()}
    assert [rows[k]["warc_type"] for k in range(6)] == ["response"] * 3 + ["revisit"] + ["response"] * 2
    assert rows[3]["refers_to_key"] == "1" and rows[3]["refers_to"] == rows[1]["record_id"] and rows[3]["payload_bytes"] == len(same)
    assert all(bytes(rows[k]["payload"]) == bodies[k] for k in range(6) if k != 3)
    assert rows[0]["target_uri"] == "http://x.org/a b 0"


def test_damaged_payloads_are_found(spark, scratch_dir):
    """An archive made up for the test, whose payload no longer has the digest in its header."""
    block = b"HTTP/1.1 200 OK\r\n\r\ndamaged"
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Target-URI: http://x.org/\r\nWARC-Payload-Digest: sha256:{'0' * 64}\r\nX-Payload-Length: 7\r\nContent-Length: {len(block)}\r\n\r\n"
    with gzip.open(os.path.join(scratch_dir, "a.warc.gz"), "wb") as file:
        file.write(head.encode() + block + b"\r\n\r\n")
    with pytest.raises(Exception, match="damaged payload"):
        warc.read_warc(spark, scratch_dir).collect()
