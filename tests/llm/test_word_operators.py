"""Token alignment, spelling variants and the quality classifier against plain versions."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from samples import ODD_TEXTS
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from roadwatch.llm import quality_model, spelling, token_alignment

# Texts with odd spaces, special names, signs beyond ASCII and a character that one tokenizer doesn't give back.
SPACES = ["a\n word", "a\n\n  word  \n x", " x  y", "a　b 　 c", "“hello” “x", "<|endoftext|> <s> x", "a▁b c", "a\x00b", "it's 's", "\x1c a \x1d"]


@pytest.fixture(scope="session")
def tokenizer_files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_alignment(text, a, b, bytes_a, bytes_b):
    """Numbers of tokens, groups and links, the groups, and the id pair of each link, byte by byte."""
    ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
    ends = [np.cumsum([len(names[i].as_py()) for i in side]).tolist() for side, names in zip(ids, (bytes_a, bytes_b), strict=True)]
    spelled = [b"".join(names[i].as_py() for i in side) for side, names in zip(ids, (bytes_a, bytes_b), strict=True)]
    if not text or spelled != [(" " + text).encode()] * 2:
        return (0, 0, 0, 0, ""), []
    owner = [[k for k, end in enumerate(side) for _ in range(end - (side[k - 1] if k else 0))] for side in ends]
    links = sorted(set(zip(*owner, strict=True)))
    groups, start = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append("|".join(",".join(str(i) for i, e in zip(side, at, strict=True) if start < e <= end) for side, at in zip(ids, ends, strict=True)))
        start = end
    return (len(ids[0]), len(ids[1]), len(groups), len(links), ";".join(groups)), [(ids[0][i], ids[1][j]) for i, j in links]


@pytest.mark.parametrize("shared", [0, 40, 1 << 18])
def test_alignments_match_brute_force(documents, tokenizer_files, monkeypatch, shared):
    monkeypatch.setattr(token_alignment, "SHARED_PAIRS", shared)
    texts = [*ODD_TEXTS, *SPACES, "the river the river"]
    a, b = Tokenizer.from_file(tokenizer_files[0]), SentencePieceProcessor(model_file=tokenizer_files[1])
    a.encode_special_tokens = True
    with open(tokenizer_files[0], encoding="utf-8") as one, open(tokenizer_files[1], "rb") as other:
        names = token_alignment.Aligner(one.read(), other.read())
    expected = [plain_alignment(t, a, b, names.bytes_a, names.bytes_b) for t in texts]
    holding = Counter(pair for _, links in expected for pair in set(links))
    most = {}
    for (i, _), n in holding.items():
        most[i] = max(n, most.get(i, 0))
    found = token_alignment.aligned(documents(texts), ["doc_id"], "text", *tokenizer_files)
    counts = {r["row"]: r for r in token_alignment.link_counts(found.withColumn("row", F.col("doc_id")), "row", b.get_piece_size()).collect()}
    for r in found.collect():
        numbers, links = expected[r["doc_id"]]
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["groups"]) == numbers
        assert counts[r["doc_id"]]["count_sum"] == sum(holding[p] for p in links)
        assert counts[r["doc_id"]]["n_best"] == sum(holding[p] == most[p[0]] for p in links)


def test_sparse_products():
    rng = np.random.default_rng(3)
    dense = [rng.random(shape) < 0.3 for shape in ((7, 9), (9, 5))]
    sparse = [token_alignment.Incidence(np.concatenate([[0], np.cumsum(m.sum(1))]), np.nonzero(m)[1], m.shape[1]) for m in dense]
    expected = dense[0].astype(int) @ dense[1].astype(int)
    for right in (sparse[1], sparse[1].transposed().transposed()):
        row, column, value = token_alignment.product(sparse[0], right)
        assert np.array_equal(np.argwhere(expected), np.column_stack([row, column])) and np.array_equal(value, expected[row, column])


def one_edit(a, b):
    """Whether one insertion, deletion or replacement turns a into b."""
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    return any((a[:i] + a[i + 1 :] if len(a) == len(b) else a) == b[:i] + b[i + 1 :] for i in range(len(b)))


@pytest.mark.parametrize("block", [3, 240])
def test_variants_match_brute_force(documents, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    rng = random.Random(9)
    words = ["".join(rng.choice("aaéb") for _ in range(rng.randint(4, 9))) for _ in range(400)] + ["aaaaa" + c for c in "bcdefghijk"]
    texts = [" ".join(rng.choice(words).title() for _ in range(300)) + ", x2" for _ in range(12)] + ODD_TEXTS + ["ab" * 4000] * 3
    lowered = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    n = Counter(w for t in lowered for w in re.findall("[a-zÀ-ÿ]+", t) if len(w) >= 5)
    n = {w: k for w, k in n.items() if k >= 3}
    near = {w: [v for v in n if abs(len(v) - len(w)) < 2 and one_edit(v, w)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in form.items() if n[v] >= 2 * n[w]}

    def root(word):
        return root(form[word]) if word in form else word

    expected = {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}
    found = spelling.variants(documents(texts), "text").collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_variants_without_words(documents):
    assert spelling.variants(documents([None, "", "one two"]), "text").count() == 0
    assert spelling.variants(documents(["x"]).limit(0), "text").count() == 0


def test_isotonic_fit():
    """Rising, nearest to the shares by group, and level where the shares fall."""
    centre, height = quality_model.isotonic(np.arange(5.0), np.array([4, 2, 2, 1, 1]), np.array([1, 2, 0, 1, 1]))
    assert height.tolist() == [0.25, 0.5, 1] and centre.tolist() == [0, 1.5, 3.5]


def labelled_texts(documents, texts, labels):
    table = quality_model.with_statistics(documents(texts), ["doc_id"], "text")
    of = F.array(*[F.lit(float(x)) for x in labels])[F.col("doc_id").cast("int")]
    return table.select("*", of.alias("label"), (F.col("doc_id") % 4 + 1).alias("fold"))


def test_quality_scores_on_held_out_texts(documents):
    """Made-up prose against the same prose shouted or with signs on its words."""
    rng = random.Random(2)
    prose = [" ".join(rng.choice(["river", "stone,", "walks", "under", "light."]) for _ in range(rng.randint(20, 90))) for _ in range(400)]
    labels = [k % 3 > 0 for k in range(400)]
    texts = [t if good else rng.choice([t.upper(), t.replace(" ", "#$ ")]) for t, good in zip(prose, labels, strict=True)]
    model = quality_model.fit(labelled_texts(documents, texts[:300], labels))
    rest = [*texts[300:], *ODD_TEXTS]
    scores = {r["doc_id"]: r["score"] for r in quality_model.with_scores(quality_model.with_statistics(documents(rest), ["doc_id"], "text"), ["doc_id"], model).collect()}
    assert len(scores) == len(rest) and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[k] >= 0.5) == labels[300 + k] for k in range(100)]) > 0.97


def test_quality_scores_without_labels(documents):
    model = quality_model.fit(labelled_texts(documents, ["a"], [1]).limit(0))
    table = quality_model.with_statistics(documents(["some text", None]), ["doc_id"], "text")
    assert [r["score"] for r in quality_model.with_scores(table, ["doc_id"], model).collect()] == [0.5, 0.5]


def test_normal_equations_match_one_matrix(documents):
    texts, labels = [f"word{k} " * (k % 7) for k in range(50)], [k % 2 for k in range(50)]
    labelled = labelled_texts(documents, texts, labels).repartition(5)
    model = quality_model.Model(np.zeros(13), np.ones(13), np.zeros((1, 257)), np.zeros(1), np.zeros(1))
    rows = pa.RecordBatch.from_pandas(labelled.toPandas())
    features = model.features(rows)
    expected = features.T @ np.column_stack([features, rows.column("label").to_numpy()])
    assert np.allclose(sum(quality_model.normal_equations(labelled, model).values()), expected)
