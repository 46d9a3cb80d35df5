"""Components equal those of all pairs compared by brute force."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

import corpus_pipeline
from nichescope.llm import near_dup
from nichescope.llm.components import components
from tests.llm.conftest import WORDS, prose

_LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def plain_components(rows, min_percent=85):
    sets = {}
    for key, text in rows:
        w = WORDS.findall((text or "").translate(_LOWER))
        sets[key] = {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())
    root = {k: k for k in sets}
    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            if sets[a] and sets[b] and root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= min_percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    return {k: (len(sets[k]), root[k]) for k in keys}


def found(docs):
    return {r["id"]: (r["n_shingles"], r["component"]) for r in near_dup.near_duplicates(docs).collect()}


def test_matches_brute_force(odd_docs):
    assert found(odd_docs) == plain_components([(r["doc_id"], r["text"]) for r in odd_docs.collect()])


def test_chained_copies_in_blocks(spark, monkeypatch):
    """A family of copies with more and more edits, whose ends are not similar."""
    rng = random.Random(3)
    words, texts = prose(rng, 200).split(" "), []
    for k in range(60):
        words[rng.randrange(len(words))] = f"edit{k}"
        texts.append(" ".join(words))
    rng.shuffle(texts)
    rows = list(enumerate(texts + [prose(rng, 100) for _ in range(20)]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = plain_components(rows)
    assert found(docs) == want
    monkeypatch.setattr(near_dup, "BLOCK_SHINGLES", 3000)
    assert found(docs) == want


def test_lower_threshold(spark):
    """Pairs of a similarity between 0.80 and 0.85."""
    rng, texts = random.Random(6), []
    for _ in range(30):
        words = prose(rng, 200).split(" ")
        texts += [" ".join(words), " ".join("edit" if i in (20, 70, 120, 170) else w for i, w in enumerate(words))]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = plain_components(rows, 80)
    assert {c for _, c in want.values()} == set(range(0, 60, 2)) and found(docs) == plain_components(rows) != want
    assert {r["doc_id"] for r in corpus_pipeline.without_near_copies(spark, docs, "").collect()} == set(range(0, 60, 2))


def test_one_row_of_each_group_stays(odd_docs, no_docs, repeated_docs):
    want = plain_components([(r["doc_id"], r["text"]) for r in odd_docs.collect()])
    kept = near_dup.first_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {k for k, (_, c) in want.items() if k == c}
    assert near_dup.first_of_each_group(no_docs).count() == 0
    assert near_dup.near_duplicates(repeated_docs).count() == repeated_docs.count()
    twice = near_dup.first_of_each_group(odd_docs.union(odd_docs))
    assert twice.columns == odd_docs.columns and sorted(r["doc_id"] for r in twice.collect()) == sorted(r["doc_id"] for r in kept.collect())


def test_rows_without_an_id_stay_once_for_each_text(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (None, "c"), (3, "x"), (3, "y")], "doc_id long, text string")
    kept = near_dup.first_of_each_group(docs).collect()
    assert sorted(r["text"] for r in kept if r["doc_id"] is None) == ["a b", "c"] and sum(r["doc_id"] == 3 for r in kept) == 1


def test_near_copies_unlike_the_first_document_of_their_band(spark):
    """2 and 3 agree in 90 % but not with 1; 12 agrees with 11, which is just
    similar enough to 10; 4 and 20 are like no other."""
    rng = np.random.default_rng(2)

    def like(other, share):
        return np.where(np.arange(200) < 200 * share, other, other + 1 + rng.integers(0, 254, 200, dtype=np.uint8))

    one, ten = rng.integers(0, 256, (2, 200), dtype=np.uint8)
    two, eleven = like(one, 0.4), like(ten, 0.55)
    three, twelve = np.append(two[:180], two[180:] + 1), eleven.copy()
    twelve[80:110] += 1
    rows = [(1, 7, one), (2, 7, two), (3, 7, three), (4, 7, like(one, 0)), (10, 8, ten), (11, 8, eleven), (12, 8, twelve), (20, 8, like(ten, 0))]
    docs = spark.createDataFrame([(i, [b], bytearray(s.astype(np.uint8).tobytes())) for i, b, s in rows],
                                 "id long, bands array<long>, signature binary")
    assert {r["id"]: r["root"] for r in near_dup._families(docs).where("id <> root").collect()} == {3: 2, 11: 10, 12: 10}


def test_signature_estimates_similarity():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 2**63, 2000, dtype=np.uint64)
    b = np.concatenate([a[:1500], rng.integers(0, 2**63, 500, dtype=np.uint64)])
    x, y = near_dup.circulant_minhash(np.concatenate([a, b]), np.array([0, 2000]), 1024)
    assert abs((x == y).mean() - 0.6) < 0.06


def test_shingles_ignore_neighbours():
    batch = pa.RecordBatch.from_pydict({"text": ["A b c d e f", None, "a B c d e f", "x"]})
    sets = list(near_dup.shingle_sets(batch))
    assert [len(s) for s in sets] == [2, 0, 2, 1] and (sets[0] == sets[2]).all()


def test_components_of_long_path_and_star(spark):
    edges = [(i, i + 1) for i in range(50)] + [(1000 + i, 1000) for i in range(1, 40)] + [(7, 7), (2001, 2000), (2000, 2001)]
    random.Random(2).shuffle(edges)
    got = {r["id"]: r["root"] for r in components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {i: 0 for i in range(51)} | {1000 + i: 1000 for i in range(40)} | {2000: 2000, 2001: 2000}
