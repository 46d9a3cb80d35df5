"""Periodic runs and collapsed texts against a plain search over all periods."""

from __future__ import annotations

import random

import numpy as np

from nichescope.llm import periodic_runs, textcols
from tests.llm.conftest import WORDS


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)  # the smallest period comes first
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def test_runs_match_plain_search():
    rng = random.Random(2)
    for _ in range(400):
        docs = []
        for _ in range(rng.randrange(1, 5)):
            letters = rng.choice([1, 2, 3, 40])
            some = lambda n: [rng.randrange(letters) for _ in range(rng.randrange(n))]
            root = [rng.randrange(letters) for _ in range(rng.randrange(1, 9))]
            docs.append(some(40) + (root * 9)[: rng.randrange(70)] + some(20))
        first = np.concatenate([[0], np.cumsum([len(d) for d in docs])]).astype(np.int64)
        hashes = textcols.mix(np.array([x for d in docs for x in d], np.uint64) + np.uint64(9))
        want = [(i, *run) for i, d in enumerate(docs) for run in sorted(plain_runs(d), key=lambda r: (r[0], r[2]))]
        assert [tuple(r) for r in periodic_runs.find_runs(hashes, first).tolist()] == want


def test_successor_matches_plain_search():
    rng = np.random.default_rng(3)
    for n in (1, 2, 7, 64, 65, 300):
        values = rng.permutation(n)
        tree = periodic_runs.WaveletTree(values)
        a, b = np.sort(rng.integers(0, n + 1, (2, 200)), axis=0)
        x = rng.integers(0, n + 1, 200)
        want = [min([v for v in values[i:j] if v >= least], default=n) for i, j, least in zip(a, b, x, strict=True)]
        assert tree.successor(a, b, x).tolist() == want


def check(docs, rows):
    got = sorted((r["n_words"], [tuple(x) for x in r["runs"]], r["text"]) for r in docs.collect())
    want = []
    for text in rows:
        words, gone = WORDS.findall(text or ""), set()
        runs = plain_runs(words)
        for start, length, period in runs:
            gone.update(range(start + period, start + length))
        want.append((len(words), runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert got == sorted(want)
    return want


def test_collapsed_texts(spark, odd_docs, repeated_docs, no_docs):
    texts = ["a b c " * 5, "x " * 6, "x " * 5, "la la la la la la du\ndu du du du du end", "é ü é ü é ü é ü", "\n a  b "]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    check(periodic_runs.collapse_runs(table), texts)
    # One document of 12,000 words takes the plain search too long.
    short = odd_docs.where("text is null or length(text) < 10000")
    want = check(periodic_runs.collapse_runs(short), [r["text"] for r in short.collect()])
    assert any(runs for _, runs, _ in want)
    assert periodic_runs.collapse_runs(repeated_docs).count() == repeated_docs.count()
    assert periodic_runs.collapse_runs(no_docs).count() == 0


def test_digests_name_the_run_with_most_periods(spark):
    docs = spark.createDataFrame([(1, "a b a b a b a b a c c c c c c c d"), (2, None)], "doc_id long, text string")
    one, none = periodic_runs.run_digests(docs).orderBy("doc_id").collect()
    assert one[1:6] == (2, 9, 7, 1, 7000)
    assert none[1:6] == (0, None, None, None, None) and none["runs_sha256"] == none["collapsed_sha256"]
