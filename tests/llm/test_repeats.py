"""Removed words and bytes against a plain search over all windows."""

from __future__ import annotations

import random
import tracemalloc
from collections import defaultdict
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from pyspark.sql import functions as F

from nichescope.llm import suffix_dedup, substring_dedup
from tests.llm.conftest import WORDS


def plain_words(rows):
    first, out = {}, {}
    for key, text in sorted(rows, key=lambda r: r[0]):
        words, gone = WORDS.findall(text or ""), set()
        for i in range(len(words) - 19):
            if first.setdefault(tuple(words[i : i + 20]), (key, i)) != (key, i):
                gone.update(range(i, i + 20))
        out[key] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def plain_bytes(rows):
    data, seen, out = {k: (t or "").encode() for k, t in rows}, defaultdict(int), {}
    for x in data.values():
        for i in range(len(x) - 199):
            seen[x[i : i + 200]] += 1
    for key, x in data.items():
        gone = bytearray(len(x) + 1)
        for i in range(len(x) - 199):
            if seen[x[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        runs = [(i, gone.index(0, i) - i) for i in range(len(x)) if gone[i] and not (i and gone[i - 1])]
        out[key] = (len(x), runs, bytes(c for c, g in zip(x, gone) if not g))
    return out


def words_of(docs):
    return {r["id"]: (r["n_words"], r["n_removed"], r["text"]) for r in substring_dedup.remove_repeats(docs).collect()}


def bytes_of(docs):
    return {r["id"]: (r["n_bytes"], [tuple(x) for x in r["removed"]], bytes(r["kept"]))
            for r in suffix_dedup.remove_repeated_strings(docs).collect()}


@pytest.fixture(scope="module")
def passages(spark):
    """Texts cut from few sources at odd places, so that spans of every kind
    meet around an anchor; some repeat with a short period."""
    rng = random.Random(8)
    letters = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    sources = [letters(900) for _ in range(4)] + ["ab cd " * 150, "x" * 500]
    texts = []
    for _ in range(70):
        parts = [letters(rng.randrange(80))]
        for _ in range(rng.randrange(1, 4)):
            s = rng.choice(sources)
            a = rng.randrange(len(s) - 100)
            parts += [s[a : a + rng.choice([199, 200, 201, 150, 260, 400])], letters(rng.randrange(60))]
        texts.append("".join(parts))
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4).cache()


def test_words_match_plain_search(odd_docs, passages):
    for docs in (odd_docs, passages):
        want = plain_words([(r["doc_id"], r["text"]) for r in docs.collect()])
        assert words_of(docs) == want and any(n for _, n, _ in want.values())


def test_bytes_match_plain_search(odd_docs, passages, monkeypatch):
    for docs in (odd_docs, passages):
        want = plain_bytes([(r["doc_id"], r["text"]) for r in docs.collect()])
        assert bytes_of(docs) == want and any(x for _, x, _ in want.values())
    # Crowded anchors take the counting path.
    monkeypatch.setattr(suffix_dedup, "GROUP_SPANS", 3)
    assert bytes_of(passages) == want


def test_repeated_ids_are_documents_of_their_own(repeated_docs, no_docs):
    rows = [(i, r["text"]) for i, r in enumerate(repeated_docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64(F.coalesce("text", F.lit("")))).collect())]
    got = substring_dedup.remove_repeats(repeated_docs).select("n_words", "n_removed", "text").collect()
    assert sorted(map(tuple, got)) == sorted(plain_words(rows).values())
    got = suffix_dedup.remove_repeated_strings(repeated_docs).select("n_bytes", F.octet_length("kept")).collect()
    assert sorted(map(tuple, got)) == sorted((n, len(k)) for n, _, k in plain_bytes(rows).values())
    assert substring_dedup.remove_repeats(no_docs).count() == suffix_dedup.remove_repeated_strings(no_docs).count() == 0


def test_suffixes_sort_like_bytes():
    rng = random.Random(4)
    strings = [bytes(rng.choice(b"ab") for _ in range(rng.randrange(12))) for _ in range(60)]
    order, common = suffix_dedup.Suffixes(strings).order([range(40), range(40, 60)])
    assert [strings[i] for i in order] == sorted(strings[:40]) + sorted(strings[40:])
    assert common[0] == common[40] == -1
    for i, (x, y) in enumerate(pairwise(order[:40]), 1):
        assert common[i] == len(commonprefix([strings[x], strings[y]]))


def test_collisions_of_hashes_are_found_on_the_bytes(monkeypatch):
    monkeypatch.setattr(suffix_dedup.textcols, "byte_values", lambda data: (data & 1).astype(np.uint64) + np.uint64(3))
    strings = [b"cab", b"aab", b"acb", b"b", b"aab", b""]
    order, common = suffix_dedup.Suffixes(strings).order([range(6)])
    assert [strings[i] for i in order] == sorted(strings) and common.tolist() == [-1, 0, 3, 1, 0, 0]


def test_a_sort_stays_small():
    rng = np.random.default_rng(1)
    root = rng.integers(97, 101, 300, dtype=np.uint8)
    spans = []
    for _ in range(6000):
        own = root.copy()
        own[rng.integers(0, 300, 2)] = 120
        spans.append(own.tobytes())
    back, last = np.full(6000, 100), np.full(6000, 100)
    groups = [range(0, 4000), range(4000, 4010), range(4010, 6000)]
    list(suffix_dedup.shared_strings(spans[:10], back[:10], last[:10], [range(10)], 200))
    tracemalloc.start()
    found = list(suffix_dedup.shared_strings(spans, back, last, groups, 200))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150 << 20 and sum(map(len, found)) > 0


def test_a_shared_passage_is_listed_as_ranges(spark):
    rng = random.Random(8)
    ahead, passage, after, other = ("".join(rng.choices("abcdefgh", k=n)) for n in (120, 400, 90, 150))
    rows = spark.createDataFrame([(0, ahead + passage + after), (1, other + passage + ahead)], "row long, text string")
    found = {r["row"]: r["spans"] for r in suffix_dedup.repeated_strings(rows).collect()}
    for row, start in ((0, 120), (1, 150)):
        windows = {i for s in found[row] for i in range(s["first"], s["last"] + 1)}
        assert windows == set(range(start, start + 201)) and len(found[row]) < 20
