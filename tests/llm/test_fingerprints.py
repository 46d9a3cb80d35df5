"""Edited texts, neighbours and likenesses of Lempel-Ziv fingerprints."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from nichescope.llm import fingerprints
from tests.llm.conftest import odd_rows


def plain_phrases(text):
    seen, begun = [], 0
    for end in range(1, len(text) + 1):
        if text[begun:end] not in seen:
            seen.append(text[begun:end])
            begun = end
    return seen


def test_parse_in_one_go_or_in_two():
    rng = random.Random(6)
    for _ in range(200):
        text = "".join(rng.choice("aab") for _ in range(rng.randrange(80)))
        cut, known = rng.randrange(len(text) + 1), set()
        head = fingerprints.parse(text[:cut], 0, known)
        assert head + fingerprints.parse(text, sum(map(len, head)), known) == plain_phrases(text)


def check(rows, docs):
    got = {r["id"]: r for r in fingerprints.fingerprints(docs).collect()}
    assert len(got) == len(rows)
    ordered = sorted(rows, reverse=True)
    for (key, text), (_, other) in zip(ordered, ordered[1:] + ordered[:1]):
        r, third = got[key], len(text) // 3
        edited = text[: len(text) - third] + other[:third]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r["near_next"] <= 1 and 0 <= r["near_edited"] <= 1
        assert (text == edited) <= (r["near_edited"] == 1 and r["fingerprint"] == r["edited_fingerprint"])
        assert (text == other) <= (r["near_next"] == 1)
    by_text = {}
    assert all(by_text.setdefault(t, got[k]["fingerprint"]) == got[k]["fingerprint"] for k, t in rows)
    return got


def test_documents(spark, odd_docs, no_docs, repeated_docs):
    rows = [(r[0], r[1] or "") for r in odd_rows()]
    got = check(rows, odd_docs)
    # Texts that are no copies of their neighbours.
    apart = [r for r in got.values() if r["n_chars"] > 600 and r["id"] > 100]
    assert all(r["near_edited"] > r["near_next"] for r in apart) and len(apart) > 20
    check(rows[:1], odd_docs.where("doc_id = 1"))
    check(rows[:2], odd_docs.where("doc_id <= 4"))
    assert fingerprints.fingerprints(no_docs).count() == 0
    assert fingerprints.fingerprints(repeated_docs).count() == repeated_docs.count()
    assert fingerprints.fingerprints(repeated_docs).where(F.col("near_next").isNull() | F.col("near_edited").isNull()).count() == 0
