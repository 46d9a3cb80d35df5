"""Targets by repeated resharing, exact sums, and a schedule that inverts."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from nichescope.llm import mixing
from tests.llm.conftest import WORDS


def plain_targets(sizes):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, left, free = {}, 1.5 * sum(sizes.values()), set(names)
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] >= 2 * sizes[s]}
        if not over:
            return target | share
        target |= {s: 2 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        free -= over
    return target


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 10, "c": 10}, {"a": 1, "b": 500, "c": 90, "d": 7, None: 44}, {"a": 0, "b": 5}, {"a": 0}])
def test_targets(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(table).collect()}
    assert got == pytest.approx(plain_targets(sizes))


def test_document_shares(odd_docs):
    docs = [(r["doc_id"], r["source"], len(WORDS.findall(r["text"] or ""))) for r in odd_docs.collect()]
    sizes = defaultdict(int)
    for _, source, n in docs:
        sizes[source] += n
    want = plain_targets(sizes)
    plan = mixing.schedule(odd_docs, mixing.count_words(F.col("text"))).select("row.doc_id", "row.source", "size", "source_size", "target", "passes")
    rows, taken = plan.collect(), defaultdict(int)
    assert {(r["doc_id"], r["source"], r["size"]) for r in rows} == set(docs) and len(rows) == len(docs)
    for r in rows:
        own = sum(p["taken"] for p in r["passes"])
        assert own <= 2 * r["size"] and r["source_size"] == sizes[r["source"]]
        assert all(0 <= p["position"] <= 1 for p in r["passes"])
        taken[r["source"]] += own
    assert taken == pytest.approx(want, abs=0.51)
    assert sorted(plan.collect()) == sorted(rows)


def test_mix_takes_whole_documents(odd_docs, no_docs, repeated_docs):
    for docs in (odd_docs, repeated_docs):
        plan = mixing.schedule(docs, mixing.count_words(F.col("text"))).select("row.text", "size", "passes").collect()
        want = Counter(r["text"] for r in plan for p in r["passes"] if 2 * p["taken"] >= r["size"])
        out = mixing.mixed(docs)
        assert out.columns == docs.columns
        assert Counter(r["text"] for r in out.collect()) == want
    assert mixing.mixed(no_docs).count() == 0


def test_due_inverts_the_integral(spark):
    for ramp in (-1.0, -0.5, 0.0, 0.5, 1.0):
        row = spark.range(11).select(mixing.due(F.col("id") / 10, F.lit(ramp)).alias("t"), (F.col("id") / 10).alias("u"))
        for r in row.collect():
            assert ramp * r["t"] ** 2 + (1 - ramp) * r["t"] == pytest.approx(r["u"], abs=1e-9)
