"""TF-IDF terms and the distributed factorisation on a small corpus made up
for the test."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from nichescope.operators.nmf import fit_nmf
from nichescope.plans import topics
from nichescope.settings import Settings

# Review texts made up for the test: two clear themes and a filler word.
DOCS = ([f"screws stripped wall anchors pulled out {i}" for i in range(8)]
        + [f"box arrived damaged corner cracked shipping {i}" for i in range(8)]
        + ["the shelf and the shelf"])


def _docs(spark):
    return spark.createDataFrame([(i, t) for i, t in enumerate(DOCS)], "doc_id bigint, doc_text string")


def test_tfidf_weights(spark):
    settings = Settings(nmf_min_df=2, nmf_max_df=0.6)
    m = topics.tfidf(_docs(spark), settings).toPandas()
    n = len(DOCS)
    # 'the' and 'and' are stop words; numbers occur once (below min_df).
    assert not ({"the", "and", "0"} & set(m["term"]))
    row = m[(m["doc_id"] == 0)]
    assert {"screws", "screws stripped", "anchors pulled"} <= set(row["term"])
    # Weight = tf * (ln((1 + N) / (1 + df)) + 1), then unit length per document.
    idf = {t: math.log((1 + n) / (1 + 8)) + 1 for t in row["term"]}
    raw = np.array([idf[t] for t in row["term"]])
    assert np.allclose(sorted(row["weight"]), sorted(raw / np.linalg.norm(raw)))
    norms = m.groupby("doc_id")["weight"].apply(lambda w: float(np.sqrt((w ** 2).sum())))
    assert np.allclose(norms.to_numpy(), 1.0)


def test_every_frequent_term_is_kept(spark):
    # 1 800 words made up for the test, each in two documents: with the
    # pairs of neighbours, 3 590 terms.
    texts = [" ".join(f"word{i}x{j}" for j in range(180)) for i in range(10)] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, doc_text string")
    matrix = topics.tfidf(docs, Settings(nmf_min_df=2))
    assert matrix.select("term").distinct().count() == 10 * (180 + 179)


def test_nmf_loss_never_increases_and_separates_themes(spark):
    matrix = topics.tfidf(_docs(spark), Settings(nmf_min_df=2, nmf_max_df=0.6))
    w, h, losses = fit_nmf(spark, matrix, 2, 42, inner=5, tol=0.0, max_passes=8)
    assert all(b <= a + 1e-9 for a, b in zip(losses, losses[1:]))
    x = matrix.toPandas().pivot(index="doc_id", columns="term", values="weight").fillna(0.0)
    wp = w.toPandas().set_index("doc_id").loc[x.index].to_numpy()
    hp = h.toPandas().set_index("term").loc[x.columns].to_numpy()
    assert (wp >= 0).all() and (hp >= 0).all()
    assert np.isclose(losses[-1], ((x.to_numpy() - wp @ hp.T) ** 2).sum())
    by_doc = dict(zip(x.index, wp.argmax(axis=1)))
    assert len({by_doc[i] for i in range(8)}) == 1 and len({by_doc[i] for i in range(8, 16)}) == 1
    assert by_doc[0] != by_doc[8]


def test_topic_summary_placeholder_for_tiny_vocabulary(spark):
    docs = spark.createDataFrame([(1, "alpha"), (2, "beta")], "doc_id bigint, doc_text string")
    rows = topics.topic_summary(spark, docs, Settings(nmf_min_df=2)).collect()
    assert len(rows) == 1 and rows[0]["topic"] == -1
