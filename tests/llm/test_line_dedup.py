"""Boilerplate lines by share of a site's pages, against a plain count."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from nichescope.llm import line_dedup
from tests.llm.conftest import WORDS, prose


def plain_common(pages, max_share, min_pages):
    """The lines of each site above the share of ``pages``: (site, lines)."""
    total, held = Counter(site for site, _ in pages), defaultdict(Counter)
    for site, lines in pages:
        held[site].update({x for x in lines if WORDS.search(x)})
    return {s: {x for x, n in c.items() if n >= min_pages and n > max_share * total[s]} for s, c in held.items()}


def plain_result(rows, max_share, min_pages):
    pages = [(site, (text or "").split("\n")) for text, site in {(text, site) for _, text, site in rows}]
    shared = plain_common(pages, max_share, min_pages)
    own = [(site, [x for x in lines if x in shared[site]]) for site, lines in pages if shared[site]
           and 2 * sum(len(x) for x in lines if x in shared[site]) <= sum(map(len, lines))]
    drops, out = plain_common(own, max_share, min_pages), {}
    for key, text, site in rows:
        lines = None if text is None else [x for x in text.split("\n") if x not in drops.get(site, ())]
        out[key] = (None if text is None else "\n".join(lines), 0 if text is None else text.count("\n") + 1 - len(lines))
    return out


def test_matches_plain_count(odd_docs):
    rows = [(r["doc_id"], r["text"], r["source"]) for r in odd_docs.collect()]
    for share, pages in ((0.05, 3), (0.3, 2), (0.05, 10)):
        got = line_dedup.drop_boilerplate(odd_docs, max_share=share, min_pages=pages)
        got = {r["doc_id"]: (r["text"], r["n_dropped"]) for r in got.select("row.doc_id", "text", "n_dropped").collect()}
        assert got == plain_result(rows, share, pages)
    assert any(n for _, n in plain_result(rows, 0.05, 3).values())


def test_copies_of_a_page_keep_their_content(spark):
    """A third of a site are copies of one page, half of them with an edit."""
    rng = random.Random(4)
    menu, story = "home news about", [prose(rng, 30) for _ in range(6)]
    texts = [[menu, *story]] * 20 + [[menu, *story[:k % 6], f"edit{k} {story[k % 6]}", *story[k % 6 + 1:]] for k in range(20)]
    texts += [[menu, prose(rng, 60), prose(rng, 40)] for _ in range(80)]
    docs = spark.createDataFrame([(i, "\n".join(x), "s") for i, x in enumerate(texts)], "doc_id long, text string, source string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.replace_text(docs).collect()}
    assert got == {i: "\n".join(x[1:]) for i, x in enumerate(texts)}


def test_join_without_broadcast_gives_the_same(odd_docs, monkeypatch):
    want = sorted(line_dedup.replace_text(odd_docs, site_col="source").select("doc_id", "text").collect())
    monkeypatch.setattr(line_dedup, "BROADCAST_CHARS", -1)
    assert sorted(line_dedup.replace_text(odd_docs).select("doc_id", "text").collect()) == want


def test_empty_table_and_columns(no_docs, odd_docs):
    assert line_dedup.replace_text(no_docs).count() == 0
    assert line_dedup.replace_text(odd_docs).columns == odd_docs.columns
