"""The corpus pipeline from raw documents to packed sequences.  All texts are
made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from nichescope.llm import packing, tokens

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, n):
    words = ["".join(rng.choices("etaoinshrdlucm", k=rng.randrange(2, 9))) for _ in range(n)]
    return "\n".join(" ".join(words[i : i + 12]) for i in range(0, n, 12))


def run(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, str(folder))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    good = [(i, f"home news about\n{prose(rng, 60 + 20 * i)}", "en", f"s{i % 3}", None) for i in range(60)]
    copies = [(100 + i, good[i][1], "en", good[i][3], None) for i in range(0, 60, 4)]
    odd = [(200, None, None, None, None), (201, "", "en", "s1", 0), (202, "### $$$", "en", None, 7), (203, "la " * 300, "en", "s2", 900)]
    return good + copies + odd


def test_good_documents_arrive_whole(spark, rows, tmp_path):
    pieces = run(spark, rows, tmp_path).collect()
    ids = {}
    for r in sorted(pieces, key=lambda r: (r["doc_id"], r["sequence_id"], r["offset"])):
        ids.setdefault(r["doc_id"], []).append(r)
    # Neither copies nor junk are left.  Each document is taken once or twice, whole, without the menu.
    assert set(ids) <= set(range(60)) and len(ids) > 40
    encode = tokens.encoder(f"{tokens.tokenizer_folder(None)}/{tokens.WORD_BPE}", packing.DOCUMENT_END).encode
    for doc, own in ids.items():
        want = encode(rows[doc][1].split("\n", 1)[1])
        starts = [r["start"] for r in own]
        assert starts.count(0) in (1, 2) and sum(r["length"] for r in own) == starts.count(0) * len(want) // 4
        assert all(bytes(r["ids"]) == want[4 * r["start"] : 4 * (r["start"] + r["length"])] for r in own)


def test_a_table_given_twice_and_an_empty_one(spark, rows, tmp_path):
    once = {r["doc_id"] for r in run(spark, rows, tmp_path / "once").collect()}
    assert {r["doc_id"] for r in run(spark, rows * 2, tmp_path / "twice").collect()} == once
    assert run(spark, [], tmp_path / "none").count() == 0
