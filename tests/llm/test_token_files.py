"""Segments and files give back exactly the ids written."""

from __future__ import annotations

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nichescope.llm import token_files, tokens
from nichescope.session import run_folder


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 2000), st.sampled_from([0, 1, 255, 50256, 2**31, 2**32 - 1]), st.integers(0, 2**31), st.data())
def test_segment_round_trip(n, top, seed, data):
    rng = np.random.default_rng(seed)
    ids = rng.integers(0, top + 1, n, dtype=np.uint64).astype(np.uint32)
    ids[rng.random(n) < 0.95] //= np.uint32(data.draw(st.sampled_from([1, 7, 4096])))
    payload = token_files.encode_segment(ids)
    assert (token_files.decode_segment(payload) == ids).all()
    a, b = sorted((data.draw(st.integers(0, n)), data.draw(st.integers(0, n + 600))))
    assert (token_files.decode_segment(payload, a, b) == ids[a:b]).all()


def test_small_differences_take_little_room():
    ids = np.random.default_rng(1).integers(40_000, 40_200, 51_200).astype(np.uint32)
    ids[::100] = 7_000_000
    assert len(token_files.encode_segment(ids)) < 1.2 * len(ids)


def test_files_hold_all_documents_in_order(spark, odd_docs, repeated_docs, no_docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.BYTE_BPE))
    for docs in (odd_docs, repeated_docs, no_docs):
        path = run_folder(spark, "test_token_files")
        token_files.write_token_files(docs, path)
        got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r["start"])
        want = sorted(((r["doc_id"], [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 2]) for r in docs.collect()),
                      key=lambda x: (x[0] is not None, x[0], x[1]))
        start = 0
        for r in got:
            assert r["start"] == start
            start += len(r["tokens"]) // 4
        assert [r["id"] for r in got] == [k for k, _ in want]
        assert sorted((r["id"] or -1, np.frombuffer(r["tokens"], "<u4").tolist()) for r in got) == sorted((k or -1, v) for k, v in want)
