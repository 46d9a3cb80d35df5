"""Packed sequences: complete, gapless, within every capacity, and few."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from nichescope.llm import packing, tokens


def fill(places):
    """sequence -> its (offset, length) pairs, and the numbers dealt by length."""
    bins, numbers = defaultdict(list), defaultdict(list)
    for length, first, last, sequence, each, offset in places:
        for n in range(first, last + 1):
            bins[sequence + (n - first) // each].append((offset + (n - first) % each * length, length))
            numbers[length].append(n)
    return bins, numbers


@pytest.mark.parametrize("capacity", [packing.Capacity(), packing.Capacity(documents=4), packing.Capacity(attention=2_500_000, weights=(1, 0.5, 2))])
def test_best_fit_keeps_every_capacity(capacity):
    rng = random.Random(1)
    counts = Counter(min(1500, int(rng.expovariate(1 / 300)) + 1) for _ in range(5000))
    bins, numbers = fill(packing.best_fit(counts, capacity))
    assert all(sorted(numbers[x]) == list(range(n)) for x, n in counts.items())
    for pieces in bins.values():
        pieces.sort()
        assert [a for a, _ in pieces] == [sum(x for _, x in pieces[:i]) for i in range(len(pieces))]
        assert sum(x for _, x in pieces) <= capacity.tokens and len(pieces) <= capacity.documents
        assert sum(x * x for _, x in pieces) <= capacity.attention
    least = -(-sum(x * n for x, n in counts.items()) // capacity.tokens)
    if capacity == packing.Capacity():
        assert len(bins) <= least + 1


def test_piece_that_never_fits():
    with pytest.raises(ValueError):
        packing.best_fit({3000: 1})


def test_documents_packed_whole(odd_docs, repeated_docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.WORD_BPE))
    for docs in (odd_docs, repeated_docs):
        rows = packing.packed_pieces(docs).collect()
        want = Counter()
        for r in docs.collect():
            ids = [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 0]
            for k in range(0, len(ids), 2048):
                part = np.array(ids[k : k + 2048], "<u4")
                want[(r["doc_id"], k // 2048, k, len(part), part.tobytes())] += 1
        assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], bytes(r["ids"])) for r in rows) == want
        bins = defaultdict(list)
        for r in rows:
            bins[r["sequence_id"]].append((r["offset"], r["length"]))
        for pieces in bins.values():
            pieces.sort()
            assert [a for a, _ in pieces] == [sum(x for _, x in pieces[:i]) for i in range(len(pieces))]
            assert sum(x for _, x in pieces) <= 2048


def test_sequences_keep_the_written_order(spark, tmp_path):
    """Documents written in order, in several part files, with repeated rows."""
    rng = random.Random(9)
    rows = [(i // 2 if i < 40 else i - 20, " ".join(rng.choices(["sun", "rain", "wind"], k=rng.randrange(1, 900)))) for i in range(400)]
    docs = spark.createDataFrame(rows + [(380, "snow " * 9000), (381, None)], "doc_id long, text string")
    docs.repartitionByRange(5, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{tmp_path}/docs")
    written = spark.read.parquet(f"{tmp_path}/docs")
    got = packing.packed_in_order(written, stretch_rows=30).collect()
    piece = lambda r: (r["doc_id"], r["piece"], r["start"], r["length"], bytes(r["ids"]))
    assert Counter(map(piece, got)) == Counter(map(piece, packing.packed_pieces(written).collect()))
    bins = defaultdict(list)
    for r in got:
        bins[r["sequence_id"]].append((r["offset"], r["length"], r["doc_id"]))
    assert sorted(bins) == list(range(len(bins)))
    latest = -1
    for _, pieces in sorted(bins.items()):
        pieces.sort()
        assert [a for a, _, _ in pieces] == [sum(x for _, x, _ in pieces[:i]) for i in range(len(pieces))]
        assert sum(x for _, x, _ in pieces) <= 2048
        # No document comes later than one that is more than a stretch behind it.
        assert min(d for _, _, d in pieces) > latest - 30
        latest = max(latest, *(d for _, _, d in pieces))


def test_order_of_tables_without_files(odd_docs, no_docs):
    assert packing.packed_in_order(no_docs).count() == 0
    assert packing.packed_in_order(odd_docs).count() == packing.packed_pieces(odd_docs).count()


def test_checksums_are_those_of_the_ids(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    places = ["doc_id", "piece", "start", "length", "sequence_id", "offset"]
    want = {tuple(r[c] for c in places): zlib.crc32(r["ids"]) for r in packing.packed_pieces(odd_docs).collect()}
    rows = packing.packed_documents(spark, str(tmp_path)).collect()
    assert {tuple(r[c] for c in places): r["ids_crc32"] for r in rows} == want and len(rows) == len(want)


def test_no_documents(no_docs):
    assert packing.packed_pieces(no_docs).count() == 0


@pytest.mark.parametrize("name", [tokens.WORD_BPE, tokens.BYTE_BPE])
def test_pieces_encode_like_the_whole_text(name, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer, encode = Tokenizer.from_file(path), tokens.PieceEncoder(path, 2).encode
    odd = [" a  b ", "\n\n x\n y \n", "don't we'll  'tis", "á b ́c", "x \t\n y", "İ Σας ß", "a\x1cb\x85c", "99 100 1st"]
    for text in [r["text"] or "" for r in odd_docs.collect()] + odd:
        want = tokenizer.encode(text, add_special_tokens=False).ids + [2]
        assert np.frombuffer(encode(text), "<u4").tolist() == want, text[:80]
