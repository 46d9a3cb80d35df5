"""Token ids on disk: patched frame-of-reference blocks with an index.

Documents are encoded in the order of their ids.  A segment holds the ids of
some consecutive documents, cut into blocks of 512.  A block stores its
smallest id and the differences to it, packed at a width that most of them
need; the few larger ones follow as exceptions.  An index of block starts gives
access to any span of a segment without decoding the rest.

Layout of a segment, all little-endian: number of ids (u4); for each block its
minimum (u4), its width in bits (u1), its first exception (u4) and its first
byte (u4); then the packed differences; then the exceptions' places within
their blocks (u2) and their differences (u4).
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nichescope.llm import tokens
from nichescope.llm.stages import keyed, read_documents
from nichescope.session import run_folder

DOCUMENT_END = 2
BLOCK = 512
#: Share of a block's differences that its width must hold.
PACKED_SHARE = 0.9
#: A segment ends with the document that brings it to so many ids.
SEGMENT_IDS = 1 << 16

SEGMENTS = "part int, first long, n_ids long, ids array<long>, lengths array<long>, payload binary"


def _to_bits(values: np.ndarray, width: int) -> np.ndarray:
    """(blocks, BLOCK) numbers below 2**width as (blocks, BLOCK * width / 8) bytes."""
    size = 16 if width <= 16 else 32
    raw = values.astype(f"<u{size // 8}").view(np.uint8)
    if width == size:
        return raw
    bits = np.unpackbits(raw, axis=1, bitorder="little").reshape(len(values), BLOCK, size)[:, :, :width]
    return np.packbits(bits.reshape(len(values), -1), axis=1, bitorder="little")


def _from_bits(packed: np.ndarray, width: int) -> np.ndarray:
    size = 16 if width <= 16 else 32
    if width < size:
        bits = np.zeros((len(packed), BLOCK, size), np.uint8)
        bits[:, :, :width] = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(packed), BLOCK, width)
        packed = np.packbits(bits.reshape(len(packed), -1), axis=1, bitorder="little")
    return np.ascontiguousarray(packed).view(f"<u{size // 8}").astype(np.uint32)


def encode_segment(ids: np.ndarray) -> bytes:
    """The ids (unsigned 32-bit, at least one) in the layout above."""
    n_blocks = -(-len(ids) // BLOCK)
    padded = np.full(n_blocks * BLOCK, ids[-1], np.uint32)
    padded[: len(ids)] = ids
    rows = padded.reshape(n_blocks, BLOCK)
    low = rows.min(axis=1)
    delta = rows - low[:, None]
    at = int(np.ceil(PACKED_SHARE * BLOCK)) - 1
    width = np.frexp(np.partition(delta, at, axis=1)[:, at].astype(np.float64))[1].astype(np.uint8)
    block, place = np.nonzero(delta.astype(np.uint64) >> width.astype(np.uint64)[:, None])
    patches = delta[block, place]
    delta[block, place] = 0
    starts = np.concatenate([[0], np.cumsum(width.astype(np.int64) * BLOCK // 8)])
    body = np.zeros(starts[-1], np.uint8)
    for w in np.unique(width[width > 0]).tolist():
        own = np.flatnonzero(width == w)
        body[starts[own][:, None] + np.arange(w * BLOCK // 8)] = _to_bits(delta[own], w)
    first_patch = np.searchsorted(block, np.arange(n_blocks))
    parts = (np.array([len(ids)], "<u4"), low.astype("<u4"), width, first_patch.astype("<u4"), starts[:-1].astype("<u4"),
             body, place.astype("<u2"), patches.astype("<u4"))
    return b"".join(x.tobytes() for x in parts)


def decode_segment(payload: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` to ``stop``; only their blocks are unpacked."""
    n = int(np.frombuffer(payload, "<u4", 1)[0])
    stop = n if stop is None else min(stop, n)
    if start >= stop:
        return np.zeros(0, np.uint32)
    n_blocks = -(-n // BLOCK)
    low, width = np.frombuffer(payload, "<u4", n_blocks, 4), np.frombuffer(payload, np.uint8, n_blocks, 4 + 4 * n_blocks)
    first_patch = np.frombuffer(payload, "<u4", n_blocks, 4 + 5 * n_blocks).astype(np.int64)
    starts = np.frombuffer(payload, "<u4", n_blocks, 4 + 9 * n_blocks).astype(np.int64)
    head = 4 + 13 * n_blocks
    size = int(starts[-1]) + int(width[-1]) * BLOCK // 8
    n_patches = (len(payload) - head - size) // 6
    body = np.frombuffer(payload, np.uint8, size, head)
    a, b = start // BLOCK, -(-stop // BLOCK)
    out = np.zeros((b - a, BLOCK), np.uint32)
    for w in np.unique(width[a:b]).tolist():
        if w:
            own = np.flatnonzero(width[a:b] == w)
            out[own] = _from_bits(body[starts[a + own][:, None] + np.arange(w * BLOCK // 8)], w)
    bounds = np.append(first_patch, n_patches)
    p, q = int(bounds[a]), int(bounds[b])
    place = np.frombuffer(payload, "<u2", q - p, head + size + 2 * p)
    block = np.repeat(np.arange(b - a), np.diff(bounds[a : b + 1]))
    out[block, place] = np.frombuffer(payload, "<u4", q - p, head + size + 2 * n_patches + 4 * p)
    return (out + low[a:b, None]).reshape(-1)[start - a * BLOCK : stop - a * BLOCK]


def write_token_files(docs: DataFrame, path: str, tokenizer_dir: str | None = None, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every document, followed by an end token, and write the segments
    to ``path`` in ascending order of the ids, null first.

    Each file holds one range of ids.  A segment carries the ids and lengths of
    its documents and ``first``, its place among the ids of its file (``part``).
    A null or empty text is one end token; repeated rows are written each.
    """
    tokenizer = os.path.join(tokens.tokenizer_folder(tokenizer_dir), tokens.BYTE_BPE)

    def segments(batches):
        encode, part = tokens.encoder(tokenizer, DOCUMENT_END).encode, TaskContext.get().partitionId()
        first, keys, texts, size = 0, [], [], 0

        def segment():
            joined = np.frombuffer(b"".join(texts), "<u4")
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([first], pa.int64()), pa.array([len(joined)], pa.int64()),
                 pa.array([keys], pa.list_(pa.int64())), pa.array([[len(x) // 4 for x in texts]], pa.list_(pa.int64())),
                 pa.array([encode_segment(joined)], pa.binary())],
                ["part", "first", "n_ids", "ids", "lengths", "payload"])

        for batch in batches:
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                keys.append(key)
                texts.append(encode(text.as_py()))
                size += len(texts[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield segment()
                    first, keys, texts, size = first + size, [], [], 0
        if keys:
            yield segment()

    rows = keyed(docs, id_col, text_col).select(F.col("id").cast("long").alias("id"), "text")
    (rows.repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(segments, SEGMENTS).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """id, start (ids of all documents before it) and tokens (little-endian
    unsigned 32-bit) of every document in the files at ``path``."""
    stored = spark.read.parquet(path)
    # One row for each file.
    sizes = stored.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = sizes.select(F.col("part").alias("of_part"), (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))

    def documents(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                part, first, keys, lengths, payload = (
                    batch.column(c)[row] for c in ("part", "first", "ids", "lengths", "payload"))
                raw = memoryview(decode_segment(payload.as_buffer()).tobytes())
                lengths = np.array(lengths.as_py(), np.int64)
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()] * len(ends), pa.int32()), keys.values, pa.array(first.as_py() + ends - lengths),
                     pa.array([bytes(raw[4 * (b - n) : 4 * b]) for b, n in zip(ends.tolist(), lengths.tolist(), strict=True)], pa.binary())],
                    ["part", "id", "at", "tokens"])

    found = stored.mapInArrow(documents, "part int, id long, at long, tokens binary")
    return (found.join(F.broadcast(before), F.col("part") == F.col("of_part"))
            .select("id", (F.col("before") + F.col("at")).alias("start"), "tokens"))


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and report where each
    document stands, its length and the checksum of its ids."""
    path = run_folder(spark, "token_files")
    write_token_files(read_documents(spark, data_dir), path)
    return read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))
