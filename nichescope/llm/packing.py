"""Pack tokenised documents into few training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared lengths).  Pieces go, longest first, to the sequence that the piece
leaves with the smallest weighted residual, among those where it fits under
every capacity.

Pieces of one length are interchangeable, so the choice is made for counts of
lengths: at most as many rows as a sequence has tokens, whatever the size of
the corpus.  Spark then deals the pieces of each length to the places found.

Where documents come in training order, they are packed stretch by stretch, so
that the sequences keep that order.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nichescope.llm import tokens
from nichescope.llm.stages import keyed, read_documents, settle

SEQUENCE_TOKENS = 2048
DOCUMENT_END = 0
#: Neighbouring documents that may share sequences when their order is kept.
STRETCH_ROWS = 4096
#: Pieces of one length are numbered in so many parts side by side.
PARTS = 32


@dataclass(frozen=True)
class Capacity:
    """What a sequence holds; the weights say how much an unused share of each
    counts when sequences are compared."""

    tokens: int = SEQUENCE_TOKENS
    documents: int = SEQUENCE_TOKENS
    attention: int = SEQUENCE_TOKENS**2
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)


def best_fit(counts: dict[int, int], capacity: Capacity = Capacity()) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts`` pieces of each length.

    A row (length, first, last, sequence, each, offset) says: of the pieces of
    this length, those numbered first to last go to the sequences from
    ``sequence`` on, ``each`` to a sequence, the first at ``offset``.
    """
    full = np.array([capacity.tokens, capacity.documents, capacity.attention], np.int64)
    weights = np.array(capacity.weights) / full
    # Sequences with the same residual capacities, next to each other: [residuals], first, number.
    residual, first, number = np.zeros((0, 3), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    places, opened = [], 0
    for length in sorted(counts, reverse=True):
        need, left, placed = np.array([length, 1, length * length], np.int64), counts[length], 0
        if (need > full).any():
            raise ValueError(f"a piece of {length} tokens does not fit into an empty sequence")
        while left:
            fits = np.flatnonzero((residual >= need).all(axis=1))
            if len(fits):
                i = fits[np.argmin((((residual[fits] - need) * weights) ** 2).sum(axis=1))]
            else:
                each = int((full // need).min())
                i, n = len(first), -(-left // each)
                residual, first, number = np.vstack([residual, full]), np.append(first, opened), np.append(number, n)
                opened += n
            each = int((residual[i] // need).min())
            whole = min(left // each, int(number[i]))
            start, offset = int(first[i]), int(full[0] - residual[i][0])
            parts = [(whole, each)] if whole else []
            if whole < number[i] and left - whole * each:
                parts.append((1, left - whole * each))
            for n, per in parts:
                places.append((length, placed, placed + n * per - 1, start, per, offset))
                residual = np.vstack([residual, residual[i] - per * need])
                first, number = np.append(first, start), np.append(number, n)
                start, placed, left = start + n, placed + n * per, left - n * per
            first[i], number[i] = start, number[i] - sum(n for n, _ in parts)
            keep = (number > 0) & (residual > 0).all(axis=1)
            residual, first, number = residual[keep], first[keep], number[keep]
    return places


def pack(pieces: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """``pieces`` (any columns, among them ``length`` from 1 to the tokens of a
    sequence, and ``order``, a hash that spreads them) plus sequence_id and
    offset.  ``pieces`` is read three times: pass a written table."""
    spark = pieces.sparkSession
    part = F.pmod("order", F.lit(PARTS))
    sizes = settle(pieces.groupBy("length", part.alias("part")).agg(F.count(F.lit(1)).alias("n")), "piece_lengths")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.createDataFrame(
        best_fit(counts, capacity), "of_length long, first long, last long, sequence long, each long, at long")
    before = sizes.select(
        F.col("length").alias("of_length"), F.col("part").alias("of_part"),
        (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    numbered = (
        pieces.withColumn("part", part)
        .withColumn("rank", F.row_number().over(Window.partitionBy("length", "part").orderBy("order")) - 1)
        # One row for each length and part, and a few places for each length.
        .join(F.broadcast(before), (F.col("length") == F.col("of_length")) & (F.col("part") == F.col("of_part")))
        .drop("of_length", "of_part").withColumn("number", F.col("rank") + F.col("before"))
        .join(F.broadcast(places), (F.col("length") == F.col("of_length")) & F.col("number").between(F.col("first"), F.col("last"))))
    nth = F.col("number") - F.col("first")
    return numbered.select(
        *pieces.columns, (F.col("sequence") + F.floor(nth / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("at") + F.pmod(nth, F.col("each")) * F.col("length")).cast("long").alias("offset"))


def stretches(rows: int = STRETCH_ROWS) -> Column:
    """The stretch of about ``rows`` neighbours in which a row of a written
    table lies; it rises with the number of the part file and the place in it.
    A table that is not read from part files counts as one file."""
    part = F.coalesce(F.regexp_extract(F.input_file_name(), r"part-(\d+)[^/]*$", 1).try_cast("long"), F.lit(0))
    # A large file is read in several blocks; rows are numbered within each.
    block = F.shiftright(F.greatest(F.input_file_block_start(), F.lit(0)), 20)
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return F.shiftleft(part, 40) + F.shiftleft(block, 20) + F.floor(row / rows)


def pack_stretches(pieces: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """Like ``pack``, but only pieces of one ``stretch`` (a column of
    ``pieces``) share sequences, and sequence_id rises with the stretch."""
    def fit(key, table):
        places = best_fit(dict(zip(table["length"].to_pylist(), table["n"].to_pylist(), strict=True)), capacity)
        columns = [pa.array(x, pa.int64()) for x in zip(*places, strict=True)]
        return pa.table([pa.repeat(key[0].as_py(), len(places)), *columns], ["of_stretch", "of_length", "first", "last", "sequence", "each", "at"])

    counts = pieces.groupBy("stretch", "length").agg(F.count(F.lit(1)).alias("n"))
    places = settle(counts.groupBy("stretch").applyInArrow(
        fit, "of_stretch long, of_length long, first long, last long, sequence long, each long, at long"), "stretch_places")
    nth = F.col("number") - F.col("first")
    used = places.groupBy("of_stretch").agg(
        F.max(F.col("sequence") + F.floor((F.col("last") - F.col("first")) / F.col("each")) + 1).alias("n"))
    # Stretches are summed up within each part file, then the files.
    file = F.shiftright("of_stretch", 40)
    files = used.groupBy(file.alias("file")).agg(F.sum("n").alias("n")).select(
        "file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("earlier"))
    before = used.withColumn("file", file).join(files, "file").select(
        F.col("of_stretch").alias("s"),
        (F.col("earlier") + F.sum("n").over(Window.partitionBy("file").orderBy("of_stretch")) - F.col("n")).alias("before"))
    places = places.join(before, F.col("of_stretch") == F.col("s")).drop("s")
    numbered = pieces.withColumn("number", F.row_number().over(Window.partitionBy("stretch", "length").orderBy("order")) - 1)
    return numbered.join(
        places, (F.col("stretch") == F.col("of_stretch")) & (F.col("length") == F.col("of_length"))
        & F.col("number").between(F.col("first"), F.col("last"))).select(
        *pieces.columns, (F.col("before") + F.col("sequence") + F.floor(nth / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("at") + F.pmod(nth, F.col("each")) * F.col("length")).cast("long").alias("offset"))


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                 size: int = SEQUENCE_TOKENS, stretch: Column | None = None) -> DataFrame:
    """id, text_key, stretch (0 if not given), piece (from 0), start, length and
    ids (little-endian unsigned 32-bit) of every document, cut only where it
    exceeds ``size``.

    Each document ends with one end token, so a null or empty text is one piece
    of one token.  Repeated rows give repeated pieces.
    """
    path = os.path.join(tokens.tokenizer_folder(tokenizer_dir), tokens.WORD_BPE)

    def cut(batches):
        encode = tokens.encoder(path, DOCUMENT_END).encode
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                ids = [encode(x) for x in rows.column("text").to_pylist()]
                spans = [(i, k, 4 * k * size) for i, x in enumerate(ids) for k in range(-(-len(x) // (4 * size)))]
                owner = pa.array([i for i, _, _ in spans], pa.int64())
                parts = [ids[i][a : a + 4 * size] for i, _, a in spans]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id").cast(pa.int64()).take(owner), rows.column("text_key").take(owner),
                     rows.column("stretch").take(owner), pa.array([k for _, k, _ in spans], pa.int32()), pa.array([a // 4 for _, _, a in spans], pa.int64()),
                     pa.array([len(x) // 4 for x in parts], pa.int64()), pa.array(parts, pa.binary())],
                    ["id", "text_key", "stretch", "piece", "start", "length", "ids"])

    stretch = F.lit(0) if stretch is None else stretch
    return keyed(docs, id_col, text_col).withColumn("stretch", stretch.cast("long")).mapInArrow(
        cut, "id long, text_key long, stretch long, piece int, start long, length long, ids binary")


def _settled(pieces: DataFrame, content: Column, *more: str) -> DataFrame:
    """Token pieces with ``content`` in place of their ids, written once."""
    return settle(pieces.select(F.col("id").alias("doc_id"), "piece", "start", "length", content,
                                F.xxhash64("id", "piece", "text_key").alias("order"), *more), "token_pieces")


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document with its token ids and its place."""
    return pack(_settled(token_pieces(docs, tokenizer_dir), F.col("ids"))).drop("order")


def packed_in_order(docs: DataFrame, tokenizer_dir: str | None = None, stretch_rows: int = STRETCH_ROWS) -> DataFrame:
    """``packed_pieces`` for a table written in training order: sequence_id
    rises with that order from one stretch of documents to the next."""
    pieces = token_pieces(docs, tokenizer_dir, stretch=stretches(stretch_rows))
    return pack_stretches(_settled(pieces, F.col("ids"), "stretch")).drop("order", "stretch")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens: the places
    and the checksum of each piece's ids."""
    return pack(_settled(token_pieces(read_documents(spark, data_dir)), F.crc32("ids").alias("ids_crc32"))).drop("order")
