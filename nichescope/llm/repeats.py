"""Candidates for repeated windows: what substring and suffix dedup share.

Of the short runs (grams) inside a window of fixed length, the one with the
smallest hash is its anchor.  Equal windows have equal anchors at the same
place, and neighbouring windows mostly share theirs, so a text has far fewer
anchors than windows.  An anchor that occurs once in the corpus proves that all
its windows occur once; only the others are looked at window by window.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nichescope.llm import textcols
from nichescope.llm.stages import settle

#: Anchors: a, the anchor's hash; c, the hash of the whole span that its windows
#: cover; first and last, the numbers of its windows in document ``row``; and
#: ``back``, how far before the anchor the first one starts.
ANCHORS = "a long, c long, row long, first int, last int, back int"


@dataclass(frozen=True)
class Windows:
    """Windows of ``length`` symbols with anchors of ``gram`` symbols.
    ``symbols`` turns bytes and bounds of texts into one number for each symbol
    and the number of the first symbol of each text.  A task looks at about
    ``slice_bytes`` of text at a time."""

    symbols: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    length: int
    gram: int
    slice_bytes: int = 2 << 20


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return np.minimum(x[: len(x) - (width - span)], x[width - span :]) if width > span else x


def anchors(values: np.ndarray, first: np.ndarray, w: Windows) -> tuple[np.ndarray, ...]:
    """a, c, document, first, last, back of every anchor in the symbols."""
    n = len(values) - w.length + 1
    sizes = np.diff(first)
    long = np.flatnonzero(sizes >= w.length)
    if n <= 0 or not len(long):
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    grams = textcols.mix(textcols.PrefixHash(values, textcols.WINDOW_BASE).windows(w.gram))
    # The place in the low half makes the first of equal grams the smallest.
    keys = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    place = (_sliding_min(keys, w.length - w.gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    step = np.zeros(len(values) + 1, np.int8)
    step[first[long]] += 1
    step[first[long + 1] - w.length + 1] -= 1
    inside = np.cumsum(step[:n], dtype=np.int8).astype(bool)
    fresh = np.ones(n, bool)
    fresh[1:] = (place[1:] != place[:-1]) | ~inside[:-1]
    starts = np.flatnonzero(fresh & inside)
    ends = np.ones(n, bool)
    ends[:-1] = fresh[1:] | ~inside[1:]
    stops = np.flatnonzero(ends & inside)
    at = place[starts]
    doc = np.searchsorted(first, starts, "right") - 1
    context = textcols.PrefixHash(values, textcols.CHECK_BASE).spans(starts, stops + w.length)
    context = textcols.mix(context + textcols.mix((at - starts).astype(np.uint64) << np.uint64(32) | (stops - starts).astype(np.uint64)))
    return (grams[at].view(np.int64), context.view(np.int64), doc, starts - first[doc], stops - first[doc], at - starts)


def numbered(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """row, id and text (null: empty), where ``row`` identifies the row and
    ascends with the id.  That is the id itself unless ids repeat or are null:
    then every row counts as a document of its own."""
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"),
                       F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
    n, ids = rows.agg(F.count(F.lit(1)), F.count_distinct("id")).first()
    if n == ids:
        return rows.select(F.col("id").alias("row"), "id", "text")
    ordered = rows.repartitionByRange(F.col("id").asc_nulls_last(), F.xxhash64("text")).sortWithinPartitions(
        F.col("id").asc_nulls_last(), F.xxhash64("text"))
    return settle(ordered.select(F.monotonically_increasing_id().alias("row"), "id", "text"), "numbered_documents")


def shared_anchors(rows: DataFrame, w: Windows) -> DataFrame:
    """Anchors that occur more than once."""
    def find(batches):
        for batch in textcols.slices(batches, "text", w.slice_bytes):
            a, c, doc, first, last, back = anchors(*w.symbols(*textcols.utf8(batch.column("text"))), w)
            yield pa.RecordBatch.from_arrays(
                [pa.array(a), pa.array(c), batch.column("row").take(pa.array(doc)),
                 *(pa.array(x.astype(np.int32)) for x in (first, last, back))], ["a", "c", "row", "first", "last", "back"])

    found = rows.select("row", "text").mapInArrow(find, ANCHORS)
    common = found.groupBy("a").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.col("a").alias("common"))
    return settle(found.join(common, F.col("a") == F.col("common")).drop("common"), "shared_anchors")


def ranked_anchors(rows: DataFrame, w: Windows) -> DataFrame:
    """Anchors that occur more than once, with ``n``, how often the same span
    stands around them, ``leads``, whether this is the first of those, and
    ``kinds``, how many different spans the anchor has."""
    found = shared_anchors(rows, w)
    place = F.struct("row", "first")
    same = found.groupBy("a", "c").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("lead"))
    kinds = same.groupBy("a").agg(F.count(F.lit(1)).alias("kinds")).withColumnRenamed("a", "of_a")
    same = same.join(kinds, F.col("a") == F.col("of_a")).select(F.col("a").alias("of_a"), F.col("c").alias("of_c"), "n", "lead", "kinds")
    return (found.join(same, (F.col("a") == F.col("of_a")) & (F.col("c") == F.col("of_c")))
            .withColumn("leads", place == F.col("lead")).drop("of_a", "of_c", "lead"))


def covered(starts: np.ndarray, stops: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` symbols lie in a window whose number is in one of the
    ranges starts to stops (inclusive)."""
    step = np.zeros(n + 1, np.int32)
    np.add.at(step, starts, 1)
    np.add.at(step, stops + length, -1)
    return np.cumsum(step[:n]) > 0
