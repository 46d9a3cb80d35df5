"""Substring dedup: remove passages of words that stand earlier in the corpus.

Every window of 20 words has a Rabin-Karp hash, which rolls from one window to
the next.  Spark counts the windows by hash and finds where each stands first;
the later ones merge into maximal intervals, whose words are removed.  Windows
that provably occur once (see ``repeats``) need not be counted.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nichescope.llm import textcols
from nichescope.llm.repeats import Windows, covered, numbered, ranked_anchors
from nichescope.llm.stages import read_documents, settle


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = textcols.word_spans(data, bounds)
    return textcols.word_hashes(data, starts, ends), first


WORD_WINDOWS = Windows(_words, length=20, gram=6)


def window_hashes(rows: DataFrame, w: Windows) -> DataFrame:
    """h and check (two independent hashes), row and at of the windows whose
    numbers are in ``spans`` of a row."""
    def find(batches):
        for batch in textcols.slices(batches, "text", 2 << 20):
            values, first = w.symbols(*textcols.utf8(batch.column("text")))
            spans = batch.column("spans")
            owner = np.repeat(np.arange(batch.num_rows), pa.compute.list_value_length(spans).to_numpy(zero_copy_only=False))
            flat = spans.flatten()
            a, b = (flat.field(k).to_numpy().astype(np.int64) for k in ("first", "last"))
            size = b - a + 1
            doc = np.repeat(owner, size)
            at = np.repeat(a - (np.cumsum(size) - size), size) + np.arange(size.sum())
            start = first[doc] + at
            h, check = (textcols.mix(textcols.PrefixHash(values, base).spans(start, start + w.length)).view(np.int64)
                        for base in (textcols.WINDOW_BASE, textcols.CHECK_BASE))
            yield pa.RecordBatch.from_arrays(
                [pa.array(h), pa.array(check), batch.column("row").take(pa.array(doc)), pa.array(at.astype(np.int32))],
                ["h", "check", "row", "at"])

    return rows.select("row", "text", "spans").mapInArrow(find, "h long, check long, row long, at int")


def repeated_spans(rows: DataFrame, w: Windows = WORD_WINDOWS) -> DataFrame:
    """row and spans (ranges of window numbers) of all windows that also start
    earlier: in a smaller row, or before in the same one."""
    ranked = ranked_anchors(rows, w)
    # All spans like it but the first are repeats; the first one's windows may
    # stand earlier in a span that goes on differently.
    spans = settle(ranked.where("kinds > 1 or not leads").groupBy("row", "leads")
                   .agg(F.collect_list(F.struct("first", "last")).alias("spans")), "repeated_spans")
    unclear = spans.where("leads").select(F.col("row").alias("of_row"), "spans")
    windows = settle(window_hashes(rows.join(unclear, F.col("row") == F.col("of_row")), w), "window_hashes")
    first = (windows.groupBy("h", "check").agg(F.min(F.struct("row", "at")).alias("lead"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").toDF("h_", "check_", "lead", "n"))
    later = (windows.join(first, (F.col("h") == F.col("h_")) & (F.col("check") == F.col("check_")))
             .where(F.struct("row", "at") != F.col("lead")).groupBy("row")
             .agg(F.collect_list(F.struct(F.col("at").alias("first"), F.col("at").alias("last"))).alias("spans")))
    return (spans.where("not leads").select("row", "spans").union(later)
            .groupBy("row").agg(F.flatten(F.collect_list("spans")).alias("spans")))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, n_words, n_removed and text (the kept words, joined by one blank) of
    every row of ``docs``.

    Null and empty texts have no words.  Where ids repeat or are null, every
    row is a document of its own, in the order of the ids, null last.
    """
    rows = numbered(docs, id_col, text_col)
    spans = settle(repeated_spans(rows), "removed_spans").withColumnRenamed("row", "of_row")

    def cut(batches):
        for batch in textcols.slices(batches, "text", 2 << 20):
            data, bounds = textcols.utf8(batch.column("text"))
            starts, ends, first = textcols.word_spans(data, bounds)
            raw, kept, removed = data.tobytes(), [], []
            for a, b, found in zip(first[:-1].tolist(), first[1:].tolist(), batch.column("spans"), strict=True):
                words = zip(starts[a:b].tolist(), ends[a:b].tolist(), strict=True)
                if found.is_valid:
                    x, y = (found.values.field(k).to_numpy().astype(np.int64) for k in ("first", "last"))
                    gone = covered(x, y, WORD_WINDOWS.length, b - a)
                    removed.append(int(gone.sum()))
                    words = (s for s, g in zip(words, gone.tolist(), strict=True) if not g)
                else:
                    removed.append(0)
                kept.append(b" ".join([raw[s:e] for s, e in words]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(first)), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["id", "n_words", "n_removed", "text"])

    joined = rows.join(spans, F.col("row") == F.col("of_row"), "left").select("id", "text", "spans")
    return joined.mapInArrow(cut, "id long, n_words long, n_removed long, text string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document, and the checksum of what is kept."""
    return remove_repeats(read_documents(spark, data_dir)).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
