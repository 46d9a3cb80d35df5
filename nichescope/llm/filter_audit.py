"""Filter interaction audit: what each filter of a chain removes, in any order.

Filters overlap, so what one removes depends on those before it.  Every
document falls into the cell of the filters it fails, and Spark counts the
cells of each part of the corpus; with five filters a part has at most 32.  A
walk through all subsets of active filters then switches one filter at a time,
in Gray-code order.  Each cell counts the active filters it fails, and the
survivors change only by the cells whose count leaves or reaches zero.  What a
filter removes at any step of any order is the difference of two subsets.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nichescope.llm import textcols
from nichescope.llm.stages import read_documents, settle

#: A: under 200 words.  B: under half of the words distinct.  C: over 2 % capital
#: letters.  D: a symbol.  E: the text of an earlier document.
FILTERS = "ABCDE"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITAL_PERCENT, SYMBOLS = 200, 50, 2, b"#$%&*|"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
#: Numbers that a task makes at a time.
CHUNK_CELLS = 1 << 18


def survivors(cells: np.ndarray) -> np.ndarray:
    """What is left under every subset of active filters.

    ``cells[part, mask, measure]`` counts the documents that fail exactly the
    filters in ``mask``; the result is indexed by part, subset and measure.
    """
    size = cells.shape[1]
    masks, failures = np.arange(size), np.zeros(size, np.int64)
    kept, alive, subset = np.empty_like(cells), cells.sum(axis=1), 0
    kept[:, 0] = alive
    for step in range(1, size):
        switched = step & -step
        subset ^= switched
        fails = masks & switched > 0
        if subset & switched:
            alive = alive - cells[:, fails & (failures == 0)].sum(axis=1)
            failures[fails] += 1
        else:
            failures[fails] -= 1
            alive = alive + cells[:, fails & (failures == 0)].sum(axis=1)
        kept[:, subset] = alive
    return kept


def _reports(filters: str):
    n = len(filters)
    orders = np.array(list(permutations(range(n))))
    after = np.cumsum(1 << orders, axis=1)
    before = after - (1 << orders)
    names = np.array(["".join(filters[i] for i in order) for order in orders])

    def report(batches):
        chunk = max(1, CHUNK_CELLS // orders.size)
        for batch in batches:
            for start in range(0, batch.num_rows, chunk):
                rows = batch.slice(start, chunk)
                cells = np.zeros((rows.num_rows, 1 << n, 3), np.int64)
                found = rows.column("cells")
                part = np.repeat(np.arange(rows.num_rows), np.diff(found.offsets.to_numpy()))
                fields = found.flatten().flatten()
                cells[part, fields[0].to_numpy()] = np.stack([x.to_numpy() for x in fields[1:]], axis=1)
                kept = survivors(cells)
                lost = kept[:, before] - kept[:, after]
                removed = lost[..., 0]
                failing = np.stack([cells[:, np.arange(1 << n) >> i & 1 > 0, 0].sum(axis=1) for i in range(n)], axis=1)
                shapley = np.stack([removed[:, orders == i].sum(axis=1) for i in range(n)], axis=1)
                columns = [kept[:, after, 0], removed, failing[:, orders] - removed, cells[:, 1 << orders, 0],
                           lost[..., 1], lost[..., 2], shapley[:, orders]]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("part").take(pa.array(np.repeat(np.arange(rows.num_rows), orders.size))),
                     pa.array(np.tile(np.repeat(names, n), rows.num_rows)),
                     pa.array(np.tile(np.arange(1, n + 1, dtype=np.int32), rows.num_rows * len(orders))),
                     *(pa.array(c.ravel()) for c in columns)], ["part", "filter_order", "step", *COUNTS])
    return report


def audit(rows: DataFrame, filters: str = FILTERS) -> DataFrame:
    """A row for each part, order of the filters and step, zeros included.

    ``rows`` has a part, ``mask`` (bit i: fails ``filters[i]``), and the flags
    good and toxic for each document.  Counted within the part: documents kept
    after the step, removed by it, redundant (failing its filter, but removed
    before), unique_fails (failing no other filter), good_lost and toxic_lost
    (removed by it), and shapley (what its filter removes, summed over all
    orders).  No rows give no report.
    """
    flag = lambda name: F.count(F.when(F.col(name), 1)).alias(name)
    cells = rows.groupBy("part", "mask").agg(F.count(F.lit(1)).alias("n"), flag("good"), flag("toxic"))
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))
    counts = ", ".join(f"{c} long" for c in COUNTS)
    return parts.mapInArrow(_reports(filters), f"part string, filter_order string, step int, {counts}")


def _failed_by_text(batches):
    """Bits of the filters that look at the text alone."""
    for batch in textcols.slices(batches, "text"):
        data, bounds = textcols.utf8(batch.column("text"))
        starts, ends, first = textcols.word_spans(data, bounds)
        hashes = textcols.word_hashes(data, starts, ends)
        count = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])
        words = np.diff(first)
        distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)])
        fails = [words < MIN_WORDS, 100 * distinct < MIN_DISTINCT_PERCENT * words,
                 100 * count((data >= 65) & (data <= 90)) > MAX_CAPITAL_PERCENT * count(data & 0xC0 != 0x80),
                 count(np.isin(data, list(SYMBOLS))) > 0]
        mask = sum(f.astype(np.int32) << i for i, f in enumerate(fails))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "part", "digest")), pa.array(mask.astype(np.int32))],
                                         ["id", "part", "digest", "mask"])


def failed_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """part, mask, good and toxic of every document, for ``audit``.

    A null text is empty, a null part an empty string.  Of equal texts those
    with the smallest id pass E; a null id counts as the largest.  Documents
    without a label are neither good nor toxic; of several labels any counts.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.coalesce(F.col(f"`{part_col}`").cast("string"), F.lit("")).alias("part"),
                       text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))
    rows = settle(rows.mapInArrow(_failed_by_text, "id long, part string, digest binary, mask int"), "failed_filters")
    # Joined by text and id, so that many copies of a text don't meet in one task.
    first = rows.groupBy("digest").agg(F.min("id").alias("first_id")).withColumnRenamed("digest", "of_digest")
    marks = labels.groupBy(F.col("doc_id").alias("of_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    copy = F.when(F.col("of_digest").isNull(), 1 << FILTERS.index("E")).otherwise(0)
    return (rows.join(first, (F.col("digest") == F.col("of_digest")) & F.col("id").eqNullSafe(F.col("first_id")), "left")
            .join(marks, F.col("id") == F.col("of_id"), "left")
            .select("part", (F.col("mask") + copy).alias("mask"), *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents by source."""
    return audit(failed_filters(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")))
