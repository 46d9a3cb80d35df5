"""Suffix-array dedup: remove every byte of a long string that occurs twice.

Only spans around anchors that occur more than once (see ``repeats``) can hold
such strings.  The suffixes that start at equal anchors are sorted, and so are
the reversed texts before them.  The comparison that drives the merge sort
finds how far two suffixes agree by binary search over prefix polynomial
hashes, so it takes a logarithmic number of steps.  The final order and extents
are confirmed on the bytes themselves.  Two neighbours in both orders that agree
far enough to both sides share a string of the wanted length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nichescope.llm import textcols
from nichescope.llm.repeats import Windows, covered, numbered, ranked_anchors
from nichescope.llm.stages import read_documents, settle
from nichescope.llm.substring_dedup import window_hashes

BYTE_STRINGS = Windows(lambda data, bounds: (textcols.byte_values(data), bounds), length=200, gram=100, slice_bytes=1 << 20)
#: Different spans around one anchor that one task sorts.  Where there are more,
#: Spark counts their windows by two hashes instead.
GROUP_SPANS = 4000

#: Spans that a task reads before it sorts the complete groups among them.
READ_SPANS = 2000


class Suffixes:
    """Strings in one buffer that are compared by their common extensions, many
    pairs at a time."""

    def __init__(self, strings: list[bytes]):
        self.strings = strings
        self.size = np.array([len(x) for x in strings], np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.text = np.frombuffer(b"".join(strings) + b"\0", np.uint8)
        self.prefix = textcols.PrefixHash(textcols.byte_values(self.text), textcols.WINDOW_BASE)

    def agreement(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How many bytes strings x and y have in common from their start, by
        binary search over their hashes."""
        a, b = self.start[x], self.start[y]
        low, high = np.zeros(len(x), np.int64), np.minimum(self.size[x], self.size[y])
        while (low < high).any():
            n = (low + high + 1) // 2
            same = self.prefix.spans(a, a + n) == self.prefix.spans(b, b + n)
            low, high = np.where(same, n, low), np.where(same, high, n - 1)
        return low

    def compare(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Below, at or above 0 as string x sorts before, with or after y."""
        n = self.agreement(x, y)
        after = self.text[self.start[x] + n].astype(np.int64) - self.text[self.start[y] + n]
        return np.where((n == self.size[x]) | (n == self.size[y]), self.size[x] - self.size[y], after)

    def _merge(self, order: np.ndarray, first: np.ndarray, end: np.ndarray, width: int) -> np.ndarray:
        """Merge neighbouring sorted runs of ``width`` strings.  The place of a
        string is its place in its own run plus the number of strings of the
        other run that go before it."""
        at = np.arange(len(order))
        run = (at - first) // width
        other = np.minimum(first + (run ^ 1) * width, end)
        low, high = other.copy(), np.minimum(other + width, end)
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            # Of equal strings those of the left run go first.
            before = self.compare(order[middle], order[open_]) < run[open_] % 2
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        merged = np.empty_like(order)
        merged[first + run // 2 * 2 * width + (at - first) % width + low - other] = order
        return merged

    def order(self, groups: list[range]) -> tuple[np.ndarray, np.ndarray]:
        """The strings sorted within each group, and what each has in common
        with the one before it (-1 for the first of a group)."""
        sizes = np.array([len(g) for g in groups])
        first = np.repeat([g.start for g in groups], sizes)
        end = np.repeat([g.stop for g in groups], sizes)
        order, width = np.arange(len(first)), 1
        while width < sizes.max():
            order = self._merge(order, first, end, width)
            width *= 2
        common = np.full(len(order), -1)
        inner = np.flatnonzero(np.arange(len(order)) > first)
        common[inner] = self.agreement(order[inner - 1], order[inner])
        return self._confirmed(order, common, groups)

    def _confirmed(self, order: np.ndarray, common: np.ndarray, groups: list[range]) -> tuple[np.ndarray, np.ndarray]:
        """Check the order and the extents on the bytes; where a collision of
        hashes spoilt them, the group is sorted by its bytes."""
        def right(i: int) -> bool:
            n, x, y = int(common[i]), self.strings[order[i - 1]], self.strings[order[i]]
            return n < 0 or (x[:n] == y[:n] and x[n : n + 1] <= y[n : n + 1] and (x[n : n + 1] != y[n : n + 1] or len(x) == len(y) == n))

        for group in groups:
            if not all(map(right, group)):
                own = sorted(group, key=self.strings.__getitem__)
                order[group.start : group.stop] = own
                common[group.start + 1 : group.stop] = [len(commonprefix([self.strings[x], self.strings[y]])) for x, y in pairwise(own)]
        return order, common


def shared_strings(spans: list[bytes], back: np.ndarray, last: np.ndarray, groups: list[range], length: int) -> Iterator[np.ndarray]:
    """For each span the numbers of its windows that another span of its group
    has too.  A span has windows 0 to ``last`` and its anchor at ``back``."""
    by_after, same_after = Suffixes([x[b:] for x, b in zip(spans, back.tolist(), strict=True)]).order(groups)
    by_ahead, same_ahead = Suffixes([x[:b][::-1] for x, b in zip(spans, back.tolist(), strict=True)]).order(groups)
    found = np.zeros((len(spans), int(last.max()) + 1), bool)
    kind_after, kind_ahead = np.zeros(len(spans), np.int64), np.zeros(len(spans), np.int64)
    for d in range(int(back.max()) + 1):
        # Windows that start d bytes before the anchor: equal if both sides are.
        own = np.flatnonzero((back - last <= d) & (d <= back))
        if len(own) > 1:
            kind_after[by_after] = np.cumsum(same_after < length - d)
            kind_ahead[by_ahead] = np.cumsum(same_ahead < d)
            _, kind, n = np.unique(kind_after[own] * len(spans) * 2 + kind_ahead[own], return_inverse=True, return_counts=True)
            twice = own[n[kind] > 1]
            found[twice, back[twice] - d] = True
    return map(np.flatnonzero, found)


def _whole_groups(batches, column: str, least: int) -> Iterator[pa.Table]:
    """Rows sorted by ``column`` in tables of at least ``least`` rows that never
    part equal values."""
    kept: list[pa.RecordBatch] = []
    for batch in (b.slice(i, least) for b in batches for i in range(0, b.num_rows, least)):
        kept.append(batch)
        if sum(b.num_rows for b in kept) >= least:
            table = pa.Table.from_batches(kept)
            values = table.column(column).to_numpy()
            cut = int(np.searchsorted(values, values[-1], "left"))
            if cut:
                yield table.slice(0, cut)
                kept = table.slice(cut).combine_chunks().to_batches()
    if kept:
        yield pa.Table.from_batches(kept)


def _sorted_spans(w: Windows) -> Callable:
    def find(batches):
        for table in _whole_groups(batches, "a", READ_SPANS):
            a = table.column("a").to_numpy()
            cuts = np.flatnonzero(np.concatenate([[True], a[1:] != a[:-1], [True]])).tolist()
            back, last, first = (table.column(c).to_numpy().astype(np.int64) for c in ("back", "size", "first"))
            groups = list(map(range, cuts[:-1], cuts[1:]))
            hits = list(shared_strings(table.column("span").to_pylist(), back, last, groups, w.length))
            n = np.array([len(x) for x in hits])
            at, owner = np.concatenate(hits) + np.repeat(first, n), np.repeat(np.arange(len(a)), n)
            # Neighbouring windows of a span become one range.
            cut = np.flatnonzero((np.diff(at) != 1) | (np.diff(owner) != 0))
            start, stop = (np.concatenate([[0], cut + 1]), np.concatenate([cut, [len(at) - 1]])) if len(at) else (cut, cut)
            yield pa.RecordBatch.from_arrays(
                [table.column("row").combine_chunks().take(pa.array(owner[start])), *(pa.array(at[x].astype(np.int32)) for x in (start, stop))],
                ["row", "first", "last"])
    return find


def _cut_spans(w: Windows) -> Callable:
    """The bytes of each span listed for a document."""
    def find(batches):
        for batch in textcols.slices(batches, "text", w.slice_bytes):
            data, bounds = textcols.utf8(batch.column("text"))
            raw = data.tobytes()
            spans = batch.column("spans")
            flat = spans.flatten()
            owner = np.repeat(np.arange(batch.num_rows), np.diff(spans.offsets.to_numpy()))
            first, last = (flat.field(c).to_numpy().astype(np.int64) for c in ("first", "last"))
            start, end = bounds[owner] + first, bounds[owner] + last + w.length
            yield pa.RecordBatch.from_arrays(
                [flat.field("a"), batch.column("row").take(pa.array(owner)), flat.field("first"),
                 pa.array((last - first).astype(np.int32)), flat.field("back"),
                 pa.array([raw[s:e] for s, e in zip(start.tolist(), end.tolist(), strict=True)], pa.binary())],
                ["a", "row", "first", "size", "back", "span"])
    return find


def repeated_strings(rows: DataFrame, w: Windows = BYTE_STRINGS) -> DataFrame:
    """row and spans (ranges of window numbers) of all strings of ``w.length``
    bytes that also start elsewhere."""
    # A span that occurs twice is repeated as a whole.  One of each kind meets
    # the other kinds around its anchor.
    spans = settle(
        ranked_anchors(rows, w)
        .withColumn("role", F.when((F.col("kinds") > 1) & F.col("leads"), F.when(F.col("kinds") > GROUP_SPANS, "count").otherwise("sort")))
        .where("n > 1 or role is not null")
        .groupBy("row", "role").agg(
            F.collect_list(F.struct("a", "first", "last", "back")).alias("spans"),
            F.collect_list(F.when(F.col("n") > 1, F.struct("first", "last"))).alias("sure")), "repeated_spans")

    def texts(role: str) -> DataFrame:
        own = spans.where(F.col("role") == role).select(F.col("row").alias("of_row"), "spans")
        return rows.join(own, F.col("row") == F.col("of_row")).select("row", "text", "spans")

    single = F.collect_list(F.struct(F.col("at").alias("first"), F.col("at").alias("last"))).alias("spans")
    # Once the spans are cut and written, the shuffled texts can go.
    cut = settle(texts("sort").mapInArrow(_cut_spans(w), "a long, row long, first int, size int, back int, span binary"), "cut_spans")
    found = cut.repartition("a").sortWithinPartitions("a").mapInArrow(_sorted_spans(w), "row long, first int, last int")
    parts = spans.select("row", F.col("sure").alias("spans")).union(
        found.groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("spans")))
    if spans.where("role = 'count'").limit(1).count():
        windows = settle(window_hashes(texts("count"), w), "window_hashes")
        twice = windows.groupBy("h", "check").agg(F.count(F.lit(1)).alias("n")).where("n > 1").toDF("h_", "check_", "n")
        parts = parts.union(windows.join(twice, (F.col("h") == F.col("h_")) & (F.col("check") == F.col("check_")))
                            .groupBy("row").agg(single))
    return parts.groupBy("row").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, n_bytes, removed (start and length of the maximal removed runs) and
    kept (the remaining bytes) of every row of ``docs``.

    Matches never cross documents; a string that repeats within one document
    counts.  Null and empty texts have no bytes.  Where ids repeat or are null,
    every row is a document of its own.
    """
    rows = numbered(docs, id_col, text_col)
    spans = settle(repeated_strings(rows), "removed_spans").withColumnRenamed("row", "of_row")

    def cut(batches):
        for batch in textcols.slices(batches, "text", 2 << 20):
            data, bounds = textcols.utf8(batch.column("text"))
            runs, kept = [], []
            for a, b, found in zip(bounds[:-1].tolist(), bounds[1:].tolist(), batch.column("spans"), strict=True):
                own = data[a:b]
                if found.is_valid and len(found.values):
                    x, y = (found.values.field(k).to_numpy().astype(np.int64) for k in ("first", "last"))
                    gone = covered(x, y, BYTE_STRINGS.length, b - a)
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]]).astype(np.int8)))
                    runs.append([{"start": s, "length": e - s} for s, e in edges.reshape(-1, 2).tolist()])
                    own = own[~gone]
                else:
                    runs.append([])
                kept.append(own.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(bounds)),
                 pa.array(runs, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))), pa.array(kept, pa.binary())],
                ["id", "n_bytes", "removed", "kept"])

    joined = rows.join(spans, F.col("row") == F.col("of_row"), "left").select("id", "text", "spans")
    return joined.mapInArrow(cut, "id long, n_bytes long, removed array<struct<start: long, length: long>>, kept binary")


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from every document, and the checksum of what is kept."""
    return remove_repeated_strings(read_documents(spark, data_dir)).select(
        F.col("id").alias("doc_id"), "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
