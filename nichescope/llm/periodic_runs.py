"""Periodic runs: passages in which a text repeats itself over and over.

A run is a longest possible stretch of words in which every word equals the one
a fixed number of words (the period) later, over at least four periods: menus
written out again and again, looping generated text, pasted table rows.

Internal pattern matching finds the periods.  A text is divided into dyadic
blocks of 1, 2, 4, ... words.  A run whose period is at most the size of a block
and more than half of it contains such a block, and the block occurs again one
period later or earlier.  So each block asks for its nearest occurrence in the
two neighbouring windows of its own size: a range successor query on a wavelet
tree over the suffix array.  Within such a window the occurrences of a block
form an arithmetic progression, whose step is the period; its first member is
enough.  Every period found is extended to both sides as far as it holds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nichescope.llm import textcols
from nichescope.llm.stages import keyed

#: A run has at least so many periods (the blocks find none with fewer) ...
PERIODS = 4
#: ... and at least so many words.
MIN_WORDS = 6

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class _Ones:
    """How many of the first i bits are set, for many i at once."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.cumsum(np.bitwise_count(self.words), dtype=np.int64) - np.bitwise_count(self.words)

    def __call__(self, i: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[i >> 6] + np.bitwise_count(self.words[i >> 6] & below)


class WaveletTree:
    """A sequence of numbers that tells the next larger value within any
    stretch of it in a logarithmic number of steps."""

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        self.levels = []
        for level in reversed(range(self.size.bit_length())):
            bits = (values >> level & 1).astype(bool)
            self.levels.append((level, _Ones(bits), int(len(bits) - bits.sum())))
            values = np.concatenate([values[~bits], values[bits]])

    def successor(self, start: np.ndarray, end: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest value from ``least`` on in each stretch ``start`` to
        ``end``; the length of the sequence if there is none."""
        smaller, a, b = np.zeros(len(start), np.int64), start, end
        for level, ones, zeros in self.levels:
            x, y = ones(a), ones(b)
            high = (least >> level & 1).astype(bool)
            smaller += np.where(high, (b - a) - (y - x), 0)
            a, b = np.where(high, zeros + x, a - x), np.where(high, zeros + y, b - y)
        found = smaller < end - start
        value, rank, a, b = np.zeros(len(start), np.int64), np.where(found, smaller, 0), start, end
        for level, ones, zeros in self.levels:
            x, y = ones(a), ones(b)
            low = (b - a) - (y - x)
            high = rank >= low
            rank = np.where(high, rank - low, rank)
            value |= high.astype(np.int64) << level
            a, b = np.where(high, zeros + x, a - x), np.where(high, zeros + y, b - y)
        return np.where(found, value, self.size)


def recurring_blocks(words: np.ndarray) -> list[np.ndarray]:
    """Numbers of the dyadic blocks, by size 1, 2, 4, ..., in which every word
    occurs again within the size of the block.  Only these can lie in a run of
    a period up to that size."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    gap = np.where(words[order[1:]] == words[order[:-1]], np.diff(order), n + 1)
    near = np.full(n, n + 1)
    near[order[1:]] = gap
    near[order[:-1]] = np.minimum(near[order[:-1]], gap)
    blocks = []
    while len(near):
        blocks.append(np.flatnonzero(near <= 1 << len(blocks)))
        near = np.maximum(near[: len(near) // 2 * 2 : 2], near[1::2])
    while blocks and not len(blocks[-1]):
        blocks.pop()
    return blocks


def _classes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted order of the keys, and for each the place in it where its
    equals begin and end."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    edges = np.flatnonzero(np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1], [True]]))
    size = np.diff(edges)
    first, last = np.empty(len(keys), np.int64), np.empty(len(keys), np.int64)
    first[order], last[order] = np.repeat(edges[:-1], size), np.repeat(edges[1:], size)
    return order, first, last


def periods_of_blocks(words: np.ndarray, blocks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Places p and periods d such that a block at p occurs again at p + d."""
    n = len(words)
    order, first, last = _classes(words)
    stretches = []
    for level, numbers in enumerate(blocks):
        if level:
            # Sorted by 2^level words: by the first half, then by the second.
            half = 1 << level - 1
            second = np.zeros(n, np.int64)
            second[:-half] = first[half:] + 1
            order, first, last = _classes(first * (n + 1) + second)
        at = numbers << level
        at = at[last[at] - first[at] > 1]
        stretches.append((at, first[at], last[at], np.full(len(at), 1 << level)))
    at, start, end, size = (np.concatenate(x) for x in zip(*stretches, strict=True))
    if not len(at):
        return at, at
    tree = WaveletTree(order)
    later = tree.successor(start, end, at + 1)
    earlier = tree.successor(start, end, np.maximum(at - size, 0))
    place = np.concatenate([at, earlier])
    period = np.concatenate([later - at, at - earlier])
    # Shorter periods are found by smaller blocks.
    size = np.concatenate([size, size])
    fits = (period <= size) & (2 * period > size)
    return place[fits], period[fits]


def _agreement(hashes: textcols.PrefixHash, x: np.ndarray, y: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many values from x and from y on are equal, up to ``most``."""
    low, high = np.zeros(len(x), np.int64), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = hashes.spans(x, x + middle) == hashes.spans(y, y + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def find_runs(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """document, start (word number in it), length and period of every run, a
    row each, sorted.  ``first`` has the first word of each document and, last,
    the number of words."""
    none = np.zeros((0, 4), np.int64)
    _, words = np.unique(hashes, return_inverse=True)
    blocks = recurring_blocks(words)
    if not blocks:
        return none
    # Most texts have no such block and end here.  The others stand side by
    # side, with a word of its own after each.
    places = np.concatenate([numbers << level for level, numbers in enumerate(blocks)])
    docs = np.unique(np.searchsorted(first, places, "right") - 1)
    begin, size = first[docs], first[docs + 1] - first[docs]
    start = np.cumsum(size + 1) - size - 1
    own = np.repeat(begin - start, size + 1) + np.arange(int((size + 1).sum()))
    stops = start + size
    own[stops] = 0
    values = words[own]
    values[stops] = len(hashes) + np.arange(len(docs))
    n = len(values)

    # Blocks begin elsewhere now, so there may be none left.
    blocks = recurring_blocks(values)
    place, period = periods_of_blocks(values, blocks) if blocks else (none[:, 0], none[:, 0])
    if not len(place):
        return none
    mixed = textcols.mix(values.astype(np.uint64) + np.uint64(1))
    right = _agreement(textcols.PrefixHash(mixed, textcols.WINDOW_BASE), place, place + period, n - place - period)
    left = _agreement(textcols.PrefixHash(mixed[::-1].copy(), textcols.WINDOW_BASE), n - place, n - place - period, place)
    runs = np.stack([place - left, left + right + period, period], axis=1)
    runs = runs[runs[:, 1] >= np.maximum(MIN_WORDS, PERIODS * runs[:, 2])]
    # Multiples of a period give the same stretch; the smallest counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    fresh = np.ones(len(runs), bool)
    fresh[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[fresh]
    which = np.searchsorted(start, runs[:, 0], "right") - 1
    runs = np.column_stack([docs[which], runs[:, 0] - start[which], runs[:, 1:]])
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _collapsed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each document, joined by one blank."""
    starts, ends = starts[kept], ends[kept]
    count = np.concatenate([[0], np.cumsum(kept)])[first]
    n = len(starts)
    joined = np.ones(n, bool)
    joined[count[1:][np.diff(count) > 0] - 1] = False
    # A word takes the byte behind it along as the blank, unless it is the last.
    edge = np.zeros(len(data) + 2, np.int8)
    edge[starts] += 1
    np.add.at(edge, ends + joined, -1)
    out = np.append(data, np.uint8(32))
    out[ends[joined]] = 32
    out = out[np.cumsum(edge[:-1], dtype=np.int8) > 0]
    offsets = np.concatenate([[0], np.cumsum(ends - starts + joined)])[count].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(count) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(out)])


def _collapse(batches):
    for batch in textcols.slices(batches, "text", 2 << 20):
        data, bounds = textcols.utf8(batch.column("text"))
        starts, ends, first = textcols.word_spans(data, bounds)
        runs = find_runs(textcols.word_hashes(data, starts, ends), first)
        step = np.zeros(len(starts) + 1, np.int32)
        begin = first[runs[:, 0]] + runs[:, 1]
        np.add.at(step, begin + runs[:, 3], 1)
        np.add.at(step, begin + runs[:, 2], -1)
        offsets = np.searchsorted(runs[:, 0], np.arange(batch.num_rows + 1)).astype(np.int32)
        spans = pa.StructArray.from_arrays([pa.array(c.copy()) for c in runs[:, 1:].T], fields=list(RUNS.value_type))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(np.diff(first)), pa.ListArray.from_arrays(pa.array(offsets), spans),
             _collapsed(data, starts, ends, first, np.cumsum(step[:-1]) == 0)],
            ["id", "n_words", "runs", "text"])


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, n_words, runs (start, length and period in words, by start, then
    period) and text of every row of ``docs``: its words, joined by one blank,
    without those that any run repeats after its first period.

    Words are separated by ASCII white space.  Null and empty texts have no
    words and no runs.  Each row is judged alone, so repeated rows and ids give
    a row each.
    """
    rows = keyed(docs, id_col, text_col).select("id", "text")
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_collapse, f"id {id_type}, n_words long, runs array<struct<start: long, length: long, period: long>>, text string")


def run_digests(docs: DataFrame) -> DataFrame:
    """For every document the number of its runs, the one with most periods
    (the first of equals), and checksums of all runs and of the collapsed text."""
    found = collapse_runs(docs).withColumn("best", F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("periods"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
