"""Numeric views of Arrow text columns: bytes, word spans and rolling hashes.

All functions work on many documents at once.  Positions are byte positions in
the concatenated UTF-8 data of a batch; ``bounds`` holds the start of each
document and, last, the end of the data.  Hashes are polynomials modulo 2**64,
the same for the same content wherever it stands.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\x0b\x0c\r"
#: Odd multipliers, 5 modulo 8, so that their powers have the longest period.
WORD_BASE, WINDOW_BASE, CHECK_BASE = 0x5851F42D4C957F2D, 0x2545F4914F6CDD1D, 0xD1342543DE82EF95
_SEPARATOR = np.isin(np.arange(256), list(WHITESPACE))
_BYTE_VALUE = np.random.default_rng(20240117).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_VALUE = _BYTE_VALUE.copy()
_LOWER_VALUE[65:91] = _BYTE_VALUE[97:123]


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``max_bytes`` of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = utf8(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1
            stop = max(stop, start + 1)
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the bounds of its rows; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    if pa.types.is_large_string(column.type):
        column = column.cast(pa.string())
    _, ends, data = column.buffers()
    bounds = np.frombuffer(ends, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=16)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    return _powers(base, 1 << max(16, int(n).bit_length()))[:n]


class PrefixHash:
    """Prefix polynomial of a sequence: the hash of any span in constant time."""

    def __init__(self, values: np.ndarray, base: int):
        self.back = powers(pow(base, -1, 1 << 64), len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(base, len(values)), out=self.sums[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.back[start]

    def windows(self, length: int) -> np.ndarray:
        """Of every span of ``length`` values, by its start."""
        n = len(self.sums) - length
        return (self.sums[length:] - self.sums[:n]) * self.back[:n] if n > 0 else np.zeros(0, np.uint64)


def byte_values(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    return (_LOWER_VALUE if fold_case else _BYTE_VALUE)[data]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run without ASCII white space, and for each
    document the number of its first word (last: the number of all words)."""
    inside = np.zeros(len(data) + 1, np.int8)
    inside[:-1] = ~_SEPARATOR[data]
    opens = np.empty(len(data) + 1, bool)
    opens[0] = inside[0]
    opens[1:] = inside[1:] > inside[:-1]
    closes = np.zeros(len(data) + 1, bool)
    closes[1:] = inside[:-1] > inside[1:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[(inside[cuts] == 1) & (inside[cuts - 1] == 1)]
    opens[cuts] = closes[cuts] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    return mix(PrefixHash(byte_values(data, fold_case), WORD_BASE).spans(starts, ends))
