"""Document fingerprints from Lempel-Ziv phrases.

A document is parsed into the phrases of a growing dictionary: each phrase is
the longest one seen before plus one character.  Texts that would compress well
together share phrases, so the similarity of their phrase sets, estimated by
comparing minimum hashes, stands in for compressing them together.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nichescope.llm import textcols
from nichescope.llm.near_dup import first_place, second_place
from nichescope.llm.stages import keyed, read_documents, settle

#: Minimum hashes in a fingerprint; each is stored as its low byte.
COORDINATES = 64


def parse(text: str, begun: int, known: set[str]) -> list[str]:
    """The phrases of ``text`` from ``begun`` on, which join ``known``; the last
    one may be left open and is not among them.

    Every prefix of a known phrase is known, so the search for the end of a
    phrase can start at the length of the phrase before and go either way.
    """
    phrases, size, end = [], 1, len(text)
    while begun < end:
        size = min(size, end - begun)
        phrase = text[begun : begun + size]
        if phrase in known:
            while phrase in known:
                size += 1
                if begun + size > end:
                    return phrases
                phrase = text[begun : begun + size]
        else:
            while size > 1 and (shorter := phrase[:-1]) not in known:
                phrase = shorter
                size -= 1
        known.add(phrase)
        phrases.append(phrase)
        begun += size
    return phrases


def minima(text: str, begun: int, sizes: list[int]) -> np.ndarray:
    """Minimum hashes of consecutive phrases of these sizes from ``begun`` on."""
    stops = np.cumsum([0, *sizes])
    points = np.frombuffer(text[begun : begun + int(stops[-1])].encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    prefix = textcols.PrefixHash(textcols.mix(points + np.uint64(1)), textcols.WORD_BASE)
    places = first_place(textcols.mix(prefix.spans(stops[:-1], stops[1:])))
    return second_place(places[:, None] - np.arange(COORDINATES, dtype=np.uint32)).min(axis=0)


def fingerprint_pair(text: str, edited: str, common: int) -> list[np.ndarray]:
    """Signatures of two texts that agree in their first ``common`` characters;
    that part is parsed once."""
    known: set[str] = set()
    sizes = list(map(len, parse(text[:common], 0, known)))
    begun, out = sum(sizes), []
    shared = minima(text, 0, sizes) if sizes else None
    for whole in (text, edited):
        new = parse(whole, begun, known)
        rest = list(map(len, new))
        # The last phrase may be one seen before; an empty text is one empty phrase.
        if left := len(whole) - begun - sum(rest):
            rest.append(left)
        own = minima(whole, begun, rest or [0]) if rest or shared is None else shared
        out.append((own if shared is None else np.minimum(own, shared)).astype(np.uint8))
        known.difference_update(new)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of agreeing minima, without those that agree by chance."""
    return max(0.0, float((a == b).mean() * 256 - 1) / 255)


def splice(text: str, other: str) -> str:
    """``text`` with its last third replaced by the start of ``other``."""
    third = len(text) // 3
    return text[: len(text) - third] + other[:third]


RESULT = ("id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")
EDGES = f"{RESULT}, part int, edge string, text string"


def _compare(key: int | None, text: str, other: str) -> tuple[list, np.ndarray]:
    edited = splice(text, other)
    own, changed = fingerprint_pair(text, edited, len(text) - len(text) // 3)
    return [key, len(text), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(), own.tobytes().hex(),
            changed.tobytes().hex(), likeness(own, changed), None], own


def _batch(rows: list[list], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)


_RESULT = pa.schema([("id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                     ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])
_EDGES = pa.schema([*_RESULT, ("part", pa.int32()), ("edge", pa.string()), ("text", pa.string())])


def _neighbours(batches):
    """Rows of one range of ids in order.  Each is finished when the next one is
    known; the first and the last text go on to meet those of other ranges."""
    part = TaskContext.get().partitionId()
    edge = lambda key, text, name: _batch([[key, *[None] * 6, part, name, text]], _EDGES)
    before, rows, own = None, [], None
    for batch in batches:
        for key, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
            text = text.as_py()
            if before is None:
                yield edge(key, text, "first")
            else:
                row, signature = _compare(*before, text)
                if rows:
                    rows[-1][6] = likeness(own, signature)
                if len(rows) >= 500:
                    yield _batch([[*r, part, None, None] for r in rows], _EDGES)
                    rows = []
                rows.append(row)
                own = signature
            before = (key, text)
    if before is not None:
        if rows:
            rows[-1][6] = likeness(own, fingerprint_pair(before[1], before[1], len(before[1]))[0])
            yield _batch([[*r, part, None, None] for r in rows], _EDGES)
        yield edge(*before, "last")


def _across(batches):
    """The last text of each range with the first of the next one."""
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            row, own = _compare(r["id"], r["text"], r["next_text"])
            row[6] = likeness(own, fingerprint_pair(r["next_text"], r["next_text"], len(r["next_text"]))[0])
            rows.append(row)
        if rows:
            yield _batch(rows, _RESULT)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint of every text, and its likeness to two others: the next
    document in descending order of the ids (after the last one the first), and
    the text itself with its last third replaced by the start of that document.

    A null text counts as empty; a null id comes last; rows that share an id
    stand next to each other in any order.  A single document is its own next.
    """
    rows = keyed(docs, id_col, text_col).select(F.col("id").cast("long").alias("id"), "text")
    done = settle(rows.repartitionByRange(F.col("id").desc_nulls_last()).sortWithinPartitions(F.col("id").desc_nulls_last())
                  .mapInArrow(_neighbours, EDGES), "fingerprints")
    # One first and one last row for each range.
    first = done.where("edge = 'first'").select(F.dense_rank().over(Window.orderBy("part")).alias("n"), F.col("text").alias("next_text"))
    last = done.where("edge = 'last'").select(
        "id", "text", F.dense_rank().over(Window.orderBy("part")).alias("k"), F.count(F.lit(1)).over(Window.partitionBy()).alias("parts"))
    met = last.join(first, F.col("n") == F.col("k") % F.col("parts") + 1).select("id", "text", "next_text")
    inner = done.where("edge is null").select(*_RESULT.names)
    return inner.union(met.repartition("id").mapInArrow(_across, RESULT))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints and likenesses of all documents."""
    return fingerprints(read_documents(spark, data_dir)).withColumnRenamed("id", "doc_id")
