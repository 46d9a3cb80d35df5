"""Near-duplicate documents by circulant MinHash, confirmed on full sets.

A document is the set of its five-word shingles.  Two random permutations make
its whole signature: the first spreads the shingles, the second, shifted by one
place for each coordinate, orders them; the coordinate is the smallest place.
Documents that agree in a band of coordinates become candidates, candidates
form families, and inside a family links are decided by the exact Jaccard
similarity of the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nichescope.llm import textcols
from nichescope.llm.components import components
from nichescope.llm.stages import keyed, read_documents, settle, whole_row

SHINGLE_WORDS = 5
#: Documents are linked from this Jaccard similarity on, in percent.
MIN_PERCENT = 85
#: Coordinates of a band, and how often a pair at the threshold may share no band.
ROWS, MISSED = 6, 1.2e-5
#: Candidates whose signatures put them below this similarity do not join one
#: family by that.
FAMILY_SIMILARITY = 0.5
#: Five standard deviations of the similarity that signatures show.
SIGNATURE_ERROR = 0.15
#: Shingles of a family that one task compares; larger families are compared
#: block against block.
BLOCK_SHINGLES = 4_000_000

SIGNATURES = ("id long, text_key long, n_shingles long, set_key binary, bands array<long>, signature binary")


def shingle_sets(batch: pa.RecordBatch, words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text with fewer words
    is one shingle, a text without words has none.  A-Z count as a-z."""
    data, bounds = textcols.utf8(batch.column("text"))
    starts, ends, first = textcols.word_spans(data, bounds)
    hashes = textcols.word_hashes(data, starts, ends, fold_case=True)
    prefix = textcols.PrefixHash(hashes, textcols.WINDOW_BASE)
    full = textcols.mix(prefix.windows(words))
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= words:
            yield np.unique(full[a : b - words + 1])
        elif b > a:
            yield textcols.mix(prefix.spans(np.array([a]), np.array([b])) + np.uint64(b - a))
        else:
            yield np.zeros(0, np.uint64)


def first_place(shingles: np.ndarray) -> np.ndarray:
    """The first permutation: spreads hashes over the numbers below 2**32."""
    return (textcols.mix(shingles ^ np.uint64(textcols.CHECK_BASE)) >> np.uint64(32)).astype(np.uint32)


def second_place(x: np.ndarray) -> np.ndarray:
    """The second permutation, of the numbers below 2**32."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    x = (x ^ (x >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    return x ^ (x >> np.uint32(16))


def circulant_minhash(shingles: np.ndarray, starts: np.ndarray, coordinates: int) -> np.ndarray:
    """One row of ``coordinates`` minima for each run of shingles that begins at
    ``starts``; no run may be empty."""
    spread = first_place(shingles)
    return np.stack([np.minimum.reduceat(second_place(spread - np.uint32(k)), starts) for k in range(coordinates)], axis=1)


def bands_for(min_percent: int) -> int:
    """Bands by which a pair at the threshold is found: 24 for 85 %, 38 for 80 %."""
    return math.ceil(math.log(MISSED) / math.log1p(-((min_percent / 100) ** ROWS)))


def _signatures(batches, n_bands: int):
    for batch in textcols.slices(batches, "text", 1 << 20):
        sets = list(shingle_sets(batch))
        sizes = np.array([len(s) for s in sets])
        filled = np.flatnonzero(sizes)
        bands, signature = [None] * len(sets), [None] * len(sets)
        if len(filled):
            joined = np.concatenate([sets[i] for i in filled])
            starts = np.concatenate([[0], np.cumsum(sizes[filled])[:-1]])
            minima = circulant_minhash(joined, starts, n_bands * ROWS)
            keys = np.broadcast_to(np.arange(n_bands, dtype=np.uint64), (len(filled), n_bands))
            for r in range(ROWS):
                keys = textcols.mix(keys * np.uint64(textcols.WINDOW_BASE) + minima[:, r::ROWS])
            low = minima.astype(np.uint8)
            for i, key, row in zip(filled.tolist(), keys.view(np.int64).tolist(), low, strict=True):
                bands[i], signature[i] = key, row.tobytes()
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").cast(pa.int64()), batch.column("text_key"), pa.array(sizes, pa.int64()),
             pa.array([xxhash.xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()),
             pa.array(bands, pa.list_(pa.int64())), pa.array(signature, pa.binary())],
            ["id", "text_key", "n_shingles", "set_key", "bands", "signature"])


def agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The similarity that signatures show, row by row.  Only the low byte of
    each coordinate is kept: one in 256 agrees by chance."""
    return ((a == b).mean(axis=1) - 1 / 256) / (255 / 256)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def _rated(batches):
    """Pairs with the similarity that their signatures show."""
    for batch in batches:
        if batch.num_rows:
            shown = agreement(_matrix(batch.column("signature_u")), _matrix(batch.column("signature_v")))
            yield pa.RecordBatch.from_arrays([batch.column("u"), batch.column("v"), pa.array(shown)], ["u", "v", "shown"])


def _link_signatures(table: pa.Table) -> pa.Table:
    """Within one band, link each document to the first one of its family."""
    ids, signatures = table.column("id").to_numpy(), _matrix(table.column("signature"))
    root = link_all(len(ids), lambda x: agreement(signatures, signatures[x]) >= FAMILY_SIMILARITY)
    return pa.table({"u": ids, "v": ids[root]})


def _families(distinct: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """id and root of every document with a similar candidate.

    Each document of a band is compared with the first one.  Where that turns
    some away, they are compared with each other and with all that are not so
    close to the first one that their near copies must have joined it too.
    """
    rows = distinct.select("id", F.explode("bands").alias("band"))
    crowded = rows.groupBy("band").agg(F.min("id").alias("v"), F.count(F.lit(1)).alias("n")).where("n > 1")
    led = rows.join(crowded, "band").where("id <> v").select(F.col("id").alias("u"), "v", "band", "n")
    signed = distinct.select("id", "signature")
    pairs = (led.select("u", "v").distinct()
             .join(signed.toDF("u", "signature_u"), "u").join(signed.toDF("v", "signature_v"), "v")
             .select("u", "v", "signature_u", "signature_v"))
    rated = settle(pairs.mapInArrow(_rated, "u long, v long, shown double"), "minhash_pairs")
    close = FAMILY_SIMILARITY + 1 - min_percent / 100 + SIGNATURE_ERROR
    loose = settle(led.where("n > 2").join(rated.where(F.col("shown") < close), ["u", "v"])
                   .select(F.col("u").alias("id"), "band", "shown"), "minhash_loose")
    unsettled = (loose.groupBy("band").agg(F.min("shown").alias("least"), F.count(F.lit(1)).alias("n"))
                 .where((F.col("least") < FAMILY_SIMILARITY) & (F.col("n") > 1)).select("band"))
    more = (loose.join(unsettled, "band").join(signed, "id").select("band", "id", "signature")
            .groupBy("band").applyInArrow(_link_signatures, "u long, v long"))
    return components(rated.where(F.col("shown") >= FAMILY_SIMILARITY).select("u", "v").union(more))


def link_all(n: int, similar: Callable[[int], np.ndarray]) -> np.ndarray:
    """For each of ``n`` items the number of the first item of its component;
    ``similar`` compares one item with all.

    Any link between two components has an end outside the largest one, so when
    every item outside it has been compared, no link is missing.
    """
    root, todo = np.arange(n), np.ones(n, bool)
    while True:
        largest = np.bincount(root).argmax()
        rest = np.flatnonzero(todo & (root != largest))
        if not len(rest):
            return root
        # An item from the largest component first while most are still alone.
        x = largest if todo[largest] else rest[0]
        todo[x] = False
        linked = np.unique(root[similar(x)])
        root[np.isin(root, linked)] = linked[0]


def link_sets(sets: list[np.ndarray], min_percent: int = MIN_PERCENT) -> np.ndarray:
    """For each set the number of the first set of its component, linking sets
    of at least ``min_percent`` similarity."""
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    values, ids = np.unique(np.concatenate(sets), return_inverse=True)
    present = np.zeros(len(values), np.int32)

    def similar(x: int) -> np.ndarray:
        own = ids[starts[x] : starts[x] + sizes[x]]
        present[own] = 1
        common = np.add.reduceat(present[ids], starts)
        present[own] = 0
        return 100 * common >= min_percent * (sizes[x] + sizes - common)

    return link_all(len(sets), similar)


def _links(table: pa.Table, min_percent: int) -> pa.Table:
    """Within one block of a family, link each document to the first one of its
    component."""
    sets = [s for batch in table.to_batches() if batch.num_rows for s in shingle_sets(batch)]
    ids = table.column("id").to_numpy()
    order = np.argsort(ids, kind="stable")
    root = link_sets([sets[i] for i in order], min_percent)
    return pa.table({"u": ids[order], "v": ids[order][root]})


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    min_percent: int = MIN_PERCENT) -> DataFrame:
    """id, text_key, n_shingles and component of every row of ``docs``, linking
    documents of at least ``min_percent`` similarity.

    The component is the smallest id that a chain of links reaches, the
    document's own id included.  Documents with equal sets are linked.  Texts
    without words are linked with nothing.  Rows with a null id keep a null
    component and link nothing; rows that share an id count as one document.
    """
    rows = keyed(docs, id_col, text_col)
    n_bands = bands_for(min_percent)
    signed = settle(rows.mapInArrow(lambda batches: _signatures(batches, n_bands), SIGNATURES), "minhash")
    # One document stands for all that have its set.
    same = signed.where("id is not null and set_key is not null").groupBy("set_key").agg(F.min("id").alias("first"))
    twins = signed.where("id is not null").join(same, "set_key").select("id", "first", "bands", "signature", "n_shingles")
    distinct = settle(twins.where("id = first").dropDuplicates(["id", "bands"]), "minhash_distinct")
    family = _families(distinct, min_percent)
    weight = (family.join(distinct.groupBy("id").agg(F.sum("n_shingles").alias("n")), "id")
              .groupBy("root").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    members = settle(family.join(weight, "root"), "minhash_family")
    split = members.where("blocks > 1").limit(1).count() > 0
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = members.withColumn("own", own).select(
        "id", "root", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"), "own").select(
        "id", "root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    texts = rows.select("id", "text").join(dealt, "id")
    links = texts.groupBy("root", "i", "j").applyInArrow(lambda table: _links(table, min_percent), "u long, v long")
    # A family compared in one piece comes back with its final components.
    found = components(links) if split else links.toDF("id", "root")
    # Rows that share an id, and documents that share a set, join components.
    joined = same.join(found.groupBy("id").agg(F.min("root").alias("root")), F.col("first") == F.col("id"), "left")
    by_set = joined.select("set_key", F.coalesce("root", "first").alias("component"))
    return (signed.join(by_set, "set_key", "left")
            .select("id", "text_key", "n_shingles", F.coalesce("component", "id").alias("component")))


def first_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_percent: int = MIN_PERCENT) -> DataFrame:
    """One row for each group of near duplicates, that of the smallest id, with
    the columns of ``docs``.  Of rows that share an id one stays; rows without an
    id stay once for each text."""
    first = settle(near_duplicates(docs, id_col, text_col, min_percent).where("component <=> id")
                   .groupBy(F.col("id").alias("kept_id")).agg(F.count(F.lit(1)).alias("n")), "first_of_group")
    key, text = F.col(f"`{id_col}`"), F.xxhash64(F.col(f"`{text_col}`"))
    kept = docs.join(first.select("kept_id"), key.eqNullSafe(F.col("kept_id")), "left_semi")
    if first.where("n > 1").isEmpty():
        return kept
    same = Window.partitionBy(key, F.when(key.isNull(), text)).orderBy(text)
    return kept.select(whole_row(kept), F.row_number().over(same).alias("nth")).where("nth = 1").select("row.*")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(read_documents(spark, data_dir)).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"))
