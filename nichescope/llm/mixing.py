"""Mix sources to target weights along a time-varying curriculum.

Every source has a weight that changes linearly over the training run.  The
integral of its schedule is the source's demand of words up to a moment; the
inverse of that integral gives the moment at which each of its documents is
due.  Sorting all documents by that moment yields the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nichescope.llm.stages import read_documents, settle, whole_row

#: Weights of the sources in the order of their names, over and over.
WEIGHTS = (5, 2, 1)
#: How the weight of each of those moves: at the start of the run it is (1 -
#: ramp) times its mean, at the end (1 + ramp) times.
RAMPS = (-0.5, 0.0, 0.5)
#: Words of the mix as a share of all words, and how often a source may repeat.
MIX_SHARE, MAX_PASSES = 1.5, 2
#: Documents of one source are summed up in so many parts side by side.
PARTS = 4096


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda x: x != "")
    return F.coalesce(F.size(F.when(text.isNotNull(), words)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, ramps: Sequence[float] = RAMPS,
                   mix_share: float = MIX_SHARE, max_passes: int = MAX_PASSES) -> DataFrame:
    """source, source_size, target and ramp from a table of source and
    source_size.

    The mix is shared out by weight, but no source gives more than
    ``max_passes`` times its size; what is left goes to the others by weight.
    That is one common level of words per weight.  With the sources in the
    order in which they reach their limit, the level if all before are at their
    limit rises up to the right one and falls after it.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), (place % len(values) + 1).cast("int"))
    limit, total = max_passes * F.col("source_size"), F.sum("source_size").over(Window.partitionBy())
    table = sizes.withColumn("weight", pick(weights)).withColumn("ramp", pick(ramps)).withColumn("limit", limit)
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_first())
    before = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = F.max((mix_share * F.col("total") - F.col("before")) / F.col("open_weight")).over(Window.partitionBy())
    return (table.withColumn("total", total).withColumn("before", before).withColumn("open_weight", open_weight)
            .withColumn("level", level)
            .select("source", "source_size", "ramp", F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def due(share: Column, ramp: Column) -> Column:
    """The moment (0 to 1) at which a source has given ``share`` of its words:
    the inverse of ramp * t**2 + (1 - ramp) * t."""
    rest = 1 - ramp
    return F.when(share <= 0, F.lit(0.0)).otherwise(2 * share / (rest + F.sqrt(rest * rest + 4 * ramp * share)))


def schedule(docs: DataFrame, size: Column, id_col: str = "doc_id", source_col: str = "source",
             weights: Sequence[int] = WEIGHTS, ramps: Sequence[float] = RAMPS, mix_share: float = MIX_SHARE,
             max_passes: int = MAX_PASSES) -> DataFrame:
    """``row`` (all columns of ``docs``), size, source_size, target and
    ``passes``: for each time the mix takes the document, the words taken and
    the position.

    Documents of a source are taken in an order fixed by a hash of their id
    until its target is met; the last one may be taken in part.  Rows without a
    source form a source, rows without words are never taken, repeated rows
    count each.
    """
    rows = docs.select(whole_row(docs), F.col(f"`{source_col}`").alias("source"), size.alias("size"),
                       F.xxhash64(F.col(f"`{id_col}`")).alias("order"))
    rows = rows.withColumn("part", F.pmod("order", F.lit(PARTS)))
    parts = settle(rows.groupBy("source", "part").agg(F.sum("size").alias("n")), "mix_parts")
    targets = settle(source_targets(parts.groupBy("source").agg(F.sum("n").alias("source_size")), weights, ramps,
                                    mix_share, max_passes), "mix_targets")
    before = (parts.withColumn("before", F.sum("n").over(Window.partitionBy("source").orderBy("part")) - F.col("n"))
              .join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
              .select(F.col("source").alias("s"), F.col("part").alias("p"), "before", "source_size", "target", "ramp"))
    within = Window.partitionBy("source", "part").orderBy("order", "size").rowsBetween(Window.unboundedPreceding, 0)
    at = F.col("before") + F.col("upto") - F.col("size")
    goal = F.round("target").cast("long")

    def one_pass(k: int) -> Column:
        start = F.col("at") + k * F.col("source_size")
        return F.struct(F.least("size", F.greatest(F.lit(0), goal - start)).cast("long").alias("taken"),
                        due(start / F.col("target"), F.col("ramp")).alias("position"))

    return (rows.withColumn("upto", F.sum("size").over(within))
            .join(before, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
            .withColumn("at", at)
            .select("row", "size", "source_size", "target",
                    F.filter(F.array(*map(one_pass, range(max_passes))), lambda x: x["taken"] > 0).alias("passes")))


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: a row for each time a document is taken, in training
    order, with the columns of ``docs``.  The document at which a source meets
    its target is taken whole if at least half of it is due, else not at all."""
    taken = (schedule(docs, count_words(F.col(f"`{text_col}`").cast("string")), id_col, source_col)
             .select("row", "size", F.explode("passes").alias("pass")).where(2 * F.col("pass.taken") >= F.col("size")))
    return (taken.repartitionByRange(F.col("pass.position")).sortWithinPartitions("pass.position")
            .select(*[F.col(f"row.`{c}`") for c in docs.columns]))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the words that the mix takes of it, and when."""
    docs = read_documents(spark, data_dir).select("doc_id", "source", count_words(F.col("text")).alias("size"))
    plan = schedule(settle(docs, "document_sizes"), F.col("size"))
    return plan.select(
        "row.doc_id", "size", "source_size", "target",
        F.aggregate("passes", F.lit(0).cast("long"), lambda a, x: a + x["taken"]).alias("taken"),
        F.transform("passes", lambda x: x["position"]).alias("positions")).orderBy(F.get("positions", F.lit(0)), "doc_id")
