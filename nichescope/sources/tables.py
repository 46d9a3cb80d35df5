"""Readers of the input tables.

All inputs are Parquet files, one per table, in one folder.  Readers only
declare the scan; Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nichescope.sources.files import files_size, list_names, path_exists

PRODUCT_META = "product_meta"
REVIEW_EVENTS = "review_events"
FEED_LINES = "feed_lines"
ASPECT_PHRASES = "aspect_phrases"
TARGET_RULES = "target_rules"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_runs(spark: SparkSession, folder: str, table: str, sample: bool = False) -> DataFrame:
    """The outputs of all ingest runs below ``folder`` as one table, with the
    run's name in ``source_run``.

    A run writes ``<folder>/<run>/<table>``, a sample run ``<table>_sample``
    there; only the kind asked for is read.  Columns are matched by name, and
    one that a run lacks is NULL in its rows.  Unfinished outputs are left out;
    no output at all is an error.
    """
    name = f"{table}_sample" if sample else table
    runs = [run for run in sorted(list_names(spark, folder)) if path_exists(spark, f"{folder}/{run}/{name}/_SUCCESS")]
    if not runs:
        raise ValueError(f"no run below {folder} has written {name}")
    frames = [spark.read.parquet(f"{folder}/{run}/{name}").withColumn("source_run", F.lit(run)) for run in runs]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


#: Bytes of the files behind a table for each part that it is dealt into.
BYTES_PER_PART = 8_000_000


def deal_out(rows: DataFrame, keys: list[str], bytes_per_part: int = BYTES_PER_PART) -> DataFrame:
    """``rows`` with equal keys in one partition, for a grouping of many or long
    rows by these keys.

    Left alone, Spark collects all rows of an input split to reduce them before it
    shuffles them, and merges small partitions afterwards.  There are at least
    as many partitions as Spark's setting for shuffles says, and more for larger
    files, so that the memory of a task doesn't grow with the table.
    """
    spark = rows.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-files_size(spark, rows.inputFiles()) // bytes_per_part))
    return rows.repartition(parts, *keys)
