"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; its result is
written as Parquet and read again as the documents of the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nichescope.llm import line_dedup, mixing, near_dup, packing, quality_rules
from nichescope.llm.stages import read_documents, settle


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return quality_rules.keep_good(docs)


def without_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the lines that many documents of a source share."""
    return line_dedup.replace_text(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its word sequences."""
    return near_dup.first_of_each_group(docs, min_percent=80)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents by the weights of their sources, in training order."""
    return mixing.mixed(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise and pack the documents into training sequences in their order."""
    return packing.packed_in_order(docs)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_boilerplate),
    ("near dedup", without_near_copies),
    ("source mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, data_dir), f"pipeline_{name.replace(' ', '_')}")
    return docs
