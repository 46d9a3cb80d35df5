"""Reading the document table and writing intermediate tables of a job."""

from __future__ import annotations

import gc

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nichescope.session import run_folder


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document table of ``data_dir``: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def settle(frame: DataFrame, job: str) -> DataFrame:
    """Write ``frame`` to the cluster's shared folder and read it back.

    What follows no longer depends on the stages before, so a lost executor
    costs only the running stage.  The shuffle files of those stages are
    released as soon as both garbage collectors have seen that nothing refers
    to them, which keeps the disk use of a long job at that of one stage.
    """
    spark = frame.sparkSession
    path = run_folder(spark, job)
    frame.write.parquet(path)
    schema = frame.schema
    del frame
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(schema).parquet(path)


def whole_row(docs: DataFrame) -> Column:
    """All columns as one struct ``row``: columns that an operator adds cannot
    clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the text, as ``id`` and ``text`` (null text: empty),
    with ``text_key``, so that rows which share an id stay apart."""
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    return docs.select(F.col(f"`{id_col}`").alias("id"), text.alias("text"), F.xxhash64(text).alias("text_key"))

