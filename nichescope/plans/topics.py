"""Topic discovery in low-rated reviews: TF-IDF terms and distributed NMF.

TF-IDF: words of two or more word characters, lower-cased, English stop
words removed, single words and adjacent word pairs; terms kept when they
occur in at least ``nmf_min_df`` documents and in at most the share
``nmf_max_df`` of them.  Weight = term count × (ln((1 + N) / (1 + df)) + 1),
each document scaled to unit length.  All of it is exploded terms and
aggregations; the vocabulary is a distributed table of any size.

Topics come from the distributed factorisation in
``nichescope.operators.nmf``.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from nichescope.operators.nmf import fit_nmf
from nichescope.plans.profile import focus_reviews
from nichescope.settings import DEFAULT, Settings

TOKEN_PATTERN = r"(?U)\b\w\w+\b"


def focus_low_corpus(focus: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Low-rated focus reviews as documents: doc_id (SHA-256 of the review
    key: product, reviewer and text), parent_asin, user_id and the cleaned
    text."""
    low = focus.where(F.col("rating") <= settings.low_rating_max)
    return low.select(F.sha2(F.to_json(F.struct("parent_asin", "user_id", "text")), 256).alias("doc_id"),
                      "parent_asin", "user_id", F.col("clean_text").alias("doc_text"))


def _terms(docs: DataFrame) -> DataFrame:
    """(doc_id, term) rows, one per occurrence: words and adjacent pairs."""
    words = docs.select("doc_id", F.regexp_extract_all(F.lower("doc_text"), F.lit(TOKEN_PATTERN), 0).alias("_w"))
    remover = StopWordsRemover(inputCol="_w", outputCol="_t",
                               stopWords=StopWordsRemover.loadDefaultStopWords("english"))
    toks = remover.transform(words)
    n_pairs = F.greatest(F.size("_t") - 1, F.lit(0))
    pairs = F.zip_with(F.slice("_t", 1, n_pairs), F.slice("_t", 2, n_pairs),
                       lambda a, b: F.concat_ws(" ", a, b))
    return toks.select("doc_id", F.explode(F.concat("_t", pairs)).alias("term"))


def tfidf(docs: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Long-form TF-IDF matrix: doc_id, term, tf, weight (unit length per
    document)."""
    counts = _terms(docs).groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("tf"))
    n_docs = docs.select(F.count(F.lit(1))).scalar()
    vocab = (counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
             .where((F.col("df") >= settings.nmf_min_df) & (F.col("df") <= n_docs * settings.nmf_max_df)))
    idf = F.log((1 + n_docs) / (1 + F.col("df").cast("double"))) + 1
    weighted = counts.join(vocab, "term").select("doc_id", "term", "tf", (F.col("tf") * idf).alias("_w"))
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy("doc_id")))
    return weighted.select("doc_id", "term", "tf", (F.col("_w") / norm).alias("weight"))


TOPIC_SCHEMA = "topic int, n_docs bigint, top_terms array<string>, final_loss double"


def topic_summary(spark: SparkSession, docs: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per topic: documents whose largest W entry is that topic (ties to the
    smaller number), the top terms of its H row and the final loss.  One
    placeholder row (topic -1) when fewer than two documents or two terms are
    left to factorise."""
    k = settings.nmf_topics
    matrix = tfidf(docs, settings).persist()
    size = matrix.agg(F.count_distinct("term").alias("terms"), F.count_distinct("doc_id").alias("docs")).first()
    if size["terms"] < 2 or size["docs"] < 2:
        matrix.unpersist()
        return spark.createDataFrame([(-1, 0, [], None)], TOPIC_SCHEMA)
    w, h, losses = fit_nmf(spark, matrix, k, settings.seed, inner=settings.nmf_inner_updates,
                           tol=settings.nmf_tolerance)
    matrix.unpersist()
    loads = F.array(*[f"f{j}" for j in range(k)])
    best = F.array_position(loads, F.array_max(loads)).cast("int") - 1
    sizes = w.groupBy(best.alias("topic")).agg(F.count(F.lit(1)).alias("n_docs"))
    place = F.row_number().over(Window.partitionBy("topic").orderBy(F.col("load").desc(), "term"))
    top = (h.select("term", F.posexplode(loads).alias("topic", "load")).withColumn("place", place)
           .where(F.col("place") <= settings.nmf_top_terms)
           .groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("place", "term"))).alias("_t")))
    return (top.join(sizes, "topic", "left")
            .select("topic", F.coalesce("n_docs", F.lit(0)).cast("bigint").alias("n_docs"),
                    F.col("_t.term").alias("top_terms"), F.lit(losses[-1]).alias("final_loss")))


# Jobs, each of (spark, data_dir) ----------------------------------------------

def tfidf_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from nichescope.plans.warehouse import shared_warehouse

    return tfidf(focus_low_corpus(focus_reviews(shared_warehouse(spark, data_dir).fct)))


def nmf_topics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from nichescope.plans.warehouse import shared_warehouse

    return topic_summary(spark, focus_low_corpus(focus_reviews(shared_warehouse(spark, data_dir).fct)))
