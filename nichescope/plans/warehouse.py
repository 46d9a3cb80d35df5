"""The review warehouse: ingest, staging and marts wired together.

``Warehouse`` declares every table of the model lazily from one input
folder; nothing runs until a job asks for a table.  The functions at the
bottom take ``(spark, data_dir)`` and return one table each; the ``run_*``
ones also write their outputs under the shared folder of the cluster.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from nichescope.plans import ingest, marts, staging, universe as uni
from nichescope.session import run_folder
from nichescope.settings import DEFAULT, Settings
from nichescope.sources import files
from nichescope.sources.feed import PRODUCT_FIELDS, read_json_lines, scan_feed
from nichescope.sources.run_log import read_log, record_run
from nichescope.sources.store import Store
from nichescope.sources.tables import (
    FEED_LINES,
    PRODUCT_META,
    REVIEW_EVENTS,
    TARGET_RULES,
    read_table,
)


class Warehouse:
    """Lazily declared tables of the review model over one input folder."""

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT):
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings

    # Raw inputs -----------------------------------------------------------
    @cached_property
    def raw_products(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, PRODUCT_META)

    @cached_property
    def raw_reviews(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, REVIEW_EVENTS)

    @cached_property
    def rules(self) -> uni.KeywordRules:
        return uni.KeywordRules.from_table(read_table(self.spark, self.data_dir, TARGET_RULES))

    # Ingest ------------------------------------------------------------------
    @cached_property
    def products(self) -> DataFrame:
        return ingest.ingest_products(self.raw_products, self.settings)

    @cached_property
    def universe(self) -> DataFrame:
        return uni.target_universe(self.products, self.rules)

    @cached_property
    def slim(self) -> DataFrame:
        return ingest.slim_reviews(self.raw_reviews, self.settings)

    @cached_property
    def full(self) -> DataFrame:
        return ingest.full_reviews(self.raw_reviews, self.universe, self.settings)

    # Staging -----------------------------------------------------------------
    @cached_property
    def stg_meta(self) -> DataFrame:
        return staging.stage_meta(self.products)

    @cached_property
    def stg_slim(self) -> DataFrame:
        return staging.stage_reviews_slim(self.slim)

    @cached_property
    def stg_full(self) -> DataFrame:
        return staging.stage_reviews_full(self.full)

    # Marts -------------------------------------------------------------------
    @cached_property
    def daily(self) -> DataFrame:
        return marts.product_day(self.stg_slim, self.settings)

    @cached_property
    def dim(self) -> DataFrame:
        return marts.dim_product(self.stg_meta, self.daily, self.universe, self.settings)

    @cached_property
    def fct(self) -> DataFrame:
        return marts.fct_review(self.stg_full, self.dim)

    @cached_property
    def panel(self) -> DataFrame:
        return marts.niche_monthly(self.daily, self.dim, self.settings)

    @cached_property
    def launch(self) -> DataFrame:
        return marts.mart_launch(self.dim, self.daily, self.settings)


class SharedWarehouse(Warehouse):
    """A warehouse whose marts are kept (memory, spilling to disk) once
    computed, so that the analyses of one session share one computation of
    the product-day table, the dimension, the review fact, the panel and the
    cohort.  Lost blocks are recomputed from the lineage.

    The launch cohort is written and read back instead: fitting a model takes
    hundreds of Spark jobs over it, and each of them would otherwise plan, and
    send to its tasks, all steps from the raw reviews on."""

    def _keep(self, df: DataFrame) -> DataFrame:
        return df.persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def universe(self) -> DataFrame:
        return self._keep(super().universe)

    @cached_property
    def daily(self) -> DataFrame:
        return self._keep(super().daily)

    @cached_property
    def dim(self) -> DataFrame:
        return self._keep(super().dim)

    @cached_property
    def fct(self) -> DataFrame:
        return self._keep(super().fct)

    @cached_property
    def panel(self) -> DataFrame:
        return self._keep(super().panel)

    @cached_property
    def launch(self) -> DataFrame:
        path = run_folder(self.spark, "launch")
        super().launch.write.parquet(path)
        return self.spark.read.parquet(path)


_SHARED: dict[tuple, SharedWarehouse] = {}


def shared_warehouse(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> SharedWarehouse:
    """The session's shared warehouse over ``data_dir``."""
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), settings)
    if key not in _SHARED:
        _SHARED[key] = SharedWarehouse(spark, data_dir, settings)
    return _SHARED[key]


class WrittenWarehouse(Warehouse):
    """A warehouse whose staging tables and marts are written once and read
    back, so that later tables start from Parquet instead of recomputing (and
    re-shuffling) their inputs.  Written tables also cut the lineage, so a
    lost executor costs a re-read, not a recompute from the raw inputs.  Each
    table replaces the one of the last build."""

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT):
        super().__init__(spark, data_dir, settings)
        self.store = Store.of(spark, data_dir)
        self.row_counts: dict[str, int] = {}

    def _write(self, name: str, df: DataFrame) -> DataFrame:
        written = self.store.write(name, df)
        self.row_counts[name] = written.count()
        return written

    def build(self) -> dict[str, int]:
        """Write every staging table and mart in dependency order."""
        self.stg_meta = self._write("stg_meta", staging.stage_meta(self.products))
        self.stg_slim = self._write("stg_review_slim", staging.stage_reviews_slim(self.slim))
        self.stg_full = self._write("stg_review_full", staging.stage_reviews_full(self.full))
        self.universe = self._write("stg_universe", uni.target_universe(self.products, self.rules))
        self.daily = self._write("product_day", marts.product_day(self.stg_slim, self.settings))
        self.dim = self._write("dim_product", marts.dim_product(self.stg_meta, self.daily, self.universe,
                                                                self.settings))
        self.fct = self._write("fct_review", marts.fct_review(self.stg_full, self.dim))
        self.panel = self._write("mart_niche_monthly", marts.niche_monthly(self.daily, self.dim, self.settings))
        self.launch = self._write("mart_launch", marts.mart_launch(self.dim, self.daily, self.settings))
        return self.row_counts


MART_TABLES = ["stg_meta", "stg_review_slim", "stg_review_full", "stg_universe", "dim_product",
               "fct_review", "mart_niche_monthly", "mart_launch"]


# Jobs, each of (spark, data_dir) ----------------------------------------------

def ingest_product_table(store: Store, products: DataFrame, revision: str, settings: Settings = DEFAULT) -> DataFrame:
    """Write the flat product table, log the run and return the table as
    written."""
    path = store.new_version("products")
    record_run(store, "meta", revision, ingest.run_product_ingest(products, path, settings))
    return store.spark.read.parquet(path)


def _revision(spark: SparkSession, data_dir: str, *tables: str) -> str:
    return files.revision(spark, *[f"{data_dir.rstrip('/')}/{table}.parquet" for table in tables])


def run_product_meta_ingest(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Write the flat product table and return it as written."""
    return ingest_product_table(Store.of(spark, data_dir), read_table(spark, data_dir, PRODUCT_META),
                                _revision(spark, data_dir, PRODUCT_META), settings)


def run_product_feed_ingest(spark: SparkSession, feed: str, store: Store, settings: Settings = DEFAULT) -> DataFrame:
    """The same from JSON-lines files, one product record a line; lines that are
    not exactly one JSON object are skipped."""
    return ingest_product_table(store, read_json_lines(spark, feed, PRODUCT_FIELDS), files.revision(spark, feed), settings)


def run_target_universe(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Write the target universe, log its counts and return it as written."""
    wh, store = Warehouse(spark, data_dir, settings), Store.of(spark, data_dir)
    written = store.write("target_universe", wh.universe)
    record_run(store, "universe", _revision(spark, data_dir, PRODUCT_META, TARGET_RULES),
               uni.universe_stats(wh.products, wh.rules).first().asDict())
    return written


def _run_reviews(spark: SparkSession, data_dir: str, settings: Settings) -> tuple[DataFrame, DataFrame]:
    wh, store = Warehouse(spark, data_dir, settings), Store.of(spark, data_dir)
    slim, full = store.new_version("reviews_slim"), store.new_version("reviews_full")
    record_run(store, "reviews", _revision(spark, data_dir, REVIEW_EVENTS, PRODUCT_META, TARGET_RULES),
               ingest.run_review_ingest(wh.raw_reviews, wh.universe, slim, full, settings))
    return spark.read.parquet(slim), spark.read.parquet(full)


def run_review_ingest(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """One pass over the reviews writing slim and full-text outputs; returns
    the slim output as written."""
    return _run_reviews(spark, data_dir, settings)[0]


def run_review_full_ingest(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Same pass as ``run_review_ingest``; returns the full-text output."""
    return _run_reviews(spark, data_dir, settings)[1]


def run_full_ingest(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Ingest products, target universe and reviews; returns the log of these
    runs: what each read, kept and wrote."""
    run_product_meta_ingest(spark, data_dir, settings)
    run_target_universe(spark, data_dir, settings)
    _run_reviews(spark, data_dir, settings)
    return (read_log(Store.of(spark, data_dir)).where(F.col("run").isin("meta", "universe", "reviews"))
            .select("run", "measure", "value"))


def run_sample(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Smoke ingest over the first rows in stored order, written under
    ``*_sample`` names; full outputs are never touched.  Returns the sample slim rows with their source row_index."""
    store, folder = Store.of(spark, data_dir), data_dir.rstrip("/")
    first = ingest.first_rows(spark, f"{folder}/{PRODUCT_META}.parquet", settings.sample_products)
    products = store.write("products_sample", ingest.ingest_products(first, settings))
    universe = uni.target_universe(products, Warehouse(spark, data_dir, settings).rules)
    reviews = ingest.first_rows(spark, f"{folder}/{REVIEW_EVENTS}.parquet", settings.sample_reviews)
    slim = store.write("reviews_slim_sample", ingest.sample_reviews(reviews, settings))
    full = store.write("reviews_full_sample", ingest.full_reviews(reviews, universe, settings))
    record_run(store, "sample", _revision(spark, data_dir, PRODUCT_META, REVIEW_EVENTS),
               {"products": products.count(), "slim_rows": slim.count(), "full_rows": full.count()})
    return slim


def run_mart_build(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Write every staging table and mart; one row per table with its row
    count."""
    wh = WrittenWarehouse(spark, data_dir, settings)
    counts = wh.build()
    rows = [(name, counts[name]) for name in MART_TABLES]
    return spark.createDataFrame(rows, "table_name string, n_rows bigint")


def stage_meta_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_warehouse(spark, data_dir).stg_meta


def stage_reviews_slim_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_warehouse(spark, data_dir).stg_slim


def stage_reviews_full_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_warehouse(spark, data_dir).stg_full


def rule_impact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return uni.rule_impact(shared_warehouse(spark, data_dir).products, read_table(spark, data_dir, TARGET_RULES))


def universe_stats_table(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = shared_warehouse(spark, data_dir)
    return uni.universe_stats(wh.products, wh.rules)


def dim_product_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_warehouse(spark, data_dir).dim


def fct_review_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_warehouse(spark, data_dir).fct


def niche_monthly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_warehouse(spark, data_dir).panel


def mart_launch_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_warehouse(spark, data_dir).launch


def jsonl_scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed review rows of every parseable feed line."""
    return scan_feed(read_table(spark, data_dir, FEED_LINES).select("file_name", "line_no", "value"))
