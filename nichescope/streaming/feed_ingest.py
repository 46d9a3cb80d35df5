"""Resumable, file-by-file ingest of the review feed with Structured Streaming.

The feed lands as files in one folder; each file holds the lines of one feed
file (``file_name``, ``line_no``, ``arrived_at``, ``value``) and carries the
arrival time as its modification time, so Spark's file source, which takes
files oldest first, reads them in arrival order.  ``files_per_batch`` files
make one micro-batch (``maxFilesPerTrigger``), or more where so many files have
landed that they would take over ``most_batches`` batches: each batch has a
fixed cost and reads the target products again.  ``Trigger.AvailableNow``
processes what has landed and stops.

Each micro-batch (``foreachBatch``) parses its lines with the tolerant scan,
keeps the reviews of the analysis period and writes, under directories named
by the batch id:

* ``slim/batch_id=N``: slim review rows of all products;
* ``full/batch_id=N``: full-text rows of target-universe products;
* ``stats/batch_id=N``: one row of run statistics for the batch.

Exactly once: Spark logs a batch's files before running it and commits the
batch after ``foreachBatch`` returns.  A restart re-runs an uncommitted batch
with the same id and the same files, and every write of a batch replaces
that batch's directory, so output of a partly written batch is removed
before it is written again and nothing is written twice.  A restart with no
new file runs no batch; files landed later are read once, by the next run.

``guard`` refuses to write into an output folder whose stored source
revision or schema version differs from this run's, or that holds data
without a stream commit record.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from nichescope.plans.ingest import FULL_COLUMNS, SLIM_COLUMNS, full_projection, period_rows
from nichescope.settings import DEFAULT, Settings
from nichescope.sources.files import file_count, list_names, path_exists, read_text, write_text
from nichescope.sources.feed import LINE_KEY, line_count_columns, scan_feed

# Version of the layout and columns of the ingest output; bump on change.
SCHEMA_VERSION = 1

FEED_SCHEMA = StructType([StructField("file_name", StringType()), StructField("line_no", LongType()),
                          StructField("arrived_at", TimestampType()), StructField("value", StringType())])

STATS_COLUMNS = ["lines_scanned", "lines_blank", "lines_malformed", "rows_parsed", "rows_kept_slim",
                 "rows_kept_full"]


class IngestGuardError(RuntimeError):
    """The output folder belongs to another source, schema or run."""


@dataclass
class FeedIngest:
    """One feed ingest: a landing folder, an output folder and the target
    universe (a table with ``parent_asin``) for the full-text side output."""

    spark: SparkSession
    landing_dir: str
    out_dir: str
    universe: DataFrame
    source_revision: str
    settings: Settings = DEFAULT
    files_per_batch: int = 50
    most_batches: int = 20
    batches_run: list[int] = field(default_factory=list)

    # Layout ----------------------------------------------------------------
    @property
    def checkpoint_dir(self) -> str:
        return f"{self.out_dir}/_checkpoint"

    @property
    def meta_path(self) -> str:
        return f"{self.out_dir}/_ingest_meta.json"

    @property
    def universe_path(self) -> str:
        return f"{self.out_dir}/_universe"

    def meta(self) -> dict:
        return {"source_revision": self.source_revision, "schema_version": SCHEMA_VERSION,
                "slim_columns": SLIM_COLUMNS, "full_columns": FULL_COLUMNS}

    # Guard -----------------------------------------------------------------
    def guard(self) -> None:
        """Check the output folder before a run; write the metadata record
        on a fresh folder."""
        has_meta = path_exists(self.spark, self.meta_path)
        has_data = any(path_exists(self.spark, f"{self.out_dir}/{d}") for d in ("slim", "full", "stats"))
        has_commits = path_exists(self.spark, f"{self.checkpoint_dir}/commits")
        if not has_meta:
            if has_data or has_commits:
                raise IngestGuardError(f"{self.out_dir} holds ingest output without a metadata record")
            write_text(self.spark, self.meta_path, json.dumps(self.meta(), sort_keys=True))
            return
        stored = json.loads(read_text(self.spark, self.meta_path))
        if stored.get("source_revision") != self.source_revision:
            raise IngestGuardError(f"{self.out_dir} was written from source revision "
                                   f"{stored.get('source_revision')!r}, not {self.source_revision!r}")
        if stored.get("schema_version") != SCHEMA_VERSION or stored.get("slim_columns") != SLIM_COLUMNS:
            raise IngestGuardError(f"{self.out_dir} holds schema version {stored.get('schema_version')!r}, "
                                   f"this job writes {SCHEMA_VERSION}")
        if has_data and not has_commits:
            raise IngestGuardError(f"{self.out_dir} holds ingest output but no stream commit record")

    # One micro-batch ---------------------------------------------------------
    def _process_batch(self, lines: DataFrame, batch_id: int) -> None:
        lines = lines.select(*LINE_KEY, "value").persist()
        kept = (period_rows(scan_feed(lines), self.settings)
                .select(*LINE_KEY, *full_projection(self.settings)).persist())
        try:
            slim_path = f"{self.out_dir}/slim/batch_id={batch_id}"
            full_path = f"{self.out_dir}/full/batch_id={batch_id}"
            kept.select(*LINE_KEY, *SLIM_COLUMNS).write.mode("overwrite").parquet(slim_path)
            # Merged, not broadcast: no batch takes all target products through Spark's driver.
            targets = self.spark.read.parquet(self.universe_path).hint("merge")
            (kept.join(targets, "parent_asin", "left_semi").select(*LINE_KEY, *FULL_COLUMNS)
             .write.mode("overwrite").parquet(full_path))
            counts = lines.agg(*line_count_columns()).first()
            stats = [(int(counts["lines_scanned"]), int(counts["lines_blank"]), int(counts["lines_malformed"]),
                      int(counts["rows_parsed"]), self.spark.read.parquet(slim_path).count(),
                      self.spark.read.parquet(full_path).count())]
            (self.spark.createDataFrame(stats, ", ".join(f"{c} bigint" for c in STATS_COLUMNS))
             .coalesce(1).write.mode("overwrite").parquet(f"{self.out_dir}/stats/batch_id={batch_id}"))
            self.batches_run.append(batch_id)
        finally:
            kept.unpersist()
            lines.unpersist()

    # Runs --------------------------------------------------------------------
    def _stage_universe(self) -> None:
        """Write the target keys once per output folder, so every batch
        joins a small Parquet table instead of recomputing the universe."""
        if not path_exists(self.spark, f"{self.universe_path}/_SUCCESS"):
            (self.universe.select("parent_asin").where(F.col("parent_asin").isNotNull()).dropDuplicates()
             .write.mode("overwrite").parquet(self.universe_path))

    def batch_files(self) -> int:
        """How many files the next run puts into a batch."""
        return max(self.files_per_batch, -(-file_count(self.spark, self.landing_dir) // self.most_batches))

    def run(self, max_batches: int | None = None) -> list[int]:
        """Process the landed files not yet committed and stop; with
        ``max_batches``, stop after that many batches of this run (the next
        run continues after the last committed one).  Returns the ids of
        the batches this run processed."""
        self.guard()
        self._stage_universe()
        self.batches_run = []
        stream = (self.spark.readStream.schema(FEED_SCHEMA)
                  .option("maxFilesPerTrigger", self.batch_files())
                  # Late files (landed with an old time) are still read.
                  .option("maxFileAge", "36500d")
                  # Landed files are plain files in any sub-folder.
                  .option("recursiveFileLookup", "true")
                  .parquet(self.landing_dir))
        limit = max_batches

        def each(batch: DataFrame, batch_id: int) -> None:
            if limit is not None and len(self.batches_run) >= limit:
                raise _StopRun()
            self._process_batch(batch, batch_id)

        query = (stream.writeStream.foreachBatch(each)
                 .option("checkpointLocation", self.checkpoint_dir)
                 .trigger(availableNow=True).start())
        try:
            query.awaitTermination()
        except Exception as exc:
            if not _is_stop(exc):
                raise
        finally:
            if query.isActive:
                query.stop()
        return list(self.batches_run)

    def run_to_end(self, batches_per_run: int | None = None) -> int:
        """Run until a run processes nothing; each run handles at most
        ``batches_per_run`` batches.  Returns the number of runs."""
        runs = 0
        while True:
            runs += 1
            done = self.run(batches_per_run)
            if not done or batches_per_run is None or len(done) < batches_per_run:
                return runs

    # Outputs -----------------------------------------------------------------
    def _committed(self, name: str, after: int = -1) -> DataFrame:
        """Rows of batches the stream committed, those later than ``after``; a
        directory left by a batch that was interrupted and not yet re-run is
        ignored."""
        last = self.last_committed_batch()
        df = self.spark.read.parquet(f"{self.out_dir}/{name}")
        if last is None:
            return df.limit(0).drop("batch_id")
        return df.where((F.col("batch_id") <= last) & (F.col("batch_id") > after)).drop("batch_id")

    def last_committed_batch(self) -> int | None:
        ids = [int(n) for n in list_names(self.spark, f"{self.checkpoint_dir}/commits") if n.isdigit()]
        return max(ids) if ids else None

    def slim_table(self, after: int = -1) -> DataFrame:
        return self._committed("slim", after)

    def full_table(self) -> DataFrame:
        return self._committed("full")

    def stats_table(self) -> DataFrame:
        return self._committed("stats")

    def totals(self) -> DataFrame:
        """Run statistics summed over committed batches, with the parse
        rate."""
        s = self.stats_table().agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                                     for c in STATS_COLUMNS])
        parseable = F.col("lines_scanned") - F.col("lines_blank")
        return s.select(*STATS_COLUMNS, F.try_divide(F.col("rows_parsed").cast("double"),
                                                     F.when(parseable != 0, parseable)).alias("parse_rate"))


class _StopRun(Exception):
    """Raised inside a batch to end a bounded run before that batch starts."""


def _is_stop(exc: BaseException) -> bool:
    return "_StopRun" in f"{type(exc).__name__}: {exc}"
