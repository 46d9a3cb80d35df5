"""The log of ingest runs: what each run read, kept and wrote.

Every run has one record, which its next run replaces.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame

from nichescope.sources.files import list_names
from nichescope.sources.store import Store

LOG = "run_log"
RECORD = "run string, measure string, value double, finished_at timestamp, source_revision string"


def record_run(store: Store, run: str, revision: str, measures: dict[str, float]) -> None:
    """Replace the record of ``run``.  ``revision`` identifies what it read."""
    now = dt.datetime.now(dt.timezone.utc)
    rows = [(run, measure, float(value), now, revision) for measure, value in measures.items()]
    store.write(f"{LOG}/{run}", store.spark.createDataFrame(rows, RECORD).coalesce(1))


def read_log(store: Store) -> DataFrame:
    """The records of all runs, a row for each measure."""
    runs = [store.read(f"{LOG}/{run}") for run in sorted(list_names(store.spark, f"{store.root}/{LOG}")) if store.latest(f"{LOG}/{run}")]
    return reduce(DataFrame.unionByName, runs, store.spark.createDataFrame([], RECORD))
