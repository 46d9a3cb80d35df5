"""Written results under fixed names.

Each write goes to a version folder of its own, ``<root>/<name>/<version>``, and
counts once its ``_SUCCESS`` file is there.  Readers take the newest complete
version.  So a rerun replaces a table in one step, and a failed run leaves the
earlier one in use.  Earlier versions stay on disk for whoever still reads them;
nothing here deletes them.
"""

from __future__ import annotations

import time
import uuid
import zlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from nichescope.session import checkpoint_root
from nichescope.sources.files import list_names, path_exists, write_text


@dataclass(frozen=True)
class Store:
    """The results below one folder."""

    spark: SparkSession
    root: str

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "Store":
        """The results computed from ``data_dir``, in the shared folder of the
        cluster."""
        source = data_dir.rstrip("/")
        return cls(spark, f"{checkpoint_root(spark)}/nichescope/tables/{source.rsplit('/', 1)[-1]}-{zlib.crc32(source.encode()):08x}")

    def new_version(self, name: str) -> str:
        """A folder for a new version, later than all before it."""
        return f"{self.root}/{name}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def complete(self, path: str) -> None:
        """Put a version that was written by other means than Spark into use."""
        write_text(self.spark, f"{path}/_SUCCESS", "")

    def latest(self, name: str) -> str | None:
        """The newest complete version."""
        for version in sorted(list_names(self.spark, f"{self.root}/{name}"), reverse=True):
            if path_exists(self.spark, f"{self.root}/{name}/{version}/_SUCCESS"):
                return f"{self.root}/{name}/{version}"
        return None

    def read(self, name: str) -> DataFrame:
        path = self.latest(name)
        if path is None:
            raise FileNotFoundError(f"{name} has not been written below {self.root}")
        return self.spark.read.parquet(path)

    def write(self, name: str, table: DataFrame) -> DataFrame:
        """Replace table ``name`` and return it as written."""
        path = self.new_version(name)
        table.write.parquet(path)
        return self.spark.read.parquet(path)
