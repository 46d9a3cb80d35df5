"""Written tables keep their name; only complete versions count."""

from __future__ import annotations

import pytest

from nichescope.sources.store import Store


def test_a_rerun_replaces_and_a_failure_keeps(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.read("numbers")
    assert store.write("numbers", spark.range(3)).count() == 3
    store.write("numbers", spark.range(5))
    assert store.read("numbers").count() == 5
    with pytest.raises(Exception):
        store.write("numbers", spark.range(2).selectExpr("raise_error('stopped')"))
    # Rows written, but the run ended before it was complete.
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(store.new_version("numbers"))
    assert store.read("numbers").count() == 5
    assert store.latest("others") is None
