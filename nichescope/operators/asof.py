"""As-of join on DataFrames.

For each probe row, the latest history row of the same group whose time is
strictly before (or, optionally, at or before) the probe time.  Spark SQL
has no as-of join, and a range join (probe × all earlier history rows) grows
with the square of the history; this operator stays linear:

1. the distinct probe keys and the history rows are stacked into one frame,
   probes sorted before same-time history rows (strict) or after them;
2. one window per group, ordered by time, carries the last history value
   forward to each probe (``last(..., ignorenulls)``);
3. the probe results are joined back to the probe rows on (group, time).

Each window partition holds one group's history plus its distinct probe
times, so its size is bounded by the number of distinct times of a group,
not by the row count of the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def asof_join(probes: DataFrame, history: DataFrame, by: list[str], probe_time: str,
              history_time: str, values: list[str], strict: bool = True) -> DataFrame:
    """Left as-of join: ``probes`` with ``values`` of the latest ``history``
    row having the same ``by`` keys and ``history_time`` < ``probe_time``
    (``<=`` when ``strict`` is False).  NULL values when there is none.

    ``history`` should hold one row per (by, history_time); with several,
    any of them may be chosen.
    """
    value_type = F.struct(*[F.col(v) for v in values])
    probe_side, history_side = (0, 1) if strict else (1, 0)
    keys = probes.select(*by, F.col(probe_time).alias("_t")).dropDuplicates()
    stacked = (
        keys.select(*by, "_t", F.lit(probe_side).alias("_side"),
                    F.lit(None).cast(history.select(value_type.alias("v")).schema["v"].dataType).alias("_v"))
        .unionByName(history.select(*by, F.col(history_time).alias("_t"), F.lit(history_side).alias("_side"),
                                    value_type.alias("_v")))
    )
    w = (Window.partitionBy(*by).orderBy("_t", "_side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (stacked.withColumn("_found", F.last("_v", ignorenulls=True).over(w))
             .where(F.col("_side") == probe_side)
             .select(*by, F.col("_t").alias(probe_time), "_found"))
    return (probes.join(found, on=by + [probe_time], how="left")
            .select("*", *[F.col(f"_found.{v}").alias(v) for v in values]).drop("_found"))
