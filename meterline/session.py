"""Build a SparkSession with the configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One job needs more than the default 100 cached classes, so streams would recompile each batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site costs about two milliseconds per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "meterline",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit.

    Unless configured, the number of shuffle partitions is derived from the core count. This helper
    is optional: every job also works with an externally created session.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    if spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        cores = spark.sparkContext.defaultParallelism
        is_local = spark.sparkContext.master.startswith("local")
        spark.conf.set(
            _SHUFFLE_PARTITIONS_KEY, cores if is_local else max(200, 4 * cores)
        )
    return spark
