"""Size limits that control how work is distributed across a cluster.

Each one is a Spark setting that can be changed on a running session. They trade memory against
shuffles and never affect results: every job has an exact fallback when a limit is exceeded. The
only exception is the size of a CSV record, which must fit entirely in memory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

_MIB = 1024 * 1024
# More tasks would create too many tiny shuffle blocks, so partitions grow and spill to disk instead.
MAX_SORT_TASKS = 16_000


@dataclass(frozen=True)
class PositiveIntSetting:
    """A positive integer Spark setting with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the effective value for the session."""
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, not {value}")
        return value


# Minimum number of rows that justifies a separate task.
TASK_MIN_ROWS = PositiveIntSetting("spark.meterline.task.minRows", 50_000)
# Maximum on-disk size of a small table. Reports on small tables assign row numbers in a single
# task, and writes and merges shuffle them as plain rows.
SMALL_TABLE_MAX_BYTES = PositiveIntSetting(
    "spark.meterline.smallTable.maxBytes", 32 * _MIB
)
# Target maximum number of rows for one task to sort, write or hold as a group.
TASK_MAX_ROWS = PositiveIntSetting("spark.meterline.task.maxRows", 2_000_000)
# Maximum rows per table file, which also bounds how many rows a single correction rewrites.
TABLE_FILE_MAX_ROWS = PositiveIntSetting("spark.meterline.table.fileMaxRows", 500_000)
# Maximum measured size of a lookup table for a broadcast join.
BROADCAST_MAX_BYTES = PositiveIntSetting(
    "spark.meterline.broadcast.maxBytes", 64 * _MIB
)
# Maximum size of a CSV file read whole by a single task; larger files are split.
WHOLE_FILE_MAX_BYTES = PositiveIntSetting(
    "spark.meterline.csv.wholeFileMaxBytes", 32 * _MIB
)
# A split file with a larger record (e.g. from an unclosed quote) is reported and not loaded.
RECORD_MAX_BYTES = PositiveIntSetting("spark.meterline.csv.recordMaxBytes", 128 * _MIB)
# Approximate number of new files read from storage in each run of an incremental load.
FILES_PER_RUN = PositiveIntSetting("spark.meterline.csv.filesPerRun", 20_000)
# Number of saved filters evaluated in a single scan of the trips.
FILTERS_PER_SCAN = PositiveIntSetting("spark.meterline.filters.perScan", 500)


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to fully utilize the cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count for ``row_count`` rows: all cores if worthwhile, more if required."""
    preferred_tasks = min(parallelism(spark), -(-row_count // TASK_MIN_ROWS.of(spark)))
    required_tasks = -(-row_count // TASK_MAX_ROWS.of(spark))
    return max(1, preferred_tasks, required_tasks)


def get_sort_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count for sorting ``row_count`` rows after a shuffle."""
    return min(get_task_count(spark, row_count), MAX_SORT_TASKS)
