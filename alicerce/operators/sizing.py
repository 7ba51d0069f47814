"""Partition sizing based on row count.

Spark sizes partitions by compressed bytes, but a sort holds its rows uncompressed. Observations
compress to a few bytes each, so a default-sized partition would expand to gigabytes when sorted.
"""

from math import ceil

from pyspark.sql import SparkSession

ROWS_PER_TASK = 1_000_000

# Below this row count, a separate task and output file are not worth the overhead.
_MIN_ROWS_PER_TASK = 50_000


def compute_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return a partition count targeting :data:`ROWS_PER_TASK`, using all cores given enough rows."""
    min_partitions = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK
    )
    return max(ceil(row_count / ROWS_PER_TASK), min_partitions, 1)
