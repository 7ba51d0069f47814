"""Exact quantiles for groups of any size.

Spark's built-in ``median`` collects a group's values in one task's memory, and its quantile
sketches are all merged by a single task. Here the scan runs at full parallelism and only counts
rows per value or bucket. The counts are then ranked across range partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from alicerce.functions.expressions import aliased_columns
from alicerce.operators.joins import broadcast_if_small, join_groups
from alicerce.operators.ordering import OrderedGroups

_CONTAINS_MEDIAN = (
    "weight_total BETWEEN 2 * (weight_running - weight) AND 2 * weight_running"
)


def _compute_cumulative_weights(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows (``size``) and non-nulls (``weight``) per ``value``, with cumulative weights."""
    counts_df = values_df.groupBy(*keys, "value").agg(
        *aliased_columns(size="count(*)", weight="count(value)")
    )
    return OrderedGroups.of(counts_df, keys, ["value"]).with_totals("weight").rows


def compute_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_expr: str,
    percentiles: Sequence[int],
    scale: int = 100,
) -> DataFrame:
    """Return the nearest-rank ``value`` for each group and ``percentile``.

    Nulls are ignored, and ``value_count`` is the number of non-null values. Cost grows with the
    number of distinct values, so this works best on rounded data.
    """
    values_df = df.select(*keys, *aliased_columns(value=value_expr)).where(
        "value IS NOT NULL"
    )
    return (
        _compute_cumulative_weights(values_df, keys)
        .select(
            "*",
            *aliased_columns(
                percentile=f"explode(array({', '.join(map(str, percentiles))}))"
            ),
        )
        .where(f"(weight_running - weight) * {scale} < weight_total * percentile")
        .where(f"weight_running * {scale} >= weight_total * percentile")
        .select(
            *keys, "percentile", *aliased_columns(value_count="weight_total"), "value"
        )
    )


def compute_medians(
    df: DataFrame, keys: Sequence[str], value_expr: str, resolution: int = 1000
) -> DataFrame:
    """Return each group's row count (``size``) and the ``median`` of its non-null ``value_expr``.

    For an even count, the two middle values are averaged. A log-scale histogram, whose bucket count
    is bounded by the range of doubles, first finds lower and upper bounds for the median. Only
    values within those bounds are ranked, so ``resolution`` affects performance but not the result.
    """
    values_df = df.select(*keys, *aliased_columns(value=f"double({value_expr})"))
    bucket_expr = f"signum(value) * floor(log1p(abs(value)) * {resolution})"
    partition_by = f"PARTITION BY {', '.join(keys)}"
    bounds_df = (
        values_df.groupBy(*keys, *aliased_columns(bucket=bucket_expr))
        .agg(
            *aliased_columns(weight="count(value)", low="min(value)", high="max(value)")
        )
        .select(
            "*",
            *aliased_columns(
                weight_running=f"sum(weight) OVER ({partition_by} ORDER BY bucket)",
                weight_total=f"sum(weight) OVER ({partition_by})",
            ),
        )
        .where(_CONTAINS_MEDIAN)
        .groupBy(*keys)
        .agg(*aliased_columns(low="min(low)", high="max(high)"))
    )
    collapse_tails_expr = """CASE WHEN value < low THEN double('-infinity')
                        WHEN value > high THEN double('infinity') ELSE value END"""
    joined_df = join_groups(values_df, broadcast_if_small(bounds_df), keys)
    return (
        _compute_cumulative_weights(
            joined_df.select(*keys, *aliased_columns(value=collapse_tails_expr)), keys
        )
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                size="sum(size)", median=f"avg(value) FILTER (WHERE {_CONTAINS_MEDIAN})"
            )
        )
    )
