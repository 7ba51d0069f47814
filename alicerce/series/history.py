"""Derive revisions, diffs and point-in-time values from the full snapshot history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from alicerce.functions.dates import month_number, month_start
from alicerce.functions.expressions import aliased_columns
from alicerce.functions.parsing import parse_timestamp_month
from alicerce.operators.joins import broadcast_if_small, join_groups
from alicerce.operators.sizing import compute_partition_count
from alicerce.series.snapshots import complete, parse_observations
from alicerce.sources.responses import FETCH_KEY
from alicerce.sources.scratch import materialize
from alicerce.sources.warehouse import Warehouse

KNOWN_VALUES = "series_known_values"

OBSERVATION_KEY = ["series_code", "reference_date"]


def _parse_complete_observations(snapshots: DataFrame) -> DataFrame:
    return complete(parse_observations(snapshots))


def get_latest_known_values(snapshots: DataFrame) -> DataFrame:
    """Return the latest value per series and date, with the first and last extraction timestamps.

    Supports both batch and streaming DataFrames.
    """
    timestamp_columns = aliased_columns(
        first_stamp="extraction_timestamp", last_stamp="extraction_timestamp"
    )
    known_values = _parse_complete_observations(snapshots).select(
        *OBSERVATION_KEY, "value", "extraction_timestamp"
    )
    if not snapshots.isStreaming:
        known_values = _repartition_by_observation(known_values, snapshots.count())
    return _aggregate_known_values(
        known_values.select(*OBSERVATION_KEY, "value", *timestamp_columns)
    )


def _repartition_by_observation(known_values: DataFrame, row_count: int) -> DataFrame:
    """Repartition by key so :func:`_aggregate_known_values` avoids sorting each scan task's input."""
    return known_values.repartition(
        compute_partition_count(known_values.sparkSession, row_count), *OBSERVATION_KEY
    )


def _aggregate_known_values(known_values: DataFrame) -> DataFrame:
    """Aggregate known values by key. The operation is commutative, associative and idempotent."""
    return (
        known_values.groupBy(*OBSERVATION_KEY)
        .agg(
            *aliased_columns(
                first_stamp="min(first_stamp)", last="max(struct(last_stamp, value))"
            )
        )
        .selectExpr(*OBSERVATION_KEY, "last.value", "first_stamp", "last.last_stamp")
    )


def merge_snapshots(warehouse: Warehouse, snapshots: DataFrame) -> DataFrame:
    """Upsert a batch of snapshots into the known values table, rewriting only affected buckets."""
    known_values = get_latest_known_values(snapshots)
    if warehouse.exists(KNOWN_VALUES):
        incoming = materialize(known_values)
        existing = warehouse.lookup(KNOWN_VALUES, incoming, OBSERVATION_KEY)
        known_values = _aggregate_known_values(
            _repartition_by_observation(
                incoming.unionByName(existing), 2 * incoming.count()
            )
        )
    warehouse.upsert(KNOWN_VALUES, known_values, OBSERVATION_KEY)
    return warehouse.read(KNOWN_VALUES)


def find_revisions(snapshots: DataFrame) -> DataFrame:
    """Return every change in an observation's value between consecutive fetches.

    Shuffles once, by series and period. The period is a week, or a quarter for the first of a month,
    which is how monthly values are dated. This keeps a snapshot's rows in runs with the same series
    and timestamp, which compress well. Short periods limit skew from frequently fetched series.
    """
    period = expr(
        "trunc(reference_date, if(day(reference_date) = 1, 'quarter', 'week'))"
    )
    window_spec = (
        "PARTITION BY series_code, reference_date, period ORDER BY extraction_timestamp"
    )
    over_clause = f"OVER ({window_spec}, new_value)"
    return (
        _parse_complete_observations(snapshots)
        # The two columns that vary within a run compress better when adjacent.
        .selectExpr(
            "series_code",
            "extraction_timestamp",
            "value AS new_value",
            "reference_date",
        )
        .repartition("series_code", period)
        .withColumn("period", period)
        # Deduplicate by keeping the last row per timestamp, which has the maximum value. A groupBy
        # would buffer every row in addition to the sort.
        .select(
            "*",
            *aliased_columns(next_stamp=f"lead(extraction_timestamp) {over_clause}"),
        )
        .where("next_stamp IS DISTINCT FROM extraction_timestamp")
        .selectExpr(
            *OBSERVATION_KEY,
            "extraction_timestamp",
            f"lag(extraction_timestamp) {over_clause} AS previous_stamp",
            f"lag(new_value) {over_clause} AS old_value",
            "new_value",
        )
        .where("old_value <> new_value")
    )


def diff_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the observations added, removed or changed between each series' two latest fetches."""
    recency_rank = "row_number() OVER (PARTITION BY series_code ORDER BY extraction_timestamp DESC)"
    last_two_fetches = (
        snapshots.select(*FETCH_KEY)
        .distinct()
        .select("*", *aliased_columns(age=recency_rank))
        .where("age <= 2")
        .select(
            "*", *aliased_columns(fetches="count(*) OVER (PARTITION BY series_code)")
        )
        .where("fetches = 2")
        .drop("fetches")
    )
    change_kind = """CASE WHEN old_value IS NULL THEN 'added'
                   WHEN new_value IS NULL THEN 'removed' ELSE 'changed' END"""
    return (
        _parse_complete_observations(
            snapshots.join(broadcast_if_small(last_two_fetches), FETCH_KEY)
        )
        .groupBy(*OBSERVATION_KEY)
        .agg(
            *aliased_columns(
                old_value="max(value) FILTER (WHERE age = 2)",
                new_value="max(value) FILTER (WHERE age = 1)",
            )
        )
        .where("old_value IS DISTINCT FROM new_value")
        .selectExpr(
            *OBSERVATION_KEY, f"{change_kind} AS change_kind", "old_value", "new_value"
        )
    )


def get_values_as_of_month_ends(snapshots: DataFrame) -> DataFrame:
    """Return each series' latest value as of every month end, without look-ahead bias.

    Only the last fetch of a month can be current at month end, so only those fetches are parsed.
    """
    month_end_fetches = materialize(
        snapshots.select(*FETCH_KEY)
        .distinct()
        .groupBy(
            "series_code",
            *aliased_columns(
                month=month_number(parse_timestamp_month("extraction_timestamp"))
            ),
        )
        .agg(*aliased_columns(extraction_timestamp="max(extraction_timestamp)"))
    )
    latest_values = (
        _parse_complete_observations(
            join_groups(snapshots, month_end_fetches, FETCH_KEY, "left_semi")
        )
        .groupBy(*FETCH_KEY)
        .agg(*aliased_columns(latest="max(struct(reference_date, value))"))
    )
    next_fetch_month = "lead(month) OVER (PARTITION BY series_code ORDER BY month)"
    return (
        month_end_fetches.withColumn(
            "last_month", month_end_fetches.agg(F.max("month")).scalar()
        )
        .select(
            "*", *aliased_columns(until=f"coalesce({next_fetch_month} - 1, last_month)")
        )
        .join(latest_values, FETCH_KEY, "left")
        .selectExpr("*", "explode(sequence(month, until)) AS cutoff_month")
        .selectExpr(
            "series_code",
            f"last_day({month_start('cutoff_month')}) AS cutoff",
            "extraction_timestamp",
            "latest.reference_date AS latest_date",
            "latest.value AS latest_value",
        )
    )
