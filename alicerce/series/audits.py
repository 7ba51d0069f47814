"""Audit the rate series for missing, duplicate or out-of-range data and for failed fetches."""

from pyspark.sql import DataFrame

from alicerce.functions.dates import calendar_month_diff
from alicerce.functions.expressions import aliased_columns
from alicerce.operators.checks import (
    HAS_ROWS_CHECK,
    CountCheck,
    check_not_null,
    find_duplicate_keys,
    check_unique,
)
from alicerce.operators.joins import broadcast_if_small, join_groups
from alicerce.operators.sizing import compute_partition_count
from alicerce.series.macro import MACRO_COLUMNS
from alicerce.series.snapshots import complete
from alicerce.sources.responses import FETCH_KEY, OUTCOMES, classify_responses
from alicerce.sources.scratch import materialize

MACRO_CHECKS = (
    HAS_ROWS_CHECK,
    check_not_null("has_no_nulls", MACRO_COLUMNS),
    check_unique("has_no_duplicate_months", ["reference_month"]),
)

# Checks on parsed observations. All run on the output of :func:`compute_series_quality_counts`.
OBSERVATION_CHECKS = (
    CountCheck("has_rows", "if(count(incomplete) = 0, 1, 0)"),
    CountCheck("has_no_nulls", "coalesce(sum(incomplete), 0)"),
    CountCheck("has_no_duplicates", "coalesce(sum(repeated_dates), 0)"),
    CountCheck("has_all_configured_series", "count_if(incomplete IS NULL)"),
    CountCheck("dates_within_expected_range", "coalesce(sum(outside), 0)"),
)


def compute_series_quality_counts(
    observations: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Count rows with nulls, duplicate dates and out-of-range rows per series in a single scan.

    The counts are null for a configured series with no observations.
    """
    required_columns = [
        "reference_date",
        "series_code",
        "series_name",
        "value",
        "source",
        "frequency",
    ]
    date_ranges = broadcast_if_small(
        catalog.select("series_code", "start_date", "end_date")
    )
    count_exprs = aliased_columns(
        incomplete="sum(incomplete)",
        repeated_dates="count_if(held > 1)",
        outside="sum(if(reference_date < start_date OR reference_date > end_date, held, 0))",
    )
    # Keys are nearly unique, so map-side aggregation would buffer each task's entire input.
    num_partitions = compute_partition_count(
        observations.sparkSession, observations.count()
    )
    return (
        observations.repartition(num_partitions, "series_code", "reference_date")
        .groupBy("series_code", "reference_date")
        .agg(
            *aliased_columns(
                held="count(*)",
                incomplete=check_not_null("incomplete", required_columns).violations,
            )
        )
        .transform(join_groups, date_ranges, ["series_code"], "left")
        .groupBy("series_code")
        .agg(*count_exprs)
        .join(catalog.select("series_code"), "series_code", "full")
    )


def find_missing_series(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the configured series that have no rows in ``df``."""
    present_codes = df.select("series_code").distinct()
    return catalog.join(present_codes, "series_code", "left_anti").select(
        "series_code", "series_name"
    )


def find_out_of_window_observations(
    observations: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return observations outside their series' date range, with the distance in days."""
    date_ranges = broadcast_if_small(
        catalog.select("series_code", "start_date", "end_date")
    )
    is_early = "reference_date < start_date"
    return (
        observations.join(date_ranges, "series_code")
        .where(f"{is_early} OR reference_date > end_date")
        .selectExpr(
            "series_code",
            "reference_date",
            "value",
            f"if({is_early}, 'before', 'after') AS side",
            f"abs(datediff(reference_date, if({is_early}, start_date, end_date))) AS days_outside",
        )
    )


def repeated_dates(observations: DataFrame) -> DataFrame:
    """Return the duplicate dates in each series, with their distinct value counts."""
    key = ["series_code", "reference_date"]
    return find_duplicate_keys(
        observations, key, distinct_values="count(DISTINCT value)"
    )


def coverage(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each configured series' observed date range and its lag behind the configured end."""
    observed_ranges = observations.groupBy("series_code").agg(
        *aliased_columns(
            held="count(*)",
            first_date="min(reference_date)",
            last_date="max(reference_date)",
        )
    )
    return catalog.join(observed_ranges, "series_code", "left").selectExpr(
        "series_code",
        "start_date",
        "end_date",
        "coalesce(held, 0) AS observation_count",
        "held IS NULL AS is_missing",
        "first_date",
        "last_date",
        "datediff(end_date, last_date) AS days_behind",
    )


def find_gaps(observations: DataFrame, max_gap_days: int = 5) -> DataFrame:
    """Find skipped months in monthly series and gaps longer than a holiday break in daily series."""
    previous_date = (
        "lag(first_after) OVER (PARTITION BY series_code ORDER BY first_after)"
    )
    skips_month = f"{calendar_month_diff('last_before', 'first_after')} > 1"
    return (
        complete(observations)
        .selectExpr(
            "series_code",
            "frequency = 'daily' AS daily",
            "reference_date AS first_after",
        )
        .distinct()
        .select("*", *aliased_columns(last_before=previous_date))
        .select("*", *aliased_columns(days_apart="datediff(first_after, last_before)"))
        .where(f"if(daily, days_apart > {max_gap_days}, {skips_month})")
        .select("series_code", "last_before", "first_after", "days_apart")
    )


def summarize_fetch_health(responses: DataFrame) -> DataFrame:
    """Count each series' fetches by outcome and its failures since the last successful fetch."""
    fetches = materialize(
        classify_responses(responses).select(*FETCH_KEY, "outcome").distinct()
    )
    successes = fetches.where("outcome = 'good'")
    last_success = successes.groupBy("series_code").agg(
        *aliased_columns(last_good_stamp="max(extraction_timestamp)")
    )
    outcome_counts = {
        f"{outcome}_count": f"count_if(outcome = '{outcome}')" for outcome in OUTCOMES
    }
    failures_since_success = (
        "count_if(last_good_stamp IS NULL OR extraction_timestamp > last_good_stamp)"
    )
    return (
        join_groups(fetches, broadcast_if_small(last_success), ["series_code"], "left")
        .groupBy("series_code", "last_good_stamp")
        .agg(*aliased_columns(**outcome_counts, failures_since=failures_since_success))
        .select("series_code", *outcome_counts, "last_good_stamp", "failures_since")
    )
