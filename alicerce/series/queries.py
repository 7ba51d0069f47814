"""Rate series queries. Each reads its input tables from a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from alicerce.functions.expressions import quoted
from alicerce.functions.rates import INCC, IPCA, SELIC
from alicerce.series import audits, history, macro, snapshots, trends
from alicerce.series.catalog import parse_catalog
from alicerce.sources.tables import read_table
from alicerce.sources.warehouse import Warehouse

__all__ = [
    "compound_daily_series",
    "duplicate_series_keys",
    "fetch_health_report",
    "latest_snapshot_per_series",
    "macro_indicators_with_incc",
    "missing_series",
    "monthly_series_forecast",
    "out_of_window_observations",
    "series_as_known_on",
    "series_calendar_fill",
    "series_coverage",
    "series_gaps",
    "series_inflation_correlation",
    "series_revision_history",
    "snapshot_diff",
    "trailing_twelve_month_rates",
    "union_series",
    "upsert_series_observations",
]


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and parse the series catalog."""
    return parse_catalog(read_table(spark, data_dir, "series_config"))


def load_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw rows of all ingested snapshots."""
    return read_table(spark, data_dir, "series_snapshots")


def load_observations(
    spark: SparkSession,
    data_dir: str,
    codes: Sequence[int] = (),
    frequency: str | None = None,
) -> DataFrame:
    """Load observations from the latest snapshots, reading and parsing only the requested series."""
    raw_snapshots = load_snapshots(spark, data_dir)
    catalog = load_catalog(spark, data_dir)
    if codes:
        code_filter = f"series_code IN ({', '.join(map(str, codes))})"
        raw_snapshots = raw_snapshots.where(code_filter)
        catalog = catalog.where(code_filter)
    if frequency:
        catalog = catalog.where(f"frequency = {quoted(frequency)}")
    return snapshots.parse_observations(
        snapshots.get_latest_snapshots(raw_snapshots, catalog)
    )


def union_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshots of all configured series as a single unparsed table."""
    catalog = load_catalog(spark, data_dir)
    return snapshots.get_latest_snapshots(load_snapshots(spark, data_dir), catalog)


def latest_snapshot_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' latest snapshot by file and extraction time to detect restored files."""
    raw_snapshots = load_snapshots(spark, data_dir)
    return snapshots.compare_latest_snapshot_rules(
        raw_snapshots, load_catalog(spark, data_dir)
    )


def compound_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound each daily series into monthly rates."""
    return macro.aggregate_by_month(
        load_observations(spark, data_dir, frequency="daily")
    ).selectExpr(
        "series_code", "reference_month", "value_count", "compounded AS monthly_percent"
    )


def macro_indicators_with_incc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly interest, consumer inflation and construction cost inflation."""
    return macro.build_construction_cost_view(
        load_observations(spark, data_dir, [SELIC, IPCA, INCC])
    )


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data coverage per configured series to identify missing and stale series."""
    return audits.coverage(
        load_observations(spark, data_dir), load_catalog(spark, data_dir)
    )


def missing_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the configured series that have no parseable observations and need refetching."""
    return audits.find_missing_series(
        load_observations(spark, data_dir), load_catalog(spark, data_dir)
    )


def out_of_window_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations outside their series' configured date range."""
    return audits.find_out_of_window_observations(
        load_observations(spark, data_dir), load_catalog(spark, data_dir)
    )


def duplicate_series_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate dates in each series' latest snapshot."""
    return audits.repeated_dates(load_observations(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps within each series that a check of its first and last dates would miss."""
    return audits.find_gaps(load_observations(spark, data_dir))


def fetch_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' fetch counts by outcome and its failures since the last success."""
    return audits.summarize_fetch_health(read_table(spark, data_dir, "series_payloads"))


def trailing_twelve_month_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound each monthly series over the year to date and the trailing twelve months."""
    return trends.compute_trailing_factors(
        load_observations(spark, data_dir, frequency="monthly")
    )


def series_calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each daily series over weekends and gaps."""
    return trends.forward_fill_daily(
        load_observations(spark, data_dir, frequency="daily")
    )


def series_inflation_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each monthly series with consumer inflation at lags of up to three months."""
    monthly = load_observations(spark, data_dir, frequency="monthly")
    return trends.compute_lagged_correlation(
        monthly, load_observations(spark, data_dir, [IPCA])
    )


def monthly_series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each monthly series twelve months ahead."""
    return trends.compute_autoregressive_forecast(
        load_observations(spark, data_dir, frequency="monthly")
    )


def upsert_series_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all snapshots into a table of the latest known value per series and date."""
    return history.merge_snapshots(
        Warehouse.temporary(spark), load_snapshots(spark, data_dir)
    )


def series_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every revision the publisher made to a previously fetched value."""
    return history.find_revisions(load_snapshots(spark, data_dir))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations added, removed or changed by each series' latest snapshot."""
    return history.diff_latest_snapshots(load_snapshots(spark, data_dir))


def series_as_known_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' latest known value as of each past month end."""
    return history.get_values_as_of_month_ends(load_snapshots(spark, data_dir))
