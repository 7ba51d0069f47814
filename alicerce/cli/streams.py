"""CLI commands for the streaming jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from alicerce import schemas
from alicerce.cli.options import CATALOG, PROPOSALS, WAREHOUSE, Option, command
from alicerce.sources.warehouse import Warehouse
from alicerce.streaming import intake, rates, surveillance
from alicerce.streaming.runner import StreamJob, read_stream

EVERY = Option(
    "every", "keep running at this interval, such as '1 minute'", default=None
)


def _make_source_option(table: str) -> Option:
    reader = partial(read_stream, schema=schemas.INPUT_TABLES[table])
    return Option("source", f"folder in which files of {table} arrive", reader)


def _run_stream(job: StreamJob, every: str | None) -> None:
    if every:
        job.follow(every).awaitTermination()
    else:
        job.drain()


@command(WAREHOUSE, _make_source_option("series_payloads"), CATALOG, EVERY)
def stream_series(
    _: SparkSession,
    warehouse: Warehouse,
    source: DataFrame,
    catalog: DataFrame,
    every: str | None,
) -> None:
    """Ingest incoming responses and update the typed series."""
    _run_stream(rates.collect_series(warehouse, source, catalog), every)


@command(WAREHOUSE, _make_source_option("series_snapshots"), EVERY)
def stream_macro(
    _: SparkSession, warehouse: Warehouse, source: DataFrame, every: str | None
) -> None:
    """Update the macro table from incoming snapshots."""
    _run_stream(rates.track_macro_indicators(warehouse, source), every)


@command(WAREHOUSE, _make_source_option("proposal_updates"), EVERY)
def stream_intake(
    _: SparkSession, warehouse: Warehouse, source: DataFrame, every: str | None
) -> None:
    """Accept or quarantine each incoming proposal version."""
    _run_stream(intake.admit_versions(warehouse, source), every)


@command(WAREHOUSE, _make_source_option("proposal_updates"), EVERY)
def stream_weekly_intake(
    _: SparkSession, warehouse: Warehouse, source: DataFrame, every: str | None
) -> None:
    """Aggregate submissions by region over a one-week sliding window."""
    _run_stream(intake.monitor_intake(warehouse, source), every)


@command(WAREHOUSE, _make_source_option("proposal_updates"), PROPOSALS, EVERY)
def stream_exposure(
    _: SparkSession,
    warehouse: Warehouse,
    source: DataFrame,
    proposals: DataFrame,
    every: str | None,
) -> None:
    """Update exposure by region and scenario from incoming changes."""
    _run_stream(intake.track_exposure(warehouse, source, proposals), every)


@command(WAREHOUSE, _make_source_option("proposal_updates"), EVERY)
def stream_alerts(
    _: SparkSession, warehouse: Warehouse, source: DataFrame, every: str | None
) -> None:
    """Record an alert for each change that breaches the loan-to-cost limit."""
    _run_stream(surveillance.alert_on_breaches(warehouse, source), every)


@command(WAREHOUSE, _make_source_option("proposal_updates"), EVERY)
def stream_sessions(
    _: SparkSession, warehouse: Warehouse, source: DataFrame, every: str | None
) -> None:
    """Group each proposal's incoming changes into editing sessions."""
    _run_stream(surveillance.group_sessions(warehouse, source), every)


COMMANDS = [
    stream_series,
    stream_macro,
    stream_intake,
    stream_weekly_intake,
    stream_exposure,
    stream_alerts,
    stream_sessions,
]
