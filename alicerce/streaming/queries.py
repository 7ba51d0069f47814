"""Queries that run each streaming job over a full input table, using a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession

from alicerce import schemas
from alicerce.amendments.totals import create_exposure_totals
from alicerce.functions.credit import ID, KPIS
from alicerce.plans.tables import MACRO_INDICATORS, PROCESSED_SERIES
from alicerce.series.queries import load_catalog
from alicerce.sources.tables import read_table, table_path
from alicerce.sources.warehouse import Warehouse
from alicerce.streaming import intake, rates, surveillance
from alicerce.streaming.runner import read_stream

__all__ = [
    "stream_amendment_sessions",
    "stream_live_exposure",
    "stream_ltv_breach_alerts",
    "stream_macro_indicators",
    "stream_proposal_intake",
    "stream_series_collection",
    "stream_weekly_intake",
]


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table as a file stream."""
    return read_stream(spark, table_path(data_dir, table), schemas.INPUT_TABLES[table])


def stream_series_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed series from a stream of rate service responses."""
    warehouse = Warehouse.temporary(spark)
    responses = stream_table(spark, data_dir, "series_payloads")
    rates.collect_series(warehouse, responses, load_catalog(spark, data_dir)).drain()
    return warehouse.read(PROCESSED_SERIES)


def stream_macro_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly interest, inflation and real interest from a stream of snapshots."""
    warehouse = Warehouse.temporary(spark)
    snapshots = stream_table(spark, data_dir, "series_snapshots")
    rates.track_macro_indicators(warehouse, snapshots).drain()
    return warehouse.read(MACRO_INDICATORS).drop("created_at")


def stream_proposal_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated proposal versions, accepted with KPIs or quarantined with a reason."""
    warehouse = Warehouse.temporary(spark)
    intake.admit_versions(
        warehouse, stream_table(spark, data_dir, "proposal_updates")
    ).drain()
    accepted_df = warehouse.read(intake.ACCEPTED_VERSIONS)
    quarantined_df = warehouse.read(intake.QUARANTINED_VERSIONS)
    versions_df = accepted_df.unionByName(quarantined_df, allowMissingColumns=True)
    return versions_df.select("update_id", ID, "status", *KPIS)


def stream_weekly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed submissions per region over a seven-day sliding window."""
    warehouse = Warehouse.temporary(spark)
    intake.monitor_intake(
        warehouse, stream_table(spark, data_dir, "proposal_updates")
    ).drain()
    return warehouse.read(intake.WEEKLY_INTAKE)


def stream_live_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exposure per region and scenario, updated incrementally from a change stream."""
    warehouse = Warehouse.temporary(spark)
    changes = stream_table(spark, data_dir, "proposal_updates")
    intake.track_exposure(
        warehouse, changes, read_table(spark, data_dir, "proposals")
    ).drain()
    return create_exposure_totals(warehouse).read()


def stream_ltv_breach_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed changes that caused a proposal to exceed the loan-to-cost limit."""
    warehouse = Warehouse.temporary(spark)
    changes = stream_table(spark, data_dir, "proposal_updates")
    surveillance.alert_on_breaches(warehouse, changes).drain()
    return warehouse.read(surveillance.LTV_ALERTS)


def stream_amendment_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each proposal's streamed changes to help detect manipulated figures."""
    warehouse = Warehouse.temporary(spark)
    changes = stream_table(spark, data_dir, "proposal_updates")
    surveillance.group_sessions(warehouse, changes).drain()
    return warehouse.read(surveillance.EDITING_SESSIONS)
