"""Batch jobs exposed as queries that read an input directory and write to a temporary warehouse."""

import logging
import os
from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from alicerce.errors import DataQualityError
from alicerce.functions.expressions import aliased_columns, quoted
from alicerce.functions.numeric import rounded
from alicerce.functions.rates import IPCA, SELIC
from alicerce.plans import archive, build, landing, rates
from alicerce.plans.tables import (
    MACRO_INDICATORS,
    PROCESSED_PROPOSALS,
    PROCESSED_SERIES,
    RESPONSE_ARCHIVE,
)
from alicerce.proposals.processing import process_raw_proposals
from alicerce.proposals.queries import load_processed
from alicerce.proposals.synthetic import generate_synthetic_proposals
from alicerce.series.macro import macro_indicators
from alicerce.series.queries import load_catalog, load_observations, load_snapshots
from alicerce.series.snapshots import get_latest_snapshots
from alicerce.sources.rate_service import Transport, fetch_responses
from alicerce.sources.responses import record_responses, replay_responses
from alicerce.sources.scratch import create_scratch_folder
from alicerce.sources.tables import read_table, table_path
from alicerce.sources.warehouse import Warehouse

__all__ = [
    "build_macro_indicators",
    "compact_snapshot_archive",
    "fetch_live_series",
    "ingest_series_snapshots",
    "process_rate_series",
    "quarantine_unreadable_observations",
    "raw_json_archive",
    "read_series_window",
    "refresh_rates_end_to_end",
    "validate_rate_series",
    "validate_series_catalog",
]

log = logging.getLogger(__name__)


def _load_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "series_payloads")


def _generate_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    return generate_synthetic_proposals(
        read_table(spark, data_dir, "cities"),
        read_table(spark, data_dir, "finish_standards"),
        row_count=read_table(spark, data_dir, "proposals").count(),
    )


def _create_warehouse_with_table(table_name: str, df: DataFrame) -> Warehouse:
    warehouse = Warehouse.temporary(df.sparkSession)
    warehouse.replace(table_name, df)
    return warehouse


def _summarize_tables(tables: Mapping[str, DataFrame], **metrics: str) -> DataFrame:
    summaries = [
        df.agg(
            *aliased_columns(table_name=quoted(name), row_count="count(*)", **metrics)
        )
        for name, df in tables.items()
    ]
    return reduce(lambda acc, df: acc.union(df), summaries)


def validate_series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five series catalog checks and return the report without raising on violations."""
    config = read_table(spark, data_dir, "series_config")
    return rates.validate_catalog(Warehouse.temporary(spark), config, strict=False)


def fetch_live_series(
    spark: SparkSession, data_dir: str, transport: Transport | None = None
) -> DataFrame:
    """Fetch all configured series from the rate service, raising on errors or empty responses."""
    catalog = load_catalog(spark, data_dir)
    responses = fetch_responses(catalog, transport=transport)
    return landing.ingest_responses(
        Warehouse.temporary(spark), responses, catalog, strict=True
    )


def ingest_series_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the recorded rate service responses and return the resulting snapshots."""
    responses = _load_responses(spark, data_dir)
    catalog = load_catalog(spark, data_dir)
    return landing.ingest_responses(Warehouse.temporary(spark), responses, catalog)


def raw_json_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the responses and return the archive of valid ones, with their bodies unmodified."""
    warehouse = Warehouse.temporary(spark)
    catalog = load_catalog(spark, data_dir)
    landing.ingest_responses(warehouse, _load_responses(spark, data_dir), catalog)
    return warehouse.read(RESPONSE_ARCHIVE)


def read_series_window(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2023, 1, 1),
    end: date = date(2024, 12, 31),
) -> DataFrame:
    """Read all configured series for a date range by replaying recorded service responses."""
    warehouse = Warehouse.temporary(spark)
    recording_path = f"{warehouse.root}/recording"
    record_responses(_load_responses(spark, data_dir), recording_path)
    responses = replay_responses(spark, recording_path)
    catalog = load_catalog(spark, data_dir)
    return landing.read_window(warehouse, responses, catalog, start, end)


def process_rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, store and return the observations in each configured series' latest snapshot."""
    catalog = load_catalog(spark, data_dir)
    latest_snapshots = get_latest_snapshots(load_snapshots(spark, data_dir), catalog)
    return rates.process_series(Warehouse.temporary(spark), latest_snapshots, catalog)


def build_macro_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store monthly compounded interest, consumer inflation and real interest."""
    warehouse = _create_warehouse_with_table(
        PROCESSED_SERIES, load_observations(spark, data_dir, [SELIC, IPCA])
    )
    return rates.build_macro(warehouse).drop("created_at").orderBy("reference_month")


def validate_rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eight quality checks on the series and macro tables without raising on violations."""
    warehouse = _create_warehouse_with_table(
        PROCESSED_SERIES, load_observations(spark, data_dir)
    )
    warehouse.replace(
        MACRO_INDICATORS, macro_indicators(warehouse.read(PROCESSED_SERIES))
    )
    return rates.validate_series(warehouse, load_catalog(spark, data_dir), strict=False)


def refresh_rates_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full rate pipeline and return the macro table; failed checks are only reported."""
    responses = _load_responses(spark, data_dir)
    catalog = load_catalog(spark, data_dir)
    macro = rates.refresh_rates(
        Warehouse.temporary(spark), responses, catalog, strict=False
    )
    return macro.drop("created_at").orderBy("reference_month")


def quarantine_unreadable_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the ingested rows whose date or value cannot be parsed."""
    return rates.quarantine_unparseable_rows(
        Warehouse.temporary(spark), load_snapshots(spark, data_dir)
    )


def compact_snapshot_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all snapshots into a new archive and summarize it by month."""
    snapshots = load_snapshots(spark, data_dir)
    archive_dir = create_scratch_folder(spark, "archive")
    return archive.summarize_archive(archive.compact_snapshots(snapshots, archive_dir))
