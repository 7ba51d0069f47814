"""CLI commands for the rate pipeline."""

from pyspark.sql import DataFrame, SparkSession

from alicerce.cli.options import (
    CATALOG,
    RESPONSES,
    SNAPSHOTS,
    WAREHOUSE,
    Option,
    command,
    make_table_reader,
)
from alicerce.plans import archive, landing, rates
from alicerce.plans.publishing import log_summary
from alicerce.series import history
from alicerce.series.snapshots import get_latest_snapshots
from alicerce.sources.rate_service import (
    SERIES_URL,
    fetch_responses,
    make_http_transport,
)
from alicerce.sources.tables import read_snapshot_files
from alicerce.sources.warehouse import Warehouse


@command(
    WAREHOUSE,
    Option(
        "catalog",
        "series, if not the built-in",
        make_table_reader("series_config"),
        default=None,
    ),
)
def validate_catalog(_: SparkSession, warehouse: Warehouse, catalog: DataFrame) -> None:
    """Validate a series catalog and store the codes that violate each rule."""
    rates.validate_catalog(warehouse, catalog)


@command(
    WAREHOUSE,
    CATALOG,
    Option(
        "url", "address of a series, with {code}, {start} and {end}", default=SERIES_URL
    ),
    Option("timeout", "seconds to wait for an answer", type=float, default=30),
    Option("connections", "most requests at a time", type=int, default=8),
    Option("lenient", "succeed even if some series fail", action="store_true"),
)
def fetch_series(
    _: SparkSession,
    warehouse: Warehouse,
    catalog: DataFrame,
    url: str,
    timeout: float,
    connections: int,
    lenient: bool,
) -> None:
    """Fetch and ingest every configured series from the rate API."""
    responses = fetch_responses(catalog, url, make_http_transport(timeout), connections)
    landing.ingest_responses(warehouse, responses, catalog, strict=not lenient)


@command(
    WAREHOUSE,
    RESPONSES,
    CATALOG,
    Option("strict", "fail on a failed or empty response", action="store_true"),
)
def ingest_series(
    _: SparkSession,
    warehouse: Warehouse,
    responses: DataFrame,
    catalog: DataFrame,
    strict: bool,
) -> None:
    """Archive recorded responses and ingest them as snapshots."""
    landing.ingest_responses(warehouse, responses, catalog, strict)


@command(
    WAREHOUSE,
    CATALOG,
    Option(
        "snapshots", "snapshot files to use instead of the landed ones", default=None
    ),
    Option(
        "strict", "fail on an unreadable row or a missing series", action="store_true"
    ),
)
def process_series(
    spark: SparkSession,
    warehouse: Warehouse,
    catalog: DataFrame,
    snapshots: str | None,
    strict: bool,
) -> None:
    """Parse the latest snapshot of each configured series into typed columns."""
    if snapshots:
        latest_snapshots = get_latest_snapshots(
            read_snapshot_files(spark, snapshots), catalog
        )
    else:
        latest_snapshots = landing.read_latest_snapshots(warehouse, catalog)
    rates.process_series(warehouse, latest_snapshots, catalog, strict)


@command(WAREHOUSE)
def build_macro(_: SparkSession, warehouse: Warehouse) -> None:
    """Build the monthly table of interest, inflation and real interest."""
    rates.build_macro(warehouse)


@command(WAREHOUSE, CATALOG)
def validate_series(_: SparkSession, warehouse: Warehouse, catalog: DataFrame) -> None:
    """Run the data quality checks on the typed series and the macro table."""
    rates.validate_series(warehouse, catalog)


@command(WAREHOUSE, RESPONSES, CATALOG)
def refresh_rates(
    _: SparkSession, warehouse: Warehouse, responses: DataFrame, catalog: DataFrame
) -> None:
    """Run the full rate pipeline, from response ingestion to data quality checks."""
    rates.refresh_rates(warehouse, responses, catalog)


@command(WAREHOUSE, SNAPSHOTS)
def quarantine_observations(
    _: SparkSession, warehouse: Warehouse, snapshots: DataFrame
) -> None:
    """Quarantine snapshot rows whose date or value cannot be parsed."""
    rates.quarantine_unparseable_rows(warehouse, snapshots)


@command(WAREHOUSE, SNAPSHOTS)
def merge_snapshots(
    _: SparkSession, warehouse: Warehouse, snapshots: DataFrame
) -> None:
    """Merge a batch of snapshots into the table of latest known values."""
    history.merge_snapshots(warehouse, snapshots)


@command(
    SNAPSHOTS,
    Option("output", "folder of the archive"),
    Option(
        "replace",
        "replace months that are archived with other rows",
        action="store_true",
    ),
)
def compact_snapshots(
    _: SparkSession, snapshots: DataFrame, output: str, replace: bool
) -> None:
    """Compact snapshot files into an archive partitioned by month."""
    archived = archive.compact_snapshots(snapshots, output, replace)
    log_summary(
        "archive", archive.summarize_archive(archived).orderBy(archive.MONTH_COLUMN)
    )


COMMANDS = [
    validate_catalog,
    fetch_series,
    ingest_series,
    process_series,
    build_macro,
    validate_series,
    refresh_rates,
    quarantine_observations,
    merge_snapshots,
    compact_snapshots,
]
