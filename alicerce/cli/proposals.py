"""CLI commands for the proposal pipeline."""

from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from alicerce.amendments import changes as book
from alicerce.amendments import deliveries, history, totals
from alicerce.cli.options import (
    CHANGES,
    CITIES,
    DATA,
    PROPOSALS,
    WAREHOUSE,
    Option,
    command,
    make_table_reader,
)
from alicerce.operators.checks import log_report, raise_on_violations, run_checks
from alicerce.plans import proposals as jobs
from alicerce.plans.export import export_tables
from alicerce.proposals.audits import proposal_checks
from alicerce.proposals.processing import process_raw_proposals
from alicerce.proposals.synthetic import (
    DEFAULT_ANCHOR_DATE,
    DEFAULT_SEED,
    generate_synthetic_proposals,
)
from alicerce.sources.serving import ServingDatabase
from alicerce.sources.warehouse import Warehouse


def _parse_rename(text: str) -> tuple[str, str]:
    table, new_name = text.split("=")
    return table, new_name


RENAME = Option(
    "rename",
    "new names",
    type=_parse_rename,
    nargs="+",
    default=[],
    metavar="TABLE=NAME",
)
STANDARDS = Option(
    "standards", "finish standards", make_table_reader("finish_standards"), default=None
)
GENERATOR_OPTIONS = (
    CITIES,
    STANDARDS,
    Option("rows", "number of proposals", type=int, default=50),
    Option("seed", "seed of all draws", type=int, default=DEFAULT_SEED),
    Option(
        "anchor",
        "latest proposal date",
        type=date.fromisoformat,
        default=DEFAULT_ANCHOR_DATE,
    ),
)


@command(DATA, *GENERATOR_OPTIONS)
def generate_portfolio(_: SparkSession, data: str, rows: int, **settings: Any) -> None:
    """Overwrite the proposals table in the input directory with synthetic data."""
    jobs.store_raw_proposals(
        generate_synthetic_proposals(row_count=rows, **settings), data
    )


@command(WAREHOUSE, *GENERATOR_OPTIONS)
def build_synthetic(
    _: SparkSession, warehouse: Warehouse, rows: int, **settings: Any
) -> None:
    """Generate and process synthetic proposals, then build the warehouse's portfolio tables."""
    jobs.build_from_invented(
        warehouse, generate_synthetic_proposals(row_count=rows, **settings)
    )


@command(WAREHOUSE, PROPOSALS, CITIES, STANDARDS)
def clean_proposals(
    _: SparkSession, warehouse: Warehouse, proposals: DataFrame, **registries: DataFrame
) -> None:
    """Clean, deduplicate and store proposals, and quarantine IDs with conflicting rows."""
    jobs.publish_clean(warehouse, proposals, **registries)


@command(WAREHOUSE, PROPOSALS)
def process_proposals(
    _: SparkSession, warehouse: Warehouse, proposals: DataFrame
) -> None:
    """Publish the eligible proposals with their KPIs if they pass the accounting identity check."""
    jobs.publish_proposals(warehouse, proposals)


@command(PROPOSALS, CITIES)
def validate_proposals(
    _: SparkSession, proposals: DataFrame, cities: DataFrame
) -> None:
    """Run the data quality checks on the eligible proposals."""
    raise_on_violations(
        log_report(
            run_checks(process_raw_proposals(proposals), proposal_checks(cities))
        )
    )


@command(WAREHOUSE)
def build_portfolio(_: SparkSession, warehouse: Warehouse) -> None:
    """Build the four portfolio tables from the processed proposals."""
    jobs.build_portfolio(warehouse)


@command(
    WAREHOUSE,
    Option("rows_per_insert", "size of an insert batch", type=int, default=500),
    Option("connections", "most connections at a time", type=int, default=8),
    RENAME,
)
def export(
    _: SparkSession, warehouse: Warehouse, rename: list[tuple[str, str]], **limits: int
) -> None:
    """Export the five dashboard tables to the database configured by environment variables."""
    export_tables(
        warehouse, ServingDatabase.from_environment(), rename=dict(rename), **limits
    )


@command(WAREHOUSE, PROPOSALS, RENAME)
def refresh_dashboard(
    _: SparkSession,
    warehouse: Warehouse,
    proposals: DataFrame,
    rename: list[tuple[str, str]],
) -> None:
    """Run the full proposal pipeline, and export if a database is configured in the environment."""
    jobs.refresh_dashboard(
        warehouse, proposals, ServingDatabase.if_configured(), dict(rename)
    )


@command(WAREHOUSE, CHANGES)
def gate_deliveries(_: SparkSession, warehouse: Warehouse, changes: DataFrame) -> None:
    """Publish valid deliveries of changes and quarantine invalid ones."""
    deliveries.publish_or_quarantine_deliveries(warehouse, changes)


@command(WAREHOUSE, PROPOSALS, CHANGES)
def merge_changes(
    _: SparkSession, warehouse: Warehouse, proposals: DataFrame, changes: DataFrame
) -> None:
    """Merge a batch of changes into the proposal book, initializing it on the first run."""
    book.initialize_proposal_book(warehouse, proposals)
    book.merge_changes(warehouse, changes)


@command(WAREHOUSE, PROPOSALS, CHANGES)
def update_monthly_totals(
    _: SparkSession, warehouse: Warehouse, proposals: DataFrame, changes: DataFrame
) -> None:
    """Apply a batch of changes to the monthly totals, initializing them on the first run."""
    monthly_totals = totals.create_monthly_totals(warehouse)
    monthly_totals.start(proposals)
    monthly_totals.apply(changes)


@command(
    WAREHOUSE,
    Option("changes", "all changes so far", make_table_reader("proposal_updates")),
)
def record_versions(_: SparkSession, warehouse: Warehouse, changes: DataFrame) -> None:
    """Rebuild and overwrite the version history of proposal terms."""
    warehouse.replace(
        history.VERSION_HISTORY_TABLE, history.build_version_history(changes)
    )


COMMANDS = [
    generate_portfolio,
    build_synthetic,
    clean_proposals,
    process_proposals,
    validate_proposals,
    build_portfolio,
    export,
    refresh_dashboard,
    gate_deliveries,
    merge_changes,
    update_monthly_totals,
    record_versions,
]
