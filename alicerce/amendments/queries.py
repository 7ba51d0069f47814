"""Queries over proposal changes. Each reads its input tables from ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from alicerce.amendments import changes, deliveries, history, totals
from alicerce.amendments.roll_forward import compute_roll_forward
from alicerce.functions.expressions import aliased_columns
from alicerce.proposals.queries import load_processed
from alicerce.sources.tables import read_table
from alicerce.sources.warehouse import Warehouse

__all__ = [
    "exposure_roll_forward",
    "identity_gate_by_batch",
    "incremental_monthly_origination",
    "merge_proposal_updates",
    "proposal_version_history",
    "scenario_migration_matrix",
]


def _load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "proposal_updates")


def identity_gate_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid deliveries, quarantine the rest and return the validation result for each."""
    return deliveries.publish_or_quarantine_deliveries(
        Warehouse.temporary(spark), _load_changes(spark, data_dir)
    )


def merge_proposal_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all changes into the raw proposals and return the current records."""
    warehouse = Warehouse.temporary(spark)
    changes.initialize_proposal_book(
        warehouse, read_table(spark, data_dir, "proposals")
    )
    changes.merge_changes(warehouse, _load_changes(spark, data_dir))
    return changes.read_current_proposals(warehouse)


def proposal_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of every amended proposal's terms."""
    versions = history.build_version_history(_load_changes(spark, data_dir))
    return Warehouse.temporary(spark).replace(history.VERSION_HISTORY_TABLE, versions)


def scenario_migration_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return proposal counts per scenario transition, with loan totals before and after the changes."""
    processed = load_processed(spark, data_dir)
    return history.compute_scenario_migration(processed, _load_changes(spark, data_dir))


def incremental_monthly_origination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals incrementally, applying one batch of changes per arrival month."""
    monthly_totals = totals.create_monthly_totals(Warehouse.temporary(spark))
    monthly_totals.start(read_table(spark, data_dir, "proposals"))
    for batch in changes.split_by_arrival_month(_load_changes(spark, data_dir)):
        monthly_totals.apply(batch)
    running_total = aliased_columns(
        cumulative_vgv="sum(vgv_total) OVER (ORDER BY mes_proposta NULLS LAST)"
    )
    return (
        monthly_totals.read()
        .select("*", *running_total)
        .orderBy(asc_nulls_last("mes_proposta"))
    )


def exposure_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily opening balances, movements and closing balances of requested credit by region."""
    return compute_roll_forward(
        read_table(spark, data_dir, "proposals"), _load_changes(spark, data_dir)
    )
