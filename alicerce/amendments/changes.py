"""Deduplicate proposal changes and merge them into the proposal book."""

from pyspark.sql import DataFrame

from alicerce import schemas
from alicerce.functions.credit import ID
from alicerce.functions.dates import truncate_to_month
from alicerce.functions.expressions import aliased_columns
from alicerce.sources.warehouse import Warehouse

PROPOSAL_BOOK_TABLE = "proposal_book"

IS_UPSERT = "(change_type = 'upsert')"
CHANGE_COLUMNS = ("change_type", "changed_at", "update_id")

# Order changes by event time rather than arrival time, with update_id as the tiebreaker.
_CHANGE_ORDER_KEY = "struct(changed_at, update_id)"


def to_initial_versions(proposals: DataFrame) -> DataFrame:
    """Convert proposals to upsert records with a null timestamp, so any real change supersedes them."""
    return proposals.select(
        "*",
        *aliased_columns(
            change_type="'upsert'",
            changed_at="CAST(NULL AS TIMESTAMP_NTZ)",
            update_id="CAST(NULL AS BIGINT)",
        ),
    )


def split_by_arrival_month(changes: DataFrame) -> list[DataFrame]:
    """Split changes into ordered batches by arrival month, using range filters to allow file skipping."""
    months = sorted(
        changes.selectExpr(truncate_to_month("received_at")).distinct().collect()
    )
    month_filter = "received_at >= {0} AND received_at < {0} + INTERVAL 1 MONTH"
    return [
        changes.where(month_filter.format(f"TIMESTAMP_NTZ'{month}'"))
        for (month,) in months
    ]


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each proposal. Partial aggregation keeps skewed keys cheap."""
    value_columns = ", ".join(column for column in changes.columns if column != ID)
    return (
        changes.where(f"{ID} IS NOT NULL")
        .groupBy(ID)
        .agg(
            *aliased_columns(
                latest=f"max_by(struct({value_columns}), {_CHANGE_ORDER_KEY})"
            )
        )
        .select(ID, "latest.*")
    )


def get_superseding_changes(changes: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each proposal's latest change, unless ``existing`` has the same or a newer version."""
    amended = existing.where("update_id IS NOT NULL")
    return (
        get_latest_changes(changes)
        .join(
            amended.select(ID, *aliased_columns(applied=_CHANGE_ORDER_KEY)), ID, "left"
        )
        .where(f"applied IS NULL OR {_CHANGE_ORDER_KEY} > applied")
        .selectExpr(*existing.columns)
    )


def initialize_proposal_book(warehouse: Warehouse, proposals: DataFrame) -> None:
    """Create the proposal book from the raw proposals if it does not exist."""
    if not warehouse.exists(PROPOSAL_BOOK_TABLE):
        warehouse.upsert(PROPOSAL_BOOK_TABLE, to_initial_versions(proposals), [ID])


def merge_changes(warehouse: Warehouse, changes: DataFrame) -> None:
    """Merge a batch of changes into the proposal book. Batches may be replayed or out of order.

    Withdrawn proposals are kept as tombstones so that a late upsert cannot restore them.
    """
    existing = warehouse.lookup(PROPOSAL_BOOK_TABLE, changes, [ID])
    updates = get_superseding_changes(changes.selectExpr(*existing.columns), existing)
    warehouse.upsert(PROPOSAL_BOOK_TABLE, updates, [ID])


def read_current_proposals(warehouse: Warehouse) -> DataFrame:
    """Read the current version of each proposal in the raw schema, excluding withdrawals."""
    return (
        warehouse.read(PROPOSAL_BOOK_TABLE)
        .where(IS_UPSERT)
        .selectExpr(*schemas.PROPOSALS.names)
    )
