"""Validate deliveries (batches of changes) against the accounting identity before publishing."""

from pyspark.sql import DataFrame

from alicerce.amendments.changes import IS_UPSERT
from alicerce.functions.credit import IS_ELIGIBLE, IDENTITY_GAP, IDENTITY_TOLERANCE
from alicerce.functions.expressions import aliased_columns
from alicerce.operators.checks import get_check_status
from alicerce.operators.parallel import run_together
from alicerce.sources.scratch import materialize
from alicerce.sources.warehouse import Warehouse

DELIVERY_VERDICTS_TABLE = "delivery_verdicts"
PUBLISHED_CHANGES_TABLE = "published_changes"
QUARANTINED_CHANGES_TABLE = "quarantined_changes"


def validate_deliveries(changes: DataFrame) -> DataFrame:
    """Check each delivery's eligible upserts against the accounting identity. Expects deduplicated input."""
    should_check = f"{IS_UPSERT} AND {IS_ELIGIBLE}"
    check_columns = aliased_columns(
        checked=should_check, gap=f"if({should_check}, {IDENTITY_GAP}, NULL)"
    )
    return (
        changes.select("batch_id", *check_columns)
        .groupBy("batch_id")
        .agg(
            *aliased_columns(
                eligible_rows="count_if(checked)",
                violation_count=f"count_if(gap > {IDENTITY_TOLERANCE})",
                uncheckable_rows="count_if(checked AND gap IS NULL)",
                largest_gap="max(gap)",
            )
        )
        .select("*", *aliased_columns(status=get_check_status("violation_count")))
    )


def publish_or_quarantine_deliveries(
    warehouse: Warehouse, changes: DataFrame
) -> DataFrame:
    """Publish valid deliveries, quarantine invalid ones and return all stored validation results.

    A single violation makes a delivery unreliable, so all of its rows are quarantined. A resent
    delivery, corrected or not, overwrites its previous rows in all three tables.
    """
    key_columns = ["batch_id"]
    deduplicated = materialize(changes.distinct())
    results = materialize(validate_deliveries(deduplicated))

    def upsert_by_status(table: str, status: str) -> None:
        matched = deduplicated.join(
            results.where(f"status = '{status}'"), key_columns, "left_semi"
        )
        warehouse.upsert(table, matched, key_columns, cleared=results)

    run_together(
        warehouse.spark,
        lambda: upsert_by_status(PUBLISHED_CHANGES_TABLE, "PASS"),
        lambda: upsert_by_status(QUARANTINED_CHANGES_TABLE, "FAIL"),
        lambda: warehouse.upsert(DELIVERY_VERDICTS_TABLE, results, key_columns),
    )
    return warehouse.read(DELIVERY_VERDICTS_TABLE)
