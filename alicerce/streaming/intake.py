"""Streaming ingestion of proposal changes: validate versions and monitor volume and exposure."""

from pyspark.sql import DataFrame

from alicerce.amendments.changes import IS_UPSERT
from alicerce.amendments.totals import create_exposure_totals
from alicerce.functions.credit import (
    VIOLATES_IDENTITY,
    IS_ELIGIBLE,
    LOAN,
    REGION,
    SCENARIO,
    UNVIABLE,
)
from alicerce.functions.expressions import aliased_columns, quoted
from alicerce.operators.parallel import run_together
from alicerce.proposals.processing import cast_proposals, with_kpis
from alicerce.sources.warehouse import Warehouse
from alicerce.streaming.runner import StreamJob

ACCEPTED_VERSIONS = "accepted_proposal_versions"
QUARANTINED_VERSIONS = "quarantined_proposal_versions"
WEEKLY_INTAKE = "weekly_intake"


def admit_versions(warehouse: Warehouse, changes: DataFrame) -> StreamJob:
    """Deduplicate upserts, append the valid ones with their KPIs and quarantine the rest."""
    status_expr = f"""CASE WHEN {IS_ELIGIBLE} IS NOT TRUE THEN 'ineligible'
                      WHEN {VIOLATES_IDENTITY} THEN 'identity_violation' ELSE 'accepted' END"""
    upserts_df = changes.where(IS_UPSERT).dropDuplicates(["update_id"])
    classified_df = cast_proposals(upserts_df, keep=["update_id", "changed_at"]).select(
        "*", *aliased_columns(status=status_expr)
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        accepted_df = with_kpis(batch_df.where("status = 'accepted'"))
        quarantined_df = batch_df.where("status <> 'accepted'")
        run_together(
            warehouse.spark,
            lambda: warehouse.append(ACCEPTED_VERSIONS, accepted_df, label),
            lambda: warehouse.append(QUARANTINED_VERSIONS, quarantined_df, label),
        )

    return StreamJob(warehouse, "proposal_intake", classified_df, process_batch)


def monitor_intake(
    warehouse: Warehouse, changes: DataFrame, window_days: int = 7
) -> StreamJob:
    """Aggregate eligible submissions per region over a window that slides by one day.

    Streaming state holds only daily totals, which are exploded into the windows that contain them.
    """
    metrics = {
        "submission_count": "1",
        "unviable_count": f"if({SCENARIO} = {quoted(UNVIABLE)}, 1, 0)",
        "vgv_total": "vgv",
        "loan_total": f"coalesce({LOAN}, 0)",
    }
    sum_exprs = {name: f"sum({name})" for name in metrics}
    submissions_df = changes.where(f"{IS_UPSERT} AND {IS_ELIGIBLE}").select(
        "update_id", REGION, *aliased_columns(day="CAST(changed_at AS DATE)", **metrics)
    )
    daily_df = (
        submissions_df.dropDuplicates(["update_id"])
        .groupBy("day", REGION)
        .agg(*aliased_columns(**sum_exprs))
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        window_totals_df = (
            batch_df.selectExpr(
                "*", f"explode(sequence(0, {window_days - 1})) AS days_in"
            )
            .groupBy(*aliased_columns(window_start="date_sub(day, days_in)"), REGION)
            .agg(*aliased_columns(**sum_exprs))
        )
        warehouse.replace(WEEKLY_INTAKE, window_totals_df, label)

    return StreamJob(
        warehouse, "weekly_intake", daily_df, process_batch, output_mode="complete"
    )


def track_exposure(
    warehouse: Warehouse, changes: DataFrame, proposals: DataFrame
) -> StreamJob:
    """Initialize exposure per region and scenario from ``proposals``, then update it per batch."""
    totals = create_exposure_totals(warehouse)
    totals.start(proposals)
    return StreamJob(
        warehouse, totals.table, changes, lambda batch_df, _: totals.apply(batch_df)
    )
