"""Streaming jobs that monitor proposal changes: LTV breach alerts and edit sessionization."""

from pyspark.sql import DataFrame

from alicerce.amendments.changes import IS_UPSERT, get_latest_changes
from alicerce.functions.credit import IS_ELIGIBLE, ID, KPIS, LOAN, LTV, LTV_LIMIT
from alicerce.functions.expressions import aliased_columns
from alicerce.operators.joins import broadcast_if_small, join_groups
from alicerce.operators.ordering import OrderedGroups
from alicerce.sources.warehouse import Warehouse
from alicerce.streaming.runner import StreamJob

LTV_HISTORY = "ltv_history"
LTV_ALERTS = "ltv_breach_alerts"
EDITING_SESSIONS = "editing_sessions"

_SESSION_AGGREGATES = {
    "session_start": "min(session_start)",
    "session_end": "max(session_end)",
    "change_count": "sum(change_count)",
    "least_loan": "min(least_loan)",
    "greatest_loan": "max(greatest_loan)",
}


def _deduplicate_changes(changes: DataFrame, **column_exprs: str) -> DataFrame:
    valid_changes = changes.where(f"{ID} IS NOT NULL")
    projected = valid_changes.select(
        "update_id", ID, "changed_at", *aliased_columns(**column_exprs)
    )
    return projected.dropDuplicates(["update_id"])


def alert_on_breaches(
    warehouse: Warehouse, changes: DataFrame, limit: float = LTV_LIMIT
) -> StreamJob:
    """Build a job that alerts once per change that takes a proposal over the loan-to-cost limit.

    A late-arriving change alters the previous LTV of the next change, which can add or retract an
    alert. Each proposal in a batch is therefore re-evaluated from its earliest change in the batch.
    """
    ltv_changes = _deduplicate_changes(
        changes, ltv=f"if({IS_UPSERT} AND {IS_ELIGIBLE}, {KPIS[LTV]}, NULL)"
    )

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        version = warehouse.version(LTV_HISTORY)
        ltv_records = (
            warehouse.lookup(LTV_HISTORY, batch, [ID])
            if version.number
            else batch.limit(0)
        )
        if version.label != batch_label:
            ltv_records = ltv_records.unionByName(batch)
            warehouse.upsert(LTV_HISTORY, ltv_records, [ID], label=batch_label)
        cutoffs = broadcast_if_small(
            batch.groupBy(ID).agg(*aliased_columns(since="min(changed_at)"))
        )
        history = join_groups(ltv_records, cutoffs, [ID])
        previous_changes = get_latest_changes(history.where("changed_at < since"))
        affected = history.where("changed_at >= since").unionByName(previous_changes)
        ordered = OrderedGroups.of(affected, [ID], ["changed_at", "update_id"])
        over_limit = ordered.with_previous("ltv").rows.where(
            f"changed_at >= since AND ltv > {limit}"
        )
        alerts = over_limit.where(f"previous_ltv IS NULL OR previous_ltv <= {limit}")
        warehouse.upsert(
            LTV_ALERTS,
            alerts.select(*batch.columns, "previous_ltv"),
            ["update_id"],
            cleared=over_limit,
        )

    return StreamJob(warehouse, LTV_ALERTS, ltv_changes, process_batch)


def group_sessions(
    warehouse: Warehouse, changes: DataFrame, pause_minutes: int = 30
) -> StreamJob:
    """Build a job that sessionizes changes per proposal, splitting on gaps over ``pause_minutes``.

    Changes in the same ``pause_minutes`` time bucket always share a session. They are
    pre-aggregated by bucket, so even a hot key leaves only a few dozen rows per day to sort.
    """
    loan_expr = f"if({IS_UPSERT}, {LOAN}, NULL)"
    single_change_sessions = _deduplicate_changes(
        changes,
        session_end="changed_at",
        change_count="1",
        least_loan=loan_expr,
        greatest_loan=loan_expr,
    ).withColumnRenamed("changed_at", "session_start")
    bucket_columns = aliased_columns(
        day="CAST(session_start AS DATE)",
        slot=f"(hour(session_start) * 60 + minute(session_start)) DIV {pause_minutes}",
    )

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        version = warehouse.version(EDITING_SESSIONS)
        if version.label == batch_label:
            return
        sessions = (
            batch.groupBy(ID, *bucket_columns)
            .agg(*aliased_columns(**_SESSION_AGGREGATES))
            .drop("day", "slot")
        )
        if version.number:
            sessions = sessions.union(warehouse.lookup(EDITING_SESSIONS, batch, [ID]))
        warehouse.upsert(
            EDITING_SESSIONS,
            _merge_partial_sessions(sessions, pause_minutes),
            [ID],
            label=batch_label,
        )

    return StreamJob(warehouse, EDITING_SESSIONS, single_change_sessions, process_batch)


def _merge_partial_sessions(sessions: DataFrame, pause_minutes: int) -> DataFrame:
    """Merge partial sessions that overlap or are at most ``pause_minutes`` apart."""
    window_spec = f"PARTITION BY {ID} ORDER BY session_start"
    max_previous_end = f"max(session_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    is_new_session = (
        f"session_start > {max_previous_end} + INTERVAL {pause_minutes} MINUTES"
    )
    return (
        sessions.select("*", *aliased_columns(opens=is_new_session))
        .select("*", *aliased_columns(session=f"count_if(opens) OVER ({window_spec})"))
        .groupBy(ID, "session")
        .agg(*aliased_columns(**_SESSION_AGGREGATES))
        .drop("session")
    )
