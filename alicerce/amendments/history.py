"""Proposal version history and the scenario migration matrix."""

from pyspark.sql import DataFrame

from alicerce.amendments.changes import CHANGE_COLUMNS, IS_UPSERT, get_latest_changes
from alicerce.functions.credit import ID, LOAN, SCENARIO
from alicerce.functions.expressions import aliased_columns
from alicerce.operators.joins import broadcast_if_small
from alicerce.operators.ordering import OrderedGroups

VERSION_HISTORY_TABLE = "proposal_versions"

TRACKED_COLUMNS = (SCENARIO, "vgv", "custo_construcao", LOAN)


def build_version_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of proposal terms, with version numbers and validity periods.

    Changes with the same timestamp are deduplicated by highest ``update_id``. A change that leaves
    the tracked columns unchanged creates no version. A withdrawal closes the previous version.
    """
    terms = f"if({IS_UPSERT}, struct({', '.join(TRACKED_COLUMNS)}), NULL)"
    deduplicated = (
        changes.where(f"{ID} IS NOT NULL")
        .groupBy(ID, "changed_at")
        .agg(*aliased_columns(terms=f"max_by({terms}, update_id)"))
        .select("*", *aliased_columns(opens="if(terms IS NULL, 0, 1)"))
    )
    transitions = (
        OrderedGroups.of(deduplicated, [ID], ["changed_at"])
        .with_previous("terms")
        .where("terms IS DISTINCT FROM previous_terms")
    )
    periods = transitions.with_totals("opens").with_next("changed_at").rows
    return periods.where("opens = 1").selectExpr(
        ID,
        "opens_running AS version_no",
        "changed_at AS valid_from",
        "next_changed_at AS valid_to",
        "terms.*",
    )


def compute_scenario_migration(processed: DataFrame, changes: DataFrame) -> DataFrame:
    """Aggregate proposal counts and loans by original scenario, outcome and latest scenario."""
    outcomes = get_latest_changes(
        changes.select(ID, *CHANGE_COLUMNS, SCENARIO, LOAN)
    ).select(
        ID,
        *aliased_columns(
            fate=f"if({IS_UPSERT}, 'amended', 'withdrawn')",
            new_scenario=f"if({IS_UPSERT}, {SCENARIO}, NULL)",
            new_loan=f"if({IS_UPSERT}, {LOAN}, NULL)",
        ),
    )
    group_keys = {
        "from_scenario": SCENARIO,
        "outcome": "coalesce(fate, 'untouched')",
        "to_scenario": f"if(fate IS NULL, {SCENARIO}, new_scenario)",
    }
    return (
        processed.join(broadcast_if_small(outcomes), ID, "left")
        .select(
            *aliased_columns(
                **group_keys, before=LOAN, after=f"if(fate IS NULL, {LOAN}, new_loan)"
            )
        )
        .groupBy(*group_keys)
        .agg(
            *aliased_columns(
                proposal_count="count(*)",
                from_share="count(*) / sum(count(*)) OVER (PARTITION BY from_scenario)",
                loan_before="coalesce(sum(before), 0)",
                loan_after="coalesce(sum(after), 0)",
            )
        )
    )
