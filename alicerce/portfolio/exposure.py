"""Credit exposure under stress scenarios and over time."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from alicerce.functions.credit import (
    LOAN,
    PLANNED_SCENARIO_MIX,
    REGION,
    SCENARIO,
    STANDARD,
)
from alicerce.functions.dates import month_number, month_start
from alicerce.functions.expressions import aliased_columns, quoted, struct_expr
from alicerce.functions.numeric import to_decimal
from alicerce.operators.raking import rake
from alicerce.sources.scratch import materialize


def stress_test_margins(
    processed: DataFrame,
    overruns_pct: Sequence[int] = (0, 10, 20, 30),
    sales_drops_pct: Sequence[int] = (0, 5, 10),
) -> DataFrame:
    """Summarize loss-making projects per region for each cost overrun and sales drop combination.

    All stress cases are aggregated in a single pass to avoid duplicating proposals per case.
    """

    def build_stress_case(overrun: int, sales_drop: int) -> str:
        stressed_margin = f"(margem_inicial - custo_construcao * {overrun} / 100 - vgv * {sales_drop} / 100)"
        return struct_expr(
            overrun_pct=str(overrun),
            sales_drop_pct=str(sales_drop),
            proposal_count="count(*)",
            loss_count=f"count_if({stressed_margin} < 0)",
            loan_at_risk=f"sum(if({stressed_margin} < 0, coalesce({LOAN}, 0), 0))",
            total_shortfall=f"sum(if({stressed_margin} < 0, -{stressed_margin}, 0))",
        )

    stress_cases = ", ".join(
        build_stress_case(*shocks) for shocks in product(overruns_pct, sales_drops_pct)
    )
    return (
        processed.where("margem_inicial IS NOT NULL")
        .groupBy(REGION)
        .agg(*aliased_columns(cases=f"array({stress_cases})"))
        .selectExpr(REGION, "inline(cases)")
    )


def compute_active_construction_exposure(processed: DataFrame) -> DataFrame:
    """Compute active projects, committed loans and straight-line payouts per region and month.

    Totals are running sums of a positive delta at each project's start and a negative delta at its
    end, so the processing cost per project does not depend on its duration.
    """
    periods = (
        processed.select(
            REGION,
            *aliased_columns(
                first=month_number("data_inicio_obra"),
                stop=month_number("data_conclusao_obra"),
                loan=f"coalesce({LOAN}, 0)",
            ),
        )
        .where("first < stop")
        .groupBy(REGION, "first", "stop")
        .agg(
            *aliased_columns(
                works="count(*)",
                loans=to_decimal("sum(loan)"),
                payout=to_decimal("sum(loan) / (stop - first)"),
            )
        )
    )
    deltas = "stack(2, first, works, loans, payout, stop, -works, -loans, -payout)"
    cumulative_window = f"OVER (PARTITION BY {REGION} ORDER BY month)"
    return (
        periods.selectExpr(REGION, f"{deltas} AS (month, works, loans, payout)")
        .groupBy(REGION, "month")
        .agg(
            *aliased_columns(
                active_count=f"sum(sum(works)) {cumulative_window}",
                committed_loans=f"double(sum(sum(loans)) {cumulative_window})",
                monthly_payout=f"double(sum(sum(payout)) {cumulative_window})",
                next_change=f"lead(month) {cumulative_window}",
            )
        )
        .where("active_count > 0")
        .selectExpr("*", "explode(sequence(month, next_change - 1)) AS active_month")
        .selectExpr(
            REGION,
            f"{month_start('active_month')} AS reference_month",
            "active_count",
            "committed_loans",
            "monthly_payout",
        )
    )


def reweight_to_plan(
    processed: DataFrame, cities: DataFrame, standards: DataFrame
) -> DataFrame:
    """Compute raking weights that match the planned mix of scenarios, standards and regions.

    The targets are the planned scenario mix, equal shares per standard, and the sum of city weights
    per region. Proposals with a label that has no target are excluded.
    """
    scenario_entries = ", ".join(
        f"{quoted(name)}, {share}" for name, share in PLANNED_SCENARIO_MIX.items()
    )
    dimensions = {
        SCENARIO: "scenario_target",
        STANDARD: "standard_target",
        REGION: "region_target",
    }
    cells = materialize(
        processed.groupBy(*dimensions)
        .agg(*aliased_columns(proposal_count="count(*)", vgv="sum(vgv)"))
        .select(
            "*",
            *aliased_columns(
                scenario_target=f"try_element_at(map({scenario_entries}), {SCENARIO})"
            ),
        )
        .where("scenario_target IS NOT NULL")
        .join(
            standards.select(STANDARD, *aliased_columns(standard_target="1")), STANDARD
        )
        .join(
            cities.groupBy(REGION).agg(*aliased_columns(region_target="sum(peso)")),
            REGION,
        )
    )
    return rake(cells, "proposal_count", dimensions).selectExpr(
        *dimensions, "proposal_count", "weight", "weight * vgv AS weighted_vgv"
    )
