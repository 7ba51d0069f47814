"""Daily roll-forward of requested credit by region, reconciling opening and closing balances."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from alicerce.amendments.changes import IS_UPSERT
from alicerce.functions.credit import IS_ELIGIBLE, ID, LOAN, REGION
from alicerce.functions.expressions import aliased_columns
from alicerce.functions.numeric import to_decimal
from alicerce.sources.scratch import materialize_with_metrics

_LOAN = to_decimal(f"coalesce({LOAN}, 0)")
_MOVEMENTS = {
    "added_loans": "if(opening IS NULL, closing, 0)",
    "removed_loans": "if(closing IS NULL, opening, 0)",
    "amended_loans": "coalesce(closing - opening, 0)",
}


def compute_roll_forward(proposals: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute movements per change date for each region with an opening or closing position.

    A position is one proposal's requested loan in one region. Each is added once and removed once,
    and balances are running totals of those movements, which avoids rebuilding daily snapshots.
    """
    dated_changes = changes.select(
        "*", *aliased_columns(book_date="CAST(changed_at AS DATE)")
    )
    # Days are numbered from 1; day 0 is the initial load. One row per date keeps this table small.
    days, metrics = materialize_with_metrics(
        dated_changes.groupBy("book_date").agg(
            *aliased_columns(day="row_number() OVER (ORDER BY book_date)")
        ),
        last="count(*)",
    )
    days = broadcast(days)

    region_window = f"OVER (PARTITION BY {REGION} ORDER BY day)"
    balances = (
        _positions(proposals, dated_changes.join(days, "book_date"))
        .groupBy(REGION, "day")
        .agg(
            *aliased_columns(
                **{
                    name: f"double(sum({amount}))"
                    for name, amount in _MOVEMENTS.items()
                }
            ),
            *aliased_columns(
                held=f"sum(count(closing) - count(opening)) {region_window}",
                balance=f"double(sum(sum(coalesce(closing, 0) - coalesce(opening, 0))) {region_window})",
                last_quiet_day=f"coalesce(lead(day) {region_window} - 1, {metrics['last']})",
            ),
        )
        .select("*", *aliased_columns(before=f"lag(balance, 1, 0d) {region_window}"))
        .withColumnRenamed("day", "moved_on")
    )
    exploded_days = aliased_columns(
        day="explode(sequence(moved_on, if(held > 0, last_quiet_day, moved_on)))"
    )
    return (
        balances.select("*", *exploded_days)
        .join(days, "day")
        .select(
            "book_date",
            REGION,
            *aliased_columns(opening_loans="if(day = moved_on, before, balance)"),
            *aliased_columns(
                **{name: f"if(day = moved_on, {name}, 0d)" for name in _MOVEMENTS}
            ),
            *aliased_columns(closing_loans="balance"),
        )
    )


def _positions(proposals: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the ``opening`` and ``closing`` loan amounts per proposal, region and day of change."""
    position = (
        f"struct({REGION}, if({IS_UPSERT} AND {IS_ELIGIBLE}, {_LOAN}, NULL) AS loan)"
    )
    amended = (
        changes.where(f"{ID} IS NOT NULL")
        .groupBy(ID, "day")
        .agg(
            *aliased_columns(last=f"max_by({position}, struct(changed_at, update_id))")
        )
        .select(ID, "day", "last.*")
    )
    by_position = proposals.where(IS_ELIGIBLE).groupBy(ID, REGION)
    initial = by_position.agg(*aliased_columns(loan=f"sum({_LOAN})", day="0"))
    later_days_window = f"PARTITION BY {ID} ORDER BY day DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    unpivot_expr = (
        "stack(2, day, NULL, loan, superseded, loan, NULL) AS (day, opening, closing)"
    )
    return (
        amended.unionByName(initial)
        .select(
            "*", *aliased_columns(superseded=f"min(day) OVER ({later_days_window})")
        )
        .where("loan IS NOT NULL")
        .selectExpr(ID, REGION, unpivot_expr)
        .where("day IS NOT NULL")
        .groupBy(ID, REGION, "day")
        .agg(*aliased_columns(opening="max(opening)", closing="max(closing)"))
    )
