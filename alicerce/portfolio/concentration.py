"""Portfolio concentration metrics by location and loan size."""

from pyspark.sql import DataFrame

from alicerce.functions.credit import CITY, ID, LOAN, REGION
from alicerce.functions.expressions import aliased_columns
from alicerce.operators.joins import broadcast_if_small, join_groups
from alicerce.operators.ordering import with_cumulative_sums


def compute_regional_concentration(processed: DataFrame) -> DataFrame:
    """Compute each region's share of sales value, city Herfindahl index and top city shares."""
    city_totals = processed.groupBy(REGION, CITY).agg(*aliased_columns(vgv="sum(vgv)"))
    region_totals = city_totals.groupBy(REGION).agg(
        *aliased_columns(
            total="sum(vgv)",
            squares="sum(vgv * vgv)",
            vgv_share="sum(vgv) / sum(sum(vgv)) OVER ()",
        )
    )
    city_rank = f"row_number() OVER (PARTITION BY {REGION} ORDER BY vgv DESC, {CITY} NULLS LAST)"
    top_cities = (
        city_totals.select("*", *aliased_columns(place=city_rank))
        .where("place <= 5")
        .groupBy(REGION)
        .agg(
            *aliased_columns(
                top_city=f"min_by({CITY}, place)",
                top_one="max(vgv)",
                top_five="sum(vgv)",
            )
        )
    )
    return join_groups(region_totals, top_cities, [REGION]).selectExpr(
        REGION,
        "vgv_share",
        "squares / total / total AS city_hhi",
        "top_city",
        "top_one / total AS top_city_share",
        "top_five / total AS top_five_share",
    )


def get_top_loans_per_city(processed: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` loans per city, including ties, with their share of the city total.

    The top amounts are computed first because Spark applies that limit before the shuffle, so each
    task emits at most ``count`` rows per city. Joining back to the proposals then recovers all ties.
    """
    loans = processed.where(f"{LOAN} > 0")
    rank_window = f"OVER (PARTITION BY {CITY} ORDER BY {LOAN} DESC)"
    top_amounts = (
        loans.select(CITY, LOAN, *aliased_columns(place=f"row_number() {rank_window}"))
        .where(f"place <= {count}")
        .groupBy(CITY, LOAN)
        .agg(*aliased_columns(loan_rank="bigint(min(place))"))
    )
    city_totals = loans.groupBy(CITY).agg(*aliased_columns(city_total=f"sum({LOAN})"))
    top_loans = join_groups(loans, broadcast_if_small(top_amounts), [CITY, LOAN])
    return join_groups(top_loans, broadcast_if_small(city_totals), [CITY]).selectExpr(
        CITY, "loan_rank", ID, LOAN, f"{LOAN} / city_total AS city_share"
    )


def compute_loan_concentration_curve(processed: DataFrame) -> DataFrame:
    """Rank loans by descending amount, with cumulative shares of loan count and exposure."""
    loans = processed.where(f"{LOAN} > 0").select(
        ID, *aliased_columns(money=LOAN, descending=f"-{LOAN}", loans="1L")
    )
    return with_cumulative_sums(loans, "descending", "loans", "money").selectExpr(
        ID,
        f"money AS {LOAN}",
        "loans_below + 1 AS loan_rank",
        "loans_through / loans_total AS row_share",
        "greatest(money_through / money_total, loans_through / loans_total) AS exposure_share",
    )
