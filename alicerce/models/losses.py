"""Observed default rates and expected credit losses."""

from pyspark.sql import DataFrame

from alicerce.functions.credit import ID, LOAN, REGION, SCENARIO
from alicerce.functions.expressions import aliased_columns

# The normal quantile of a 95% confidence interval.
_Z_SCORE_95 = 1.96


def compute_default_rates_by_vintage(
    processed_df: DataFrame, outcomes_df: DataFrame
) -> DataFrame:
    """Compute observed default rates by proposal quarter and scenario, with 95% Wilson intervals.

    The interval helps avoid mistaking noise in a small vintage for a trend.
    """
    adjusted_defaults = f"(defaults + {_Z_SCORE_95**2 / 2}d)"
    half_width = (
        f"{_Z_SCORE_95} * sqrt(defaults * (1 - default_rate) + {_Z_SCORE_95**2 / 4}d)"
    )
    return (
        processed_df.join(outcomes_df.where("defaulted IS NOT NULL"), ID)
        .groupBy(*aliased_columns(vintage="trunc(data_proposta, 'QUARTER')"), SCENARIO)
        .agg(
            *aliased_columns(
                loans="count(*)",
                defaults="sum(defaulted)",
                default_rate="avg(defaulted)",
            )
        )
        .selectExpr(
            "*",
            f"greatest(({adjusted_defaults} - {half_width}) / (loans + {_Z_SCORE_95**2}d), 0d) AS rate_low",
            f"least(({adjusted_defaults} + {half_width}) / (loans + {_Z_SCORE_95**2}d), 1d) AS rate_high",
        )
    )


def compute_expected_losses(
    scored_df: DataFrame, loss_given_default: float = 0.45
) -> DataFrame:
    """Compute expected loss by region and scenario, assuming every requested loan is granted.

    ``scored_df`` has each proposal's ``default_probability``. ``loss_given_default`` is the
    fraction of a defaulted loan that is not recovered; replace it with the lender's own figure.
    """
    loss_expr = f"sum(default_probability * {LOAN}) * {loss_given_default}d"
    return (
        scored_df.where(f"{LOAN} > 0")
        .groupBy(REGION, SCENARIO)
        .agg(
            *aliased_columns(
                proposal_count="count(*)",
                loan_total=f"sum({LOAN})",
                expected_defaults="sum(default_probability)",
                expected_loss=loss_expr,
                loss_rate=f"{loss_expr} / sum({LOAN})",
            )
        )
    )
