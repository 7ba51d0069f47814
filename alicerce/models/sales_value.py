"""Estimate sales value from location and project attributes to check the developer's figure."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from alicerce.functions.credit import CITY, ID, REGION, STANDARD
from alicerce.functions.dates import calendar_month_diff
from alicerce.functions.expressions import aliased_columns
from alicerce.functions.numeric import clamped
from alicerce.models.holdout import DEFAULT_CUTOFF, proposed_before
from alicerce.operators.joins import join_groups
from alicerce.sources.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

# Ordered from coarsest to finest; each is fitted to the residuals of the previous ones.
_CATEGORIES = (STANDARD, REGION, CITY)

# Pseudo-count of average-priced proposals that shrinks each effect towards zero.
_PRIOR_WEIGHT = 1
# The price trend is extrapolated at most this many years from the cutoff.
_MAX_YEARS = 10
# A mid-market price, used only when there is no training data.
_FALLBACK_PRICE_M2 = 7000


def estimate_sales_values(
    processed_df: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Estimate sales values for proposals with an area by modelling log price per square metre.

    The model has a time trend, estimated within each category combination, and a shrunken effect
    for every standard, region and city seen in training; unseen values have no effect. Effects are
    joined back as lookup tables, so the categories can have any cardinality.
    """
    months_since_cutoff = calendar_month_diff(f"DATE'{cutoff}'", "data_proposta")
    years_expr = f"coalesce({clamped(f'{months_since_cutoff} / 12', -_MAX_YEARS, _MAX_YEARS)}, 0d)"
    features_df = processed_df.where("area_construida_m2 > 0").select(
        ID,
        "vgv",
        *_CATEGORIES,
        *aliased_columns(
            area="area_construida_m2",
            years=years_expr,
            in_training=proposed_before(cutoff),
        ),
    )
    stats_df, params = materialize_with_metrics(
        _compute_sufficient_statistics(features_df.where("in_training")),
        price="sum(weight * price) / sum(weight)",
        years="sum(weight * years) / sum(weight)",
        trend=f"sum(weight * covariance) / (sum(weight * variance) + {_PRIOR_WEIGHT})",
    )
    if params["price"] is None:
        log.warning(
            "no proposal with an area predates %s; using one price for all", cutoff
        )
        prediction_expr = f"ln({_FALLBACK_PRICE_M2})"
    else:
        prediction_expr = f"{params['price']!r}d + {params['trend']!r}d * (years - {params['years']!r}d)"
        for category in _CATEGORIES:
            effect_expr = f"sum(weight * (price - ({prediction_expr}))) / (sum(weight) + {_PRIOR_WEIGHT})"
            effect_col = f"{category}_effect"
            effects_df = materialize(
                stats_df.groupBy(category).agg(
                    *aliased_columns(**{effect_col: effect_expr})
                )
            )
            stats_df, features_df = (
                join_groups(df, effects_df, [category], "left")
                for df in (stats_df, features_df)
            )
            prediction_expr += f" + coalesce({effect_col}, 0)"
    return features_df.selectExpr(
        ID, "vgv", "in_training", f"area * exp({prediction_expr}) AS predicted_vgv"
    )


def _compute_sufficient_statistics(training_df: DataFrame) -> DataFrame:
    """Aggregate sufficient statistics per category combination, so proposals are scanned once."""
    prices_df = training_df.select(
        *_CATEGORIES, *aliased_columns(time="years", log_price="ln(vgv) - ln(area)")
    )
    return prices_df.groupBy(*_CATEGORIES).agg(
        *aliased_columns(
            weight="count(*)",
            price="avg(log_price)",
            years="avg(time)",
            variance="var_pop(time)",
            covariance="covar_pop(time, log_price)",
        )
    )
