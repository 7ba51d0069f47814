"""Monte Carlo credit losses from a one-factor Gaussian model of regionally correlated defaults."""

import math
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, udf

from alicerce.functions.credit import ID, LOAN, REGION, SCENARIO
from alicerce.functions.draws import KeyedRandom
from alicerce.functions.expressions import aliased_columns
from alicerce.operators.joins import join_groups
from alicerce.sources.scratch import materialize

_GROUP_KEYS = [REGION, SCENARIO]
_COPIES_PER_ROW = 1000


def simulate_losses(
    processed_df: DataFrame,
    outcomes_df: DataFrame,
    trials: int = 1000,
    seed: int = 42,
    correlation: float = 0.15,
    loss_given_default: float = 0.45,
) -> DataFrame:
    """Compute expected loss and simulated mean and tail losses per region and for the portfolio.

    A loan defaults at its scenario's smoothed default rate and loses ``loss_given_default`` of its
    amount. Defaults are conditionally independent given a trial's regional factor, so their
    probability is computed once per region, scenario and trial, then compared with a hash-based
    draw per loan. Trials are exploded and aggregated within one stage, so the exploded rows are
    never materialized or shuffled.
    """
    loans_df = materialize(
        processed_df.where(f"{LOAN} > 0")
        .groupBy(ID, *_GROUP_KEYS, LOAN)
        .agg(*aliased_columns(copies="count(*)"))
    )
    count_template = (
        f"sum(sum(if(defaulted IN {{}}, copies, 0))) OVER (PARTITION BY {SCENARIO})"
    )
    rate_expr = f"({count_template.format('(1)')} + 1) / ({count_template.format('(0, 1)')} + 2)"
    groups_df = materialize(
        loans_df.join(outcomes_df, ID, "left")
        .groupBy(*_GROUP_KEYS)
        .agg(
            *aliased_columns(
                loans="sum(copies)", amount=f"sum(copies * {LOAN})", rate=rate_expr
            )
        )
        .transform(_with_default_probabilities, trials, seed, correlation)
    )
    trial_losses_df = (
        join_groups(
            _explode_loan_copies(loans_df),
            groups_df.select(*_GROUP_KEYS, "chances"),
            _GROUP_KEYS,
        )
        .selectExpr(REGION, LOAN, "identity", "posexplode(chances) AS (trial, chance)")
        .where(f"{KeyedRandom(seed, 'identity, trial').fraction('loan')} < chance")
        .groupBy(REGION, "trial")
        .agg(*aliased_columns(loss=f"{loss_given_default}d * sum({LOAN})"))
    )
    expected_df = groups_df.select(
        REGION,
        "loans",
        *aliased_columns(expected=f"{loss_given_default}d * rate * amount"),
    )
    return _summarise_losses(
        trial_losses_df.unionByName(expected_df, allowMissingColumns=True), trials
    )


def _with_default_probabilities(
    cells: DataFrame, trials: int, seed: int, correlation: float
) -> DataFrame:
    """Add ``chances``, an array with the conditional default probability for each trial."""

    @udf("ARRAY<DOUBLE>", useArrow=True)
    def compute_conditional_probabilities(
        rate: float, draws: list[float]
    ) -> list[float]:
        normal = NormalDist()
        loading = math.sqrt(correlation)
        residual_std = math.sqrt(1 - correlation)
        factors = (normal.inv_cdf(max(draw, math.ulp(0))) for draw in draws)
        return [
            normal.cdf((normal.inv_cdf(rate) - loading * factor) / residual_std)
            for factor in factors
        ]

    draw = KeyedRandom(seed, f"{REGION}, trial").fraction("region")
    draws = expr(f"transform(sequence(1, {trials}), trial -> {draw})")
    return cells.withColumn("chances", compute_conditional_probabilities("rate", draws))


def _explode_loan_copies(loans_df: DataFrame) -> DataFrame:
    """Explode to one row per loan copy with its own ``identity``, repartitioning to avoid skew."""
    chunk_starts = aliased_columns(
        first=f"explode(sequence(1, copies, {_COPIES_PER_ROW}))"
    )
    copy_indices = aliased_columns(
        copy=f"explode(sequence(first, least(first + {_COPIES_PER_ROW - 1}, copies)))"
    )
    copies_df = (
        loans_df.select("*", *chunk_starts)
        .repartition(ID, LOAN, "first")
        .select("*", *copy_indices)
    )
    return copies_df.select(
        "*",
        *aliased_columns(
            identity=f"xxhash64({ID}, {', '.join(_GROUP_KEYS)}, {LOAN}, copy)"
        ),
    )


def _summarise_losses(losses_df: DataFrame, trials: int) -> DataFrame:
    """Aggregate loss metrics per region and for the portfolio.

    Each input row has either a trial's ``loss``, or a count of ``loans`` and their ``expected`` loss.
    """
    scopes = f"stack(2, 'region', {REGION}, 'portfolio', NULL) AS (scope, {REGION})"
    sorted_losses = f"sort_array(losses || array_repeat(0d, {trials} - size(losses)))"
    metrics = {
        "mean_loss": f"aggregate({sorted_losses}, 0d, (a, b) -> a + b) / {trials}"
    } | {
        f"loss_{percentile}": f"{sorted_losses}[{math.ceil(trials * percentile / 100) - 1}]"
        for percentile in (95, 99)
    }
    return (
        losses_df.selectExpr(scopes, "trial", "loss", "loans", "expected")
        .groupBy("scope", REGION, "trial")
        .agg(
            *aliased_columns(
                loss="sum(loss)", loans="sum(loans)", expected="sum(expected)"
            )
        )
        .groupBy("scope", REGION)
        .agg(
            *aliased_columns(
                loans="sum(loans)",
                expected="sum(expected)",
                losses="collect_list(loss)",
            )
        )
        .select(
            "scope",
            REGION,
            *aliased_columns(loan_count="loans", expected_loss="expected", **metrics),
        )
    )
