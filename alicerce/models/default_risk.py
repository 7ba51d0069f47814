"""A probability of default model trained on the five KPIs of funded proposals."""

import dataclasses
import json
import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from alicerce.errors import MissingFilesError
from alicerce.functions.credit import (
    COVERAGE,
    DURATION,
    ID,
    KPIS,
    LTV,
    MARGIN,
    TOTAL_COST,
    VIABLE_MARGIN,
)
from alicerce.functions.expressions import aliased_columns
from alicerce.functions.numeric import clamped
from alicerce.models.holdout import DEFAULT_CUTOFF, proposed_before
from alicerce.operators.ordering import OrderedGroups
from alicerce.plans.publishing import log_summary
from alicerce.sources.files import Location
from alicerce.sources.scratch import materialize, materialize_with_metrics

# Clamp KPIs to plausible ranges so that a mistyped date or amount cannot distort the fit.
_FEATURES = {
    "margin": clamped(MARGIN, -0.5, 0.6),
    "margin_shortfall": clamped(f"{VIABLE_MARGIN} - {MARGIN}", 0, 0.65),
    "coverage": clamped(COVERAGE, 0.5, 2.5),
    "ltv": clamped(LTV, 0.4, 1.3),
    "duration": clamped(DURATION, 6, 60),
    "log_cost": f"ln({clamped(TOTAL_COST, 1e5, 1e9)})",
}

# Ridge penalty strength. It stabilises the fit on small samples and decays with the loan count.
_PRIOR_WEIGHT = 2


@dataclass(frozen=True)
class DefaultModel:
    """A logistic regression. Null features are imputed with the training means in ``typical``."""

    intercept: float
    weights: Mapping[str, float]
    typical: Mapping[str, float]

    def score(self, processed_df: DataFrame) -> DataFrame:
        """Add ``default_probability`` to processed proposals using native column expressions."""
        terms = [
            f"{weight!r}d * coalesce({_FEATURES[name]}, {self.typical[name]!r}d)"
            for name, weight in self.weights.items()
        ]
        log_odds = " + ".join([f"{self.intercept!r}d", *terms])
        return processed_df.select(
            "*", *aliased_columns(default_probability=f"1 / (1 + exp(-({log_odds})))")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        Location(spark, path).create_whole(
            json.dumps(dataclasses.asdict(self), indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DefaultModel":
        """Load a model written by :meth:`save`."""
        file = Location(spark, path)
        if not file.exists():
            raise MissingFilesError(f"no model at {path}")
        return cls(**json.loads(file.read_text()))


def with_outcomes(
    processed_df: DataFrame, outcomes_df: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Left join ``defaulted`` and flag labelled rows before the cutoff as ``in_training``."""
    in_training = f"defaulted IS NOT NULL AND {proposed_before(cutoff)}"
    return processed_df.join(outcomes_df, ID, "left").select(
        "*", *aliased_columns(in_training=in_training)
    )


def train_default_model(loans_df: DataFrame) -> DefaultModel:
    """Fit the model to rows with KPIs and a non-null ``defaulted`` label.

    If either class is missing, return an intercept-only model that predicts the smoothed
    default rate.
    """
    training_df, metrics = materialize_with_metrics(
        loans_df.select(*aliased_columns(label="defaulted", **_FEATURES)),
        bad="count_if(label = 1)",
        good="count_if(label = 0)",
        **{name: f"coalesce(avg({name}), 0d)" for name in _FEATURES},
    )
    bad_count = metrics.pop("bad")
    good_count = metrics.pop("good")
    if not bad_count or not good_count:
        return DefaultModel(
            math.log((bad_count + 0.5) / (good_count + 0.5)), weights={}, typical={}
        )

    imputed_features = ", ".join(
        f"coalesce({name}, {metrics[name]!r}d)" for name in _FEATURES
    )
    features_df = training_df.withColumn(
        "features", array_to_vector(expr(f"array({imputed_features})"))
    )
    model = LogisticRegression(
        regParam=_PRIOR_WEIGHT / (bad_count + good_count), tol=1e-5
    ).fit(features_df)
    return DefaultModel(
        model.intercept, dict(zip(_FEATURES, model.coefficients.tolist())), metrics
    )


def quality(scored_df: DataFrame) -> DataFrame:
    """Return one row with the exact AUC and calibration metrics for loans with known outcomes."""
    by_score_df = scored_df.groupBy("default_probability").agg(
        *aliased_columns(
            bad="sum(defaulted)",
            good="sum(1 - defaulted)",
            expected="sum(default_probability)",
            squared_error="sum(pow(default_probability - defaulted, 2))",
        )
    )
    return (
        OrderedGroups.of(by_score_df, [], ["default_probability"])
        .with_totals("good")
        .rows.select("*", *aliased_columns(outranked="good_running - good / 2"))
        .agg(
            *aliased_columns(
                loans="coalesce(sum(good + bad), 0)",
                auc="try_divide(sum(bad * outranked), double(sum(bad)) * sum(good))",
                default_rate="sum(bad) / sum(good + bad)",
                mean_probability="sum(expected) / sum(good + bad)",
                brier_score="sum(squared_error) / sum(good + bad)",
            )
        )
    )


def train_and_save(
    processed_df: DataFrame,
    outcomes_df: DataFrame,
    model_path: str,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train the model, save it to a new path, log holdout metrics and return all rows scored."""
    inputs_df = processed_df.select(ID, "data_proposta", *KPIS)
    labelled_df = materialize(with_outcomes(inputs_df, outcomes_df, cutoff))
    model = train_default_model(labelled_df.where("in_training"))
    model.save(processed_df.sparkSession, model_path)
    scored_df = model.score(labelled_df)
    holdout_df = scored_df.where(
        f"defaulted IS NOT NULL AND data_proposta >= DATE'{cutoff}'"
    )
    log_summary("default model on held-out loans", quality(holdout_df))
    return scored_df
