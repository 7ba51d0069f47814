"""Predict the analysts' viability label from a proposal's financials."""

from datetime import date

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from alicerce.functions.credit import (
    ID,
    MARGIN,
    SCENARIO,
    SCENARIOS,
    VIABLE_MARGIN,
    scenario_from_margin,
)
from alicerce.functions.expressions import aliased_columns, is_in, quoted
from alicerce.models.holdout import DEFAULT_CUTOFF, proposed_before

# Analysts rely mainly on the ratio of construction cost to sales value, then on the margin.
_FEATURES = {
    "x_construction_share": "custo_construcao / vgv",
    "x_margin": f"coalesce({MARGIN}, {VIABLE_MARGIN}d)",
}

_LABELS = f"array({', '.join(map(quoted, SCENARIOS))})"


def predict_scenarios(
    processed_df: DataFrame, cutoff: date = DEFAULT_CUTOFF, seed: int = 42
) -> DataFrame:
    """Predict each proposal's scenario with a shallow tree trained on valid pre-cutoff labels.

    Falls back to the margin heuristic when there is no training data.
    """
    has_valid_label = f"{is_in(SCENARIO, SCENARIOS)} IS TRUE"
    df = processed_df.select(
        ID,
        SCENARIO,
        *aliased_columns(
            in_training=f"{has_valid_label} AND {proposed_before(cutoff)}", **_FEATURES
        ),
    )
    df = VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(df)
    training_df = df.where("in_training").select(
        "features",
        *aliased_columns(label=f"double(array_position({_LABELS}, {SCENARIO}) - 1)"),
    )
    if training_df.isEmpty():
        prediction_expr = scenario_from_margin("x_margin")
    else:
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(SCENARIOS)}}
        tree = DecisionTreeClassifier(
            maxDepth=3, maxBins=256, minInstancesPerNode=10, seed=seed
        )
        df = tree.fit(training_df.withMetadata("label", label_metadata)).transform(df)
        prediction_expr = f"{_LABELS}[int(prediction)]"
    return df.select(
        ID,
        SCENARIO,
        "in_training",
        *aliased_columns(predicted_scenario=prediction_expr),
    )
