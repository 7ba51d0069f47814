"""The model and scorecard queries, each run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from alicerce.functions.credit import ID
from alicerce.models import (
    default_risk,
    losses,
    sales_value,
    scenario_labels,
    scorecard,
    segments,
)
from alicerce.models.simulation import simulate_losses
from alicerce.proposals.queries import load_processed
from alicerce.sources.scratch import create_scratch_folder
from alicerce.sources.tables import read_table

__all__ = [
    "default_rate_by_vintage",
    "default_risk_score",
    "expected_loss_by_region",
    "kpi_discrimination",
    "kpi_population_drift",
    "kpi_weight_of_evidence",
    "proposal_segments",
    "sales_value_model",
    "scenario_classifier",
    "simulate_portfolio_losses",
]


def _load_loans(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_processed(spark, data_dir), read_table(spark, data_dir, "loan_outcomes")


def default_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each proposal's default probability with a model trained on earlier loans' KPIs."""
    model_path = f"{create_scratch_folder(spark, 'models')}/default_risk.json"
    scored_df = default_risk.train_and_save(*_load_loans(spark, data_dir), model_path)
    return scored_df.select(ID, "in_training", "default_probability")


def expected_loss_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected credit loss by region and scenario using the default risk model."""
    processed_df, outcomes_df = _load_loans(spark, data_dir)
    model = default_risk.train_default_model(
        default_risk.with_outcomes(processed_df, outcomes_df).where("in_training")
    )
    return losses.compute_expected_losses(model.score(processed_df))


def simulate_portfolio_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mean and tail losses over 1,000 trials with defaults correlated within regions."""
    return simulate_losses(*_load_loans(spark, data_dir))


def default_rate_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates by proposal quarter and scenario, with confidence intervals."""
    return losses.compute_default_rates_by_vintage(*_load_loans(spark, data_dir))


def scenario_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each proposal's analyst scenario label, even where it is missing or invalid."""
    return scenario_labels.predict_scenarios(load_processed(spark, data_dir))


def sales_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each project's sales value from its location, standard, area and date."""
    return sales_value.estimate_sales_values(load_processed(spark, data_dir))


def proposal_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster proposals into five segments by their KPIs."""
    return segments.segment_proposals(load_processed(spark, data_dir))


def kpi_weight_of_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each KPI into deciles and compute default counts and weight of evidence per bin."""
    return scorecard.compute_weight_of_evidence(*_load_loans(spark, data_dir))


def kpi_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each KPI alone separates defaulted from non-defaulted loans."""
    return scorecard.compute_discrimination_metrics(*_load_loans(spark, data_dir))


def kpi_population_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure quarterly KPI drift relative to the default risk model's training period."""
    return scorecard.compute_population_stability(load_processed(spark, data_dir))
