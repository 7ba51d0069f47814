"""Portfolio queries that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from alicerce.functions.credit import CITY, ID, REGION, SCENARIO, STANDARD, STATE
from alicerce.functions.rates import INCC, IPCA, SELIC
from alicerce.operators.sampling import stratified_sample
from alicerce.portfolio import concentration, estimates, exposure, indexation, peers
from alicerce.portfolio.comparables import find_comparables
from alicerce.proposals.queries import load_processed
from alicerce.series.macro import compute_monthly_rates
from alicerce.series.queries import load_observations
from alicerce.sources.tables import read_table

__all__ = [
    "active_works_exposure",
    "approx_distinct_sites",
    "approx_kpi_quantiles",
    "comparable_projects",
    "cost_benchmark_gap",
    "cost_overrun_stress",
    "exposure_concentration_curve",
    "frequent_postcode_areas",
    "incc_adjusted_margin",
    "margin_rank_among_peers",
    "price_outliers",
    "rate_impact_over_works",
    "real_origination_by_region",
    "regional_concentration",
    "reweight_portfolio_to_targets",
    "scenario_label_audit",
    "selic_at_proposal_date",
    "stratified_review_sample",
    "top_exposures_per_city",
]


def regional_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales value concentration across regions and across each region's cities."""
    return concentration.compute_regional_concentration(load_processed(spark, data_dir))


def top_exposures_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest loans requested in each city."""
    return concentration.get_top_loans_per_city(load_processed(spark, data_dir))


def exposure_concentration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank loans by descending amount and compute their cumulative share of exposure."""
    return concentration.compute_loan_concentration_curve(
        load_processed(spark, data_dir)
    )


def cost_overrun_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stress test each region's margins against cost overruns and lower sales."""
    return exposure.stress_test_margins(load_processed(spark, data_dir))


def active_works_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active projects, committed loans and payouts per region and month."""
    return exposure.compute_active_construction_exposure(
        load_processed(spark, data_dir)
    )


def reweight_portfolio_to_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reweight the portfolio to the target mix to compare actual and planned exposure."""
    return exposure.reweight_to_plan(
        load_processed(spark, data_dir),
        read_table(spark, data_dir, "cities"),
        read_table(spark, data_dir, "finish_standards"),
    )


def margin_rank_among_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentile rank of each proposal's margin within its city."""
    return peers.compute_margin_percentile_ranks(load_processed(spark, data_dir))


def scenario_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the analysts' scenario labels with the scenarios implied by the margins."""
    return peers.compare_labels_to_margins(load_processed(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find proposals whose price is an outlier among similar projects."""
    return peers.find_price_outliers(load_processed(spark, data_dir))


def approx_kpi_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of margin, coverage and loan-to-cost per region."""
    return estimates.compute_kpi_quantiles(load_processed(spark, data_dir))


def approx_distinct_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct postcodes per region, by month and over a trailing twelve-month window."""
    return estimates.estimate_distinct_postcodes(load_processed(spark, data_dir))


def frequent_postcode_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the postcode prefixes with a high share of proposals."""
    return estimates.find_frequent_postcode_prefixes(load_processed(spark, data_dir))


def stratified_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 5% of proposals for manual review, stratified by region and scenario."""
    processed = load_processed(spark, data_dir)
    return stratified_sample(processed, [REGION, SCENARIO], ID, one_in=20, seed=42)


def selic_at_proposal_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interest rate in effect on each proposal date."""
    observations = load_observations(spark, data_dir, [SELIC])
    return indexation.join_interest_at_proposal_date(
        load_processed(spark, data_dir), observations
    )


def cost_benchmark_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each declared construction cost with the benchmark as of the proposal date."""
    unit_costs = read_table(spark, data_dir, "unit_costs")
    return indexation.compare_to_benchmark_costs(
        load_processed(spark, data_dir), unit_costs
    )


def rate_impact_over_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each margin for interest and inflation during construction."""
    rates = compute_monthly_rates(load_observations(spark, data_dir, [SELIC, IPCA]))
    return indexation.compute_margins_after_interest(
        load_processed(spark, data_dir), rates
    )


def incc_adjusted_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each margin with the budget adjusted for construction-cost inflation."""
    return indexation.compute_margins_after_cost_inflation(
        load_processed(spark, data_dir),
        read_table(spark, data_dir, "regional_incc"),
        compute_monthly_rates(load_observations(spark, data_dir, [INCC])),
    )


def real_origination_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly origination per region at latest prices, with real year-on-year growth."""
    rates = compute_monthly_rates(load_observations(spark, data_dir, [IPCA]))
    return indexation.compute_inflation_adjusted_origination(
        load_processed(spark, data_dir), rates
    )


def comparable_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each project's top five comparables in its city and standard from the preceding year."""
    return find_comparables(read_table(spark, data_dir, "proposals"))
