"""Proposal-level queries. Each reads its input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from alicerce.operators.checks import run_checks
from alicerce.proposals import break_even, processing, resubmissions
from alicerce.sources.tables import read_table

__all__ = [
    "break_even_interest_rate",
    "rejected_proposals",
    "resubmission_clusters",
]


def load_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the eligible proposals and compute their KPIs directly from the raw table."""
    return processing.process_raw_proposals(read_table(spark, data_dir, "proposals"))


def rejected_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the proposals rejected during processing, with the rejection reason."""
    return processing.get_rejected_proposals(read_table(spark, data_dir, "proposals"))


def break_even_interest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly interest rate at which each project's margin falls to zero."""
    return break_even.compute_break_even_rates(load_processed(spark, data_dir))


def resubmission_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the proposal ids of resubmitted projects so that exposure is counted once."""
    return resubmissions.cluster_resubmissions(load_processed(spark, data_dir))
