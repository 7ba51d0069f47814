"""Distributions and counts computed from compact, mergeable sketches and histograms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from alicerce.functions.credit import COVERAGE, LTV, MARGIN, REGION
from alicerce.functions.dates import month_number, truncate_to_month
from alicerce.functions.expressions import aliased_columns, with_columns_evaluated_once
from alicerce.functions.parsing import parse_postcode, parse_postcode_prefix
from alicerce.operators.quantiles import compute_percentiles
from alicerce.sources.scratch import materialize_with_metrics

# 2^15 HyperLogLog registers give a standard error of about 0.6%.
_SKETCH_PRECISION = 15


def compute_kpi_quantiles(
    processed: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute percentiles of each KPI ratio per region.

    The ratios have four decimal places, so exact value counts are as compact as a sketch.
    """
    kpi_values = processed.unpivot(REGION, [MARGIN, COVERAGE, LTV], "kpi", "ratio")
    quantiles = compute_percentiles(kpi_values, [REGION, "kpi"], "ratio", percentiles)
    return quantiles.withColumnRenamed("value", "estimate")


def estimate_distinct_postcodes(processed: DataFrame) -> DataFrame:
    """Estimate distinct postcodes per region, by month and over a trailing twelve-month window.

    The trailing count merges the monthly sketches, so the proposals are scanned only once.
    """
    trailing_window = f"OVER (PARTITION BY {REGION} ORDER BY {month_number('mes_proposta')} RANGE 11 PRECEDING)"
    return (
        with_columns_evaluated_once(
            processed.where("data_proposta IS NOT NULL"), site=parse_postcode("cep")
        )
        .groupBy(
            REGION, *aliased_columns(mes_proposta=truncate_to_month("data_proposta"))
        )
        .agg(
            *aliased_columns(
                proposal_count="count(*)",
                sites=f"hll_sketch_agg(site, {_SKETCH_PRECISION})",
            )
        )
        .selectExpr(
            REGION,
            "mes_proposta",
            "proposal_count",
            "hll_sketch_estimate(sites) AS sites_month",
            f"hll_sketch_estimate(hll_union_agg(sites) {trailing_window}) AS sites_twelve_months",
        )
    )


def find_frequent_postcode_prefixes(
    processed: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find postcode prefixes that account for at least ``min_share`` of proposals with a postcode.

    There are at most 100,000 prefixes, so exact counts use no more memory than a sketch would.
    """
    with_prefix = with_columns_evaluated_once(
        processed, prefix=parse_postcode_prefix("cep")
    ).where("prefix IS NOT NULL")
    prefix_counts, metrics = materialize_with_metrics(
        with_prefix.groupBy("prefix").agg(*aliased_columns(estimated_count="count(*)")),
        total="coalesce(sum(estimated_count), 0)",
    )
    return prefix_counts.selectExpr(
        "lpad(string(prefix), 5, '0') AS cep_prefix",
        "estimated_count",
        f"{metrics['total']}L AS total_rows",
    ).where(f"estimated_count >= {min_share} * total_rows")
