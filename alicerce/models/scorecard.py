"""Scorecard statistics for each KPI: weight of evidence, discrimination and population stability.

All three use running totals of proposal counts per distinct KPI value, which gives exact results
without sorting the proposals or comparing them pairwise.
"""

from datetime import date

from pyspark.sql import DataFrame

from alicerce.functions.credit import COVERAGE, DURATION, ID, LTV, MARGIN
from alicerce.functions.expressions import aliased_columns, quoted, struct_expr
from alicerce.models.holdout import DEFAULT_CUTOFF, proposed_before
from alicerce.operators.ordering import OrderedGroups

_KPIS = (DURATION, MARGIN, COVERAGE, LTV)
_BINS = 10


def _unpivot_kpis(processed_df: DataFrame, **columns: str) -> DataFrame:
    pairs = ", ".join(f"{quoted(kpi)}, double({kpi})" for kpi in _KPIS)
    stacked_df = processed_df.selectExpr(
        "*", f"stack({len(_KPIS)}, {pairs}) AS (kpi, value)"
    )
    return stacked_df.select("kpi", "value", *aliased_columns(**columns))


def _count_outcomes_by_value(
    processed_df: DataFrame, outcomes_df: DataFrame
) -> DataFrame:
    labelled_df = processed_df.join(outcomes_df.where("defaulted IS NOT NULL"), ID)
    return (
        _unpivot_kpis(labelled_df, defaulted="defaulted")
        .groupBy("kpi", "value")
        .agg(
            *aliased_columns(
                good="count_if(defaulted = 0)", bad="count_if(defaulted = 1)"
            )
        )
    )


def compute_weight_of_evidence(
    processed_df: DataFrame, outcomes_df: DataFrame
) -> DataFrame:
    """Compute smoothed weight of evidence per KPI decile; ties share a bin, nulls go in bin 0."""
    counts_df = _count_outcomes_by_value(processed_df, outcomes_df).select(
        "*", *aliased_columns(valued="if(value IS NULL, 0, good + bad)")
    )
    cumulative_df = (
        OrderedGroups.of(counts_df, ["kpi"], ["value"]).with_totals("valued").rows
    )
    decile = f"1 + {_BINS} * (valued_running - valued) DIV valued_total"

    def log_share_expr(outcome: str) -> str:
        return f"ln((sum({outcome}) + 0.5d) / (sum(sum({outcome})) OVER (PARTITION BY kpi) + 0.5d))"

    return cumulative_df.groupBy(
        "kpi", *aliased_columns(bin=f"int(if(value IS NULL, 0, {decile}))")
    ).agg(
        *aliased_columns(
            least_value="min(value)",
            greatest_value="max(value)",
            good_count="sum(good)",
            bad_count="sum(bad)",
            weight_of_evidence=f"{log_share_expr('good')} - {log_share_expr('bad')}",
        )
    )


def compute_discrimination_metrics(
    processed_df: DataFrame, outcomes_df: DataFrame
) -> DataFrame:
    """Compute the exact ROC AUC and Kolmogorov-Smirnov statistic for each KPI."""
    counts_df = _count_outcomes_by_value(processed_df, outcomes_df).where(
        "value IS NOT NULL"
    )
    cumulative_df = (
        OrderedGroups.of(counts_df, ["kpi"], ["value"]).with_totals("good", "bad").rows
    )
    cdf_diff = (
        "try_divide(bad_running, bad_total) - try_divide(good_running, good_total)"
    )
    metrics_df = cumulative_df.groupBy("kpi").agg(
        *aliased_columns(
            good_count="sum(good)",
            bad_count="sum(bad)",
            auc="try_divide(sum(bad * (good_running - good / 2)), double(sum(bad)) * sum(good))",
            ks=f"max(abs({cdf_diff}))",
        )
    )
    kpi_names = aliased_columns(kpi=f"explode(array({', '.join(map(quoted, _KPIS))}))")
    all_kpis_df = processed_df.sparkSession.range(1, numPartitions=1).select(*kpi_names)
    return all_kpis_df.join(metrics_df, "kpi", "left").fillna(
        0, ["good_count", "bad_count"]
    )


def compute_population_stability(
    processed_df: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute each KPI's quarterly population stability index against the pre-cutoff baseline."""

    def smoothed_share_expr(count: str, total: str) -> str:
        return f"({count} + 0.5d) / ({total} + {_BINS / 2}d)"

    bin_structs = ", ".join(
        struct_expr(
            bin=str(bin_index),
            held=f"sum(if(bin = {bin_index}, held, 0))",
            early=f"sum(if(bin = {bin_index}, early, 0))",
        )
        for bin_index in range(_BINS)
    )
    shares = aliased_columns(
        share=smoothed_share_expr("held", "value_count"),
        usual=smoothed_share_expr(
            "sum(early) OVER (PARTITION BY kpi, bin)", "baseline_total"
        ),
    )
    return (
        _bin_by_baseline_deciles(processed_df, cutoff)
        .groupBy("kpi", "baseline_total", "quarter_start")
        .agg(*aliased_columns(value_count="sum(held)", bins=f"array({bin_structs})"))
        .selectExpr("*", "inline(bins)")
        .select("*", *shares)
        .groupBy("kpi", "quarter_start", "value_count")
        .agg(
            *aliased_columns(stability_index="sum((share - usual) * ln(share / usual))")
        )
    )


def _bin_by_baseline_deciles(processed_df: DataFrame, cutoff: date) -> DataFrame:
    """Count rows per KPI, value and quarter, and assign each value's baseline decile as ``bin``.

    ``held`` is the total row count and ``early`` is the count of rows before the cutoff.
    """
    values_df = _unpivot_kpis(
        processed_df.where("data_proposta IS NOT NULL"),
        quarter_start="trunc(data_proposta, 'QUARTER')",
        in_baseline=proposed_before(cutoff),
    )
    quarterly_counts = "collect_list(struct(quarter_start, held, early))"
    counts_df = (
        values_df.where("value IS NOT NULL")
        .groupBy("kpi", "value", "quarter_start")
        .agg(*aliased_columns(held="count(*)", early="count_if(in_baseline)"))
        .groupBy("kpi", "value")
        .agg(*aliased_columns(baseline="sum(early)", quarters=quarterly_counts))
    )
    cumulative_df = (
        OrderedGroups.of(counts_df, ["kpi"], ["value"]).with_totals("baseline").rows
    )
    decile = f"least({_BINS} * (baseline_running - baseline) DIV baseline_total, {_BINS - 1})"
    return cumulative_df.where("baseline_total > 0").selectExpr(
        "kpi", "baseline_total", f"{decile} AS bin", "inline(quarters)"
    )
