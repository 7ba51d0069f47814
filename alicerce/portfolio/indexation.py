"""Enrich proposals with interest rates, inflation and benchmark costs."""

from pyspark.sql import DataFrame

from alicerce.functions.credit import ID, LOAN, REGION, STANDARD, STATE
from alicerce.functions.dates import month_number, truncate_to_month
from alicerce.functions.expressions import aliased_columns
from alicerce.functions.rates import (
    BUSINESS_DAYS_PER_YEAR,
    SELIC,
    percent_to_factor,
    factor_to_percent,
    product_from_log_terms,
    to_log_terms,
)
from alicerce.operators.timeline import as_of_join, with_period_sums
from alicerce.series.macro import aggregate_by_day
from alicerce.sources.scratch import materialize

_MONTH = month_number("reference_month")
_MAX_MONTH_NUMBER = 2**31 - 1


def join_interest_at_proposal_date(
    processed: DataFrame, observations: DataFrame
) -> DataFrame:
    """Join each proposal to the daily interest rate as of its date and add the annualized rate."""
    daily_rates = aggregate_by_day(
        observations.where(f"series_code = {SELIC}")
    ).selectExpr("reference_date AS rate_date", "value AS daily_percent")
    annual_rate = factor_to_percent(
        f"pow({percent_to_factor('daily_percent')}, {BUSINESS_DAYS_PER_YEAR})"
    )
    return as_of_join(
        processed, daily_rates, [], on="data_proposta", since="rate_date"
    ).selectExpr(
        ID,
        "data_proposta",
        "rate_date",
        "daily_percent",
        f"{annual_rate} AS annual_percent",
    )


def compare_to_benchmark_costs(
    processed: DataFrame, unit_costs: DataFrame
) -> DataFrame:
    """Compute the ratio of each construction budget to its benchmark cost.

    The benchmark is the built area times the state and standard's unit cost on the proposal date.
    """
    benchmarks = unit_costs.where("custo_m2 > 0").withColumnRenamed("uf", STATE)
    benchmark_cost = "if(area_construida_m2 > 0, custo_m2 * area_construida_m2, NULL)"
    return as_of_join(
        processed, benchmarks, [STATE, STANDARD], on="data_proposta", since="valid_from"
    ).selectExpr(
        ID,
        "valid_from",
        "custo_m2",
        f"{benchmark_cost} AS benchmark_cost",
        f"try_divide(custo_construcao, {benchmark_cost}) AS cost_ratio",
    )


def compute_margins_after_interest(processed: DataFrame, rates: DataFrame) -> DataFrame:
    """Subtract loan interest during construction from each margin and deflate to start-date prices.

    ``rates`` comes from :func:`alicerce.series.macro.compute_monthly_rates`. Only months with both
    interest and inflation rates are included; nothing is extrapolated.
    """
    monthly_terms = rates.dropna(subset=["selic_percent", "ipca_percent"]).select(
        *aliased_columns(
            month=_MONTH,
            covered_months="1",
            **to_log_terms("selic", percent_to_factor("selic_percent")),
            **to_log_terms("ipca", percent_to_factor("ipca_percent")),
        )
    )
    start_month = month_number("data_inicio_obra")
    end_month = month_number("data_conclusao_obra")
    projects = processed.select(
        "*", *aliased_columns(first=start_month, stop=end_month)
    )
    selic_factor = product_from_log_terms("sums.selic")
    ipca_factor = product_from_log_terms("sums.ipca")
    interest_cost = f"({LOAN} * (selic_factor - 1))"
    return (
        with_period_sums(projects, monthly_terms, [], "first", "stop", into="sums")
        .select(
            "*", *aliased_columns(selic_factor=selic_factor, ipca_factor=ipca_factor)
        )
        .selectExpr(
            ID,
            "sums.covered_months",
            "selic_factor",
            "ipca_factor",
            f"{interest_cost} AS interest_cost",
            f"try_divide(margem_inicial - {interest_cost}, ipca_factor) AS real_margin",
        )
    )


def compute_margins_after_cost_inflation(
    processed: DataFrame, regional_incc: DataFrame, rates: DataFrame
) -> DataFrame:
    """Adjust budgets for construction-cost inflation through completion and recompute margins.

    Each month uses the region's latest published rate, falling back to the national rate in
    ``rates``. This is computed as the national index plus a correction per regional rate, which
    avoids a region-by-month cross join and applies the fallback to unknown regions automatically.
    """
    national_rates = materialize(
        rates.select(*aliased_columns(month=_MONTH, national="incc_percent")).dropna()
    )
    regional_rates = (
        regional_incc.where("variation_percent IS NOT NULL")
        .groupBy(REGION, *aliased_columns(month=_MONTH))
        .agg(*aliased_columns(regional="max_by(variation_percent, published_on)"))
    )
    national_terms = to_log_terms("index", percent_to_factor("national"))
    regional_terms = to_log_terms("index", percent_to_factor("regional"))
    baseline = national_rates.select(
        "month", *aliased_columns(months="1", **national_terms)
    )
    corrections = regional_rates.join(national_rates, "month", "left").select(
        REGION,
        "month",
        *aliased_columns(months="1", displaced="if(national IS NULL, 0, 1)"),
        *aliased_columns(
            **{
                term: f"{regional_terms[term]} - {national_terms[term]}"
                for term in national_terms
            }
        ),
    )

    proposal_month = month_number("data_proposta")
    completion_month = month_number("data_conclusao_obra")
    budgets = processed.select(
        "*",
        *aliased_columns(first=f"{proposal_month} + 1", stop=f"{completion_month} + 1"),
    )
    budgets = with_period_sums(
        budgets, corrections, [REGION], "first", "stop", into="correction"
    )
    budgets = with_period_sums(budgets, baseline, [], "first", "stop", into="baseline")
    adjusted_cost = f"(custo_construcao * {product_from_log_terms('index')})"
    return budgets.select(
        "*",
        *aliased_columns(
            **{term: f"baseline.{term} + correction.{term}" for term in national_terms}
        ),
    ).selectExpr(
        ID,
        "correction.months AS regional_months",
        "baseline.months - correction.displaced AS national_months",
        f"{adjusted_cost} AS adjusted_cost",
        f"margem_inicial + custo_construcao - {adjusted_cost} AS adjusted_margin",
    )


def compute_inflation_adjusted_origination(
    processed: DataFrame, rates: DataFrame
) -> DataFrame:
    """Sum proposed sales value by region and month at latest prices, with a year-on-year ratio."""
    inflation = rates.select(
        *aliased_columns(
            month=_MONTH, **to_log_terms("ipca", percent_to_factor("ipca_percent"))
        )
    )
    monthly_totals = materialize(
        processed.where("data_proposta IS NOT NULL")
        .groupBy(
            REGION, *aliased_columns(mes_proposta=truncate_to_month("data_proposta"))
        )
        .agg(*aliased_columns(nominal_vgv="sum(vgv)"))
        .select(
            "*",
            *aliased_columns(
                first=f"{month_number('mes_proposta')} + 1", stop=str(_MAX_MONTH_NUMBER)
            ),
        )
    )
    prior_year_window = f"PARTITION BY {REGION} ORDER BY first RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING"
    return (
        with_period_sums(monthly_totals, inflation, [], "first", "stop", into="sums")
        .select(
            "*",
            *aliased_columns(
                real_vgv=f"nominal_vgv * {product_from_log_terms('sums.ipca')}"
            ),
        )
        .selectExpr(
            REGION,
            "mes_proposta",
            "nominal_vgv",
            "real_vgv",
            f"try_divide(real_vgv, max(real_vgv) OVER ({prior_year_window})) AS real_ratio_to_last_year",
        )
    )
