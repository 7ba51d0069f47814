"""Compute monthly interest, inflation and real interest rates from parsed observations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from alicerce.functions.dates import truncate_to_month
from alicerce.functions.expressions import aliased_columns
from alicerce.functions.numeric import rounded
from alicerce.functions.rates import (
    INCC,
    IPCA,
    SELIC,
    compounded_factor,
    factor_to_percent,
    relative_growth,
)
from alicerce.series.snapshots import complete

MACRO_COLUMNS = (
    "reference_month",
    "selic_monthly_accumulated_percent",
    "ipca_monthly_percent",
    "real_interest_proxy_percent",
)


def aggregate_by_month(observations: DataFrame) -> DataFrame:
    """Compute ``value_count``, ``compounded`` and ``mean`` per series and observed month.

    Daily rates are compounded into a monthly rate; multiple values of a monthly series in one month
    are averaged. Both results are percentages, and are null if the month has no values.
    """
    return (
        observations.where("reference_date IS NOT NULL")
        .groupBy(
            "series_code",
            *aliased_columns(reference_month=truncate_to_month("reference_date")),
        )
        .agg(
            *aliased_columns(value_count="count(value)", mean="avg(value)"),
            compounded_factor("value").alias("compounded"),
        )
        .withColumn("compounded", expr(factor_to_percent("compounded")))
    )


def aggregate_by_day(observations: DataFrame) -> DataFrame:
    """Compute the mean ``value`` per series and date, excluding null dates and values."""
    grouped = complete(observations).groupBy("series_code", "reference_date")
    return grouped.agg(*aliased_columns(value="avg(value)"))


def compute_monthly_rates(observations: DataFrame) -> DataFrame:
    """Pivot interest, consumer inflation and construction inflation to one row per month with data."""
    monthly = aggregate_by_month(
        complete(observations).where(f"series_code IN ({SELIC}, {IPCA}, {INCC})")
    )
    return monthly.groupBy("reference_month").agg(
        *aliased_columns(
            selic_percent=f"max(compounded) FILTER (WHERE series_code = {SELIC})",
            ipca_percent=f"max(mean) FILTER (WHERE series_code = {IPCA})",
            incc_percent=f"max(mean) FILTER (WHERE series_code = {INCC})",
        )
    )


def with_real_interest(monthly_rates: DataFrame) -> DataFrame:
    """Derive the macro table's columns from unrounded ``selic_percent`` and ``ipca_percent``."""
    real_rate = factor_to_percent(relative_growth("selic_percent", "ipca_percent"))
    rate_exprs = [
        rounded(rate, 6) for rate in ("selic_percent", "ipca_percent", real_rate)
    ]
    return monthly_rates.selectExpr("reference_month", *rate_exprs).toDF(*MACRO_COLUMNS)


def macro_indicators(
    observations: DataFrame, interest_code: int = SELIC, inflation_code: int = IPCA
) -> DataFrame:
    """Join each inflation observation to its month's interest rate and compute the real rate.

    Inflation is deliberately not aggregated: a month published twice produces duplicate rows for
    the quality checks to catch.
    """
    interest = aggregate_by_month(
        observations.where(f"series_code = {interest_code}")
    ).selectExpr("reference_month", "compounded AS selic_percent")
    inflation = observations.where(f"series_code = {inflation_code}").select(
        *aliased_columns(
            reference_month=truncate_to_month("reference_date"), ipca_percent="value"
        )
    )
    indicators = with_real_interest(inflation.join(interest, "reference_month"))
    return indicators.orderBy("reference_month")


def build_construction_cost_view(observations: DataFrame) -> DataFrame:
    """Extend :func:`compute_monthly_rates` with SELIC relative to INCC and INCC relative to IPCA."""
    return compute_monthly_rates(observations).select(
        "*",
        *aliased_columns(
            selic_over_incc=relative_growth("selic_percent", "incc_percent"),
            incc_over_ipca=relative_growth("incc_percent", "ipca_percent"),
        ),
    )
