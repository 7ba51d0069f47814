"""Compounding, forward filling, lagged correlation and forecasting for time series.

Observations are first aggregated to one row per series and day or month, so window partition sizes
are bounded by the date range, regardless of how many duplicates a series has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, count, expr, month, when, year

from alicerce.functions.dates import month_number
from alicerce.functions.expressions import aliased_columns
from alicerce.functions.numeric import clamped, varies
from alicerce.functions.rates import compounded_factor
from alicerce.series.macro import aggregate_by_day, aggregate_by_month
from alicerce.series.snapshots import complete


def _compute_monthly_means(observations: DataFrame) -> DataFrame:
    monthly_df = aggregate_by_month(complete(observations))
    return monthly_df.selectExpr(
        "series_code", "reference_month", "mean AS monthly_percent"
    )


def compute_trailing_factors(observations: DataFrame) -> DataFrame:
    """Compute year-to-date and trailing 12-month growth factors; null if a month is missing."""
    series_window = Window.partitionBy("series_code").orderBy(
        expr(month_number("reference_month"))
    )
    trailing_window = series_window.rangeBetween(-11, 0)
    ytd_window = series_window.partitionBy("series_code", year("reference_month"))
    growth = compounded_factor("monthly_percent")
    month_count = count("*")
    return _compute_monthly_means(observations).withColumns(
        {
            "year_to_date_factor": when(
                month_count.over(ytd_window) == month("reference_month"),
                growth.over(ytd_window),
            ),
            "twelve_month_factor": when(
                month_count.over(trailing_window) == 12, growth.over(trailing_window)
            ),
        }
    )


def forward_fill_daily(observations: DataFrame) -> DataFrame:
    """Forward fill each series to one row per day, from its first observation to its last."""
    next_date = (
        "lead(reference_date) OVER (PARTITION BY series_code ORDER BY reference_date)"
    )
    return (
        aggregate_by_day(observations)
        .select(
            "*",
            *aliased_columns(
                held_until=f"coalesce(date_sub({next_date}, 1), reference_date)"
            ),
        )
        .selectExpr(
            "*", "explode(sequence(0, datediff(held_until, reference_date))) AS age"
        )
        .selectExpr(
            "series_code",
            "date_add(reference_date, age) AS calendar_date",
            "reference_date AS observed_on",
            "value",
        )
    )


def compute_lagged_correlation(
    observations: DataFrame,
    leading_series: DataFrame,
    max_lag: int = 3,
    min_pairs: int = 12,
) -> DataFrame:
    """Compute each series' Pearson correlation with ``leading_series`` at each monthly lag.

    The lagged side has only one row per month and lag, so it is small enough to broadcast.
    """
    lagged_df = (
        _compute_monthly_means(leading_series)
        .selectExpr("*", f"explode(sequence(0, {max_lag})) AS lag_months")
        .selectExpr(
            "add_months(reference_month, lag_months) AS reference_month",
            "lag_months",
            "monthly_percent AS x",
        )
    )
    pearson = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    correlation = (
        f"if({varies('x')} AND {varies('y')}, {clamped(pearson, -1, 1)}, NULL)"
    )
    return (
        _compute_monthly_means(observations)
        .withColumnRenamed("monthly_percent", "y")
        .join(broadcast(lagged_df), "reference_month")
        .groupBy("series_code", "lag_months")
        .agg(*aliased_columns(pair_count="count(*)", correlation=correlation))
        .where(f"pair_count >= {min_pairs}")
    )


def compute_autoregressive_forecast(
    observations: DataFrame, horizon: int = 12, min_pairs: int = 12
) -> DataFrame:
    """Forecast each series with an AR(1) model fitted by least squares on consecutive months.

    Falls back to the series mean if the slope is undefined or the model is non-stationary.
    """
    over_clause = "OVER (PARTITION BY series_code ORDER BY reference_month)"
    is_consecutive = (
        f"lag(reference_month) {over_clause} = add_months(reference_month, -1)"
    )
    models_df = (
        _compute_monthly_means(observations)
        .withColumnRenamed("monthly_percent", "y")
        .select(
            "*", *aliased_columns(x=f"if({is_consecutive}, lag(y) {over_clause}, NULL)")
        )
        .groupBy("series_code")
        .agg(
            *aliased_columns(
                pair_count="count(x)",
                slope=f"if({varies('x')}, regr_slope(y, x), NULL)",
                intercept="regr_intercept(y, x)",
                mean="avg(y)",
                last_month="max(reference_month)",
                last_rate="max_by(y, reference_month)",
            )
        )
        .where(f"pair_count >= {min_pairs}")
    )
    # A linear trend has an AR(1) slope of 1, but floating-point error may put it just below 1.
    is_stationary = "abs(slope) < 1 - 1e-12"
    forecast = "aggregate(sequence(1, ahead), last_rate, (rate, step) -> intercept + slope * rate)"
    return models_df.selectExpr(
        "*", f"explode(sequence(1, {horizon})) AS ahead"
    ).selectExpr(
        "series_code",
        "add_months(last_month, ahead) AS forecast_month",
        "pair_count",
        f"if({is_stationary}, {forecast}, mean) AS forecast_percent",
    )
