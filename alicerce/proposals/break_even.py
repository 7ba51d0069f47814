"""Compute the monthly interest rate at which financing costs equal a project's margin."""

from pyspark.sql import DataFrame

from alicerce.functions.credit import DURATION, ID, LOAN

_NEWTON_STEPS = 6
# Below this, the initial guess has a relative error within 1e-7 and iterating only adds noise.
_NEGLIGIBLE_TARGET = 1e-7


def compute_break_even_rates(processed: DataFrame) -> DataFrame:
    """Solve for the break-even rate on a loan drawn evenly each month and repaid at completion.

    With x = ln(1 + rate) and n months, the debt is the loan times the mean of e^(kx) over k from 1
    to n. The logarithm of that mean is convex in x with a slope between (n + 1)/2 and n, so
    Newton's method from above converges in a few steps for any margin and duration. The rate is
    null unless the duration, the loan and the margin are all positive.
    """
    is_solvable = f"{DURATION} > 0 AND {LOAN} > 0 AND margem_inicial > 0"
    log_growth = "n * x + ln(try_divide(expm1(-n * x), n * expm1(-x)))"
    slope = "n + try_divide(n, expm1(n * x)) - try_divide(1, expm1(x))"
    newton_step = f"if(target < {_NEGLIGIBLE_TARGET}, x, x - try_divide({log_growth} - target, {slope}))"

    estimates = processed.selectExpr(
        ID,
        f"{DURATION} AS n",
        f"if({is_solvable}, log1p(margem_inicial / {LOAN}), NULL) AS target",
    ).selectExpr("*", "try_divide(2 * target, n + 1) AS x")
    for _ in range(_NEWTON_STEPS):
        estimates = estimates.selectExpr(ID, "n", "target", f"{newton_step} AS x")
    return estimates.selectExpr(ID, f"n AS {DURATION}", "expm1(x) AS break_even_rate")
