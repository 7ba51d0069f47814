"""Expression builders for compounding and deflating percentage rates."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, product

# Source series codes for daily interest, consumer inflation and construction-cost inflation.
SELIC, IPCA, INCC = 11, 433, 192

BUSINESS_DAYS_PER_YEAR = 252


def percent_to_factor(percent: str) -> str:
    """Convert a percentage rate to a growth factor: 2% becomes 1.02."""
    return f"(1 + ({percent}) / 100)"


def factor_to_percent(factor: str) -> str:
    """Convert a growth factor to a percentage rate: 1.02 becomes 2%."""
    return f"((({factor}) - 1) * 100)"


def compounded_factor(percent: str) -> Column:
    """Aggregate rates into the product of their factors, ignoring nulls; null if none remain."""
    return product(expr(percent_to_factor(percent)))


def relative_growth(percent: str, deflator_percent: str) -> str:
    """Divide a rate's growth factor by the deflator's; null if the deflator's factor is zero."""
    return f"try_divide({percent_to_factor(percent)}, {percent_to_factor(deflator_percent)})"


def to_log_terms(prefix: str, factor: str) -> dict[str, str]:
    """Return three terms whose sums encode a product of factors, including zeros and negatives.

    Unlike products, sums can always be undone, so prefix sums can answer a query over any period.
    Null factors are ignored.
    """
    return {
        f"{prefix}_log": f"coalesce(ln(abs({factor})), 0d)",
        f"{prefix}_zeros": f"if({factor} = 0, 1, 0)",
        f"{prefix}_negatives": f"if({factor} < 0, 1, 0)",
    }


def product_from_log_terms(prefix: str) -> str:
    """Reconstruct the product from summed :func:`to_log_terms`; the empty product is 1."""
    return f"if({prefix}_zeros > 0, 0d, exp({prefix}_log) * if({prefix}_negatives % 2 = 0, 1, -1))"
