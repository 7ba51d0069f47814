"""SQL expression builders for rounding and safe arithmetic on doubles."""


def round_to_integer(value: str) -> str:
    """Round to the nearest integer, as a double, with ties away from zero.

    Uses floating-point arithmetic because Spark's ``round`` allocates a BigDecimal per value.
    """
    x = f"({value})"
    return f"(if(abs({x} - rint({x})) = 0.5d, {x} + signum({x}) / 2, rint({x})) + 0d)"


def rounded(value: str, scale: int) -> str:
    """Round ``value`` to ``scale`` decimals; ties in the scaled double round away from zero."""
    return f"({round_to_integer(f'({value}) * 1e{scale}')} / 1e{scale})"


def rounded_quotient(dividend: str, divisor: str, scale: int) -> str:
    """Divide two integers and round to ``scale`` decimals; null if the divisor is zero.

    Scaling before dividing keeps ties exact, so they always round away from zero.
    """
    return f"({round_to_integer(f'try_divide(({dividend}) * 1e{scale}, {divisor})')} / 1e{scale})"


def clamped(value: str, lower: float | str, upper: float | str) -> str:
    """Clamp ``value`` to ``[lower, upper]``, preserving nulls."""
    return f"if(({value}) IS NULL, NULL, least(greatest({value}, {lower}), {upper}))"


def varies(value: str) -> str:
    """Build an aggregate testing whether a group's values differ beyond floating-point noise."""
    return f"(max({value}) - min({value}) > 1e-12 * max(abs({value})))"


def to_decimal(amount: str) -> str:
    """Cast ``amount`` to decimal so adding and later subtracting it leaves no rounding error."""
    return f"CAST({amount} AS DECIMAL(38, 12))"
