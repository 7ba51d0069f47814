"""Strict SQL parsers for text fields. Each yields null for malformed input and never raises."""

_DAY_MONTH_YEAR_PATTERN = r"r'^ *\d{1,2}/\d{1,2}/(?!0000)\d{4} *\z'"
_DECIMAL_PATTERN = r"r'^ *[+-]?\d+(?:[.,]\d+)? *\z'"


def parse_day_month_year(text: str) -> str:
    """Parse a valid day/month/year date such as ``1/2/2023`` or ``01/02/2023``."""
    day = f"ltrim(substring_index({text}, '/', 1))"
    month = f"substring_index(substring_index({text}, '/', 2), '/', -1)"
    year = f"rtrim(substring_index({text}, '/', -1))"
    date = f"try_cast(concat_ws('-', {year}, {month}, {day}) AS DATE)"
    return f"if({text} RLIKE {_DAY_MONTH_YEAR_PATTERN}, {date}, NULL)"


def parse_decimal(text: str) -> str:
    """Parse a number such as ``0,05`` or ``-0.05``, with no thousands separator or exponent."""
    return f"if({text} RLIKE {_DECIMAL_PATTERN}, try_cast(replace({text}, ',', '.') AS DOUBLE), NULL)"


def expand_scientific_notation(number: str) -> str:
    """Convert Java scientific notation such as ``-5.0E-4`` to a plain decimal string."""
    exponent = f"int(substring_index({number}, 'E', -1))"
    digits = f"trim(TRAILING '0' FROM translate(substring_index({number}, 'E', 1), '-.', ''))"
    below_one = f"concat('0.', repeat('0', -{exponent} - 1), {digits})"
    fraction = f"nullif(substr({digits}, {exponent} + 2), '')"
    at_least_one = f"concat_ws('.', rpad({digits}, {exponent} + 1, '0'), {fraction})"
    return f"concat(if({number} LIKE '-%', '-', ''), if({exponent} < 0, {below_one}, {at_least_one}))"


def parse_timestamp_month(timestamp: str) -> str:
    """Parse a ``yyyyMMdd_HHmmss`` timestamp to the first day of its month."""
    return f"try_cast(concat(substr({timestamp}, 1, 4), '-', substr({timestamp}, 5, 2)) AS DATE)"


def parse_postcode(text: str) -> str:
    """Parse a postcode's ASCII digits as an integer; null unless there are exactly eight."""
    digits = f"regexp_replace({text}, '[^0-9]+', '')"
    return f"if(length({digits}) = 8, try_cast({digits} AS INT), NULL)"


def parse_postcode_prefix(text: str) -> str:
    """Parse the first five digits of an eight-digit postcode as an integer."""
    return f"CAST({parse_postcode(text)} DIV 1000 AS INT)"
