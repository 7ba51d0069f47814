"""Parse and validate the catalog of series to ingest."""

from pyspark.sql import DataFrame

from alicerce.functions.expressions import aliased_columns, is_in, quoted
from alicerce.functions.parsing import parse_day_month_year
from alicerce.operators.checks import (
    HAS_ROWS_CHECK,
    check_no_rows_where,
    raise_on_violations,
    find_duplicate_keys,
    check_unique,
)

FREQUENCIES = ("daily", "monthly")

_UNIQUE_CODES = "has_unique_codes"
_VALID_DATES = "has_valid_dates"


def _parse_date_expr(column: str) -> str:
    """Build SQL that parses a day/month/year date, or yields null if it is invalid or has spaces."""
    return f"if(contains({column}, ' '), NULL, {parse_day_month_year(column)})"


# Maps each row-level rule to its violation condition.
_ROW_RULES = {
    "has_snake_case_names": "name IS NULL OR name <> lower(name) OR name RLIKE '[ -]'",
    _VALID_DATES: f"{_parse_date_expr('start_date')} IS NULL OR {_parse_date_expr('end_date')} IS NULL",
    "has_supported_frequency": f"{is_in('frequency', FREQUENCIES)} IS NOT TRUE",
}

CATALOG_CHECKS = (
    HAS_ROWS_CHECK,
    check_unique(_UNIQUE_CODES, ["code"]),
    *(check_no_rows_where(name, condition) for name, condition in _ROW_RULES.items()),
)


def parse_catalog(config: DataFrame) -> DataFrame:
    """Parse the configured date ranges and rename the key columns to match the observations."""
    return config.select(
        *aliased_columns(series_code="code", series_name="name"),
        "frequency",
        *aliased_columns(
            start_date=_parse_date_expr("start_date"),
            end_date=_parse_date_expr("end_date"),
        ),
    )


def find_catalog_violations(config: DataFrame) -> DataFrame:
    """Return the rule ``name`` and series ``code`` for each violation of :data:`CATALOG_CHECKS`."""
    failed_rules = ", ".join(
        f"if({condition}, {quoted(name)}, NULL)"
        for name, condition in _ROW_RULES.items()
    )
    row_violations = config.select(
        *aliased_columns(name=f"explode(array_compact(array({failed_rules})))"), "code"
    )
    return row_violations.union(
        find_duplicate_keys(config, ["code"]).selectExpr(quoted(_UNIQUE_CODES), "code")
    )


def require_valid_catalog(catalog: DataFrame) -> int:
    """Validate a parsed catalog and return the number of series.

    Raises on duplicate codes, which would fan out joins, and on null dates, which leave no range
    to request.
    """
    null_date_count = "count_if(start_date IS NULL OR end_date IS NULL)"
    code_counts = catalog.groupBy("series_code").agg(
        *aliased_columns(held="count(*)", undated=null_date_count)
    )
    series_count, duplicate_count, invalid_count = code_counts.selectExpr(
        "count(*)", "count_if(held > 1)", "sum(undated)"
    ).first()
    raise_on_violations(
        {
            f"catalog_{_UNIQUE_CODES}": duplicate_count,
            f"catalog_{_VALID_DATES}": invalid_count,
        }
    )
    return series_count
