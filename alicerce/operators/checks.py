"""Named data-quality checks, and helpers to run them and report the results."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from alicerce.errors import DataQualityError
from alicerce.functions.expressions import aliased_columns, quoted, struct_expr

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CountCheck:
    """A check that counts violations with a SQL aggregate. All such checks share one scan."""

    name: str
    violations: str


@dataclass(frozen=True)
class QueryCheck:
    """A check that runs a separate query returning one row per violation."""

    name: str
    offenders: Callable[[DataFrame], DataFrame]


Check = CountCheck | QueryCheck

HAS_ROWS_CHECK = CountCheck("has_rows", "if(count(*) = 0, 1, 0)")


def check_no_rows_where(name: str, condition: str) -> CountCheck:
    """Build a check that counts rows matching ``condition``; rows where it is null pass."""
    return CountCheck(name, f"count_if({condition})")


def check_not_null(name: str, columns: Sequence[str]) -> CountCheck:
    """Build a check that counts one violation per row with a null in any of ``columns``."""
    return check_no_rows_where(
        name, " OR ".join(f"`{column}` IS NULL" for column in columns)
    )


def check_unique(name: str, key_cols: Sequence[str]) -> QueryCheck:
    """Build a check that counts one violation per duplicate key."""
    return QueryCheck(name, lambda df: find_duplicate_keys(df, key_cols))


def find_duplicate_keys(
    df: DataFrame, key_cols: Sequence[str], **aggregations: str
) -> DataFrame:
    """Return duplicate keys with their ``total_rows`` and any additional ``aggregations``."""
    counts_df = df.groupBy(*key_cols).agg(
        *aliased_columns(total_rows="count(*)", **aggregations)
    )
    return counts_df.where("total_rows > 1")


def get_check_status(violation_count: str) -> str:
    """Return a SQL expression that gives ``PASS`` for zero violations, otherwise ``FAIL``."""
    return f"if({violation_count} = 0, 'PASS', 'FAIL')"


def run_checks(df: DataFrame, checks: Sequence[Check], prefix: str = "") -> DataFrame:
    """Return ``name``, ``violation_count`` and ``status`` per check; violations do not raise."""
    if not checks:
        raise ValueError("at least one check is needed")

    def count_violations(
        input_df: DataFrame, count_checks: Sequence[CountCheck]
    ) -> DataFrame:
        result_structs = ", ".join(
            struct_expr(
                name=quoted(prefix + count_check.name),
                violation_count=f"bigint({count_check.violations})",
            )
            for count_check in count_checks
        )
        return input_df.agg(
            *aliased_columns(results=f"array({result_structs})")
        ).select(inline("results"))

    single_scan_checks = [check for check in checks if isinstance(check, CountCheck)]
    result_dfs = (
        [count_violations(df, single_scan_checks)] if single_scan_checks else []
    )
    result_dfs += [
        count_violations(check.offenders(df), [CountCheck(check.name, "count(*)")])
        for check in checks
        if isinstance(check, QueryCheck)
    ]
    report_df = reduce(lambda left, right: left.unionByName(right), result_dfs)
    return report_df.select(
        "*", *aliased_columns(status=get_check_status("violation_count"))
    )


def log_report(report_df: DataFrame) -> dict[str, int]:
    """Log each check result and return the violation counts by check name."""
    counts = {}
    for name, count, status in sorted(report_df.collect()):
        log.log(
            logging.WARNING if count else logging.INFO,
            "%s %s (%d)",
            status,
            name,
            count,
        )
        counts[name] = count
    return counts


def raise_on_violations(counts: Mapping[str, int]) -> None:
    """Raise a single ``DataQualityError`` listing all failed checks, if there are any."""
    if failed := [f"{name} ({count})" for name, count in counts.items() if count]:
        raise DataQualityError(f"failed checks: {', '.join(failed)}")
