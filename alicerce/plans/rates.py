"""Rate pipeline: parse snapshots, build the macro table and run data quality checks."""

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, current_timestamp

from alicerce.operators.checks import (
    HAS_ROWS_CHECK,
    log_report,
    raise_on_violations,
    run_checks,
)
from alicerce.operators.parallel import run_together
from alicerce.plans.landing import ingest_responses, read_latest_snapshots
from alicerce.plans.publishing import publish, report_findings
from alicerce.plans.tables import (
    CATALOG_VIOLATIONS,
    MACRO_INDICATORS,
    MISSING_SERIES,
    PROCESSED_SERIES,
    QUARANTINED_OBSERVATIONS,
    RATE_CHECKS,
    RAW_SERIES,
    UNREADABLE_OBSERVATIONS,
)
from alicerce.series.audits import (
    MACRO_CHECKS,
    OBSERVATION_CHECKS,
    compute_series_quality_counts,
    find_missing_series,
)
from alicerce.series.catalog import CATALOG_CHECKS, find_catalog_violations
from alicerce.series.macro import macro_indicators
from alicerce.series.snapshots import (
    parse_fields,
    get_parseable_rows,
    get_unparseable_rows,
)
from alicerce.sources.responses import FETCH_KEY
from alicerce.sources.warehouse import Warehouse


def validate_catalog(
    warehouse: Warehouse, config: DataFrame, strict: bool = True
) -> DataFrame:
    """Run all checks on the raw catalog; if ``strict``, log the report, then raise on violations.

    The series codes that fail each check are stored in ``catalog_violations``.
    """
    report_findings(warehouse, CATALOG_VIOLATIONS, find_catalog_violations(config))
    report = run_checks(config, CATALOG_CHECKS)
    if strict:
        raise_on_violations(log_report(report))
    return report


def process_series(
    warehouse: Warehouse,
    latest_snapshots: DataFrame,
    catalog: DataFrame,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the raw and processed series tables from ``latest_snapshots``.

    Unparseable rows and series without a snapshot are written to separate tables, and either fails
    a ``strict`` run. An empty result always fails. A failed run leaves both series tables
    unchanged. To parse each row only once, the raw table's files also store the parsed fields,
    which are excluded from its schema.
    """
    staged_raw = warehouse.stage(RAW_SERIES, parse_fields(latest_snapshots))
    staged_processed, unparseable_count, missing_count = run_together(
        warehouse.spark,
        lambda: warehouse.stage(
            PROCESSED_SERIES, get_parseable_rows(staged_raw.rows), [HAS_ROWS_CHECK]
        ),
        lambda: report_findings(
            warehouse, UNREADABLE_OBSERVATIONS, get_unparseable_rows(staged_raw.rows)
        ),
        lambda: report_findings(
            warehouse, MISSING_SERIES, find_missing_series(staged_raw.rows, catalog)
        ),
    )
    if strict:
        raise_on_violations(
            {UNREADABLE_OBSERVATIONS: unparseable_count, MISSING_SERIES: missing_count}
        )
    warehouse.write_copy(
        staged_processed, order=["series_code", asc_nulls_last("reference_date")]
    )
    warehouse.commit(
        dataclasses.replace(
            staged_raw, rows=staged_raw.rows.select(*latest_snapshots.columns)
        )
    )
    return warehouse.commit(staged_processed, warehouse.origin(RAW_SERIES))


def build_macro(warehouse: Warehouse) -> DataFrame:
    """Rebuild the macro table from the processed series table."""
    origin = warehouse.origin(PROCESSED_SERIES)
    indicators = macro_indicators(warehouse.read(PROCESSED_SERIES))
    timestamped = indicators.withColumn("created_at", current_timestamp())
    return publish(warehouse, MACRO_INDICATORS, timestamped, origin=origin)


def validate_series(
    warehouse: Warehouse, catalog: DataFrame, strict: bool = True
) -> DataFrame:
    """Run all checks on the processed series and macro tables, then store and log the report.

    If ``strict``, raise on violations after all checks have run.
    """
    warehouse.require(PROCESSED_SERIES, MACRO_INDICATORS)
    quality_counts = compute_series_quality_counts(
        warehouse.read(PROCESSED_SERIES), catalog
    )
    series_report = run_checks(
        quality_counts, OBSERVATION_CHECKS, prefix=f"{PROCESSED_SERIES}_"
    )
    macro_report = run_checks(
        warehouse.read(MACRO_INDICATORS), MACRO_CHECKS, f"{MACRO_INDICATORS}_"
    )
    report = warehouse.replace(RATE_CHECKS, series_report.union(macro_report))
    violations = log_report(report)
    if strict:
        raise_on_violations(violations)
    return report


def refresh_rates(
    warehouse: Warehouse, responses: DataFrame, catalog: DataFrame, strict: bool = True
) -> DataFrame:
    """Ingest responses, process the series, then build, validate and return the macro table.

    Unless ``strict``, failed checks are reported without failing the job.
    """
    ingest_responses(warehouse, responses, catalog)
    process_series(warehouse, read_latest_snapshots(warehouse, catalog), catalog)
    macro = build_macro(warehouse)
    validate_series(warehouse, catalog, strict)
    return macro


def quarantine_unparseable_rows(
    warehouse: Warehouse, snapshots: DataFrame
) -> DataFrame:
    """Overwrite the quarantine table with unparseable rows from current and past snapshots."""
    unparseable_rows = get_unparseable_rows(
        parse_fields(snapshots.select(*FETCH_KEY, "data", "valor"))
    )
    report_findings(warehouse, QUARANTINED_OBSERVATIONS, unparseable_rows)
    return warehouse.read(QUARANTINED_OBSERVATIONS)
