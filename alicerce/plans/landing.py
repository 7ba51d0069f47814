"""Ingest rate service responses into a JSON archive and append-only snapshots.

Snapshots are partitioned by extraction month and series hash bucket. A small manifest table lists
every ingested fetch, so snapshots can be selected without scanning their rows.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from alicerce.functions.expressions import aliased_columns, quoted
from alicerce.functions.parsing import parse_timestamp_month
from alicerce.operators.checks import raise_on_violations
from alicerce.operators.parallel import run_together
from alicerce.operators.sizing import compute_partition_count
from alicerce.plans.publishing import report_findings
from alicerce.plans.tables import (
    FAILED_RESPONSES,
    LANDED_FETCHES,
    LANDED_SNAPSHOTS,
    RESPONSE_ARCHIVE,
    UNANSWERED_SERIES,
)
from alicerce.series.audits import find_missing_series
from alicerce.series.catalog import require_valid_catalog
from alicerce.series.snapshots import (
    ORDER_BY_EXTRACTION_TIME,
    RAW_COLUMNS,
    get_latest_snapshot_keys,
    filter_by_snapshot_keys,
)
from alicerce.sources.responses import (
    FETCH_KEY,
    classify_responses,
    get_records_in_window,
    explode_snapshot_rows,
    with_series_names,
)
from alicerce.sources.scratch import materialize, materialize_with_metrics
from alicerce.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_SERIES_BUCKETS = 8
_PARTITIONS = {
    "extraction_month": parse_timestamp_month("extraction_timestamp"),
    "series_bucket": f"int(pmod(xxhash64(series_code), {_SERIES_BUCKETS}))",
}


def ingest_responses(
    warehouse: Warehouse,
    responses_df: DataFrame,
    catalog_df: DataFrame,
    strict: bool = False,
) -> DataFrame:
    """Idempotently ingest valid responses for configured series and return all landed snapshots.

    Other responses are recorded in ``failed_responses``; in ``strict`` mode they fail the run after
    the valid ones are written. A catalog with duplicate codes or invalid dates is rejected.

    The fetch manifest is written last and acts as the commit marker. The other appends are labelled
    with its version, so a retry after a partial failure replaces them instead of duplicating them.
    """
    # Deduplicate after the shuffle; otherwise each task would sort every payload in its files.
    new_df = with_series_names(
        responses_df.repartition(*FETCH_KEY).dropDuplicates(FETCH_KEY), catalog_df
    )
    if warehouse.exists(LANDED_FETCHES):
        new_df = new_df.join(warehouse.read(LANDED_FETCHES), FETCH_KEY, "left_anti")
    _, (classified_df, metrics) = run_together(
        warehouse.spark,
        lambda: require_valid_catalog(catalog_df),
        lambda: materialize_with_metrics(
            classify_responses(new_df),
            bad="count_if(outcome <> 'good')",
            row_count="coalesce(sum(if(outcome = 'good', size(records), 0)), 0)",
        ),
    )

    valid_df = classified_df.where("outcome = 'good'").select(
        "*", *aliased_columns(**_PARTITIONS)
    )
    payloads_df = valid_df.select(
        *FETCH_KEY, "series_name", "payload", "extraction_month"
    )
    # Size partitions by the exploded row count, since those are the rows each task sorts.
    num_partitions = compute_partition_count(warehouse.spark, metrics["row_count"])
    partitioned_df = valid_df.drop("payload").repartitionByRange(
        num_partitions, *_PARTITIONS, xxhash64(*FETCH_KEY)
    )
    snapshots_df = explode_snapshot_rows(partitioned_df, *_PARTITIONS)
    failed_df = classified_df.where("outcome <> 'good'").drop("payload", "records")
    batch_label = warehouse.origin(LANDED_FETCHES)
    run_together(
        warehouse.spark,
        lambda: warehouse.upsert(FAILED_RESPONSES, failed_df, FETCH_KEY),
        lambda: warehouse.append(
            RESPONSE_ARCHIVE, payloads_df, batch_label, "json", ["extraction_month"]
        ),
        lambda: warehouse.append(
            LANDED_SNAPSHOTS, snapshots_df, batch_label, partition_by=list(_PARTITIONS)
        ),
    )
    warehouse.append(LANDED_FETCHES, valid_df.select(*FETCH_KEY, "series_name"))

    if failed_count := metrics["bad"]:
        log.warning(
            "%d failed or empty responses are listed in %s",
            failed_count,
            FAILED_RESPONSES,
        )
    if strict:
        raise_on_violations({FAILED_RESPONSES: failed_count})
    return warehouse.read(LANDED_SNAPSHOTS).drop(*_PARTITIONS)


def get_latest_fetches(warehouse: Warehouse, catalog_df: DataFrame) -> DataFrame:
    """Return each configured series' latest fetch by extraction timestamp, with its frequency."""
    warehouse.require(LANDED_SNAPSHOTS, LANDED_FETCHES)
    return get_latest_snapshot_keys(
        warehouse.read(LANDED_FETCHES), catalog_df, ORDER_BY_EXTRACTION_TIME
    )


def read_snapshots_for_fetches(
    warehouse: Warehouse, fetches_df: DataFrame
) -> DataFrame:
    """Read the snapshot rows for materialized :func:`get_latest_fetches` results.

    Prunes partitions by month and series bucket, then skips files by extraction timestamp range.
    """
    monthly_bounds_df = (
        fetches_df.select("extraction_timestamp", *aliased_columns(**_PARTITIONS))
        .groupBy("extraction_month")
        .agg(
            *aliased_columns(
                buckets="collect_set(string(series_bucket))",
                first="min(extraction_timestamp)",
                last="max(extraction_timestamp)",
            )
        )
    )
    predicates = [
        f"""extraction_month = DATE'{month}' AND series_bucket IN ({", ".join(buckets)})
            AND extraction_timestamp >= {quoted(min_timestamp)}
            AND extraction_timestamp <= {quoted(max_timestamp)}"""
        for month, buckets, min_timestamp, max_timestamp in monthly_bounds_df.collect()
    ]
    snapshots_df = warehouse.read(LANDED_SNAPSHOTS).where(
        " OR ".join(predicates) or "false"
    )
    return filter_by_snapshot_keys(snapshots_df, fetches_df).select(
        *RAW_COLUMNS, "extraction_timestamp"
    )


def read_latest_snapshots(warehouse: Warehouse, catalog_df: DataFrame) -> DataFrame:
    """Read each configured series' latest snapshot as unparsed strings, with its frequency."""
    fetches_df = materialize(get_latest_fetches(warehouse, catalog_df))
    return read_snapshots_for_fetches(warehouse, fetches_df).select(*RAW_COLUMNS)


def read_archived_response(
    warehouse: Warehouse, series_code: int, series_name: str, timestamp: str
) -> DataFrame:
    """Read the archived response for one fetch, scanning only its month partition."""
    return warehouse.read(RESPONSE_ARCHIVE).where(
        f"""extraction_month = {parse_timestamp_month(quoted(timestamp))} AND series_code = {series_code:d}
            AND series_name = {quoted(series_name)} AND extraction_timestamp = {quoted(timestamp)}"""
    )


def read_window(
    warehouse: Warehouse,
    responses_df: DataFrame,
    catalog_df: DataFrame,
    start: date,
    end: date,
) -> DataFrame:
    """Return all records in a date range and report series with no data in ``unanswered_series``."""
    records_df = materialize(
        get_records_in_window(responses_df, catalog_df, start, end)
    )
    report_findings(
        warehouse, UNANSWERED_SERIES, find_missing_series(records_df, catalog_df)
    )
    return records_df
