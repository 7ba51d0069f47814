"""Select each series' latest snapshot and parse its rows.

A snapshot is one fetch of a series' full history, so the latest one supersedes all the others.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from alicerce.functions.expressions import aliased_columns, with_columns_evaluated_once
from alicerce.functions.parsing import parse_decimal, parse_day_month_year
from alicerce.operators.joins import prepare_join_side, split_by_bitmap

SERIES_KEY = ["series_code", "series_name"]
RAW_COLUMNS = ["data", "valor", *SERIES_KEY, "source", "frequency"]

# Two orderings for selecting the latest snapshot. They disagree after files are copied or restored.
ORDER_BY_FILE_TIME = ("file_modified_at", "extraction_timestamp")
ORDER_BY_EXTRACTION_TIME = ("extraction_timestamp",)

_IS_INVALID_DATE = "(data IS NOT NULL AND reference_date IS NULL)"
_IS_INVALID_VALUE = "(valor IS NOT NULL AND value IS NULL)"


def get_latest_snapshot_keys(
    snapshot_keys: DataFrame, catalog: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return each configured series' latest snapshot key by ``order_by``, with its frequency."""
    return (
        snapshot_keys.select(
            *SERIES_KEY, *aliased_columns(newest=f"struct({', '.join(order_by)})")
        )
        .unionByName(catalog.select(*SERIES_KEY, "frequency"), allowMissingColumns=True)
        .groupBy(*SERIES_KEY)
        .agg(*aliased_columns(newest="max(newest)", frequency="max(frequency)"))
        .where("newest IS NOT NULL AND frequency IS NOT NULL")
        .select(*SERIES_KEY, "newest.*", "frequency")
    )


def filter_by_snapshot_keys(
    snapshots: DataFrame, snapshot_keys: DataFrame
) -> DataFrame:
    """Return the rows matching the keys from :func:`get_latest_snapshot_keys`, with their frequency.

    If the keys are too large to broadcast, a bitmap prefilters the rows before the shuffle.
    A shuffled hash join then builds on the keys, which avoids sorting the large side.
    """
    join_columns = snapshot_keys.drop("frequency").columns
    snapshot_keys, is_small = prepare_join_side(snapshot_keys)
    if is_small:
        return snapshots.join(snapshot_keys.hint("broadcast"), join_columns)
    key_hash = f"xxhash64({', '.join(join_columns)})"
    candidates, _ = split_by_bitmap(
        snapshots, key_hash, snapshot_keys.selectExpr(key_hash)
    )
    return candidates.join(snapshot_keys.hint("shuffle_hash"), join_columns)


def get_latest_snapshots(
    snapshots: DataFrame,
    catalog: DataFrame,
    order_by: Sequence[str] = ORDER_BY_FILE_TIME,
) -> DataFrame:
    """Return the unparsed rows of each configured series' latest snapshot, with its frequency.

    Intended for files without an index. Snapshot selection reads only the key columns, which are
    deduplicated before the shuffle.
    """
    latest_keys = get_latest_snapshot_keys(
        snapshots.select(*SERIES_KEY, *order_by).distinct(), catalog, order_by
    )
    return filter_by_snapshot_keys(snapshots, latest_keys).select(*RAW_COLUMNS)


def parse_fields(raw_rows: DataFrame) -> DataFrame:
    """Add ``reference_date`` and ``value``, which are null where the input is null or unparseable."""
    return with_columns_evaluated_once(
        raw_rows,
        reference_date=parse_day_month_year("data"),
        value=parse_decimal("valor"),
    )


def get_parseable_rows(parsed: DataFrame) -> DataFrame:
    """Keep the rows from :func:`parse_fields` without parse errors and drop the raw text columns."""
    leading_columns = ["reference_date", *SERIES_KEY, "value"]
    other_columns = parsed.drop(*leading_columns, "data", "valor").columns
    return parsed.where(f"NOT ({_IS_INVALID_DATE} OR {_IS_INVALID_VALUE})").select(
        *leading_columns, *other_columns
    )


def get_unparseable_rows(parsed: DataFrame) -> DataFrame:
    """Return the raw rows that :func:`get_parseable_rows` rejects, with the ``reason``."""
    reason = f"CASE WHEN NOT {_IS_INVALID_VALUE} THEN 'date' WHEN {_IS_INVALID_DATE} THEN 'both' ELSE 'value' END"
    unparseable = parsed.where(f"{_IS_INVALID_DATE} OR {_IS_INVALID_VALUE}").select(
        "*", *aliased_columns(reason=reason)
    )
    return unparseable.drop("reference_date", "value")


def parse_observations(raw_rows: DataFrame) -> DataFrame:
    """Parse raw dates and values, keeping nulls and dropping unparseable rows."""
    return get_parseable_rows(parse_fields(raw_rows))


def complete(observations: DataFrame) -> DataFrame:
    """Return the observations with a non-null date and value."""
    return observations.where("reference_date IS NOT NULL AND value IS NOT NULL")


def compare_latest_snapshot_rules(
    snapshots: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return each configured series' latest snapshot under both orderings, and whether they agree."""
    series_summary = (
        snapshots.groupBy(*SERIES_KEY, *ORDER_BY_FILE_TIME)
        .agg(*aliased_columns(row_count="count(*)"))
        .groupBy(*SERIES_KEY)
        .agg(
            *aliased_columns(
                snapshot_count="count(*)",
                newest="max(struct(file_modified_at, extraction_timestamp, row_count))",
                greatest_stamp="max(extraction_timestamp)",
            )
        )
    )
    return catalog.join(series_summary, SERIES_KEY, "left").selectExpr(
        "series_code",
        "coalesce(snapshot_count, 0) AS snapshot_count",
        "newest.extraction_timestamp AS stamp_by_file_time",
        "coalesce(newest.row_count, 0) AS row_count",
        "greatest_stamp",
        "newest.extraction_timestamp = greatest_stamp AS rules_agree",
    )
