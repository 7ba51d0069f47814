"""Compact small snapshot files into an archive partitioned by extraction month."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from alicerce.errors import DataQualityError
from alicerce.functions.expressions import aliased_columns
from alicerce.functions.parsing import parse_timestamp_month
from alicerce.operators.checks import raise_on_violations
from alicerce.operators.ordering import sort_with_salting
from alicerce.sources.files import Location
from alicerce.sources.responses import FETCH_KEY

MONTH_COLUMN = "extraction_month"

_MAX_ROWS_PER_FILE = 100_000_000


def compact_snapshots(
    snapshots_df: DataFrame, archive_dir: str, replace: bool = False
) -> DataFrame:
    """Write snapshots to ``archive_dir``, validate the row counts, and return the archive.

    ``archive_dir`` must not overlap the source. Month partitions are overwritten in full, so a
    month already archived with different rows raises ``DataQualityError`` unless ``replace`` is
    set. Sorting gives each task an evenly sized range of rows, mostly from one month, so the file
    count scales with data volume and queries for a single series can skip most files.
    """
    spark = snapshots_df.sparkSession
    source_df = snapshots_df.select(
        "*",
        *aliased_columns(
            **{MONTH_COLUMN: parse_timestamp_month("extraction_timestamp")}
        ),
    )
    reader = spark.read.schema(source_df.schema)
    source_stats = _compute_monthly_checksums(source_df)
    if not replace and Location(spark, f"{archive_dir}/{MONTH_COLUMN}=*").matches():
        archive_stats = _compute_monthly_checksums(
            reader.parquet(archive_dir).where(col(MONTH_COLUMN).isin(*source_stats))
        )
        if conflicts := [
            str(month)
            for month in sorted(archive_stats)
            if archive_stats[month] != source_stats[month]
        ]:
            raise DataQualityError(
                f"months already archived with other rows: {', '.join(conflicts)}"
            )
    (
        sort_with_salting(source_df, [MONTH_COLUMN, "series_code"])
        .write.options(
            partitionOverwriteMode="dynamic", maxRecordsPerFile=_MAX_ROWS_PER_FILE
        )
        .parquet(
            archive_dir, mode="overwrite", partitionBy=MONTH_COLUMN, compression="zstd"
        )
    )
    archive_df = reader.parquet(archive_dir)
    actual_counts = dict(archive_df.groupBy(MONTH_COLUMN).count().collect())
    mismatch_count = sum(
        actual_counts.get(month) != count for month, (count, _) in source_stats.items()
    )
    raise_on_violations({"months_with_another_row_count": mismatch_count})
    return archive_df


def _compute_monthly_checksums(df: DataFrame) -> dict[date, tuple[int, int]]:
    """Return the row count and an order-independent checksum for each month."""
    monthly_df = df.groupBy(MONTH_COLUMN).agg(
        *aliased_columns(count="count(*)", checksum="sum(hash(*))")
    )
    return {month: (count, checksum) for month, count, checksum in monthly_df.collect()}


def summarize_archive(archive_df: DataFrame) -> DataFrame:
    """Return row, series, snapshot and value counts and the latest file time for each month."""
    return (
        archive_df.groupBy(MONTH_COLUMN, *FETCH_KEY)
        .agg(
            *aliased_columns(
                held="count(*)",
                valued="count(valor)",
                file_time="max(file_modified_at)",
            )
        )
        .groupBy(MONTH_COLUMN)
        .agg(
            *aliased_columns(
                row_count="sum(held)",
                series_count="count(DISTINCT series_code)",
                snapshot_count="count(*)",
                value_count="sum(valued)",
                newest_file_time="max(file_time)",
            )
        )
    )
