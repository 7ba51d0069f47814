"""Versioned tables on shared storage with atomic commits.

Spark's overwrite mode deletes the existing data before writing, so a failed job would lose the
table. Instead, each write goes to a new folder and becomes visible only when a small manifest
listing the table's folders is committed::

    <root>/tables/<table>/load=<random>/part-*.parquet
    <root>/tables/<table>/load=<random>/_bucket=<n>/    layout for large upsert tables
    <root>/tables/<table>/_versions/<number>.json
    <root>/parquet/<table>/                             plain Parquet copy for external tools

Each table supports one writer at a time. Old versions are never deleted, so concurrent reads are
safe.
"""

import dataclasses
import logging
import uuid
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, greatest, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from alicerce.errors import MissingInputError
from alicerce.functions.expressions import aliased_columns
from alicerce.operators.checks import CountCheck, raise_on_violations
from alicerce.operators.joins import (
    broadcast_if_small,
    estimate_size_bytes,
    get_scan_size_bytes,
    join_groups,
)
from alicerce.operators.ordering import sort_with_salting
from alicerce.operators.sizing import compute_partition_count
from alicerce.sources.files import Location
from alicerce.sources.scratch import materialize, create_scratch_folder
from alicerce.sources.versions import TableVersion, VersionFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagedWrite:
    """A write that has passed its data quality checks but is not yet committed."""

    table: str
    folder: str
    rows: DataFrame
    row_count: int


class Warehouse:
    """Tables stored under one root folder. Upserting one key rewrites about ``bucket_bytes``."""

    def __init__(self, spark: SparkSession, root: str, bucket_bytes: int = 32 << 20):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bucket_bytes = bucket_bytes
        self._versions = cache(
            lambda table: VersionFolder(spark, f"{self._home(table)}/_versions")
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse that lasts for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def version(self, table: str) -> TableVersion:
        """Return the current version; its number is 0 if the table does not exist."""
        return self._versions(table).current()

    def tables(self) -> list[str]:
        """List all table names."""
        version_folders = Location(self.spark, f"{self._home('*')}/_versions").matches()
        return [path.split("/")[-2] for path in version_folders]

    def register_views(self) -> None:
        """Register each table's current version as a temporary view with the same name."""
        for table in self.tables():
            self.read(table).createOrReplaceTempView(table)

    def unused_folders(self, table: str) -> list[str]:
        """List folders from old versions and uncommitted writes, for a retention job to evaluate."""
        table_root = self._home(table)
        referenced = set(self.version(table).folders)
        active_loads = {folder.split("/")[0] for folder in referenced}
        all_loads = {
            path.split("/")[-1]
            for path in Location(self.spark, f"{table_root}/load=*").matches()
        }
        buckets = {
            bucket
            for load_folder in active_loads
            for bucket in self._buckets(table, load_folder)
        }
        return [
            f"{table_root}/{folder}"
            for folder in sorted((all_loads - active_loads) | (buckets - referenced))
        ]

    def exists(self, table: str) -> bool:
        return self.version(table).number > 0

    def origin(self, table: str) -> str:
        """Return a ``table@version`` lineage label, used to detect stale derived data."""
        return f"{table}@{self.version(table).number}"

    def require(self, *tables: str) -> None:
        """Raise ``MissingInputError`` listing any of ``tables`` that do not exist."""
        if missing := [table for table in tables if not self.exists(table)]:
            raise self._missing(missing)

    def read(self, table: str) -> DataFrame:
        """Read a snapshot of the table; later writes do not affect the returned DataFrame."""
        return self._read(table, self.version(table))

    def lookup(self, table: str, source_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the table rows whose key is in ``source_df``, reading only the matching buckets."""
        version = self.version(table)
        keys_df = broadcast_if_small(source_df.select(*key).dropna().distinct())
        if _is_bucketed_by(version, key):
            version = _select_buckets(version, _count_rows_per_bucket(keys_df, version))
        return join_groups(self._read(table, version), keys_df, key, "left_semi")

    def stage(
        self, table: str, rows: DataFrame, checks: Sequence[CountCheck] = ()
    ) -> StagedWrite:
        """Write ``rows`` without committing, counting violations of ``checks`` in the same pass."""
        observation = Observation()
        metrics = aliased_columns(
            _rows="count(*)", **{check.name: check.violations for check in checks}
        )
        folder = self._write(table, rows.observe(observation, *metrics))
        counts = observation.get
        raise_on_violations(
            {f"{table}_{check.name}": counts[check.name] for check in checks}
        )
        return StagedWrite(
            table, folder, self._scan(table, [folder], rows.schema), counts["_rows"]
        )

    def commit(self, staged: StagedWrite, label: str | None = None) -> DataFrame:
        """Replace the table's contents with the staged rows and return them."""
        next_number = self.version(staged.table).number + 1
        schema = staged.rows.schema.jsonValue()
        self._commit(
            staged.table,
            TableVersion(next_number, label, schema, folders=[staged.folder]),
        )
        log.info("%s now has %d rows", staged.table, staged.row_count)
        return staged.rows

    def replace(
        self, table: str, rows: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Atomically overwrite the table with ``rows`` and return the stored result."""
        return self.commit(self.stage(table, rows), label)

    def append(
        self,
        table: str,
        rows: DataFrame,
        label: str | None = None,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> None:
        """Append rows. Reusing the last append's ``label`` replaces it, so retries are idempotent."""
        current = self.version(table)
        if current.key:
            raise ValueError(f"{table} is kept by upserts and cannot be appended to")
        is_retry = label is not None and label == current.label
        retained_folders = current.folders[:-1] if is_retry else current.folders
        new_version = TableVersion(
            current.number + 1,
            label,
            rows.schema.jsonValue(),
            folders=[
                *retained_folders,
                self._write(table, rows, file_format, partition_by),
            ],
            file_format=file_format,
            partition_by=partition_by,
        )
        self._commit(table, new_version)
        log.info("appended a load to %s", table)

    def compact(self, table: str) -> None:
        """Compact all loads of an append table except the last, which may still be retried."""
        current = self.version(table)
        if len(current.folders) > 2:
            *older_folders, last_folder = current.folders
            rows = self._read(
                table, dataclasses.replace(current, folders=older_folders)
            )
            rebalanced_df = rows.hint("rebalance", *current.partition_by)
            compacted_folder = self._write(
                table, rebalanced_df, current.file_format, current.partition_by
            )
            next_number = current.number + 1
            self._commit(
                table,
                dataclasses.replace(
                    current, number=next_number, folders=[compacted_folder, last_folder]
                ),
            )

    def upsert(
        self,
        table: str,
        rows: DataFrame,
        key: Sequence[str],
        cleared: DataFrame | None = None,
        label: str | None = None,
    ) -> None:
        """Delete existing rows whose key is in ``rows`` or ``cleared``, then insert ``rows``.

        Only the affected buckets are read and rewritten. The whole table is rebucketed only when
        the buckets reach twice their target size. Null keys never match existing rows. An initial
        load read directly from files is bucketed immediately, since its size is known.
        """
        current = affected = self.version(table)
        num_buckets = (
            current.buckets
            if current.number
            else get_scan_size_bytes(rows) // self.bucket_bytes
        )
        version = TableVersion(
            current.number + 1, label, key=key, buckets=max(num_buckets, 1)
        )
        if current.number:
            rows = materialize(rows)
            keys_df = rows.select(*key)
            if cleared is not None:
                keys_df = keys_df.union(cleared.select(*key))
            row_counts = _count_rows_per_bucket(keys_df, version)
            if _is_bucketed_by(current, key):
                affected = _select_buckets(current, row_counts)
            row_counts += self._stored_sizes(table, affected, version)
            unmatched_df = self._read(table, affected).join(
                keys_df, list(key), "left_anti"
            )
            rows = rows.unionByName(unmatched_df, allowMissingColumns=True)
        else:
            row_counts = _count_rows_per_bucket(rows, version)

        version = dataclasses.replace(version, schema=rows.schema.jsonValue())
        written = self._write_buckets(table, rows, version, row_counts)
        unchanged_folders = sorted(set(current.folders) - set(affected.folders))
        version = dataclasses.replace(
            version, folders=[*unchanged_folders, *written.folders]
        )
        if self._buckets_needed(table, written) >= 2 * len(written.folders) > 0:
            rebucketed = dataclasses.replace(
                version, buckets=self._buckets_needed(table, version)
            )
            if rebucketed.buckets >= 2 * version.buckets:
                row_counts = self._stored_sizes(table, version, rebucketed)
                version = self._write_buckets(
                    table, self._read(table, version), rebucketed, row_counts
                )
        self._commit(table, version)
        log.info("merged a load into %s", table)

    def copy_path(self, table: str) -> str:
        """Return the path of the table's plain Parquet copy."""
        return f"{self.root}/parquet/{table}"

    def write_copy(
        self, staged: StagedWrite, order: Sequence[Column | str] = ()
    ) -> None:
        """Overwrite the table's plain Parquet copy with the staged rows."""
        rows = (
            sort_with_salting(staged.rows, order, staged.row_count)
            if order
            else staged.rows
        )
        rows.write.mode("overwrite").parquet(self.copy_path(staged.table))

    def _home(self, table: str) -> str:
        return f"{self.root}/tables/{table}"

    def _missing(self, tables: Sequence[str]) -> MissingInputError:
        return MissingInputError(
            f"tables missing from {self.root}: {', '.join(tables)}"
        )

    def _write(
        self,
        table: str,
        rows: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> str:
        folder = f"load={uuid.uuid4()}"
        writer = rows.write.format(file_format).partitionBy(*partition_by)
        writer.save(f"{self._home(table)}/{folder}")
        return folder

    def _commit(self, table: str, version: TableVersion) -> None:
        self._versions(table).add(version)

    def _write_buckets(
        self,
        table: str,
        rows: DataFrame,
        version: TableVersion,
        row_counts: Counter[int],
    ) -> TableVersion:
        """Write ``rows`` into buckets and return ``version`` with only the new folders.

        ``row_counts`` is an upper bound on the number of rows in each bucket.
        """
        if version.buckets == 1:
            return dataclasses.replace(version, folders=[self._write(table, rows)])
        load_folder = self._write(
            table,
            _repartition_by_bucket(rows, version, row_counts),
            partition_by=["_bucket"],
        )
        return dataclasses.replace(version, folders=self._buckets(table, load_folder))

    def _buckets(self, table: str, load_folder: str) -> list[str]:
        paths = Location(
            self.spark, f"{self._home(table)}/{load_folder}/_bucket=*"
        ).matches()
        return [f"{load_folder}/{path.split('/')[-1]}" for path in paths]

    def _buckets_needed(self, table: str, version: TableVersion) -> int:
        return estimate_size_bytes(self._read(table, version)) // self.bucket_bytes

    def _stored_sizes(
        self, table: str, source: TableVersion, target: TableVersion
    ) -> Counter[int]:
        """Count stored rows per ``target`` bucket, using file footers if bucketing is unchanged."""
        rows = self._scan(table, source.folders, StructType.fromJson(source.schema))
        same_bucketing = (
            _is_bucketed_by(source, target.key) and source.buckets == target.buckets
        )
        if same_bucketing and source.folders:
            return _count_by(rows, col("_bucket").cast("long"))
        return _count_rows_per_bucket(rows, target)

    def _scan(
        self,
        table: str,
        folders: Sequence[str],
        schema: StructType,
        file_format: str = "parquet",
    ) -> DataFrame:
        table_root = self._home(table)
        paths = [f"{table_root}/{folder}" for folder in folders]
        return self.spark.read.load(
            paths, file_format, schema, basePath=table_root
        ).drop("load")

    def _read(self, table: str, version: TableVersion) -> DataFrame:
        if not version.number:
            raise self._missing([table])
        schema = StructType.fromJson(version.schema)
        rows = self._scan(table, version.folders, schema, version.file_format)
        return rows.selectExpr(*(f"`{name}`" for name in schema.names))


def _bucket(version: TableVersion) -> Column:
    """Compute the bucket ID, hashing keys as strings so integer width does not affect it."""
    string_keys = [col(column).cast("string") for column in version.key]
    return pmod(xxhash64(*string_keys), version.buckets)


def _is_bucketed_by(version: TableVersion, key: Sequence[str]) -> bool:
    return version.buckets > 1 and list(version.key) == list(key)


def _select_buckets(version: TableVersion, bucket_ids: Iterable[int]) -> TableVersion:
    bucket_names = {f"_bucket={bucket_id}" for bucket_id in bucket_ids}
    folders = [
        folder for folder in version.folders if folder.split("/")[-1] in bucket_names
    ]
    return dataclasses.replace(version, folders=folders)


def _count_by(rows: DataFrame, group_column: Column) -> Counter[int]:
    return Counter(dict(rows.groupBy(group_column).count().collect()))


def _count_rows_per_bucket(rows: DataFrame, version: TableVersion) -> Counter[int]:
    """Count ``rows`` per bucket, skipping the count for single-bucket tables."""
    return _count_by(rows, _bucket(version)) if version.buckets > 1 else Counter()


def _repartition_by_bucket(
    rows: DataFrame, version: TableVersion, row_counts: Counter[int]
) -> DataFrame:
    """Add ``_bucket`` and repartition so each partition holds one bucket or an even split of one.

    Each task sorts its output, so large buckets and hot keys are split across partitions. Splits
    are based on ``row_counts`` because range partitioning would recompute ``rows`` for sampling.
    """
    rows_per_partition = max(
        row_counts.total()
        / compute_partition_count(rows.sparkSession, row_counts.total()),
        1,
    )
    split_counts = [
        ceil(row_counts[bucket_id] / rows_per_partition)
        for bucket_id in range(version.buckets)
    ]
    partition_offset, split_count = (
        expr(f"array({', '.join(map(str, per_bucket))})[int(_bucket)]")
        for per_bucket in (accumulate(split_counts, initial=0), split_counts)
    )
    bucketed_df = rows.withColumn("_bucket", _bucket(version))
    partition_id = partition_offset + pmod(
        _row_hash(bucketed_df), greatest(split_count, lit(1))
    )
    return bucketed_df.repartitionById(
        max(sum(split_counts), 1), partition_id.cast("int")
    )


def _row_hash(rows: DataFrame) -> Column:
    """Hash each row, excluding map and variant columns, which Spark cannot hash."""
    hashable_columns = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return xxhash64(*(f"`{name}`" for name in hashable_columns))
