"""Versioned manifest files that list a table's data folders."""

import dataclasses
import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from alicerce.sources.files import Location


@dataclass(frozen=True)
class TableVersion:
    """Manifest for one table version. The writer sets ``label`` to identify its source data.

    Upsert tables are split into ``buckets`` by a hash of ``key``.
    """

    number: int = 0
    label: str | None = None
    schema: dict = field(default_factory=dict)
    folders: Sequence[str] = ()
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()
    key: Sequence[str] = ()
    buckets: int = 1


class VersionFolder:
    """A table's version log. Lists the folder once, then only checks for newer version numbers."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        latest_path = Location(spark, f"{path}/*.json").last_match()
        self._seen = (
            int(latest_path.split("/")[-1].removesuffix(".json")) if latest_path else 0
        )

    def current(self) -> TableVersion:
        """Return the latest version, or an empty version numbered 0 if there is none."""
        number = self._seen
        while self._file(number + 1).exists():
            number += 1
        self._seen = number
        return (
            TableVersion(**json.loads(self._file(number).read_text()))
            if number
            else TableVersion()
        )

    def add(self, version: TableVersion) -> None:
        self._file(version.number).create_whole(json.dumps(dataclasses.asdict(version)))

    def _file(self, number: int) -> Location:
        return Location(self._spark, f"{self._path}/{number:012d}.json")
