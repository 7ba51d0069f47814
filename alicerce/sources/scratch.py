"""Scratch folders on shared storage, so intermediate results survive executor loss.

Each folder gets a unique random name, and only folders created here are ever deleted. Cleanup runs
when the enclosing :func:`scratch_scope` exits, or otherwise when the application exits.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from alicerce.errors import MissingSettingError
from alicerce.functions.expressions import aliased_columns
from alicerce.sources.files import Location

_scoped_scratch_folders: ContextVar[list[Location] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise MissingSettingError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Path(_get_local_temp_folder().name).as_uri()


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary folder that is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="alicerce-", ignore_cleanup_errors=True)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder under the shared folder and return its path."""
    path = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    folder = Location(spark, path)
    folder.make_folder()
    folder.remove_at_exit()
    if (scoped_folders := _scoped_scratch_folders.get()) is not None:
        scoped_folders.append(folder)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so long-running streams do not leak them."""
    scoped_folders: list[Location] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scoped_folders:
            folder.remove()


@contextmanager
def scratch_passes() -> Iterator[Callable[[], None]]:
    """Yield a callback that lets loops delete all but the block's latest scratch folder."""
    scoped_folders: list[Location] = []

    def remove_old_folders() -> None:
        while len(scoped_folders) > 1:
            scoped_folders.pop(0).remove()

    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield remove_old_folders
    finally:
        _scoped_scratch_folders.reset(token)
        if (outer_scope_folders := _scoped_scratch_folders.get()) is not None:
            outer_scope_folders.extend(scoped_folders)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch folder and read them back.

    This truncates the lineage, lets several consumers share one computation, and gives the
    optimizer accurate size statistics. Reads use ``spark`` if given, otherwise the input's session.
    """
    spark = spark or rows.sparkSession
    folder = create_scratch_folder(spark, "rows")
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and evaluate the aggregate expressions in the same pass."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, *aliased_columns(**aggregates))),
        observation.get,
    )
