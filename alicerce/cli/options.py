"""Helpers for declaring CLI commands, and their shared options."""

import argparse
import inspect
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from alicerce import schemas
from alicerce.defaults import load_default_table
from alicerce.series.catalog import parse_catalog
from alicerce.sources.proposal_files import read_proposal_files
from alicerce.sources.tables import read_parquet, read_snapshot_files
from alicerce.sources.warehouse import Warehouse


class Option:
    """A ``--name`` option, converted by ``load`` and passed to the command as a keyword argument."""

    def __init__(
        self,
        name: str,
        description: str,
        load: Callable[[SparkSession, Any], Any] = lambda _, value: value,
        **settings: Any,
    ):
        self.name = name
        self.load = load
        is_optional = "default" in settings or "action" in settings
        self.settings = {"help": description, "required": not is_optional, **settings}


@dataclass(frozen=True)
class Command:
    """A CLI subcommand that takes its name and help text from the job function it wraps."""

    job: Callable[..., None]
    options: tuple[Option, ...]

    @property
    def name(self) -> str:
        return self.job.__name__.replace("_", "-")

    def add_to(self, subparsers: Any) -> None:
        summary = inspect.getdoc(self.job)
        parser = subparsers.add_parser(self.name, help=summary, description=summary)
        parser.set_defaults(command=self)
        for option in self.options:
            parser.add_argument(f"--{option.name.replace('_', '-')}", **option.settings)

    def run(self, spark: SparkSession, args: argparse.Namespace) -> None:
        values = vars(args)
        self.job(
            spark,
            **{
                option.name: option.load(spark, values[option.name])
                for option in self.options
            },
        )


def command(*options: Option) -> Callable[[Callable[..., None]], Command]:
    """Return a decorator that turns a function into a command with the given options."""
    return lambda job: Command(job, options)


def make_table_reader(table: str) -> Callable[[SparkSession, str | None], DataFrame]:
    """Return a reader that loads ``table`` from a path, or the built-in default if no path is given."""

    def read(spark: SparkSession, path: str | None) -> DataFrame:
        if path is None:
            return load_default_table(spark, table)
        return read_parquet(spark, path, schemas.INPUT_TABLES[table])

    return read


def _read_catalog(spark: SparkSession, path: str | None) -> DataFrame:
    return parse_catalog(make_table_reader("series_config")(spark, path))


WAREHOUSE = Option("warehouse", "root folder of the warehouse", Warehouse)
DATA = Option("data", "folder of input tables, each stored as <name>.parquet")
CATALOG = Option(
    "catalog", "series to use, if not the built-in", _read_catalog, default=None
)
RESPONSES = Option(
    "responses", "recorded responses", make_table_reader("series_payloads")
)
SNAPSHOTS = Option("snapshots", "snapshot files", read_snapshot_files)
PROPOSALS = Option("proposals", "raw proposal files", read_proposal_files)
CHANGES = Option(
    "changes", "a load of changes to proposals", make_table_reader("proposal_updates")
)
CITIES = Option(
    "cities", "cities, if not the built-in", make_table_reader("cities"), default=None
)
