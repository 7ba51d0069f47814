"""CLI commands that span both pipelines: the full build, queries, SQL and risk scoring."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from alicerce.cli.options import (
    DATA,
    PROPOSALS,
    WAREHOUSE,
    Option,
    command,
    make_table_reader,
)
from alicerce.models import default_risk
from alicerce.models.holdout import DEFAULT_CUTOFF
from alicerce.plans import build
from alicerce.proposals.processing import process_raw_proposals
from alicerce.queries import get_all_queries
from alicerce.sources.warehouse import Warehouse

OUTPUT = Option(
    "output", "new Parquet folder for all rows; else the first are shown", default=None
)

_STAGES = list(build.STAGES)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(50, truncate=40)


@command(
    WAREHOUSE,
    DATA,
    Option("start_at", "first stage to run", choices=_STAGES, default=_STAGES[0]),
    Option("resume", "skip the stages that are already finished", action="store_true"),
)
def build_warehouse(
    _: SparkSession, warehouse: Warehouse, data: str, start_at: str, resume: bool
) -> None:
    """Build all eight warehouse tables, or resume an interrupted build."""
    build.build_warehouse(warehouse, data, _STAGES[_STAGES.index(start_at) :], resume)


@command(
    Option("name", "one of: %(choices)s", choices=get_all_queries(), metavar="NAME"),
    DATA,
    OUTPUT,
)
def query(spark: SparkSession, name: str, data: str, output: str | None) -> None:
    """Run a built-in query on a directory of input tables."""
    _write_or_show(get_all_queries()[name](spark, data), output)


@command(
    WAREHOUSE, Option("statement", "Spark SQL that names warehouse tables"), OUTPUT
)
def sql(
    spark: SparkSession, warehouse: Warehouse, statement: str, output: str | None
) -> None:
    """Run SQL on the warehouse's tables."""
    warehouse.register_views()
    _write_or_show(spark.sql(statement), output)


@command(WAREHOUSE, Option("table", "a table that loads or streams append to"))
def compact_table(_: SparkSession, warehouse: Warehouse, table: str) -> None:
    """Compact the small batches appended to a table. Stop the table's writer first."""
    warehouse.require(table)
    warehouse.compact(table)


@command(WAREHOUSE)
def list_unused(_: SparkSession, warehouse: Warehouse) -> None:
    """List directories that are not referenced by any table's current version."""
    for table in warehouse.tables():
        for folder in warehouse.unused_folders(table):
            print(folder)


@command(
    PROPOSALS,
    Option(
        "outcomes",
        "which funded proposals defaulted",
        make_table_reader("loan_outcomes"),
    ),
    Option("model", "new JSON file for the model"),
    Option(
        "cutoff", "first date held out", type=date.fromisoformat, default=DEFAULT_CUTOFF
    ),
)
def train_risk_score(
    _: SparkSession, proposals: DataFrame, outcomes: DataFrame, model: str, cutoff: date
) -> None:
    """Train and save the probability-of-default model, and report its holdout metrics."""
    default_risk.train_and_save(
        process_raw_proposals(proposals), outcomes, model, cutoff
    )


@command(
    PROPOSALS, Option("model", "a saved model", default_risk.DefaultModel.load), OUTPUT
)
def score_proposals(
    _: SparkSession,
    proposals: DataFrame,
    model: default_risk.DefaultModel,
    output: str | None,
) -> None:
    """Predict each proposal's probability of default using a saved model."""
    _write_or_show(model.score(process_raw_proposals(proposals)), output)


COMMANDS = [
    build_warehouse,
    query,
    sql,
    compact_table,
    list_unused,
    train_risk_score,
    score_proposals,
]
