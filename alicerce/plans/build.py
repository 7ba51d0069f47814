"""Build all eight warehouse tables, or resume an interrupted build."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa

from alicerce.plans import proposals, rates
from alicerce.plans.tables import (
    BUILD_START,
    MACRO_INDICATORS,
    PORTFOLIO_TABLES,
    PROCESSED_PROPOSALS,
    PROCESSED_SERIES,
    RAW_SERIES,
)
from alicerce.series.queries import load_catalog, load_snapshots
from alicerce.series.snapshots import get_latest_snapshots
from alicerce.sources.proposal_files import read_proposal_files
from alicerce.sources.tables import table_path
from alicerce.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maps each warehouse table to its upstream table, or None if it is built from the input files.
UPSTREAM_TABLES = {
    RAW_SERIES: None,
    PROCESSED_SERIES: RAW_SERIES,
    MACRO_INDICATORS: PROCESSED_SERIES,
    PROCESSED_PROPOSALS: None,
    **dict.fromkeys(PORTFOLIO_TABLES, PROCESSED_PROPOSALS),
}


@dataclass(frozen=True)
class Stage:
    """A build job and its output tables. ``run`` takes the warehouse and the input directory."""

    run: Callable[[Warehouse, str], object]
    outputs: Sequence[str]


def _process_series(warehouse: Warehouse, data_dir: str) -> None:
    catalog_df = load_catalog(warehouse.spark, data_dir)
    latest_df = get_latest_snapshots(
        load_snapshots(warehouse.spark, data_dir), catalog_df
    )
    rates.process_series(warehouse, latest_df, catalog_df)


def _process_proposals(warehouse: Warehouse, data_dir: str) -> None:
    raw_df = read_proposal_files(warehouse.spark, table_path(data_dir, "proposals"))
    proposals.publish_proposals(warehouse, raw_df)


STAGES = {
    "series": Stage(_process_series, [RAW_SERIES, PROCESSED_SERIES]),
    "proposals": Stage(_process_proposals, [PROCESSED_PROPOSALS]),
    "macro": Stage(
        lambda warehouse, _: rates.build_macro(warehouse), [MACRO_INDICATORS]
    ),
    "portfolio": Stage(
        lambda warehouse, _: proposals.build_portfolio(warehouse), PORTFOLIO_TABLES
    ),
}


def build_warehouse(
    warehouse: Warehouse,
    data_dir: str,
    stages: Sequence[str] = tuple(STAGES),
    resume: bool = False,
) -> list[str]:
    """Run ``stages`` in order and return the names of those run; ``resume`` skips completed stages.

    A new build first records every table's version, so a resumed run does not mistake tables from
    an earlier build for its own output.
    """
    if not resume:
        versions = [warehouse.version(table).number for table in UPSTREAM_TABLES]
        version_table = pa.table(
            {"table_name": list(UPSTREAM_TABLES), "version": versions}
        )
        warehouse.replace(BUILD_START, warehouse.spark.createDataFrame(version_table))
    start_versions = (
        dict(warehouse.read(BUILD_START).collect())
        if warehouse.exists(BUILD_START)
        else {}
    )

    def is_up_to_date(table: str) -> bool:
        version = warehouse.version(table)
        upstream = UPSTREAM_TABLES[table]
        matches_upstream = upstream is None or version.label == warehouse.origin(
            upstream
        )
        return matches_upstream and version.number > start_versions.get(table, 0)

    executed_stages = []
    for name in stages:
        if all(map(is_up_to_date, STAGES[name].outputs)):
            log.info("stage %s is already finished", name)
        else:
            STAGES[name].run(warehouse, data_dir)
            executed_stages.append(name)
    return executed_stages
