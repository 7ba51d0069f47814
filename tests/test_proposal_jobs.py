"""Tests for the proposal pipeline's batch jobs, with three hand-calculated example proposals."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from alicerce.errors import MissingInputError
from alicerce.plans import build, queries, tables
from alicerce.proposals.processing import process_raw_proposals
from alicerce.sources.tables import read_table
from tests import rows
from tests.compare import to_tuples
from tests.faults import stopping_before


def make_example_proposal(id_proposta, scenario, iso_dates, amounts_in_thousands):
    date_columns = ("data_proposta", "data_inicio_obra", "data_conclusao_obra")
    amount_columns = ("vgv", *rows.COST_COLUMNS, "valor_financiamento_pretendido")
    return rows.proposal(
        id_proposta,
        cenario_viabilidade=scenario,
        **dict(zip(date_columns, map(datetime.fromisoformat, iso_dates.split()))),
        **{
            name: 1000.0 * amount
            for name, amount in zip(amount_columns, amounts_in_thousands)
        },
    )


EXAMPLE_PROPOSALS = [
    make_example_proposal(
        "a",
        "Viável",
        "2023-12-05 2024-01-31 2025-08-01",
        [10000, 1500, 4500, 800, 600, 3150],
    ),
    make_example_proposal(
        "b",
        "Viável",
        "2023-12-20 2024-03-01 2026-03-31",
        [20000, 2000, 1e4, 2000, 1000, 8000],
    ),
    make_example_proposal(
        "c",
        "Inviável",
        "2024-02-10 2024-06-15 2026-12-14",
        [5000, 750, 4250, 400, 250, 2550],
    ),
]


def read_table_copy(warehouse, table):
    return to_tuples(
        pq.read_table(warehouse.copy_path(table)).drop_columns("created_at")
    )


def test_resumed_build_reruns_only_incomplete_or_stale_steps(warehouse, small_dir):
    with pytest.raises(MissingInputError, match=tables.PROCESSED_PROPOSALS):
        build.build_warehouse(warehouse, small_dir, ["portfolio"])
    with stopping_before(warehouse, tables.PORTFOLIO_BY_REGION):
        build.build_warehouse(warehouse, small_dir)
    version_before_resume = warehouse.version(tables.PROCESSED_PROPOSALS)

    assert build.build_warehouse(warehouse, small_dir, resume=True) == ["portfolio"]
    assert build.build_warehouse(warehouse, small_dir, resume=True) == []
    assert warehouse.version(tables.PROCESSED_PROPOSALS) == version_before_resume

    with stopping_before(warehouse, tables.PROCESSED_PROPOSALS):
        build.build_warehouse(warehouse, small_dir)
    rerun_steps = build.build_warehouse(warehouse, small_dir, resume=True)
    assert rerun_steps == ["proposals", "macro", "portfolio"]
