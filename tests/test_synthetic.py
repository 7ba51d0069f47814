"""Tests that synthetic proposals follow the generator's rules and are deterministic for a given seed."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from alicerce.proposals.synthetic import generate_synthetic_proposals
from alicerce.sources.tables import read_table
from tests import rows
from tests.compare import run_duckdb, to_sorted_tuples, to_tuples

SCENARIO_MIX = {"Viável": 70, "Apertado": 20, "Inviável": 10}
CONSTRUCTION_SHARES = {
    "Viável": (0.40, 0.50),
    "Apertado": (0.55, 0.65),
    "Inviável": (0.75, 0.90),
}


@pytest.fixture(scope="module")
def cities(medium_dir):
    return run_duckdb(medium_dir, "FROM cities").to_pandas().set_index("cidade")


def test_rows_are_deterministic_per_seed_and_sorted_by_date(
    spark, cluster_like, small_dir
):
    def generate_rows(session, seed):
        cities_df = read_table(session, small_dir, "cities").repartition(3)
        standards_df = read_table(session, small_dir, "finish_standards")
        return to_tuples(
            generate_synthetic_proposals(
                cities_df, standards_df, 500, seed, date(2020, 6, 30)
            )
        )

    broadcast_rows = generate_rows(spark, 1)
    shuffle_rows = generate_rows(cluster_like, 1)
    assert to_sorted_tuples(broadcast_rows) == to_sorted_tuples(shuffle_rows)
    assert not set(broadcast_rows) & set(generate_rows(spark, 2))
    for generated_rows in (broadcast_rows, shuffle_rows):
        dates = [row[1] for row in generated_rows]
        assert dates == sorted(dates) and dates[-1] == date(2020, 6, 30)
