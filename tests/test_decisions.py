"""Validate the loss simulation against a per-loan reference implementation."""

from statistics import NormalDist

import numpy as np
import pytest

from alicerce.models.simulation import simulate_losses
from alicerce.proposals.queries import load_processed
from alicerce.sources.tables import read_table
from tests.compare import assert_same_rows, run_duckdb, to_tuples


def test_simulated_losses_match_model_regardless_of_partitioning(
    spark, cluster_like, awkward_dir
):
    def simulate(session):
        processed_df = load_processed(session, awkward_dir).repartition(3)
        return simulate_losses(
            processed_df, read_table(session, awkward_dir, "loan_outcomes")
        )

    actual = to_tuples(simulate(spark))
    assert_same_rows(simulate(cluster_like), actual)

    sql = """SELECT regiao_incc, 0.45 * valor_financiamento_pretendido,
                    (count(*) FILTER (defaulted = 1) OVER alike + 1)
                        / (count(defaulted) OVER alike + 2)
             FROM processed_proposals LEFT JOIN loan_outcomes USING (id_proposta)
             WHERE valor_financiamento_pretendido > 0
             WINDOW alike AS (PARTITION BY cenario_viabilidade)"""
    regions, loss_given_default, default_rates = map(
        np.array, zip(*to_tuples(run_duckdb(awkward_dir, sql)))
    )
    rng, trials = np.random.default_rng(0), 20_000
    factors = {
        region: rng.normal(size=trials) for region in sorted(set(regions), key=str)
    }
    assets = [
        0.15**0.5 * factors[region] + 0.85**0.5 * rng.normal(size=trials)
        for region in regions
    ]
    defaults = np.transpose(assets) < [
        NormalDist().inv_cdf(rate) for rate in default_rates
    ]

    assert len(actual) == len(factors) + 1
    for scope, region, count, expected_loss, mean_loss, loss_95, loss_99 in actual:
        mask = (regions == region) | (scope == "portfolio")
        losses = defaults[:, mask] @ loss_given_default[mask]
        assert (count, expected_loss) == (
            mask.sum(),
            pytest.approx(default_rates[mask] @ loss_given_default[mask]),
        )
        assert abs(mean_loss - expected_loss) < 5 * losses.std() / 1000**0.5
        assert np.quantile(losses, 0.91) <= loss_95 <= np.quantile(losses, 0.98)
        assert np.quantile(losses, 0.965) <= loss_99 <= np.quantile(losses, 0.999)
