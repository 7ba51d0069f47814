"""Validate approximate queries against brute-force results and documented error bounds."""

import math
from datetime import datetime
from itertools import product

import numpy as np
import pytest

from alicerce.functions.credit import (
    DURATION,
    ID,
    LOAN,
    PLANNED_SCENARIO_MIX,
    REGION,
    SCENARIO,
    STANDARD,
)
from alicerce.operators.sampling import stratified_sample
from alicerce.portfolio import queries
from alicerce.proposals.break_even import compute_break_even_rates
from alicerce.proposals.processing import process_raw_proposals
from alicerce.proposals.queries import load_processed
from tests import rows
from tests.compare import run_duckdb, to_sorted_tuples, to_tuples


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error_bounds(spark, data_dir):
    sql = """SELECT regiao_incc, kpi, list(value) FROM (
                 UNPIVOT (FROM processed_proposals)
                 ON margem_pct_vgv, indice_cobertura, ltv_sobre_custo_construcao
                 INTO NAME kpi VALUE value) GROUP BY ALL"""
    values_by_group = {
        (region, kpi): np.array(values)
        for region, kpi, values in to_tuples(run_duckdb(data_dir, sql))
    }
    estimates = to_tuples(queries.approx_kpi_quantiles(spark, data_dir))
    assert len(estimates) == 5 * len(values_by_group)
    for region, kpi, percentile, count, estimate in estimates:
        group = values_by_group[region, kpi]
        assert count == len(group) and estimate in group
        assert (group <= estimate).sum() >= (percentile / 100 - 0.002) * count - 1
        assert (group < estimate).sum() <= (percentile / 100 + 0.002) * count + 1


def test_approx_distinct_site_counts_are_within_five_percent(spark, data_dir):
    sql = """SELECT DISTINCT regiao_incc, date_trunc('month', data_proposta)::DATE AS month,
                    count(*) OVER this, count(DISTINCT site) OVER this,
                    count(DISTINCT site) OVER (PARTITION BY regiao_incc ORDER BY month
                                               RANGE INTERVAL 11 MONTHS PRECEDING)
             FROM proposal_sites WHERE data_proposta IS NOT NULL
             WINDOW this AS (PARTITION BY regiao_incc, month)"""
    exact = {row[:2]: row[2:] for row in to_tuples(run_duckdb(data_dir, sql))}
    estimates = {
        row[:2]: row[2:]
        for row in to_tuples(queries.approx_distinct_sites(spark, data_dir))
    }
    assert estimates.keys() == exact.keys()
    for key, (count, *site_counts) in exact.items():
        assert estimates[key][0] == count and estimates[key][1:] == pytest.approx(
            site_counts, rel=0.05
        )


def test_reweighting_matches_target_shares(spark, data_dir):
    cells = queries.reweight_portfolio_to_targets(spark, data_dir).toArrow().to_pandas()
    region_weights = dict(
        to_tuples(
            run_duckdb(
                data_dir, "SELECT regiao_incc, sum(peso) FROM cities GROUP BY ALL"
            )
        )
    )
    target_lookups = {
        SCENARIO: PLANNED_SCENARIO_MIX.get,
        STANDARD: lambda _: 1,
        REGION: region_weights.get,
    }
    for dimension, get_target in target_lookups.items():
        weighted_counts = (
            (cells.weight * cells.proposal_count).groupby(cells[dimension]).sum()
        )
        targets = np.array([get_target(label) for label in weighted_counts.index])
        shares = weighted_counts.to_numpy() / cells.proposal_count.sum()
        assert shares == pytest.approx(targets / targets.sum(), rel=1e-9)

    design_matrix = np.hstack(
        [cells[name].str.get_dummies() for name in target_lookups]
    )
    log_weights = np.log(cells.weight)
    assert design_matrix @ np.linalg.lstsq(design_matrix, log_weights)[
        0
    ] == pytest.approx(log_weights, abs=1e-9)


def test_stratified_sample_has_exact_sizes_and_is_independent_of_partitioning(
    spark, cluster_like, data_dir
):
    sample = to_sorted_tuples(queries.stratified_review_sample(spark, data_dir))
    repartitioned_df = load_processed(cluster_like, data_dir).repartition(5)
    assert sample == to_sorted_tuples(
        stratified_sample(repartitioned_df, [REGION, SCENARIO], ID, 20, seed=42)
    )

    sql = f"SELECT {REGION}, {SCENARIO}, list(DISTINCT {ID}) FROM processed_proposals GROUP BY ALL"
    for *stratum, members in to_tuples(run_duckdb(data_dir, sql)):
        stratum_sample = [row[2:] for row in sample if list(row[:2]) == stratum]
        assert (
            len(stratum_sample)
            == len(set(stratum_sample))
            == math.ceil(len(members) / 20)
        )
        assert set(stratum_sample) <= {(member, len(members)) for member in members}


def test_large_stratum_is_sampled_uniformly(spark):
    population_df = spark.range(100_001).selectExpr("'only' AS stratum", "id")
    sampled_ids = [
        row[1]
        for row in to_tuples(
            stratified_sample(population_df, ["stratum"], "id", 20, seed=1)
        )
    ]
    assert len(sampled_ids) == 5001
    assert np.histogram(sampled_ids, bins=10)[0] == pytest.approx([500] * 10, abs=100)


def test_break_even_rate_converges_across_durations_and_margins(spark):
    cases = list(
        product([1, 2, 3, 30, 1200], [1e-14, 1e-8, 2e-7, 1e-3, 0.5, 3, 50, 1e4, 1e12])
    )
    proposals = [
        rows.proposal(
            data_inicio_obra=datetime(2000, 1, 31),
            data_conclusao_obra=datetime(2000 + months // 12, 1 + months % 12, 1),
            margem_inicial=margin,
            **{LOAN: 1.0},
        )
        for months, margin in cases
    ]
    results = to_tuples(
        compute_break_even_rates(
            process_raw_proposals(rows.make_df(spark, "proposals", proposals))
        )
    )

    def compute_interest(rate, months):
        return (
            math.fsum(math.expm1(k * math.log1p(rate)) for k in range(1, months + 1))
            / months
        )

    for (months, margin), (_, duration, rate) in zip(cases, results, strict=True):
        assert duration == months
        assert (
            compute_interest(rate * (1 - 1e-7), months)
            < margin
            < compute_interest(rate * (1 + 1e-7), months)
        )


def test_break_even_rate_requires_positive_duration_loan_and_margin(spark, awkward_dir):
    rates_df = compute_break_even_rates(load_processed(spark, awkward_dir))
    solvable_expr = f"({DURATION} > 0 AND {LOAN} > 0 AND margem_inicial > 0) IS TRUE"
    expected = run_duckdb(
        awkward_dir,
        f"SELECT {ID}, {DURATION}, {solvable_expr} FROM processed_proposals",
    )
    actual_df = rates_df.selectExpr(ID, DURATION, "break_even_rate IS NOT NULL")
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(expected)
