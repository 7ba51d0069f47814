"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from alicerce.amendments import queries as amendments
from alicerce.amendments.changes import split_by_arrival_month
from alicerce.models import queries as models
from alicerce.plans import queries as plans
from alicerce.portfolio import queries as portfolio
from alicerce.proposals import queries as proposals
from alicerce.series import queries as series
from alicerce.sources.tables import read_table
from alicerce.streaming import intake, surveillance
from alicerce.streaming.queries import stream_table


def get_physical_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def list_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "query",
    [proposals.load_processed, proposals.break_even_interest_rate],
)
def test_per_proposal_transforms_use_single_stage_of_builtin_expressions(
    spark, small_dir, capsys, query
):
    plan = get_physical_plan(query(spark, small_dir), capsys)
    assert set(list_operators(plan)) == {"Scan", "ColumnarToRow", "Filter", "Project"}


def test_series_code_filter_is_pushed_down(spark, small_dir, capsys):
    plan = get_physical_plan(
        series.macro_indicators_with_incc(spark, small_dir), capsys
    )
    pushed_filters = re.findall(r"PushedFilters: .*", plan)
    assert pushed_filters and all(
        "code, [11,192,433]" in filters for filters in pushed_filters
    )


def test_top_loans_apply_partial_limit_before_shuffle(spark, small_dir, capsys):
    plan = get_physical_plan(portfolio.top_exposures_per_city(spark, small_dir), capsys)
    assert "row_number(), 10, Partial" in plan


@pytest.mark.parametrize(
    "query",
    [
        portfolio.cost_benchmark_gap,
        portfolio.rate_impact_over_works,
        series.series_as_known_on,
    ],
)
def test_lookups_by_range_or_date_are_equi_joins(
    cluster_like, small_dir, capsys, query
):
    operators = list_operators(
        get_physical_plan(query(cluster_like, small_dir), capsys)
    )
    assert not {"BroadcastNestedLoopJoin", "CartesianProduct"} & set(operators)


def test_latest_snapshots_use_hash_join_without_sort(cluster_like, small_dir, capsys):
    plan = get_physical_plan(series.load_observations(cluster_like, small_dir), capsys)
    assert "ShuffledHashJoin" in list_operators(plan) and "Sort" not in list_operators(
        plan
    )


def test_series_catalog_is_not_broadcast_above_threshold(
    cluster_like, small_dir, capsys
):
    plan = get_physical_plan(
        series.out_of_window_observations(cluster_like, small_dir), capsys
    )
    (broadcast_input,) = re.findall(
        r"^\(\d+\) BroadcastExchange\nInput (.*)", plan, re.MULTILINE
    )
    assert re.fullmatch(r"\[2\]: \[_word#\w+, _bits#\w+\]", broadcast_input)


@pytest.fixture
def all_plans(cluster_like, small_dir, capsys, monkeypatch):
    """Return a function that captures the plans of a query's writes, followed by its result plan."""

    def wrap_with_explain(write):
        def explain_and_write(writer, *args, **kwargs):
            writer._df.explain("formatted")
            write(writer, *args, **kwargs)

        return explain_and_write

    for method in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, method, wrap_with_explain(getattr(DataFrameWriter, method))
        )
    return lambda query: get_physical_plan(query(cluster_like, small_dir), capsys)


def count_shuffles(plan: str, column: str) -> int:
    return len(
        re.findall(rf"^\(\d+\) Exchange\nInput .*\b{column}#", plan, re.MULTILINE)
    )


def count_scans(plan: str, table: str) -> int:
    return len(re.findall(rf"^Location: .*{table}", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        portfolio.approx_kpi_quantiles,
        portfolio.price_outliers,
        portfolio.scenario_label_audit,
        models.proposal_segments,
    ],
)
def test_quantiles_preserve_scan_parallelism(all_plans, query):
    assert "Coalesce" not in list_operators(all_plans(query))


@pytest.mark.parametrize(
    ("query", "table", "column", "shuffles"),
    [
        (portfolio.exposure_concentration_curve, "proposals", "id_proposta", 2),
        (series.series_revision_history, "series_snapshots", "reference_date", 1),
    ],
)
def test_table_is_scanned_once_with_expected_shuffle_count(
    all_plans, query, table, column, shuffles
):
    plan = all_plans(query)
    assert (count_scans(plan, table), count_shuffles(plan, column)) == (1, shuffles)


def get_operators_before_first_shuffle(plan_text: str, table: str) -> set[str]:
    """Return the operators between each scan of ``table`` and the next shuffle."""
    stages = re.findall(
        rf"^Location: [^\n]*{table}(.*?)^\(\d+\) Exchange", plan_text, re.M | re.S
    )
    assert stages
    return {operator for stage in stages for operator in list_operators(stage)}


def test_response_bodies_are_not_sorted_in_scan_stage(all_plans):
    assert "Sort" not in get_operators_before_first_shuffle(
        all_plans(plans.raw_json_archive), "series_payloads"
    )


def test_proposal_updates_are_scanned_and_deduplicated_once(all_plans):
    assert (
        count_scans(all_plans(amendments.identity_gate_by_batch), "proposal_updates")
        == 1
    )


def test_observations_are_not_aggregated_in_scan_stage(all_plans):
    *_, checks_plan, _ = all_plans(plans.validate_rate_series).split(
        "== Physical Plan =="
    )
    assert "HashAggregate" not in get_operators_before_first_shuffle(
        checks_plan, "processed_bacen_series"
    )


def test_series_checks_share_single_scan(all_plans):
    *_, checks_plan, _ = all_plans(plans.validate_rate_series).split(
        "== Physical Plan =="
    )
    assert count_scans(checks_plan, "processed_bacen_series") == 1


def test_upserted_snapshots_are_not_sorted_in_scan_stage(all_plans):
    plan = all_plans(series.upsert_series_observations)
    assert "Sort" not in get_operators_before_first_shuffle(plan, "series_snapshots")
    assert count_shuffles(plan, "reference_date") == 1


def test_monthly_batch_range_filter_is_pushed_down(spark, small_dir, capsys):
    january_df, *_ = split_by_arrival_month(
        read_table(spark, small_dir, "proposal_updates")
    )
    (pushed_filters,) = re.findall(
        r"PushedFilters: .*", get_physical_plan(january_df, capsys)
    )
    assert "LessThan(received_at,2025-02-01" in pushed_filters


@pytest.mark.parametrize("job", [intake.admit_versions, surveillance.alert_on_breaches])
def test_streaming_jobs_do_not_use_python_udfs(
    spark, warehouse, small_dir, capsys, job
):
    job(warehouse, stream_table(spark, small_dir, "proposal_updates")).stream.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
