"""Edge cases for the analytics, using small datasets with hand-calculated expected results."""

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from alicerce.functions.credit import ID, LOAN
from alicerce.operators import neighbours
from alicerce.portfolio import comparables, concentration, exposure, indexation
from alicerce.portfolio.queries import comparable_projects
from alicerce.proposals import resubmissions
from alicerce.proposals.processing import process_raw_proposals
from alicerce.series import history, trends
from alicerce.series.macro import compute_monthly_rates
from alicerce.series.snapshots import parse_observations
from tests import rows
from tests.compare import (
    assert_same_rows,
    assert_same_table,
    run_duckdb,
    to_sorted_tuples,
    to_tuples,
)


@pytest.fixture
def processed(spark):
    return lambda *records: process_raw_proposals(
        rows.make_df(spark, "proposals", list(records))
    )


@pytest.fixture
def observed(spark):
    def make_observations(records_by_code):
        timestamp = "20250101_000000"
        snapshots = [
            rows.snapshot(code, timestamp, records)
            for code, records in records_by_code.items()
        ]
        return parse_observations(
            rows.make_df(spark, "series_snapshots", sum(snapshots, []))
        )

    return make_observations


def test_resubmissions_match_within_inclusive_thresholds(processed):
    def make_proposal(id_proposta, site, day=0, area=2000.0):
        proposed_at = datetime(2023, 1, 1) + timedelta(days=day)
        return rows.proposal(
            id_proposta,
            cep=f"{site:08d}",
            data_proposta=proposed_at,
            area_construida_m2=area,
        )

    area_below_bucket_boundary = math.exp(400 * -math.log(0.98) * 0.999) * (1 - 1e-9)
    clusters_df = resubmissions.cluster_resubmissions(
        processed(
            *(
                make_proposal("a1", 1),
                make_proposal("a2", 1, day=90),
                make_proposal("a3", 1, day=180),
                make_proposal("x", 1, day=271),
            ),
            *(
                make_proposal("b1", 2),
                make_proposal("b2", 2, area=1960.0),
                make_proposal("y", 2, area=1920.7),
            ),
            *(
                make_proposal("c1", 3),
                make_proposal("c3", 3),
                make_proposal("c3", 4),
                make_proposal("c2", 4),
            ),
            make_proposal("d1", 5, area=area_below_bucket_boundary),
            make_proposal("d2", 5, area=area_below_bucket_boundary / 0.980001),
            *(make_proposal("z", 6), make_proposal("z", 6)),
        )
    )
    cluster_sizes = {"a": 3, "b": 2, "c": 3, "d": 2}
    assert to_sorted_tuples(clusters_df) == [
        (f"{name}{n + 1}", f"{name}1", size)
        for name, size in cluster_sizes.items()
        for n in range(size)
    ]


def test_top_loans_include_ties_at_cutoff(processed):
    loans = {"a": 4.0, "b": 2.0, "c": 2.0, "d": 2.0, "e": 1.0, "f": 0.0}
    proposals_df = processed(
        *(rows.proposal(name, **{LOAN: loan}) for name, loan in loans.items())
    )
    top_loans_df = concentration.get_top_loans_per_city(proposals_df, count=2)
    expected = [("a", 1, 4 / 11), *((name, 2, 2 / 11) for name in "bcd")]
    assert_same_rows(top_loans_df.select(ID, "loan_rank", "city_share"), expected)


def test_construction_exposure_excludes_end_month_and_leaves_no_residual(processed):
    def make_project(start_month, end_month, loan):
        start = datetime(2024, start_month, 31)
        end = datetime(2024, end_month, 1)
        return rows.proposal(
            data_inicio_obra=start, data_conclusao_obra=end, **{LOAN: loan}
        )

    proposals_df = processed(
        make_project(1, 3, 1e16), make_project(1, 4, 0.3), make_project(7, 8, None)
    )
    assert_same_rows(
        exposure.compute_active_construction_exposure(proposals_df).drop("regiao_incc"),
        [
            (date(2024, 1, 1), 2, 1e16, 5e15),
            (date(2024, 2, 1), 2, 1e16, 5e15),
            (date(2024, 3, 1), 1, 0.3, 0.1),
            (date(2024, 7, 1), 1, 0.0, 0.0),
        ],
    )


def test_cost_inflation_uses_regional_rate_with_national_fallback(
    spark, processed, observed
):
    national_df = compute_monthly_rates(
        observed({192: [(f"01/0{month}/2024", "10") for month in (1, 2, 3)]})
    )
    february = {"regiao_incc": "Sul", "reference_month": date(2024, 2, 1)}
    publications = [
        {**february, "published_on": date(2024, month, 9), "variation_percent": rate}
        for month, rate in [(3, 5.0), (4, 20.0), (5, None)]
    ]
    period = {
        "data_proposta": datetime(2024, 1, 31),
        "data_conclusao_obra": datetime(2024, 4, 1),
    }
    adjusted_df = indexation.compute_margins_after_cost_inflation(
        processed(
            *(rows.proposal(regiao_incc=region, **period) for region in ("Sul", None))
        ),
        rows.make_df(spark, "regional_incc", publications),
        national_df,
    )
    assert_same_rows(
        adjusted_df,
        [("a", 1, 1, 5_940_000.0, 1_160_000.0), ("a", 0, 2, 5_445_000.0, 1_655_000.0)],
    )


def test_forecast_extrapolates_stationary_series_and_falls_back_to_mean(observed):
    values_by_code = {1: [16, 8, 4, 2], 2: [1, 2, 3, 4], 3: [5, 5, 5, 9]}
    months = [f"01/0{month}/2024" for month in (1, 2, 3, 4)]
    series_df = observed(
        {
            code: list(zip(months, map(str, values)))
            for code, values in values_by_code.items()
        }
    )
    forecast_df = trends.compute_autoregressive_forecast(
        series_df, horizon=2, min_pairs=3
    )
    ordered_df = forecast_df.orderBy("series_code", "forecast_month").select(
        "forecast_percent"
    )
    assert [rate for (rate,) in to_tuples(ordered_df)] == pytest.approx(
        [1, 0.5, 2.5, 2.5, 6, 6]
    )


def test_comparables_split_skewed_city_into_bounded_slices(
    spark, tmp_path, monkeypatch
):
    days = [datetime(2023, 1, 1) + timedelta(days=n % 7 * 100) for n in range(1200)]
    proposals = [
        rows.make_simple_proposal(f"p{n}", day=day, area=1.0 + n % 97)
        for n, day in enumerate(days)
    ]
    rows.write_table(tmp_path, "proposals", proposals)
    original_materialize = neighbours.materialize
    slice_sizes = []

    def materialize_and_record_sizes(sliced_df):
        materialized_df = original_materialize(sliced_df)
        slice_sizes.extend(
            size for _, size in materialized_df.groupBy("_slice").count().collect()
        )
        return materialized_df

    monkeypatch.setattr(neighbours, "materialize", materialize_and_record_sizes)
    monkeypatch.setattr(neighbours, "SLICE_ROWS", 50)
    comparables_df = comparable_projects(spark, str(tmp_path))
    # The projects are sliced twice: by ascending and by descending area.
    assert sum(slice_sizes) == 2 * len(proposals) and max(slice_sizes) <= 100
    assert_same_table(
        comparables_df, run_duckdb(str(tmp_path), "FROM comparable_projects")
    )


def count_rows_per_partition(df) -> list[int]:
    return [size for _, size in to_tuples(df.groupBy(spark_partition_id()).count())]


def test_pairing_uses_one_partition_per_slice(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SLICE_ROWS", 50)
    input_df = spark.range(1200).selectExpr(
        "id", "0 AS k", "date_from_unix_date(int(id % 7)) AS day"
    )
    pairs_df = neighbours.pair_with_recent_predecessors(
        input_df, ["k"], {"id": "ascending"}, "day", 365, 1
    )
    assert max(count_rows_per_partition(pairs_df)) <= 100


def test_comparables_are_ranked_in_bounded_partitions(spark, monkeypatch, capsys):
    monkeypatch.setattr(comparables, "PAIRS_PER_TASK", 500)
    days = [datetime(2023, 1, 1) + timedelta(days=n % 50) for n in range(1200)]
    proposals = [
        rows.make_simple_proposal(f"p{n}", day=day, area=1.0)
        for n, day in enumerate(days)
    ]
    comparables_df = comparables.find_comparables(
        rows.make_df(spark, "proposals", proposals)
    )
    comparables_df.explain()
    assert "ObjectHashAggregate" not in capsys.readouterr().out
    partition_sizes = count_rows_per_partition(comparables_df)
    # The 24 projects from the first day have no candidates.
    assert sum(partition_sizes) == 5 * (1200 - 24) and max(partition_sizes) <= 500


def test_comparables_deduplicate_and_exclude_incomplete_proposals(spark):
    def get_comparables(proposals):
        return comparables.find_comparables(
            rows.make_df(spark, "proposals", proposals), count=2
        )

    earlier = datetime(2023, 1, 1)
    later = datetime(2023, 1, 2)
    areas = {"twin": 20.0, "larger": 25.0, "smaller": 10.0, "endless": math.inf}
    complete = [
        rows.make_simple_proposal(name, day=earlier, area=area)
        for name, area in areas.items()
    ]
    complete.append(rows.make_simple_proposal("own", day=later, area=20.0))
    fields = ("id_proposta", "day", "area", "city", "standard", "vgv")
    incomplete = [
        rows.make_simple_proposal(**{"day": earlier, "area": 20.0, field: None})
        for field in fields
    ]
    expected = [("own", 1, "twin", 1.0, 5.0, 5.0), ("own", 2, "larger", 1.25, 5.0, 4.0)]
    assert_same_rows(get_comparables(2 * complete + incomplete), expected)
    assert_same_rows(get_comparables(incomplete), [])
    assert_same_rows(get_comparables([]), [])


def test_revisions_colocate_short_periods_and_spread_series_across_partitions(
    cluster_like, capsys
):
    daily_dates = [
        f"{day}/{month}/2024" for month in range(1, 13) for day in range(2, 29)
    ]
    monthly_dates = [
        f"1/{month}/{year}" for month in range(1, 13) for year in range(2015, 2025)
    ]
    snapshots = [
        rows.snapshot(
            code, f"2025010{fetch_day}_000000", [(day, fetch_day) for day in days]
        )
        for code, days in {11: daily_dates, 433: monthly_dates}.items()
        for fetch_day in "12"
    ]
    revisions_df = history.find_revisions(
        rows.make_df(cluster_like, "series_snapshots", sum(snapshots, []))
    )
    revisions_df.explain()
    assert "Aggregate" not in capsys.readouterr().out
    period_expr = "trunc(reference_date, if(series_code = 11, 'week', 'quarter'))"
    assignments = set(
        to_tuples(
            revisions_df.selectExpr("series_code", period_expr, "spark_partition_id()")
        )
    )
    assert len(assignments) == len({(code, start) for code, start, _ in assignments})
    assert len({(code, partition_id) for code, _, partition_id in assignments}) == 2 * 4


def test_revisions_use_max_value_per_snapshot_and_handle_malformed_rows(spark):
    def make_snapshot(timestamp, *values, **overrides):
        return rows.snapshot(
            7, timestamp, [("1/1/2024", value) for value in values], **overrides
        )

    first_ts, second_ts, third_ts = (f"2025010{day}_000000" for day in (1, 2, 3))
    # The malformed dates and values are synthetic test data.
    snapshot_rows = [
        *make_snapshot(first_ts, "8", "9", extraction_timestamp=None),
        *make_snapshot(first_ts, "3", "1", "n/d"),
        *make_snapshot(second_ts, "2", "3,0", None),
        *rows.snapshot(
            7, third_ts, [(" 01/01/2024", "2"), ("31/02/2024", "5"), (None, "5")]
        ),
        *make_snapshot(first_ts, "4", series_code=None),
        *make_snapshot(second_ts, "6", "5", series_code=None),
    ]
    reference_date = date(2024, 1, 1)
    assert_same_rows(
        history.find_revisions(
            rows.make_df(spark, "series_snapshots", 2 * snapshot_rows)
        ),
        [
            (7, reference_date, first_ts, None, 9.0, 3.0),
            (7, reference_date, third_ts, second_ts, 3.0, 2.0),
            (None, reference_date, second_ts, first_ts, 4.0, 6.0),
        ],
    )
    assert_same_rows(
        history.find_revisions(rows.make_df(spark, "series_snapshots", [])), []
    )
