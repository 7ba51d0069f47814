"""Tests for the rate pipeline's batch jobs, using hand-computed results and synthetic invalid input."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from alicerce.errors import DataQualityError, MissingInputError
from alicerce.operators import sizing
from alicerce.plans import archive, landing, queries, rates, tables
from alicerce.series import history
from alicerce.series.macro import macro_indicators
from alicerce.series.snapshots import get_latest_snapshots, parse_observations
from alicerce.sources.rate_service import fetch_responses
from alicerce.sources.responses import record_responses, replay_responses
from alicerce.sources.warehouse import Warehouse
from tests import awkward, rows
from tests.compare import (
    assert_same_rows,
    assert_same_table,
    run_duckdb,
    to_sorted_tuples,
    to_tuples,
)
from tests.faults import stopping_before

EARLIER = "20250101_000000"
LATER = "20250201_000000"
INTEREST_RECORDS = [
    ("02/02/2023", "2"),
    ("2/1/2023", "0,05"),
    ("03/01/2023", "0.05"),
    ("01/02/2023", "1"),
]
INFLATION_RECORDS = [
    ("01/01/2023", "0.50"),
    ("01/02/2023", "-0,10"),
    ("01/03/2023", "9"),
]


@pytest.fixture(scope="module")
def catalog(spark):
    return rows.catalog(spark, rows.series(11, "daily"), rows.series(433))


def snapshots(spark, interest=INTEREST_RECORDS, inflation=INFLATION_RECORDS):
    snapshot_rows = rows.snapshot(433, LATER, inflation) + rows.snapshot(
        11, LATER, interest
    )
    return rows.make_df(spark, "series_snapshots", snapshot_rows)


def responses(spark, *response_args):
    return rows.make_df(
        spark, "series_payloads", [rows.make_response(*args) for args in response_args]
    )


def test_refresh_rates_computes_expected_real_rates(spark, warehouse, catalog):
    responses_df = responses(
        spark,
        (11, EARLIER, rows.body([("04/01/2023", "7")])),
        (11, LATER, rows.body(INTEREST_RECORDS)),
        (433, LATER, rows.body(INFLATION_RECORDS)),
    )
    macro_df = rates.refresh_rates(warehouse, responses_df, catalog)
    assert to_tuples(macro_df.drop("created_at")) == [
        (date(2023, 1, 1), 0.100025, 0.5, -0.397985),
        (date(2023, 2, 1), 3.02, -0.1, 3.123123),
    ]
    assert (
        pq.read_table(warehouse.copy_path(tables.MACRO_INDICATORS))[
            "created_at"
        ].null_count
        == 0
    )
    processed_copy = pq.read_table(warehouse.copy_path(tables.PROCESSED_SERIES))
    keys = to_tuples(processed_copy.select(["series_code", "reference_date"]))
    assert len(keys) == 7 and keys == sorted(keys)


@pytest.mark.parametrize("unwritten", [tables.LANDED_SNAPSHOTS, tables.LANDED_FETCHES])
def test_ingestion_is_idempotent_after_failure_and_redelivery(
    spark, warehouse, catalog, unwritten
):
    first = (11, EARLIER, rows.body([("1/1/2023", "1"), ("1/1/2023", "1")]))
    second = (11, LATER, rows.body([("2/1/2023", "ç")]))
    batch_df = responses(
        spark, first, second, second, (433, LATER, "[]"), (9, LATER, second[2])
    )
    initial_files = landing.ingest_responses(
        warehouse, responses(spark, first), catalog
    ).inputFiles()
    with stopping_before(warehouse, unwritten):
        landing.ingest_responses(warehouse, batch_df, catalog)
    landing.ingest_responses(warehouse, batch_df, catalog)
    landed_df = landing.ingest_responses(warehouse, batch_df, catalog)

    assert to_sorted_tuples(landed_df.select("valor")) == [("1",), ("1",), ("ç",)]
    assert set(initial_files) < set(landed_df.inputFiles())
    assert warehouse.read(tables.RESPONSE_ARCHIVE).count() == 2
    archived_df = landing.read_archived_response(warehouse, 11, "selic_diaria", LATER)
    assert to_tuples(archived_df.select("payload")) == [(second[2],)]
    failures_df = warehouse.read(tables.FAILED_RESPONSES).select(
        "series_code", "outcome"
    )
    assert to_tuples(failures_df) == [(433, "empty")]


def test_ingestion_limits_rows_per_task_for_skewed_series(
    spark, warehouse, catalog, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 500)
    fetches = [
        (11, f"20250101_0000{second:02d}", rows.body(INTEREST_RECORDS * 25))
        for second in range(60)
    ]
    files = landing.ingest_responses(
        warehouse, responses(spark, *fetches), catalog
    ).inputFiles()
    row_counts = [
        pq.read_metadata(file.removeprefix("file:")).num_rows for file in files
    ]
    assert sum(row_counts) == 6000 and max(row_counts) <= 1000


def test_strict_ingestion_writes_valid_responses_before_raising(
    spark, warehouse, catalog
):
    batch_df = responses(
        spark, (11, LATER, rows.body(INTEREST_RECORDS)), (433, LATER, None, 503)
    )
    with pytest.raises(DataQualityError, match=r"failed_responses \(1\)"):
        landing.ingest_responses(warehouse, batch_df, catalog, strict=True)
    assert warehouse.read(tables.LANDED_SNAPSHOTS).count() == len(INTEREST_RECORDS)


def test_live_fetch_returns_all_series_or_raises(spark, tmp_path):
    rows.write_table(tmp_path, "series_config", [rows.series(11), rows.series(433)])
    valid_payload = rows.body(INTEREST_RECORDS)
    assert (
        queries.fetch_live_series(
            spark, str(tmp_path), lambda url: (200, valid_payload)
        ).count()
        == 8
    )
    with pytest.raises(DataQualityError, match=r"failed_responses \(1\)"):
        queries.fetch_live_series(
            spark,
            str(tmp_path),
            lambda url: (200, "[]" if "sgs.433" in url else valid_payload),
        )


def test_macro_indicators_include_small_unquoted_rate(spark, warehouse, catalog):
    interest = rows.body(
        [("2/1/2023", 0.05), ("3/1/2023", 0.0005), ("4/1/2023", "5.0E-4")]
    )
    responses_df = responses(
        spark, (11, LATER, interest), (433, LATER, rows.body(INFLATION_RECORDS))
    )
    (january,) = rates.refresh_rates(warehouse, responses_df, catalog).collect()
    assert january.selic_monthly_accumulated_percent == 0.0505
    assert to_tuples(
        warehouse.read(tables.UNREADABLE_OBSERVATIONS).select("valor")
    ) == [("5.0E-4",)]


def test_superseded_partitions_are_pruned(cluster_like, tmp_path):
    warehouse = Warehouse(cluster_like, str(tmp_path))
    catalog = rows.catalog(cluster_like, rows.series(11), rows.series(433))
    fetches = [(11, EARLIER), (11, LATER), (433, EARLIER)]
    responses_df = responses(
        cluster_like, *((*fetch, rows.body([("", fetch[1])])) for fetch in fetches)
    )
    landed_files = landing.ingest_responses(
        warehouse, responses_df, catalog
    ).inputFiles()
    assert len(landed_files) == 3
    for file in (Path(url.removeprefix("file:")) for url in landed_files):
        if to_tuples(pq.ParquetFile(file).read(["series_code", "valor"])) == [
            (11, EARLIER)
        ]:
            file.write_text("Damaged on purpose, so that opening it would fail.")
    latest_df = landing.read_latest_snapshots(warehouse, catalog)
    assert to_sorted_tuples(latest_df.select("series_code", "valor")) == [
        (11, LATER),
        (433, EARLIER),
    ]


def test_each_row_is_parsed_once(spark, warehouse, catalog, monkeypatch, capsys):
    original_write = warehouse._write

    def explain_and_write(table, df):
        df.explain("formatted")
        return original_write(table, df)

    monkeypatch.setattr(warehouse, "_write", explain_and_write)
    latest_df = get_latest_snapshots(snapshots(spark), catalog)
    rates.process_series(warehouse, latest_df, catalog)
    assert capsys.readouterr().out.count("RLIKE(valor") == 1
    assert warehouse.read(tables.RAW_SERIES).columns == latest_df.columns


def test_each_catalog_rule_reports_violating_codes(spark, warehouse):
    def get_failed_checks(*config_rows):
        with pytest.raises(DataQualityError) as exc_info:
            rates.validate_catalog(
                warehouse, rows.make_df(spark, "series_config", list(config_rows))
            )
        return str(exc_info.value).removeprefix("failed checks: ")

    assert get_failed_checks() == "has_rows (1)"
    names = {1: "Índice", 2: "two words", 3: "a-b", 4: None, 5: "índice.2\t"}
    assert get_failed_checks(
        *(rows.series(code) | {"name": name} for code, name in names.items()),
        *(rows.series(6, start="2023-01-01"), rows.series(7, end="31/02/2023")),
        *(
            rows.series(8, None, " 1/1/2023"),
            rows.series(9, "Daily", "2/1/2024", "1/1/2023"),
        ),
        *[rows.series(5) | {"code": None}] * 3,
    ) == (
        "has_snake_case_names (4), has_supported_frequency (2), "
        "has_unique_codes (1), has_valid_dates (3)"
    )
    assert to_sorted_tuples(warehouse.read(tables.CATALOG_VIOLATIONS)) == [
        *(("has_snake_case_names", code) for code in (1, 2, 3, 4)),
        *(("has_supported_frequency", code) for code in (8, 9)),
        ("has_unique_codes", None),
        *(("has_valid_dates", code) for code in (6, 7, 8)),
    ]


@pytest.mark.parametrize(
    ("second", "rule"),
    [
        (rows.series(11), "has_unique_codes"),
        (rows.series(7, end="2024-12-31"), "has_valid_dates"),
    ],
)
def test_fetch_and_ingestion_reject_invalid_catalog(spark, warehouse, second, rule):
    invalid_catalog = rows.catalog(spark, rows.series(11), second)
    with pytest.raises(DataQualityError, match=rule):
        fetch_responses(invalid_catalog, transport=lambda url: 1 / 0)
    with pytest.raises(DataQualityError, match=rule):
        landing.ingest_responses(
            warehouse, responses(spark, (11, LATER, "[{}]")), invalid_catalog
        )
    assert warehouse.tables() == []


def test_replay_uses_latest_valid_response_and_reports_missing_series(
    spark, warehouse, catalog
):
    recording_path = f"{warehouse.root}/recording"
    fetches = [
        (11, EARLIER, rows.body(INTEREST_RECORDS)),
        (11, LATER, "[]"),
        (433, LATER, None, 500),
    ]
    record_responses(responses(spark, *fetches), recording_path)
    date_range = date(2023, 1, 3), date(2023, 2, 1)
    result_df = landing.read_window(
        warehouse, replay_responses(spark, recording_path), catalog, *date_range
    )
    assert to_sorted_tuples(result_df.select("data")) == [
        ("01/02/2023",),
        ("03/01/2023",),
    ]
    assert to_tuples(warehouse.read(tables.UNANSWERED_SERIES)) == [(433, "ipca_mensal")]


def test_strict_processing_reports_unparseable_rows_and_missing_series(
    spark, warehouse, catalog
):
    snapshots_df = snapshots(
        spark, [*INTEREST_RECORDS, ("31/02/2023", "1")], inflation=[]
    )
    with pytest.raises(
        DataQualityError, match=r"unreadable_observations \(1\), missing_series \(1\)"
    ):
        rates.process_series(warehouse, snapshots_df, catalog, strict=True)
    assert warehouse.tables() == [tables.MISSING_SERIES, tables.UNREADABLE_OBSERVATIONS]


def test_stages_fail_on_missing_input_and_empty_output(spark, warehouse, catalog):
    with pytest.raises(MissingInputError, match=tables.PROCESSED_SERIES):
        rates.build_macro(warehouse)
    with pytest.raises(
        MissingInputError, match=f"{tables.PROCESSED_SERIES}, {tables.MACRO_INDICATORS}"
    ):
        rates.validate_series(warehouse, catalog)
    with pytest.raises(DataQualityError, match="processed_bacen_series_has_rows"):
        rates.process_series(warehouse, snapshots(spark, [("x", "y")], []), catalog)
    warehouse.replace(
        tables.PROCESSED_SERIES, parse_observations(snapshots(spark, inflation=[]))
    )
    with pytest.raises(DataQualityError, match="analytics_macro_indicators_has_rows"):
        rates.build_macro(warehouse)


BOUNDARY_DATES = ["31/12/2022", "01/01/2023", "31/12/2024", "01/01/2025"]


@pytest.mark.parametrize(
    ("interest", "inflation", "failures"),
    [
        (
            [],
            [],
            "analytics_macro_indicators_has_rows (1), "
            "processed_bacen_series_has_all_configured_series (2), "
            "processed_bacen_series_has_rows (1)",
        ),
        (
            [(day, "1") for day in [*BOUNDARY_DATES, *["2/1/2023"] * 3]]
            + [(None, None)],
            [("01/01/2023", "1"), ("15/01/2023", None)],
            "analytics_macro_indicators_has_no_duplicate_months (1), "
            "analytics_macro_indicators_has_no_nulls (1), "
            "processed_bacen_series_dates_within_expected_range (2), "
            "processed_bacen_series_has_no_duplicates (1), "
            "processed_bacen_series_has_no_nulls (2)",
        ),
    ],
    ids=["empty", "dirty"],
)
def test_each_quality_check_detects_violations(
    spark, warehouse, catalog, interest, inflation, failures
):
    parsed_df = parse_observations(
        get_latest_snapshots(snapshots(spark, interest, inflation), catalog)
    )
    stored_df = warehouse.replace(tables.PROCESSED_SERIES, parsed_df)
    warehouse.replace(tables.MACRO_INDICATORS, macro_indicators(stored_df))
    with pytest.raises(DataQualityError) as exc_info:
        rates.validate_series(warehouse, catalog)
    assert str(exc_info.value) == f"failed checks: {failures}"
    assert warehouse.read(tables.RATE_CHECKS).count() == 8


def test_merge_snapshots_is_independent_of_batch_order(spark, warehouse, awkward_dir):
    snapshot_rows = awkward.tables()["series_snapshots"]
    for batch in (snapshot_rows[1::2], snapshot_rows[::2], snapshot_rows[1::2]):
        merged_df = history.merge_snapshots(
            warehouse, rows.make_df(spark, "series_snapshots", batch)
        )
    assert_same_table(
        merged_df, run_duckdb(awkward_dir, "FROM upsert_series_observations")
    )


def test_archive_preserves_rows_and_overwrites_only_affected_months(spark, tmp_path):
    january = [
        row
        for code in range(40)
        for row in rows.snapshot(code, EARLIER, [("x", None)] * 2)
    ]
    february = rows.snapshot(11, LATER, INTEREST_RECORDS)
    for batch in (january + february, february):
        batch_df = rows.make_df(spark, "series_snapshots", batch)
        archived_df = archive.compact_snapshots(batch_df, str(tmp_path))
    assert_same_rows(
        archived_df.drop(archive.MONTH_COLUMN),
        rows.make_arrow_table("series_snapshots", january + february),
    )
    partitions = sorted(Path(path).parent.name for path in archived_df.inputFiles())
    assert partitions == ["extraction_month=2025-01-01", "extraction_month=2025-02-01"]


def test_late_file_does_not_overwrite_archived_month_by_default(spark, tmp_path):
    month_df = snapshots(spark)
    late_df = snapshots(spark, INTEREST_RECORDS[:1], [])
    archive.compact_snapshots(month_df, str(tmp_path))
    with pytest.raises(
        DataQualityError, match="already archived with other rows: 2025-02-01"
    ):
        archive.compact_snapshots(late_df, str(tmp_path))
    assert pq.read_table(tmp_path).num_rows == 7
    assert archive.compact_snapshots(late_df, str(tmp_path), replace=True).count() == 1
