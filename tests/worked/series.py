"""Worked examples for rate series. Unparseable values and malformed responses are synthetic."""

from datetime import date, datetime

from tests.rows import body, make_response, series, snapshot

FIRST = "20240131_235959"
SECOND = "20240301_000000"
THIRD = "20240315_120000"


def _make_series_tables(*series_specs: tuple[dict, list]) -> dict:
    snapshot_rows = [
        row
        for config, records in series_specs
        for row in snapshot(config["code"], THIRD, records)
    ]
    return {
        "series_config": [config for config, _ in series_specs],
        "series_snapshots": snapshot_rows,
    }


def _make_monthly_records(values: list) -> list[tuple]:
    return [
        (f"1/{n % 12 + 1}/{2023 + n // 12}", value) for n, value in enumerate(values)
    ]


def series_gaps():
    daily_records = [(f"{day}/1/2023", "1") for day in (1, 6, 6, 12)] + [
        ("9/1/2023", None),
        (None, "1"),
    ]
    monthly_records = [(day, "1") for day in ("1/1/2023", "28/2/2023", "1/4/2023")]
    return _make_series_tables(
        (series(11, "daily"), daily_records), (series(433), monthly_records)
    ), [
        (11, date(2023, 1, 6), date(2023, 1, 12), 6),
        (433, date(2023, 2, 28), date(2023, 4, 1), 32),
    ]


def series_coverage():
    out_of_range_records = [
        ("2/1/2025", "1"),
        ("2/1/2025", None),
        ("5/5/2022", "1"),
        ("x", "1"),
    ]
    tables = _make_series_tables(
        (series(1), out_of_range_records),
        (series(2), [("31/12/2024", "1")]),
        (series(3), [(None, "1")]),
        (series(4), [("1/1/2024", "n/d")]),
    )
    date_range = date(2023, 1, 1), date(2024, 12, 31)
    return tables, [
        (1, *date_range, 3, False, date(2022, 5, 5), date(2025, 1, 2), -2),
        (2, *date_range, 1, False, date(2024, 12, 31), date(2024, 12, 31), 0),
        (3, *date_range, 1, False, None, None, None),
        (4, *date_range, 0, True, None, None, None),
    ]


def series_calendar_fill():
    records = [("28/2/2024", value) for value in ("1", "1", "4")]
    records += [("29/2/2024", None), ("1/3/2024", "5"), ("2/3/2024", None), (None, "9")]
    return _make_series_tables(
        (series(11, "daily"), records), (series(433), records)
    ), [
        (11, date(2024, 2, 28), date(2024, 2, 28), 2.0),
        (11, date(2024, 2, 29), date(2024, 2, 28), 2.0),
        (11, date(2024, 3, 1), date(2024, 3, 1), 5.0),
    ]


def series_inflation_correlation():
    """Inflation alternates between two values, so its autocorrelation is 1 at even lags and -1 at odd lags."""
    tables = _make_series_tables(
        (series(433), _make_monthly_records(["1", "3"] * 7)),
        (
            series(1),
            _make_monthly_records([None, *["5", "7"] * 6])
            + [("9/2/2023", "4"), ("9/2/2023", "6")],
        ),
        (series(2), _make_monthly_records(["2"] * 12)),
    )
    return tables, [
        *[(433, 0, 14, 1.0), (433, 1, 13, -1.0), (433, 2, 12, 1.0)],
        *[(1, 0, 12, -1.0), (1, 1, 12, 1.0), (2, 0, 12, None)],
    ]


def trailing_twelve_month_rates():
    records = _make_monthly_records(["10", *["0"] * 10, "100", "50"]) + [
        ("31/1/2023", "30")
    ]
    return _make_series_tables(
        (series(1), records), (series(2), _make_monthly_records(["10", None, "10"]))
    ), [
        (1, date(2023, 1, 1), 20.0, 1.2, None),
        *((1, date(2023, month, 1), 0.0, 1.2, None) for month in range(2, 12)),
        (1, date(2023, 12, 1), 100.0, 2.4, 2.4),
        (1, date(2024, 1, 1), 50.0, 1.5, 3.0),
        (2, date(2023, 1, 1), 10.0, 1.1, None),
        (2, date(2023, 3, 1), 10.0, None, None),
    ]


def macro_indicators_with_incc():
    tables = _make_series_tables(
        (
            series(11, "daily"),
            [("31/1/2023", "10"), ("31/1/2023", "10"), ("1/4/2023", None)],
        ),
        (
            series(433),
            _make_monthly_records(["20", "-100", "1"]) + [("2/1/2023", "30")],
        ),
        (series(192), _make_monthly_records(["10", "5"])),
    )
    return tables, [
        (date(2023, 1, 1), 21.0, 25.0, 10.0, 1.1, 0.88),
        (date(2023, 2, 1), None, -100.0, 5.0, None, None),
        (date(2023, 3, 1), None, 1.0, None, None, None),
    ]


def series_revision_history():
    snapshot_rows = [
        *snapshot(
            7, FIRST, [("1/1/2023", "0,5"), ("2/1/2023", "1"), ("3/1/2023", "1")]
        ),
        *snapshot(
            7, SECOND, [("1/1/2023", "0.50"), ("2/1/2023", "2"), ("2/1/2023", "1")]
        ),
        *snapshot(7, SECOND, [("3/1/2023", None)]),
        *snapshot(
            7, THIRD, [("2/1/2023", "1"), ("3/1/2023", "3")], series_name="renamed"
        ),
    ]
    return {"series_snapshots": snapshot_rows}, [
        (7, date(2023, 1, 2), SECOND, FIRST, 1.0, 2.0),
        (7, date(2023, 1, 2), THIRD, SECOND, 2.0, 1.0),
        (7, date(2023, 1, 3), THIRD, FIRST, 1.0, 3.0),
    ]


def snapshot_diff():
    snapshot_rows = [
        *snapshot(7, FIRST, _make_monthly_records(["9"] * 5)),
        *snapshot(7, SECOND, _make_monthly_records(["0,5", "1", "2"])),
        *snapshot(
            7,
            THIRD,
            _make_monthly_records(["0.50", "1", None, "4"]) + [("1/2/2023", "3")],
        ),
        *snapshot(8, THIRD, _make_monthly_records(["1"])),
    ]
    return {"series_snapshots": snapshot_rows}, [
        (7, date(2023, 2, 1), "changed", 1.0, 3.0),
        (7, date(2023, 3, 1), "removed", 2.0, None),
        (7, date(2023, 4, 1), "added", None, 4.0),
    ]


def series_as_known_on():
    snapshot_rows = [
        *snapshot(
            7, FIRST, _make_monthly_records(["9", "1", None]) + [("1/2/2023", "2")]
        ),
        *snapshot(7, SECOND, [("x", "1")]),
        *snapshot(8, SECOND, _make_monthly_records(["1", "1"])),
        *snapshot(8, THIRD, _make_monthly_records(["5"])),
    ]
    return {"series_snapshots": snapshot_rows}, [
        (7, date(2024, 1, 31), FIRST, date(2023, 2, 1), 2.0),
        (7, date(2024, 2, 29), FIRST, date(2023, 2, 1), 2.0),
        (7, date(2024, 3, 31), SECOND, None, None),
        (8, date(2024, 3, 31), THIRD, date(2023, 1, 1), 5.0),
    ]


def latest_snapshot_per_series():
    restored_metadata = {"file_modified_at": datetime(2025, 1, 1)}
    invalid_records = [(None, None), ("x", "y")]
    snapshot_rows = [
        *snapshot(1, FIRST, invalid_records * 2, **restored_metadata),
        *snapshot(1, SECOND, invalid_records),
        *snapshot(2, FIRST, invalid_records * 2, **restored_metadata),
        *snapshot(2, SECOND, invalid_records, **restored_metadata),
        *snapshot(3, THIRD, invalid_records, series_name="renamed"),
    ]
    return {
        "series_config": [series(1), series(2), series(3)],
        "series_snapshots": snapshot_rows,
    }, [
        (1, 2, FIRST, 4, SECOND, False),
        (2, 2, SECOND, 2, SECOND, True),
        (3, 0, None, 0, None, None),
    ]


def fetch_health_report():
    valid_body = body([("1/1/2023", "1")])
    responses = [
        *[
            make_response(1, FIRST, valid_body, None),
            make_response(1, SECOND, valid_body),
            make_response(1, THIRD, "[ ]"),
        ]
        * 2,
        *[
            make_response(2, FIRST, valid_body, 500),
            make_response(2, SECOND, None),
            make_response(2, THIRD, valid_body[:-1]),
        ],
    ]
    expected = [(1, 1, 0, 1, 1, 0, SECOND, 1), (2, 0, 1, 0, 0, 2, None, 3)]
    return {"series_payloads": responses}, expected
