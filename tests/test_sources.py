"""Tests for reading API responses and files. All payloads, including malformed ones, are synthetic."""

import io
import os
import urllib.error
import urllib.request
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from alicerce import defaults
from alicerce.series.catalog import parse_catalog
from alicerce.series.snapshots import ORDER_BY_EXTRACTION_TIME, get_latest_snapshots
from alicerce.sources.rate_service import fetch_responses, make_http_transport
from alicerce.sources.responses import classify_responses
from alicerce.sources.tables import read_snapshot_files, read_table
from tests import rows
from tests.compare import to_sorted_tuples, to_tuples

VALID_PAYLOAD = rows.body([("01/01/2023", "1")])


def test_classify_responses_assigns_first_matching_outcome(spark):
    malformed = [
        None,
        "",
        "null",
        VALID_PAYLOAD[1:-1],
        VALID_PAYLOAD[:-1],
        f"{VALID_PAYLOAD}x",
        f"{VALID_PAYLOAD}]",
        f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
    ]
    malformed += [
        "[null]",
        "[{}, 1]",
        "[[]]",
        "[{},]",
        "[{'data': '1'}]",
        '[{"valor": NaN}]',
    ]
    malformed += [
        f'{VALID_PAYLOAD},[{{"data":"end of body"}}]] <html>',
        '[{"valor": 1e-9}, null]',
    ]
    cases = [
        (None, VALID_PAYLOAD, "no_answer"),
        (500, VALID_PAYLOAD, "http_error"),
        (200, " [\n] ", "empty"),
    ]
    cases += [
        (200, payload, "good")
        for payload in (VALID_PAYLOAD, "[{}]", '[{"valor": 1, "more": {"a": []}}]')
    ]
    cases += [(200, payload, "malformed") for payload in malformed]
    responses = [
        rows.make_response(1, "20250101_000000", payload, status)
        for status, payload, _ in cases
    ]
    classified_df = classify_responses(
        rows.make_df(spark, "series_payloads", responses)
    )
    assert to_tuples(classified_df.select("http_status", "payload", "outcome")) == cases


def test_unquoted_numbers_are_normalized_to_plain_decimals(spark):
    cases = {"0.0005": "0.0005", "-1.25e-7": "-0.000000125", "12345678.5": "12345678.5"}
    cases |= {"1E+21": "1" + "0" * 21, "0.5": "0.5", '"5.0E-4"': "5.0E-4", "null": None}
    payload = "[{}]".format(", ".join(f'{{"valor": {literal}}}' for literal in cases))
    classified_df = classify_responses(
        rows.make_df(spark, "series_payloads", [rows.make_response(1, "", payload)])
    )
    assert [record.valor for record in classified_df.first().records] == list(
        cases.values()
    )


def test_fetch_uses_configured_date_range_per_series(spark):
    catalog = rows.catalog(spark, rows.series(11), rows.series(433, start="05/02/2021"))
    responses_df = fetch_responses(
        catalog,
        transport=lambda url: (200, url) if "433" in url else (None, None),
        connections=1,
        series_per_task=1,
        fetched_at=datetime(2025, 2, 1, 3, 4, 5),
    )
    url = (
        "https://api.bcb.gov.br/dados/serie/bcdata.sgs.433/dados"
        "?formato=json&dataInicial=05/02/2021&dataFinal=31/12/2024"
    )
    timestamp = "20250201_030405"
    assert to_sorted_tuples(responses_df) == [
        (11, timestamp, None, None),
        (433, timestamp, 200, url),
    ]


@pytest.mark.parametrize(
    ("events", "answer"),
    [
        ([TimeoutError(), 503, 200], (200, "ç")),
        ([404], (404, None)),
        ([429, 500, ConnectionResetError()], (None, None)),
    ],
)
def test_transport_retries_only_transient_failures(monkeypatch, events, answer):
    timeouts = []

    def fake_urlopen(url, timeout):
        event = events[len(timeouts)]
        timeouts.append(timeout)
        if isinstance(event, Exception):
            raise event
        if event != 200:
            raise urllib.error.HTTPError(url, event, "refused", {}, None)
        return urllib.request.addinfourl(io.BytesIO("ç".encode()), {}, url, event)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert make_http_transport(pause=0)("https://service.invalid") == answer
    assert timeouts == [30] * len(events)


def test_restored_file_is_latest_by_mtime_but_not_by_extraction_time(
    cluster_like, tmp_path
):
    for timestamp, mtime in [("20240101_120000", 2000), ("20240102_120000", 1000)]:
        table = rows.make_arrow_table(
            "series_snapshots", rows.snapshot(11, timestamp, [("", timestamp)])
        )
        pq.write_table(
            table.drop_columns("file_modified_at"), tmp_path / f"{timestamp}.parquet"
        )
        os.utime(tmp_path / f"{timestamp}.parquet", (mtime, mtime))
    snapshots_df = read_snapshot_files(cluster_like, str(tmp_path))
    catalog = rows.catalog(cluster_like, rows.series(11))
    assert (
        get_latest_snapshots(snapshots_df, catalog).first().valor == "20240101_120000"
    )
    assert (
        get_latest_snapshots(snapshots_df, catalog, ORDER_BY_EXTRACTION_TIME)
        .first()
        .valor
        == "20240102_120000"
    )


def test_default_catalog_is_well_formed(spark):
    date_range = (date(2023, 1, 1), date(2024, 12, 31))
    assert to_tuples(
        parse_catalog(defaults.load_default_table(spark, "series_config"))
    ) == [
        (11, "selic_diaria", "daily", *date_range),
        (433, "ipca_mensal", "monthly", *date_range),
        (192, "incc_mensal", "monthly", *date_range),
    ]
