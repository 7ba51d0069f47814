"""HTTP client that runs on the executors to fetch rate series from the publisher's API."""

import http.client
import math
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame

from alicerce import schemas
from alicerce.functions.expressions import aliased_columns, quoted
from alicerce.series.catalog import require_valid_catalog
from alicerce.sources.scratch import create_scratch_folder

# The central bank's public endpoint; dates are formatted as dd/MM/yyyy.
SERIES_URL = (
    "https://api.bcb.gov.br/dados/serie/bcdata.sgs.{code}/dados"
    "?formato=json&dataInicial={start}&dataFinal={end}"
)

# Takes a URL and returns (HTTP status, body), or (None, None) if there was no response.
Transport = Callable[[str], tuple[int | None, str | None]]


def make_http_transport(
    timeout: float = 30, max_attempts: int = 3, pause: float = 1
) -> Transport:
    """Build a transport that retries timeouts, throttling and 5xx errors with exponential backoff.

    Returns a closure so Spark serializes it by value and executors need not install this package.
    """

    def get_once(url: str) -> tuple[int | None, str | None]:
        try:
            with urllib.request.urlopen(url, timeout=timeout) as response:
                return response.status, response.read().decode(
                    "utf-8-sig", errors="replace"
                )
        except urllib.error.HTTPError as error:
            return error.code, None
        except (OSError, http.client.HTTPException):
            return None, None

    def get_with_retries(url: str) -> tuple[int | None, str | None]:
        status, body = get_once(url)
        for retry in range(max_attempts - 1):
            if status is not None and status != 429 and status < 500:
                break
            time.sleep(pause * 2**retry)
            status, body = get_once(url)
        return status, body

    return get_with_retries


def fetch_responses(
    catalog: DataFrame,
    url_template: str = SERIES_URL,
    transport: Transport | None = None,
    connections: int = 8,
    fetched_at: datetime | None = None,
    series_per_task: int = 50,
) -> DataFrame:
    """Fetch each series for its date range, with at most ``connections`` concurrent requests.

    Returns one response per series, including failures. Requests run in small chunks, each written
    before the next starts, so losing an executor repeats about ``series_per_task`` requests and
    reading the result triggers none. Rejects a catalog with duplicate codes or invalid dates.
    """
    num_chunks = math.ceil(
        require_valid_catalog(catalog) / (connections * series_per_task)
    )
    http_get = transport or make_http_transport()
    timestamp = (fetched_at or datetime.now(UTC)).strftime("%Y%m%d_%H%M%S")
    response_schema = pa.schema(
        {"series_code": pa.int64(), "http_status": pa.int32(), "payload": pa.utf8()}
    )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request in batch.to_pylist():
                status, body = http_get(url_template.format(**request))
                yield pa.record_batch(
                    [[request["code"]], [status], [body]], schema=response_schema
                )

    requests_df = catalog.select(
        *aliased_columns(
            code="series_code",
            start="date_format(start_date, 'dd/MM/yyyy')",
            end="date_format(end_date, 'dd/MM/yyyy')",
        )
    )
    folder = create_scratch_folder(catalog.sparkSession, "responses")
    for chunk_id in range(num_chunks):
        (
            requests_df.where(f"pmod(xxhash64(code), {num_chunks}) = {chunk_id}")
            .repartition(connections, "code")
            .mapInArrow(
                fetch_partition, "series_code BIGINT, http_status INT, payload STRING"
            )
            .select("*", *aliased_columns(extraction_timestamp=quoted(timestamp)))
            .write.parquet(folder, mode="append")
        )
    return catalog.sparkSession.read.schema(schemas.SERIES_PAYLOADS).parquet(folder)
