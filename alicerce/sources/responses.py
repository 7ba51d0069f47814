"""Classify, parse, record and replay rate service responses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from alicerce import schemas
from alicerce.functions.expressions import (
    aliased_columns,
    quoted,
    with_columns_evaluated_once,
)
from alicerce.functions.parsing import parse_day_month_year, expand_scientific_notation
from alicerce.operators.joins import broadcast_if_small

# Source tag for rows from the central bank's time-series service.
SOURCE_TAG = "BACEN_SGS"

FETCH_KEY = ["series_code", "extraction_timestamp"]
OUTCOMES = ("no_answer", "http_error", "empty", "good", "malformed")

# from_json accepts a single object as an array and ignores anything after the first value. To
# reject both cases, wrap the payload in a two-element array whose second element is a sentinel.
# The sentinel holds the payload's own hash, so it cannot appear in the payload.
_PAYLOAD_WITH_SENTINEL_EXPR = """from_json(
    concat('[', payload, ',[{"data": "', _end, '"}]]'),
    'ARRAY<ARRAY<STRUCT<data: STRING, valor: STRING>>>',
    map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"""

# from_json renders very small or large unquoted numbers in scientific notation. Reparse the rare
# payloads that may contain one, to distinguish these numbers from similar-looking quoted strings.
_RECORDS_EXPR = f"""CASE
    WHEN (size(_pair) = 2 AND get(get(_pair, 1), 0).data = _end) IS NOT TRUE THEN NULL
    WHEN NOT contains(array_join(_pair[0].valor, ''), 'E') THEN _pair[0]
    ELSE zip_with(_pair[0], from_json(payload, 'ARRAY<STRUCT<valor: VARIANT>>'), (text, raw) -> if(
        contains(text.valor, 'E') AND schema_of_variant(raw.valor) RLIKE '^(DOUBLE|DECIMAL)',
        named_struct('data', text.data, 'valor', {expand_scientific_notation("text.valor")}),
        text)) END"""

_OUTCOME_EXPR = """CASE
    WHEN http_status IS NULL THEN 'no_answer'
    WHEN http_status <> 200 THEN 'http_error'
    WHEN records IS NULL OR exists(records, element -> element IS NULL) THEN 'malformed'
    WHEN size(records) = 0 THEN 'empty'
    ELSE 'good' END"""


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add each response's parsed ``records`` and its ``outcome``, one of :data:`OUTCOMES`.

    A ``good`` response has status 200 and a body that is a valid, non-empty JSON array of objects.
    """
    hashed_df = responses.select("*", *aliased_columns(_end="sha1(payload)"))
    parsed_df = with_columns_evaluated_once(
        hashed_df, _pair=f"if(http_status = 200, {_PAYLOAD_WITH_SENTINEL_EXPR}, NULL)"
    )
    records_df = with_columns_evaluated_once(parsed_df, records=_RECORDS_EXPR).drop(
        "_end", "_pair"
    )
    return records_df.select("*", *aliased_columns(outcome=_OUTCOME_EXPR))


def with_series_names(responses: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``series_name`` from the catalog, dropping responses for series that are not in it."""
    names_df = catalog.select("series_code", "series_name")
    return responses.join(broadcast_if_small(names_df), "series_code")


def explode_snapshot_rows(classified_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode ``good`` responses into one raw snapshot row per record, leaving fields as strings."""
    return classified_df.where("outcome = 'good'").selectExpr(
        "inline(records)",
        "series_code",
        "series_name",
        f"{quoted(SOURCE_TAG)} AS source",
        "extraction_timestamp",
        *extra_columns,
    )


def record_responses(responses: DataFrame, folder: str) -> None:
    """Write one response per series as JSON to a new folder, for offline replay.

    Keeps each series' latest ``good`` response or, if it has none, its latest failure.
    """
    preferred_response = "max_by(struct(extraction_timestamp, http_status, payload), struct(good, stamp))"
    (
        classify_responses(responses)
        .select(
            "*", *aliased_columns(good="outcome = 'good'", stamp="extraction_timestamp")
        )
        .groupBy("series_code")
        .agg(*aliased_columns(answer=preferred_response))
        .select("series_code", "answer.*")
        .write.json(folder)
    )


def replay_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read the responses written by :func:`record_responses`."""
    return spark.read.schema(schemas.SERIES_PAYLOADS).json(folder, mode="FAILFAST")


def get_records_in_window(
    responses: DataFrame, catalog: DataFrame, start: date, end: date
) -> DataFrame:
    """Return the configured series' raw string records from ``start`` to ``end``, inclusive."""
    records_df = explode_snapshot_rows(
        classify_responses(with_series_names(responses, catalog))
    )
    dated_df = with_columns_evaluated_once(records_df, day=parse_day_month_year("data"))
    filtered_df = dated_df.where(f"day BETWEEN DATE'{start}' AND DATE'{end}'")
    return filtered_df.select("series_code", "series_name", "data", "valor")
