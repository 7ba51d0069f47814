"""Streaming jobs for the rates pipeline."""

from pyspark.sql import DataFrame

from alicerce.functions.expressions import aliased_columns
from alicerce.functions.rates import IPCA, SELIC
from alicerce.operators.parallel import run_together
from alicerce.plans.landing import (
    ingest_responses,
    read_snapshots_for_fetches,
    get_latest_fetches,
)
from alicerce.plans.tables import (
    MACRO_INDICATORS,
    PROCESSED_SERIES,
    UNREADABLE_OBSERVATIONS,
)
from alicerce.series.history import get_latest_known_values
from alicerce.series.macro import compute_monthly_rates, with_real_interest
from alicerce.series.snapshots import (
    parse_fields,
    get_parseable_rows,
    get_unparseable_rows,
)
from alicerce.sources.responses import FETCH_KEY
from alicerce.sources.scratch import materialize
from alicerce.sources.warehouse import Warehouse
from alicerce.streaming.runner import StreamJob


def collect_series(
    warehouse: Warehouse, responses: DataFrame, catalog: DataFrame
) -> StreamJob:
    """Build a job that ingests responses and upserts each series from its latest valid response.

    The latest response is determined from the ingested data rather than streaming state, so late
    and duplicate responses do not affect the result and batch replays are idempotent.
    """
    upsert_key = ["series_code"]

    def process_batch(batch: DataFrame, _: str) -> None:
        ingest_responses(warehouse, batch, catalog)
        latest_fetches = materialize(
            get_latest_fetches(warehouse, catalog).join(batch, FETCH_KEY, "left_semi")
        )
        parsed = materialize(
            parse_fields(read_snapshots_for_fetches(warehouse, latest_fetches))
        )
        run_together(
            warehouse.spark,
            lambda: warehouse.upsert(
                PROCESSED_SERIES, get_parseable_rows(parsed), upsert_key, latest_fetches
            ),
            lambda: warehouse.upsert(
                UNREADABLE_OBSERVATIONS,
                get_unparseable_rows(parsed),
                upsert_key,
                latest_fetches,
            ),
        )

    return StreamJob(warehouse, "series_collection", responses, process_batch)


def track_macro_indicators(warehouse: Warehouse, snapshots: DataFrame) -> StreamJob:
    """Build a job that refreshes the macro indicators as new and revised observations arrive.

    The streaming state stays small because it holds only the latest value per date for SELIC and
    IPCA. A revision overwrites the stored value, so no observation is compounded twice.
    """
    latest_values = get_latest_known_values(
        snapshots.where(f"series_code IN ({SELIC}, {IPCA})")
    )

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        monthly_rates = compute_monthly_rates(batch).dropna(
            subset=["selic_percent", "ipca_percent"]
        )
        indicators = with_real_interest(monthly_rates).select(
            "*", *aliased_columns(created_at="current_timestamp()")
        )
        warehouse.replace(MACRO_INDICATORS, indicators, batch_label)

    return StreamJob(
        warehouse,
        "macro_indicators",
        latest_values,
        process_batch,
        output_mode="complete",
    )
