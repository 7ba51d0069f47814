"""Tests that each stream matches its batch result despite out-of-order input and mid-batch failures."""

import dataclasses
import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from alicerce import schemas
from alicerce.amendments.totals import create_exposure_totals
from alicerce.plans.tables import LANDED_SNAPSHOTS, MACRO_INDICATORS, PROCESSED_SERIES
from alicerce.series.queries import load_catalog
from alicerce.sources.tables import read_table
from alicerce.sources.warehouse import Warehouse
from alicerce.streaming import intake, rates, surveillance
from alicerce.streaming.runner import read_stream
from tests import awkward, rows
from tests.compare import assert_same_table, run_duckdb, to_tuples
from tests.faults import stopping_before

CHANGES_TABLE = "proposal_updates"

# Query name -> (source table, sink table that must match the query's batch result).
STREAMS = {
    "stream_series_collection": ("series_payloads", PROCESSED_SERIES),
    "stream_macro_indicators": ("series_snapshots", MACRO_INDICATORS),
    "stream_proposal_intake": (CHANGES_TABLE, intake.ACCEPTED_VERSIONS),
    "stream_weekly_intake": (CHANGES_TABLE, intake.WEEKLY_INTAKE),
    "stream_live_exposure": (CHANGES_TABLE, "live_exposure"),
    "stream_ltv_breach_alerts": (CHANGES_TABLE, surveillance.LTV_ALERTS),
    "stream_amendment_sessions": (CHANGES_TABLE, surveillance.EDITING_SESSIONS),
}


def make_job(name, warehouse, stream_df, data_dir):
    spark = warehouse.spark
    if name == "stream_series_collection":
        return rates.collect_series(warehouse, stream_df, load_catalog(spark, data_dir))
    if name == "stream_live_exposure":
        return intake.track_exposure(
            warehouse, stream_df, read_table(spark, data_dir, "proposals")
        )
    return {
        "stream_macro_indicators": rates.track_macro_indicators,
        "stream_proposal_intake": intake.admit_versions,
        "stream_weekly_intake": intake.monitor_intake,
        "stream_ltv_breach_alerts": surveillance.alert_on_breaches,
        "stream_amendment_sessions": surveillance.group_sessions,
    }[name](warehouse, stream_df)


@pytest.fixture(scope="module")
def streamed(spark, awkward_dir, tmp_path_factory):
    """Run each stream over three files, injecting one failure before a commit and one after.

    Yields a mapping from query name to a future of that stream's warehouse.
    """

    def run_stream(name, base_dir):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", "2")
        source_table, sink_table = STREAMS[name]
        input_rows = awkward.tables()[source_table]
        random.Random(11).shuffle(input_rows)
        warehouse = Warehouse(session, str(base_dir / "warehouse"), bucket_bytes=3000)
        input_dir = base_dir / "inbox"

        def recreate_job():
            stream_df = read_stream(
                session, str(input_dir), schemas.INPUT_TABLES[source_table], 1
            )
            return make_job(name, warehouse, stream_df, awkward_dir)

        rows.write_table(input_dir, source_table, input_rows[0::3], "first")
        recreate_job().drain()
        rows.write_table(input_dir, source_table, input_rows[1::3], "second")
        with stopping_before(warehouse, sink_table):
            recreate_job().drain()
        with pytest.raises(Exception, match="simulated stop"):
            with_failure_after_writes(recreate_job()).drain()
        late_file = rows.write_table(
            input_dir, source_table, input_rows[2::3] + input_rows[:20], "third"
        )
        one_month_ago = time.time() - 30 * 86_400
        os.utime(late_file, (one_month_ago, one_month_ago))
        recreate_job().drain()
        return warehouse

    with ThreadPoolExecutor(len(STREAMS)) as pool:
        yield {
            name: pool.submit(run_stream, name, tmp_path_factory.mktemp(name))
            for name in STREAMS
        }


def with_failure_after_writes(job):
    def handle_and_fail(batch_df, label):
        job.handle(batch_df, label)
        raise RuntimeError("simulated stop")

    return dataclasses.replace(job, handle=handle_and_fail)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_output_matches_batch_result(streamed, awkward_dir, name):
    warehouse = streamed[name].result()
    expected = run_duckdb(awkward_dir, f"FROM {name}")
    actual_df = warehouse.read(STREAMS[name][1])
    if name == "stream_live_exposure":
        actual_df = create_exposure_totals(warehouse).read()
    if name == "stream_proposal_intake":
        quarantined_df = warehouse.read(intake.QUARANTINED_VERSIONS)
        actual_df = actual_df.unionByName(quarantined_df, allowMissingColumns=True)
    assert_same_table(actual_df.select(*expected.column_names), expected)


def test_valid_responses_are_ingested_exactly_once(streamed, awkward_dir):
    landed_df = streamed["stream_series_collection"].result().read(LANDED_SNAPSHOTS)
    expected = run_duckdb(awkward_dir, "FROM ingest_series_snapshots")
    assert_same_table(landed_df.drop("extraction_month", "series_bucket"), expected)


def test_late_update_retracts_alert_in_running_stream(spark, warehouse, tmp_path):
    def process_update(update_id, minute):
        breaching_update = rows.make_change(
            update_id, minute=minute, valor_financiamento_pretendido=4e6
        )
        file_path = rows.write_table(
            tmp_path, CHANGES_TABLE, [breaching_update], str(update_id)
        )
        Path(file_path).rename(input_dir / Path(file_path).name)
        query.processAllAvailable()
        return to_tuples(warehouse.read(surveillance.LTV_ALERTS).select("update_id"))

    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    stream_df = read_stream(spark, str(input_dir), schemas.PROPOSAL_UPDATES)
    query = surveillance.alert_on_breaches(warehouse, stream_df).follow(
        "100 milliseconds"
    )
    try:
        assert process_update(2, minute=10) == [(2,)]
        assert process_update(1, minute=5) == [(1,)]
    finally:
        query.stop()
