"""Applying changes incrementally must give the same result as merging them all at once."""

import pytest

from alicerce.amendments import changes, deliveries, history, totals
from alicerce.sources.tables import read_table
from alicerce.sources.warehouse import Warehouse
from tests import awkward, rows
from tests.compare import assert_same_table, run_duckdb, to_sorted_tuples, to_tuples
from tests.faults import stopping_before


@pytest.fixture
def warehouse(spark, tmp_path):
    """Create a warehouse with buckets small enough that the test tables span several."""
    return Warehouse(spark, str(tmp_path), bucket_bytes=4000)


@pytest.fixture(scope="module")
def loads(spark):
    """Split the change records into two batches that are not in chronological order."""
    updates = awkward.tables()["proposal_updates"]
    return [
        rows.make_df(spark, "proposal_updates", batch)
        for batch in (updates[1::2], updates[::2])
    ]


def test_merge_handles_interrupted_out_of_order_and_replayed_batches(
    spark, warehouse, awkward_dir, loads
):
    changes.initialize_proposal_book(
        warehouse, read_table(spark, awkward_dir, "proposals")
    )
    with stopping_before(warehouse, changes.PROPOSAL_BOOK_TABLE):
        changes.merge_changes(warehouse, loads[0])
    assert_same_table(
        changes.read_current_proposals(warehouse),
        run_duckdb(awkward_dir, "FROM proposals"),
    )

    for batch_df in (*loads, loads[0]):
        changes.merge_changes(warehouse, batch_df)
    expected = run_duckdb(awkward_dir, "FROM merge_proposal_updates")
    assert_same_table(changes.read_current_proposals(warehouse), expected)


def test_totals_recover_from_failure_between_writes(
    spark, warehouse, awkward_dir, loads
):
    monthly_totals = totals.create_monthly_totals(warehouse)
    monthly_totals.start(read_table(spark, awkward_dir, "proposals"))
    with stopping_before(warehouse, monthly_totals.table):
        monthly_totals.apply(loads[0])
    monthly_totals.apply(loads[1])
    monthly_totals.apply(loads[0])
    expected = run_duckdb(awkward_dir, "FROM incremental_monthly_origination")
    assert_same_table(monthly_totals.read(), expected.drop_columns("cumulative_vgv"))


def test_deleting_large_proposal_leaves_no_rounding_error_in_totals(spark, warehouse):
    exposure_totals = totals.create_exposure_totals(warehouse)
    proposals = [rows.proposal("huge", vgv=1e17), rows.proposal("tiny", vgv=0.01)]
    exposure_totals.start(rows.make_df(spark, "proposals", proposals))
    exposure_totals.apply(
        rows.make_df(
            spark, "proposal_updates", [rows.make_change(1, "huge", 0, "delete")]
        )
    )
    assert to_tuples(exposure_totals.read()) == [
        ("Sudeste", "Viável", 1, 0.01, 3_150_000)
    ]


def test_version_closes_on_tracked_column_change_or_delete(spark):
    updates = [
        rows.make_change(1, minute=0, vgv=1.0),
        rows.make_change(2, minute=1, vgv=1.0, cep="another"),
        rows.make_change(3, minute=2, vgv=9.0),
        rows.make_change(4, minute=2, vgv=2.0),
        rows.make_change(5, minute=3, change_type="delete"),
        rows.make_change(6, minute=4, vgv=2.0),
    ]
    history_df = history.build_version_history(
        rows.make_df(spark, "proposal_updates", updates)
    )
    periods_df = history_df.selectExpr(
        "version_no", "minute(valid_from)", "minute(valid_to)", "vgv"
    )
    assert to_sorted_tuples(periods_df) == [
        (1, 0, 2, 1.0),
        (2, 2, 3, 2.0),
        (3, 4, None, 2.0),
    ]


def test_entire_corrupt_delivery_is_quarantined_until_corrected(spark, warehouse):
    def publish_or_quarantine(*updates):
        deliveries.publish_or_quarantine_deliveries(
            warehouse, rows.make_df(spark, "proposal_updates", list(updates))
        )
        output_tables = (
            deliveries.PUBLISHED_CHANGES_TABLE,
            deliveries.QUARANTINED_CHANGES_TABLE,
        )
        return [
            to_sorted_tuples(warehouse.read(table).select("update_id"))
            for table in output_tables
        ]

    valid_upsert = rows.make_change(1)
    valid_delete = rows.make_change(2, batch_id=2, change_type="delete")
    corrupt_upsert = rows.make_change(3, batch_id=2, margem_inicial=0.0)
    assert publish_or_quarantine(
        valid_upsert, valid_upsert, valid_delete, corrupt_upsert
    ) == [[(1,)], [(2,), (3,)]]
    assert publish_or_quarantine(valid_delete, rows.make_change(3, batch_id=2)) == [
        [(1,), (2,), (3,)],
        [],
    ]
