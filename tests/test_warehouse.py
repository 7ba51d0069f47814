"""Tests for warehouse tables and scratch folders."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from alicerce.errors import DataQualityError, MissingInputError, MissingSettingError
from alicerce.operators import sizing
from alicerce.operators.checks import HAS_ROWS_CHECK
from alicerce.operators.joins import get_scan_size_bytes
from alicerce.sources import scratch
from alicerce.sources.files import Location
from alicerce.sources.warehouse import Warehouse
from tests.compare import to_sorted_tuples, to_tuples


def make_key_value_df(spark, *values):
    return spark.sql(f"SELECT * FROM VALUES {', '.join(values)} AS t (k, v)")


def test_failed_write_or_quality_check_preserves_previous_version(spark, warehouse):
    warehouse.replace("t", spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        warehouse.replace("t", spark.range(9).where("id < 8 OR raise_error('stopped')"))
    with pytest.raises(DataQualityError, match="t_has_rows"):
        warehouse.stage("t", spark.range(0), [HAS_ROWS_CHECK])
    assert to_sorted_tuples(warehouse.read("t")) == [(0,), (1,)]
    assert warehouse.version("t").number == 1


def test_staged_table_is_not_visible_until_committed(spark, warehouse):
    staged = warehouse.stage("a", spark.range(3))
    with pytest.raises(MissingInputError, match="a, b$"):
        warehouse.require("a", "b")
    warehouse.commit(staged)
    assert (staged.row_count, warehouse.tables()) == (3, ["a"])


def test_replace_preserves_snapshot_isolation_for_readers(spark, warehouse):
    previous_df = warehouse.replace("t", spark.range(1))
    warehouse.replace("t", previous_df.selectExpr("id + 5 AS id"))
    assert (to_tuples(previous_df), to_tuples(warehouse.read("t"))) == ([(0,)], [(5,)])
    (unused_folder,) = warehouse.unused_folders("t")
    assert Path(previous_df.inputFiles()[0]).parent.name == Path(unused_folder).name


def test_append_with_same_label_replaces_previous_attempt(spark, warehouse):
    for row_id, label in [(1, "first"), (2, "second"), (3, "second")]:
        warehouse.append("t", spark.range(row_id, row_id + 1), label)
    assert to_sorted_tuples(warehouse.read("t")) == [(1,), (3,)]


def test_compaction_preserves_rows_and_allows_retry_of_last_append(spark, warehouse):
    def append_row(key, label):
        warehouse.append(
            "t",
            make_key_value_df(spark, f"({key}, 'x')"),
            label,
            "json",
            partition_by=["v"],
        )

    for key in range(4):
        append_row(key, label=str(key))
    warehouse.compact("t")
    append_row(9, label="3")
    assert len(warehouse.version("t").folders) == 2
    assert to_sorted_tuples(warehouse.read("t")) == [
        (0, "x"),
        (1, "x"),
        (2, "x"),
        (9, "x"),
    ]


@pytest.mark.parametrize("bucket_bytes", [300, 1 << 20])
def test_upsert_replaces_all_rows_for_matching_keys(spark, tmp_path, bucket_bytes):
    warehouse = Warehouse(spark, str(tmp_path), bucket_bytes)
    warehouse.replace(
        "t", make_key_value_df(spark, "(1, 'a')", "(1, 'b')", "(2, 'c')", "(NULL, 'd')")
    )
    warehouse.upsert("t", make_key_value_df(spark, "(1, 'e')", "(3, 'f')"), ["k"])
    warehouse.upsert(
        "t",
        make_key_value_df(spark, "(3, 'g')", "(3, 'h')"),
        ["k"],
        make_key_value_df(spark, "(2, '')"),
    )
    expected = [(1, "e"), (3, "g"), (3, "h"), (None, "d")]
    assert to_sorted_tuples(warehouse.read("t")) == expected
    keys_df = make_key_value_df(spark, "(2L, '')", "(3L, '')", "(3L, '')")
    assert to_sorted_tuples(warehouse.lookup("t", keys_df, ["k"])) == [
        (3, "g"),
        (3, "h"),
    ]
    assert warehouse.lookup("t", keys_df.limit(0), ["k"]).count() == 0

    warehouse.upsert("t", make_key_value_df(spark, "(2, 'i')"), ["k"])
    reopened = Warehouse(spark, str(tmp_path))
    assert to_sorted_tuples(reopened.read("t")) == to_sorted_tuples(
        [*expected, (2, "i")]
    )


def test_single_key_batch_reads_and_writes_one_bucket(spark, tmp_path):
    def make_range_df(start, end):
        return spark.range(start, end, numPartitions=1).selectExpr(
            "id AS k", "xxhash64(id) AS v"
        )

    warehouse = Warehouse(spark, str(tmp_path), bucket_bytes=10_000)
    for batch_df in (make_range_df(0, 10), make_range_df(10, 10_001)):
        warehouse.upsert("t", batch_df, ["k"])
    old_version = warehouse.version("t")
    update_df = make_range_df(7, 8).selectExpr("k", "0L AS v")
    assert old_version.buckets == len(old_version.folders) > 4

    (bucket_name,) = {
        Path(file).parent.name
        for file in warehouse.lookup("t", update_df, ["k"]).inputFiles()
    }
    warehouse.upsert("t", update_df, ["k"])
    old_folders, new_folders = (
        set(version.folders) for version in (old_version, warehouse.version("t"))
    )
    assert [Path(folder).name for folder in old_folders ^ new_folders] == [
        bucket_name,
        bucket_name,
    ]
    assert (
        f"{tmp_path}/tables/t/{(old_folders - new_folders).pop()}"
        in warehouse.unused_folders("t")
    )
    assert warehouse.read("t").count() == 10_001
    assert to_tuples(warehouse.read("t").where("v = 0")) == [(7, 0)]


def count_rows_per_file(files) -> list[int]:
    return [
        pq.read_metadata(str(file).removeprefix("file:")).num_rows for file in files
    ]


def test_bucketed_write_limits_rows_per_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 500)
    warehouse = Warehouse(spark, str(tmp_path), bucket_bytes=10_000)
    skewed_df = spark.range(6000, numPartitions=1).selectExpr(
        "if(id % 10 = 0, id, 1) AS k", "xxhash64(id) AS v", "map('a', 1) AS m"
    )
    for batch_df in (skewed_df, skewed_df.where("k <> 1")):
        warehouse.upsert("t", batch_df, ["k"])
        row_counts = count_rows_per_file(warehouse.read("t").inputFiles())
        assert warehouse.version("t").buckets > 1
        assert sum(row_counts) == 6000 and max(row_counts) <= 1000


def write_duplicate_key_rows(spark):
    """Materialize 6,000 rows in one file, with two rows per key, including two with a null key."""
    range_df = spark.range(6000, numPartitions=1)
    return scratch.materialize(
        range_df.selectExpr("nullif(id DIV 2, 0) AS k", "xxhash64(id) AS v")
    )


def test_upsert_writes_once_without_range_partitioning(
    spark, tmp_path, monkeypatch, capsys
):
    warehouse = Warehouse(spark, str(tmp_path), bucket_bytes=20_000)
    source_df = write_duplicate_key_rows(spark)
    original_write = warehouse._write

    def explain_and_write(table, df, **options):
        df.explain()
        return original_write(table, df, **options)

    monkeypatch.setattr(warehouse, "_write", explain_and_write)
    for batch_df in (source_df, source_df.where("k < 100")):
        warehouse.upsert("t", batch_df, ["k"])
        _, plan = capsys.readouterr().out.split("== Physical Plan ==")
        assert warehouse.version("t").buckets > 1 and "rangepartitioning" not in plan


def test_scan_size_is_reported_only_for_full_scans(spark):
    source_df = write_duplicate_key_rows(spark)
    assert (
        get_scan_size_bytes(source_df)
        == get_scan_size_bytes(source_df.selectExpr("*", "1 AS added"))
        > 40_000
    )
    derived_dfs = (
        source_df.where("k = 1"),
        source_df.select("k"),
        source_df.join(source_df, "k"),
    )
    assert [get_scan_size_bytes(df) for df in (*derived_dfs, spark.range(9))] == [
        0,
        0,
        0,
        0,
    ]


def test_lookup_evaluates_large_input_once(cluster_like, tmp_path):
    warehouse = Warehouse(cluster_like, str(tmp_path), bucket_bytes=10_000)
    warehouse.upsert("t", write_duplicate_key_rows(cluster_like), ["k"])
    assert warehouse.version("t").buckets > 1
    rows_read = cluster_like.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    keys_df = (
        cluster_like.range(1, 11, numPartitions=1)
        .toDF("k")
        .mapInArrow(count_rows, "k BIGINT")
    )
    assert (warehouse.lookup("t", keys_df, ["k"]).count(), rows_read.value) == (20, 10)


def test_bucketed_upsert_preserves_null_keys_and_duplicates(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), bucket_bytes=20_000)
    source_df = write_duplicate_key_rows(spark)
    edge_cases_df = make_key_value_df(spark, "(NULL, 0L)", "(1L, 0L)", "(1L, 0L)")
    for batch_df in (source_df, edge_cases_df.limit(0), edge_cases_df):
        warehouse.upsert("t", batch_df, ["k"])
    unchanged_rows = [row for row in to_tuples(source_df) if row[0] != 1]
    assert to_sorted_tuples(warehouse.read("t")) == to_sorted_tuples(
        [*unchanged_rows, *to_tuples(edge_cases_df)]
    )
    warehouse.upsert("t", make_key_value_df(spark, "(-1L, 0L)"), ["v"])
    assert to_sorted_tuples(warehouse.read("t")) == to_sorted_tuples(
        [*unchanged_rows, (-1, 0)]
    )


def test_sorted_copy_splits_hot_key_across_files(cluster_like, tmp_path):
    warehouse = Warehouse(cluster_like, str(tmp_path))
    skewed_df = cluster_like.range(1000).selectExpr(
        "if(id % 10 = 0, 1000 - id, 500) AS k"
    )
    warehouse.write_copy(warehouse.stage("t", skewed_df), order=["k"])
    files = sorted(Path(warehouse.copy_path("t")).glob("*.parquet"))
    keys_per_file = [pq.read_table(file)["k"].to_pylist() for file in files]
    keys = [key for file_keys in keys_per_file for key in file_keys]
    assert (
        keys == sorted(keys)
        and len(keys) == 1000
        and max(map(len, keys_per_file)) < 400
    )


def test_file_creation_does_not_overwrite_existing_file(spark, tmp_path):
    location = Location(spark, str(tmp_path / "note"))
    location.create_whole("é")
    with pytest.raises(FileExistsError):
        location.create_whole("other")
    assert location.read_text() == "é"


def test_scratch_scope_removes_only_its_own_folders(spark):
    outer_folder = scratch.create_scratch_folder(spark, "test")
    with scratch.scratch_scope():
        inner_folder = scratch.create_scratch_folder(spark, "test")
    assert inner_folder.startswith(scratch.get_shared_folder(spark))
    assert (
        Location(spark, outer_folder).exists()
        and not Location(spark, inner_folder).exists()
    )


def test_scratch_passes_keeps_only_latest_folder(spark):
    with scratch.scratch_passes() as discard_earlier_passes:
        folders = [scratch.create_scratch_folder(spark, "test") for _ in range(3)]
        discard_earlier_passes()
    assert [Location(spark, folder).exists() for folder in folders] == [
        False,
        False,
        True,
    ]


def test_local_session_reuses_shared_folder_without_changing_config():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})
    assert scratch.get_shared_folder(session) == scratch.get_shared_folder(session)
    assert Path(scratch.get_shared_folder(session).removeprefix("file://")).is_dir()


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///x/"}
    )
    assert scratch.get_shared_folder(configured_session) == "hdfs:///x"
    with pytest.raises(MissingSettingError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_sorted_copy_limits_rows_per_task(spark, warehouse, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 500)
    warehouse.write_copy(
        warehouse.stage("t", spark.range(6000).selectExpr("id % 3 AS k")), ["k"]
    )
    files = sorted(Path(warehouse.copy_path("t")).glob("*.parquet"))
    assert max(count_rows_per_file(files)) <= 1000
    keys = [key for file in files for key in pq.read_table(file)["k"].to_pylist()]
    assert keys == sorted(n % 3 for n in range(6000))
