"""Tests for table storage, the load log, extracts and the shared scratch directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr

from starloft.operators.merging import make_upsert_merge
from starloft.operators.quality import QualityError, require_unique
from starloft.session import run_concurrently
from starloft.sources.files import Folder, Journal
from starloft.sources.keyed_tables import BUCKET_ROWS_SETTING
from starloft.sources.literals import create_literal_df
from starloft.sources.scratch import materialize, get_shared_folder, work_scope
from starloft.sources.warehouse import Warehouse
from tests.compare import assert_rows_equal, list_parquet_files

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def make_monthly_df(spark, *rows):
    return create_literal_df(spark, rows, "month date, amount int")


def read_log_statuses(warehouse):
    return [
        entry.status for entry in warehouse.log.read().orderBy("entry_id").collect()
    ]


def test_staged_rows_are_not_visible_until_committed(spark, warehouse):
    table = warehouse.table("marts.example")
    table.commit(table.stage(make_monthly_df(spark, (JANUARY, 1))))
    snapshot_df = table.read()
    staged = table.stage(make_monthly_df(spark, (JANUARY, 2)))
    assert_rows_equal(table.read(), [(JANUARY, 1)])
    table.commit(staged)
    assert_rows_equal(table.read(), [(JANUARY, 2)])
    assert_rows_equal(snapshot_df, [(JANUARY, 1)])


def test_conflicting_concurrent_commit_is_rejected(spark, warehouse):
    table = warehouse.table("marts.example")
    first, second = (
        table.stage(make_monthly_df(spark, (JANUARY, amount))) for amount in (1, 2)
    )
    table.commit(first)
    with pytest.raises(FileExistsError):
        table.commit(second)
    assert_rows_equal(table.read(), [(JANUARY, 1)])


def test_commit_metadata_persists_across_later_commits(spark, warehouse):
    table = warehouse.table("marts.example")
    table.commit(table.stage(make_monthly_df(spark)), last_batch="batch-7")
    warehouse.publish("marts.example", make_monthly_df(spark, (JANUARY, 1)), [])
    assert table.note("last_batch") == "batch-7"


def test_journal_returns_last_entry_at_any_length(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal"))
    assert journal.last() is None
    for number in range(1, 20):
        journal.add(journal.length() + 1, {"number": number})
        assert journal.last() == {"number": number}


def test_partition_overwrite_clears_targets_without_new_rows_and_preserves_others(
    spark, warehouse
):
    warehouse.publish(
        "marts.example",
        make_monthly_df(spark, (JANUARY, 1), (FEBRUARY, 2), (None, 3)),
        [],
        partition_by="month",
    )
    initial_files = list_parquet_files(warehouse.root)
    df = make_monthly_df(spark, (FEBRUARY, 9))
    target_partitions = [str(JANUARY), str(FEBRUARY)]
    published_df = warehouse.publish(
        "marts.example", df, [], partition_by="month", replacing=target_partitions
    )
    assert_rows_equal(published_df, [(FEBRUARY, 9), (None, 3)])
    assert initial_files < list_parquet_files(warehouse.root)


def test_superseded_folders_are_listed_but_not_deleted(spark, warehouse):
    old_df, new_df = (
        warehouse.publish(
            "marts.example", make_monthly_df(spark, (JANUARY, amount)), []
        )
        for amount in (1, 2)
    )
    (superseded_dir,) = warehouse.table("marts.example").superseded_folders()
    assert (
        superseded_dir in old_df.inputFiles()[0]
        and superseded_dir not in new_df.inputFiles()[0]
    )
    assert Path(superseded_dir).exists()


def test_failed_quality_check_is_logged_and_keeps_previous_version(spark, warehouse):
    warehouse.publish("marts.example", make_monthly_df(spark, (JANUARY, 1)), ["source"])
    with pytest.raises(QualityError, match="month isn't unique"):
        duplicates_df = make_monthly_df(spark, (JANUARY, 2), (JANUARY, 3))
        warehouse.publish(
            "marts.example",
            duplicates_df,
            ["source"],
            check=lambda df: require_unique(df, "month"),
        )
    assert_rows_equal(warehouse.read("marts.example"), [(JANUARY, 1)])
    assert read_log_statuses(warehouse) == ["started", "succeeded", "started", "failed"]
    assert_rows_equal(
        warehouse.log.read().selectExpr(
            "max(row_count)", "max(inputs)", "count(error)"
        ),
        [(1, ["source"], 1)],
    )


def test_failed_write_publishes_nothing(spark, warehouse):
    with pytest.raises(PySparkException):
        warehouse.publish(
            "marts.example",
            spark.range(0, 8, numPartitions=4).selectExpr("1 / (7 - id) AS share"),
            [],
        )
    assert not warehouse.has("marts.example")
    assert read_log_statuses(warehouse) == ["started", "failed"]


@pytest.mark.parametrize("stop", ["in the work", "between two version files"])
def test_multi_table_transaction_is_atomic(spark, warehouse, monkeypatch, stop):
    table_names = ["dds.one", "dds.other"]
    original_add = Journal.add

    def load(amount, should_fail=False):
        with warehouse.all_or_nothing():
            for name in table_names:
                warehouse.publish(
                    name, make_monthly_df(spark, (JANUARY, amount)), [], replacing=()
                )
            assert (
                warehouse.read(table_names[0]).where(col("amount") == amount).count()
                == 1
            )
            if should_fail:
                raise OSError("storage is gone")

    def failing_add(journal, *args):
        if "other" in journal.path:
            raise OSError("storage is gone")
        original_add(journal, *args)

    load(1)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Journal, "add", failing_add)
        load(2, should_fail=stop == "in the work")
    assert_rows_equal(warehouse.read(table_names[0]), [(JANUARY, 1)])
    load(3)
    for name in table_names:
        assert_rows_equal(warehouse.read(name).select("amount"), [(1,), (3,)])
    assert read_log_statuses(warehouse)[4:8] == [
        "started",
        "started",
        "failed",
        "failed",
    ]


@pytest.mark.parametrize("ids", ["id", "xxhash64(id)"])
def test_buckets_split_as_table_grows_to_limit_upsert_write_amplification(
    spark, tmp_path, ids
):
    session = spark.newSession()
    session.conf.set(BUCKET_ROWS_SETTING, "1000")
    table = Warehouse(session, str(tmp_path)).keyed_table("nds.example", ["id"])
    merge = make_upsert_merge(["id"], ["revision"])
    batches = [
        (session.range(0, 20_000, 500), 2),
        (session.range(20_000), 1),
        (session.range(7, 8), 3),
    ]
    _, before, after = (
        table.upsert(df.selectExpr(f"{ids} AS id", f"{n} AS revision"), merge)
        for df, n in batches
    )
    assert_rows_equal(
        table.read().groupBy("revision").count(), [(1, 20_000 - 41), (2, 40), (3, 1)]
    )
    assert after.rows_written < 5000 and len(after.without(before).folders) == 1


def test_export_overwrites_previous_and_round_trips_csv_and_parquet(spark, warehouse):
    warehouse.export("extracts.example", make_monthly_df(spark, (JANUARY, 1)), [])
    rows = list(
        enumerate([None, "", "NULL", " x ", 'a,"b"\\', "one\r\ntwo\n", "чай 📦"])
    )
    extract = warehouse.export(
        "extracts.example", create_literal_df(spark, rows, "id int, note string"), []
    )
    assert_rows_equal(extract.read_csv(), rows)
    assert_rows_equal(extract.read_parquet(), rows)
    extract_dir = Path(warehouse.root, "extracts/example")
    assert {
        path.read_text().partition("\n")[0]
        for path in (extract_dir / "csv").glob("*.csv")
    } == {"id,note"}
    assert_rows_equal(
        [row.values() for row in pq.read_table(extract_dir / "parquet").to_pylist()],
        rows,
    )


def test_materialize_computes_once_and_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(5).select(expr("uuid()").alias("drawn")))
    assert_rows_equal(materialized_df, materialized_df.select("drawn"))
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_work_scope_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(5))
    with work_scope(spark):
        (scoped_files,) = run_concurrently(
            spark, lambda: materialize(spark.range(5)).inputFiles()
        )
    assert scoped_files and not any(
        Folder(spark, path).exists() for path in scoped_files
    )
    assert outer_df.count() == materialize(outer_df).count() == 5


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
