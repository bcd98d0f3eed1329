from collections import Counter

import pytest

from starloft.llm.queries import document_shards
from starloft.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    with_extra_columns,
    make_documents_with_ids,
    write_corpus,
)

SHARDS = [f"s{index}" for index in range(20)]


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    table = build_lookup_table(SHARDS, 5003)
    assert set(Counter(table).values()) == {250, 251} and table == build_lookup_table(
        SHARDS[::-1], 5003
    )


def test_removing_shard_reassigns_few_slots_between_remaining_shards():
    assignments = zip(
        build_lookup_table(SHARDS), build_lookup_table(SHARDS[1:]), strict=True
    )
    assert (
        sum(before not in (after, SHARDS[0]) for before, after in assignments)
        < 0.01 * 65_537
    )


@pytest.mark.parametrize(
    ("shards", "slots"), [(SHARDS, 1000), (SHARDS, 7), ([], 7), (["a", "a"], 7)]
)
def test_rejects_invalid_lookup_table_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_edge_case_rows_are_sharded_by_lookup_without_shuffle_and_written_intact(
    spark, tmp_path
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (1, "again"),
        (1, "again"),
        (None, "a"),
        (None, "b"),
    ]
    sharded_df = assign_shards(
        with_extra_columns(
            make_documents_with_ids(spark, rows), "part", "place", "slot", "Shard"
        ),
        SHARDS,
        slots=101,
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(sharded_df)
    written_rows = write_shards(sharded_df, str(tmp_path / "shards")).collect()
    assert_extra_columns_preserved(written_rows, "part", "place")
    assert_rows_equal([(row.doc_id, row.text) for row in written_rows], rows)
    assert all(
        row.shard == build_lookup_table(SHARDS, 101)[row.slot] for row in written_rows
    )
    assert len({(row.doc_id, row.shard) for row in written_rows}) == len(
        {doc_id for doc_id, _ in rows}
    )


def test_hot_key_maps_to_one_shard_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs_df = session.range(900).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, string(id), 'heavy') AS source"
    )
    written_df = write_shards(
        assign_shards(docs_df, SHARDS, key="source", slots=101),
        str(tmp_path / "shards"),
    )
    counts_df = written_df.where("source = 'heavy'").selectExpr(
        "count(DISTINCT shard)", "count(DISTINCT _metadata.file_path)"
    )
    num_shards, num_files = counts_df.first()
    assert num_shards == 1 < num_files


def test_empty_corpus_returns_no_shards(spark, tmp_path):
    assert document_shards(spark, write_corpus(tmp_path)).isEmpty()
