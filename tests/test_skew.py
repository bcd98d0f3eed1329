"""Tests that skew-aware operators match their standard equivalents and spread hot keys across partitions."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, last, lead, struct, zeroifnull

from starloft.operators.as_of import History
from starloft.operators.ordered import (
    last_non_null,
    next_row,
    ordered_groups,
    group_aggregate,
    previous_row,
    row_number,
    running_sum,
    exclusive_running_sum,
)
from starloft.operators.skew import (
    find_hot_keys,
    fits_broadcast,
    lookup_join,
    tiled_join,
)
from starloft.sources.literals import create_literal_df
from tests.compare import assert_rows_equal


@pytest.fixture
def cluster(skewed_spark):
    """Return a session that treats small tables as large, with broadcast joins and partition coalescing disabled."""
    session = skewed_spark.newSession()
    session.conf.set("spark.starloft.hotKeyRows", "100")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def make_skewed_df(session):
    """Build a DataFrame where half the rows have key 0 and a quarter have a null key, with long runs of null amounts."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN NULL ELSE id % 97 + 1 END AS key"
    return session.range(4000).selectExpr(
        "id", key_expr, "if(id % 1500 < 20, id, NULL) AS amount", "id % 7 AS rank"
    )


def max_partition_size(df):
    return max(df.rdd.glom().map(len).collect())


def test_only_keys_above_threshold_are_hot(spark, cluster):
    df = make_skewed_df(cluster)
    hot_keys, hot_ids = find_hot_keys(df, [["key"], ["id", "rank"]], ["id"])
    assert_rows_equal(
        hot_keys.with_tasks(df.select("key")).where("_tasks > 1").distinct(),
        [(0, 16), (None, 11)],
    )
    assert hot_ids.slots is None
    assert find_hot_keys(make_skewed_df(spark), [["key"]], ["id"])[0].slots is None


def test_all_hot_keys_are_split_regardless_of_count(cluster):
    df = cluster.range(3000 * 150).selectExpr("id", "id % 3000 AS key")
    [hot_keys] = find_hot_keys(df, [["key"]], ["id"])
    assert hot_keys.with_tasks(df).where("_tasks = 1").isEmpty()


def test_tiled_join_matches_standard_join_and_splits_hot_key(cluster):
    left_df = make_skewed_df(cluster).where("id < 300").selectExpr("key", "id AS a")
    right_df = make_skewed_df(cluster).where("id < 200").selectExpr("key", "id AS b")
    joined_df = tiled_join(left_df, right_df, ["key"], ["a"], ["b"])
    assert_rows_equal(joined_df, left_df.join(right_df, "key"))
    assert max_partition_size(joined_df) < 150 * 100 / 4


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("order", [["id"], ["rank", "id"]])
def test_ordered_scans_match_window_functions(cluster, keys, order):
    df = make_skewed_df(cluster)
    scanned = (
        ordered_groups(df, keys, order)
        .where("id NOT BETWEEN 1000 AND 2000")
        .scan(
            number=row_number(),
            through=running_sum("amount"),
            before=exclusive_running_sum("amount"),
            greatest=group_aggregate(F.max, "amount"),
            filled=last_non_null("amount"),
            previous=previous_row("amount"),
            next=next_row("amount"),
        )
    )
    window = Window.partitionBy(*keys).orderBy(*order)
    expected_df = df.where("id NOT BETWEEN 1000 AND 2000").select(
        "*",
        F.row_number().over(window),
        zeroifnull(F.sum("amount").over(window)),
        zeroifnull(
            F.sum("amount").over(window.rowsBetween(Window.unboundedPreceding, -1))
        ),
        F.max("amount").over(Window.partitionBy(*keys)),
        last("amount", ignorenulls=True).over(window),
        lag(struct("amount")).over(window),
        lead(struct("amount")).over(window),
    )
    assert_rows_equal(scanned.rows, expected_df)


def test_ordered_scan_splits_hot_key_across_partitions(cluster):
    assert (
        max_partition_size(
            ordered_groups(make_skewed_df(cluster), ["key"], ["id"])
            .scan(number=row_number())
            .rows
        )
        < 1000
    )


def test_hot_key_stays_split_with_aqe_partition_coalescing(cluster):
    cluster.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    single_key_df = cluster.range(4000).selectExpr("0 AS key", "id")
    assert len(ordered_groups(single_key_df, ["key"], ["id"]).rows.inputFiles()) >= 16


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_standard_join_and_splits_hot_keys(cluster, how):
    df = make_skewed_df(cluster)
    counts_df = (
        df.where("key < 50").groupBy(col("key").cast("int").alias("key")).count()
    )
    joined_df = lookup_join(df, counts_df, ["key"], ["id"], how)
    assert_rows_equal(joined_df, df.join(counts_df, "key", how))
    assert max_partition_size(joined_df) < 1000


def test_only_tables_within_threshold_are_broadcast(spark, cluster):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))
    assert not fits_broadcast(cluster.range(1))


def random_changes():
    rng = random.Random(5)
    changes = [
        (rng.choice([1, 1, 1, 2, 3]), rng.randint(0, 60), n, rng.randint(0, 99))
        for n in range(150)
    ]
    times = [None, *range(-1, 62)]
    lookups = [
        (n, rng.choice([1, 1, 2, 4, None]), rng.choice(times), rng.randint(0, 30))
        for n in range(400)
    ]
    return changes, lookups


@pytest.mark.parametrize("block_size", [3, None])
def test_as_of_lookups_match_brute_force_search(skewed_spark, block_size):
    changes, lookups = random_changes()

    def find_latest(key, at, known_by):
        candidates = [
            (t, n)
            for k, t, n, known_at in changes
            if k == key and at is not None and t <= at and known_at <= known_by
        ]
        return max(candidates)[1] if candidates else None

    changes_df = create_literal_df(
        skewed_spark, changes * 2, "key int, since int, number int, known int"
    )
    history = History.of_changes(changes_df, "key", ["since", "number"], block_size)
    df = create_literal_df(skewed_spark, lookups, "id int, key int, at int, loaded int")
    assert_rows_equal(
        history.as_of(df, "id", "at").select("id", "number"),
        [(n, find_latest(k, at, 99)) for n, k, at, _ in lookups],
    )
    as_known_df = history.as_known(df, "id", "at", "loaded", "known")
    assert_rows_equal(
        as_known_df.select("id", "number"),
        [(n, find_latest(*lookup)) for n, *lookup in lookups],
    )


def test_as_of_returns_null_between_validity_intervals(spark):
    intervals = list(pairwise(range(0, 60, 2)))[::2]
    states = [
        (1, start, end, position, start)
        for position, (start, end) in enumerate(intervals)
    ]
    states_df = create_literal_df(
        spark, states, "key int, valid_from int, valid_to int, position int, label int"
    )
    df = spark.range(-1, 62).selectExpr("1 AS key", "id")
    result_df = History(states_df, "key", block_size=2).as_of(df, row_id="id", at="id")
    expected = [
        (1, at, next((start for start, end in intervals if start <= at < end), None))
        for at in range(-1, 62)
    ]
    assert_rows_equal(result_df, expected)


def test_as_of_splits_hot_key_across_partitions(cluster):
    history = History.of_changes(
        cluster.range(300).selectExpr("id % 100 AS key", "id AS since"),
        "key",
        ["since"],
    )
    assert max_partition_size(history.as_of(make_skewed_df(cluster), "id", "id")) < 1000
