"""Test the shuffle, broadcast and write behavior of loads and reports when tables exceed size thresholds."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import explode, lit, min_by

from starloft.functions.keys import UNKNOWN_KEY
from starloft.operators.dimensions import DimensionLookup, build_dimension, build_fact
from starloft.operators.key_sets import KeySet
from starloft.operators.merging import make_upsert_merge
from starloft.operators.normalization import profile_dependencies
from starloft.operators.profiling import profile_columns
from starloft.operators.quality import require_key_integrity
from starloft.plans.dashboards.operations import build_delivery_fact
from starloft.plans.dashboards.star_views import slice_sales_star
from starloft.plans.erasure import erase_from_table
from starloft.plans.marts.sales import product_mart
from starloft.plans.metadata.documentation import _count_key_values
from starloft.plans.nds.lines import merge_export
from starloft.plans.nightly import withdraw_csv_delivery
from starloft.plans.star.sales_star import DIMENSIONS, StarSnapshot
from starloft.sources.inputs import read_input
from starloft.sources.keyed_tables import BUCKET_ROWS_SETTING, BatchUpsert
from starloft.sources.privacy import ERASED_CUSTOMERS
from starloft.sources.warehouse import Warehouse
from tests.compare import assert_rows_equal, get_physical_plan
from tests.tables import make_csv_archive_rows, record, make_sale, write_inputs

MERGE = make_upsert_merge(["id"], ["revision"])


@pytest.fixture
def writes(monkeypatch):
    """Capture the physical plan of each Parquet write, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_write(writer, path, **options):
        plans[path] = get_physical_plan(writer._df)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return plans


@pytest.fixture
def cluster(spark):
    """Create a session with automatic broadcast joins disabled and 200 rows per bucket."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set(BUCKET_ROWS_SETTING, "200")
    return session


def get_shuffle_columns(df):
    """Return the input columns of each shuffle in the physical plan, as one string per shuffle."""
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    return re.findall(r"\) Exchange\nInput (.*)", plan.getvalue())


def make_revisions_df(session, start, end, revision):
    return session.range(start, end, numPartitions=2).selectExpr(
        "id", f"{revision} AS revision"
    )


def test_upsert_does_not_broadcast_large_key_set_of_wide_batch(cluster, tmp_path):
    cluster.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    table = Warehouse(cluster, str(tmp_path)).keyed_table("nds.example", ["id"])
    text_exprs = [f"'text' AS text_{i}" for i in range(30)]
    table.upsert(
        make_revisions_df(cluster, 0, 1000, 1).selectExpr("*", *text_exprs), MERGE
    )
    upsert = BatchUpsert(
        table,
        make_revisions_df(cluster, 100, 1200, 2).selectExpr("*", *text_exprs),
        MERGE,
    )
    assert not re.search(r"BroadcastHashJoin \[id#", get_physical_plan(upsert.stored()))
    assert upsert.count_changes(["revision"]) == {"inserted": 200, "updated": 900}


@pytest.mark.parametrize("bits", [64, 2048, 1 << 26])
def test_key_set_matches_semi_and_anti_joins_at_any_bitmap_saturation(
    cluster, monkeypatch, bits
):
    monkeypatch.setattr("starloft.operators.key_sets._BITS", bits)
    df = cluster.range(-500, 500).selectExpr(
        "int(nullif(id, 6)) AS id", "id % 3 AS part"
    )
    keys_df = cluster.range(-300, 900, 3).selectExpr("nullif(id, 9) AS id")
    key_set = KeySet(keys_df, 400)
    assert_rows_equal(key_set.matching(df), df.join(keys_df, "id", "left_semi"))
    assert_rows_equal(key_set.others(df, "part"), df.join(keys_df, "id", "left_anti"))


@pytest.mark.parametrize(("copies", "shuffles"), [(0, 1), (500, 2)])
def test_initial_load_shuffles_once_unless_keys_are_skewed(
    cluster, tmp_path, writes, copies, shuffles
):
    cluster.conf.set("spark.starloft.hotKeyRows", "100")
    table = Warehouse(cluster, str(tmp_path)).keyed_table("nds.example", ["id"])
    batch_df = make_revisions_df(cluster, 0, 1000, 1).union(
        make_revisions_df(cluster, 900, 1000, 2)
    )
    result = table.upsert(
        batch_df.union(cluster.range(copies).selectExpr("7L", "1")), MERGE
    )
    [plan] = writes.values()
    assert plan.count("Exchange") == shuffles and len(result.folders) > 1
    assert_rows_equal(table.read(), MERGE(batch_df))


def test_erasure_rewrites_partitions_without_shuffle(spark, warehouse, writes):
    df = spark.range(6).selectExpr(
        "id AS customer_id", "'a note' AS note", "int(id % 2) AS part"
    )
    warehouse.publish("nds.example", df, [], partition_by="part")
    warehouse.publish(
        ERASED_CUSTOMERS, df.select("customer_id").where("customer_id = 3"), []
    )
    writes.clear()
    erase_from_table(warehouse, "nds.example")
    [plan] = [plan for path, plan in writes.items() if "nds/example" in path]
    assert "Exchange hashpartitioning" not in plan
    assert_rows_equal(
        warehouse.read("nds.example"),
        [(n, None if n == 3 else "a note", n % 2) for n in range(6)],
    )


def test_count_key_values_does_not_shuffle_table_names(spark, writes):
    counts_df = _count_key_values(
        {"nds.cities": spark.range(3).selectExpr("id % 2 AS city_id")}
    )
    [plan] = writes.values()
    assert "table_name" not in plan[plan.index("Exchange") :]
    assert_rows_equal(
        counts_df,
        [("nds.cities", "city_id", "0", 2), ("nds.cities", "city_id", "1", 1)],
    )


@pytest.mark.parametrize(("width", "codec"), [(2, "snappy"), (20, "zstd")])
def test_compression_codec_depends_on_table_width(spark, warehouse, width, codec):
    df = spark.range(3).selectExpr(*[f"id AS column_{i}" for i in range(width)])
    assert {
        path.split(".")[-2]
        for path in warehouse.publish("nds.example", df, []).inputFiles()
    } == {codec}


@pytest.mark.parametrize("threshold", ["-1", "8k"])
def test_second_merge_pass_processes_only_existing_keys(cluster, tmp_path, threshold):
    cluster.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    table = Warehouse(cluster, str(tmp_path)).keyed_table("nds.example", ["id"])
    merge_input_counts = []
    first_df = make_revisions_df(cluster, 0, 1000, 2)
    second_df = make_revisions_df(cluster, 900, 2000, "int(id % 2 * 2 + 1)")

    def count_and_merge(df):
        merge_input_counts.append(df.count())
        return MERGE(df)

    table.upsert(first_df, MERGE)
    table.upsert(second_df, count_and_merge)
    assert merge_input_counts == [1100, 200]
    assert_rows_equal(table.read(), MERGE(first_df.union(second_df)))


def test_hashed_keys_are_shuffled_as_binary_and_round_trip_unchanged(
    cluster, tmp_path, monkeypatch
):
    members_df = cluster.range(50).selectExpr(
        "id AS customer_id", "string(id % 4) AS tier"
    )
    customers_df = build_dimension(members_df, "customer", ["customer_id"]).select(
        "customer_key", "tier"
    )
    dimensions = dict.fromkeys(DIMENSIONS, cluster.range(0)) | {
        "customer_key": customers_df
    }
    monkeypatch.setattr(StarSnapshot, "dimension", lambda _, key: dimensions[key])
    fact_df = customers_df.selectExpr(
        "customer_key", "hash(customer_key) AS line_id", "sha2(tier, 256) AS status_key"
    )
    joined_df = StarSnapshot(Warehouse(cluster, str(tmp_path))).with_attributes(
        fact_df, ["tier"]
    )
    assert "unhex(" in get_physical_plan(joined_df).partition("Exchange")[2]
    assert_rows_equal(joined_df, fact_df.join(customers_df, "customer_key"))


def test_withdrawal_report_filters_fact_to_withdrawn_lines(spark, tmp_path, writes):
    archive_rows = make_csv_archive_rows("sales_20250312.csv", record(1, 2), record(3))
    data_dir = write_inputs(
        tmp_path, sales_flat=[make_sale(1), make_sale(2)], sales_csv=archive_rows
    )
    assert_rows_equal(
        withdraw_csv_delivery(spark, data_dir).select("line_id", "outcome"),
        [(1, "restored"), (3, "removed")],
    )
    [plan] = [
        plan for path, plan in writes.items() if "withdrawn_lines/write_id" in path
    ]
    assert re.search(r"BroadcastHashJoin \[line_id#.*LeftSemi", plan)


def test_fact_surrogate_keys_are_unchanged_when_hashed_after_shuffles(cluster):
    validity_exprs = (
        "id % 2 * 10 AS valid_from",
        "if(id % 2 = 0, 8, NULL) AS valid_to",
        "id % 2 + 1 AS version_no",
    )
    versions_df = cluster.range(8).selectExpr("id DIV 2 AS buyer_id", *validity_exprs)
    buyer_lookup = DimensionLookup(
        build_dimension(versions_df, "buyer", ["buyer_id", "valid_from"]),
        "buyer_key",
        "buyer_id",
        "sold_at",
    )
    item_lookup = DimensionLookup(
        build_dimension(cluster.range(4).toDF("item_id"), "item", ["item_id"]),
        "item_key",
        "item_id",
    )
    sales_df = cluster.range(99).selectExpr(
        "id", "nullif(id % 6, 5) buyer_id", "id % 5 item_id", "id % 13 sold_at"
    )
    entity_lookups = [
        buyer_lookup._replace(entity="buyer"),
        item_lookup._replace(entity="item"),
    ]
    fact_df = build_fact(sales_df, "id", entity_lookups, ["id"], cluster_by="sold_at")
    after_shuffle, _, before_shuffle = get_physical_plan(fact_df).partition("Exchange")
    assert after_shuffle.count("sha2(") == 2 and "sha2(" not in before_shuffle
    assert_rows_equal(
        fact_df, build_fact(sales_df, "id", [buyer_lookup, item_lookup], ["id"])
    )


def test_column_profile_scales_rare_value_partitions_with_row_count(
    spark, cluster, monkeypatch
):
    monkeypatch.setattr("starloft.session._ROWS_IN_MEMORY", 200)
    cluster.conf.set("spark.starloft.hotKeyRows", "100")
    columns = (
        "id",
        "if(id % 2 = 0, NULL, if(id % 3 = 0, 'often', string(id))) AS count",
        "id % 5 AS few",
    )
    profile_df = profile_columns(cluster.range(1000).selectExpr(*columns))
    assert get_physical_plan(profile_df).count(", 5), REPARTITION_BY_NUM") == 2
    assert_rows_equal(
        profile_df, profile_columns(spark.range(1000).selectExpr(*columns))
    )


def test_dependency_profile_scales_partitions_with_row_count_and_isolates_hot_keys(
    cluster, monkeypatch
):
    monkeypatch.setattr("starloft.session._ROWS_IN_MEMORY", 100)
    cluster.conf.set("spark.starloft.hotKeyRows", "100")
    df = cluster.range(1000).selectExpr(
        "least(id DIV 2, 100) AS key", "id % 4 AS number", "'same' AS text"
    )
    profile_df = profile_dependencies(
        df, [("key", "number"), ("key", "text")], count_null=False
    )
    assert get_physical_plan(profile_df).count(", 5), REPARTITION_BY_NUM") == 1
    rare_key_rows = [
        row
        for key in range(100)
        for row in [("key", "number", key, 2, 2, 1), ("key", "text", key, 1, 2, 2)]
    ]
    assert_rows_equal(
        profile_df,
        [
            *rare_key_rows,
            ("key", "number", 100, 4, 800, 200),
            ("key", "text", 100, 1, 800, 800),
        ],
    )


def test_product_mart_counts_distinct_values_without_expand(spark, tmp_path, writes):
    sales = [
        make_sale(n, product_id=7, order_id=n // 2, customer_id=5 if n else None)
        for n in range(4)
    ]
    mart_df = product_mart(
        spark, write_inputs(tmp_path, sales_flat=[*sales, make_sale(9, product_id=8)])
    )
    assert not any("Expand" in plan for plan in writes.values())
    assert_rows_equal(
        mart_df.select("product_id", "line_count", "order_count", "buyer_count"),
        [(7, 4, 2, 1), (8, 1, 1, 0)],
    )


@pytest.mark.parametrize("hot_rows", ["250000", "20"])
def test_fact_measures_are_shuffled_once_with_large_dimensions(cluster, hot_rows):
    cluster.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    cluster.conf.set("spark.starloft.hotKeyRows", hot_rows)
    validity_exprs = (
        "id % 2 * 10 AS valid_from",
        "if(id % 2 = 0, 8, NULL) AS valid_to",
        "id % 2 + 1 AS version_no",
    )
    versions_df = cluster.range(4000).selectExpr(
        "id DIV 2 AS buyer_id", *validity_exprs
    )
    buyer_lookup = DimensionLookup(
        build_dimension(versions_df, "buyer", ["buyer_id", "valid_from"]),
        "buyer_key",
        "buyer_id",
        "sold_at",
    )
    item_lookup = DimensionLookup(
        build_dimension(cluster.range(4000).toDF("item_id"), "item", ["item_id"]),
        "item_key",
        "item_id",
    )
    key_exprs = (
        "nullif(n % 6 - 1, 4) buyer_id",
        "nullif(n % 5 - 1, 3) item_id",
        "nullif(n % 13, 12) sold_at",
        "n % 2 month",
    )
    sales_df = (
        cluster.range(900)
        .selectExpr("id", "least(id, 600) n")
        .selectExpr("id", *key_exprs, "sqrt(id) amount")
    )
    entity_lookups = [
        buyer_lookup._replace(entity="buyer"),
        item_lookup._replace(entity="item"),
    ]
    fact_df = build_fact(
        sales_df, "id", entity_lookups, ["id", "amount"], cluster_by="month"
    )
    assert sum("amount#" in columns for columns in get_shuffle_columns(fact_df)) == 1
    assert_rows_equal(
        fact_df,
        build_fact(sales_df, "id", [buyer_lookup, item_lookup], ["id", "amount"]),
    )


def test_product_mart_does_not_materialize_copy_of_line_table(
    spark, warehouse, tmp_path, writes
):
    data_dir = write_inputs(
        tmp_path, sales_flat=[make_sale(1, product_id=7), make_sale(2, product_id=7)]
    )
    merge_export(warehouse, read_input(spark, data_dir, "sales_flat"))
    writes.clear()
    assert_rows_equal(
        product_mart(spark, data_dir, warehouse.root).select(
            "product_id", "line_count"
        ),
        [(7, 2)],
    )
    assert len(writes) == 1


def test_key_integrity_check_uses_binary_keys_without_conflating_distinct_strings(
    spark, monkeypatch
):
    violations = []
    monkeypatch.setattr(
        "starloft.operators.quality.require_none", lambda df, _: violations.append(df)
    )
    parent_keys = ["0a", "41", "é", "ff", "ff"]
    orphan_keys = ["0A", "a", "A", "0b", "", "c3a9"]
    parent_df, child_df = (
        spark.range(1).select(explode(lit(keys)).alias("code"))
        for keys in (parent_keys, [*orphan_keys, "0a"])
    )
    require_key_integrity(
        {"id": (spark.range(2), [spark.range(3)]), "code": (parent_df, [child_df])}
    )
    assert "unhex(" in get_physical_plan(violations[0])
    assert_rows_equal(
        violations[0],
        [("id", "2", 0), ("code", "ff", 2), *[("code", key, 0) for key in orphan_keys]],
    )


def test_star_slice_does_not_shuffle_keys_of_small_dimensions(
    spark, cluster, tmp_path, monkeypatch
):
    data_dir = write_inputs(tmp_path, sales_flat=[make_sale(1), make_sale(2)])
    warehouse_dir = str(tmp_path / "warehouse")
    expected_df = slice_sales_star(spark, data_dir, warehouse_dir)
    for module in ("plans.star.sales_star", "operators.skew"):
        monkeypatch.setattr(
            f"starloft.{module}.fits_broadcast", lambda df: "tier" not in df.columns
        )
    slice_df = slice_sales_star(cluster, data_dir, warehouse_dir)
    assert set(re.findall(r"(\w+)_key#", " ".join(get_shuffle_columns(slice_df)))) == {
        "customer"
    }
    assert_rows_equal(slice_df, expected_df)


def test_delivery_fact_resolves_destinations_without_sort_aggregate(
    spark, odd_dir, warehouse, writes
):
    deliveries_df = build_delivery_fact(spark, odd_dir, warehouse.root)
    [plan] = [plan for path, plan in writes.items() if "fact_deliveries" in path]
    assert "SortAggregate" not in plan
    order_cities_df = (
        StarSnapshot(warehouse)
        .fact()
        .groupBy("order_id")
        .agg(min_by("city_key", "line_id").alias("city_key"))
    )
    expected_df = (
        deliveries_df.select("order_id")
        .join(order_cities_df, "order_id", "left")
        .fillna(UNKNOWN_KEY)
    )
    assert_rows_equal(deliveries_df.select("order_id", "city_key"), expected_df)
