"""Dashboards over the scheduler's load log: statuses, durations, freshness, incidents and lineage.

`summarize_load_status` and `compute_lineage_impact` accept any log with the same columns, such as the warehouse's log.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    substring_index,
    when,
    zeroifnull,
)

from starloft.functions.dates import month_start, seconds_between, whole_seconds_between
from starloft.functions.money import safe_divide
from starloft.operators.calendar import global_aggregate
from starloft.operators.graphs import find_ancestors, shortest_paths
from starloft.operators.ordered import next_row, ordered_groups, exclusive_running_sum
from starloft.operators.skew import lookup_join
from starloft.operators.statistics import quantile, rank_values
from starloft.sources.inputs import read_input
from starloft.sources.scratch import materialize
from starloft.sources.warehouse import Warehouse

LOAD_STATUS = "metadata.load_status"

# A load is identified by its run and target table.
LOAD_KEY = ("load_id", "table_name")
ENTRY_ORDER = ("logged_at", "entry_id")
STALE_AFTER_SECONDS = 24 * 60 * 60

_ENTRY_SORT_KEY = f"struct({', '.join(ENTRY_ORDER)})"


def summarize_load_status(load_log: DataFrame) -> DataFrame:
    """Summarize loads by date and status, using the date of each load's first entry and the status of its last."""
    loads = load_log.groupBy(*LOAD_KEY).agg(
        expr("date(min(logged_at)) AS load_date"),
        expr(f"max_by(struct(status, row_count), {_ENTRY_SORT_KEY}) AS last"),
        expr("min(entry_id) FILTER (WHERE status = 'started') AS first_start"),
        expr("max(entry_id) FILTER (WHERE status = 'started') AS last_start"),
    )
    summary = loads.groupBy("load_date", "last.status").agg(
        count("*").alias("load_count"),
        count_distinct("table_name").alias("table_count"),
        expr("count_if(first_start < last_start) AS retried_loads"),
        expr("zeroifnull(sum(last.row_count)) AS reported_rows"),
    )
    daily_total = F.sum("load_count").over(Window.partitionBy("load_date"))
    return summary.withColumn("day_share", safe_divide("load_count", daily_total))


def load_status_dashboard(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the load status summary of the scheduler's log for the metadata dashboard."""
    summary = summarize_load_status(read_input(spark, data_dir, "load_log"))
    return Warehouse(spark, warehouse_dir).publish(LOAD_STATUS, summary, ["load_log"])


def load_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, failed and unfinished attempt counts, duration and throughput per table and month.

    An attempt is a `started` entry whose outcome is the load's next entry. Only successful attempts are timed.
    """
    entries = (
        read_input(spark, data_dir, "load_log")
        .select(*LOAD_KEY, *ENTRY_ORDER, "status", "row_count")
        .distinct()
    )
    with_next_entry = ordered_groups(entries, LOAD_KEY, ENTRY_ORDER).scan(
        next=next_row("status", "logged_at", "row_count")
    )
    is_success = col("next.status") == "succeeded"
    attempts = materialize(
        with_next_entry.rows.where("status = 'started'").select(
            "table_name",
            month_start("logged_at").alias("load_month"),
            expr(
                "if(next.status IN ('succeeded', 'failed'), next.status, NULL) AS outcome"
            ),
            when(is_success, seconds_between("logged_at", "next.logged_at")).alias(
                "seconds"
            ),
            when(is_success, col("next.row_count")).alias("rows"),
        )
    )
    grain = ["table_name", "load_month"]
    attempt_stats = attempts.groupBy(grain).agg(
        expr("count(1) AS attempts"),
        expr("count_if(outcome = 'failed') AS failed_attempts"),
        expr("count_if(outcome IS NULL) AS unfinished_attempts"),
        expr("double(max(seconds)) AS max_seconds"),
        safe_divide(zeroifnull(F.sum("rows")), F.sum("seconds")).alias(
            "rows_per_second"
        ),
    )
    ranked_durations = rank_values(
        attempts.withColumnRenamed("seconds", "value"), grain
    )
    medians = ranked_durations.groupBy(grain).agg(
        quantile(0.5).cast("double").alias("median_seconds")
    )
    return attempt_stats.join(medians, grain).select(
        *grain,
        "attempts",
        "failed_attempts",
        "unfinished_attempts",
        "median_seconds",
        "max_seconds",
        "rows_per_second",
    )


def table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's last successful load, the number of failures since, and a staleness flag.

    A table is stale if it has no successful load within a day of the log's latest entry.
    """
    load_log = read_input(spark, data_dir, "load_log")
    success_struct = f"struct({_ENTRY_SORT_KEY} AS position, load_id, row_count)"
    table_status = materialize(
        load_log.groupBy("table_name").agg(
            expr("max(logged_at) AS last_logged_at"),
            expr(f"max_by(status, {_ENTRY_SORT_KEY}) AS last_status"),
            expr(
                f"max({success_struct}) FILTER (WHERE status = 'succeeded') AS success"
            ),
        )
    )
    failed_entries = (
        load_log.where("status = 'failed'")
        .select("table_name", *ENTRY_ORDER)
        .distinct()
    )
    failures = lookup_join(failed_entries, table_status, ["table_name"], ["entry_id"])
    failures_since_success = failures.where(
        f"success IS NULL OR {_ENTRY_SORT_KEY} > success.position"
    ).groupBy("table_name")
    age_seconds = whole_seconds_between(
        "success.position.logged_at",
        global_aggregate(table_status, F.max("last_logged_at")),
    )
    return (
        table_status.join(
            failures_since_success.agg(count("*").alias("failures")),
            "table_name",
            "left",
        )
        .withColumn("age_seconds", age_seconds)
        .selectExpr(
            "table_name",
            "last_status",
            "success.position.logged_at AS last_success_at",
            "success.load_id AS last_load_id",
            "success.row_count AS last_row_count",
            "age_seconds",
            "zeroifnull(failures) AS failures_since",
            f"age_seconds IS NULL OR age_seconds > {STALE_AFTER_SECONDS} AS is_stale",
        )
    )


def load_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each table's consecutive failures into incidents, with the first error and time to recovery."""
    load_log = read_input(spark, data_dir, "load_log").where(
        "status IN ('succeeded', 'failed')"
    )
    error_first_line = substring_index("error", "\n", 1).alias("error")
    outcomes = load_log.select(
        *LOAD_KEY,
        *ENTRY_ORDER,
        (col("status") == "failed").alias("failed"),
        error_first_line,
    ).distinct()
    # Gaps and islands: failures with the same count of prior successes form one incident, closed by the next success.
    ordered_outcomes = ordered_groups(outcomes, ["table_name"], ENTRY_ORDER)
    with_success_count = ordered_outcomes.scan(
        successes_before=exclusive_running_sum(expr("int(NOT failed)"))
    ).rows
    incidents = with_success_count.groupBy("table_name", "successes_before").agg(
        expr("min(struct(logged_at, entry_id, error)) AS first"),
        expr("count_if(failed) AS failure_count"),
        expr("count(DISTINCT if(failed, load_id, NULL)) AS load_count"),
        expr("max(if(failed, NULL, logged_at)) AS recovered_at"),
    )
    return incidents.where("failure_count > 0").select(
        "table_name",
        col("first.entry_id").alias("first_entry_id"),
        col("first.logged_at").alias("failed_at"),
        col("first.error").alias("first_error"),
        "failure_count",
        "load_count",
        "recovered_at",
        whole_seconds_between("first.logged_at", "recovered_at").alias(
            "outage_seconds"
        ),
    )


def load_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's critical path, with the execution and wait time of every load on it.

    The path is traced back from the run's final load. Each step follows the last upstream load to finish before
    the current one started.
    """
    load_log = read_input(spark, data_dir, "load_log")
    entry_bounds = expr(f"min({_ENTRY_SORT_KEY}) AS first"), expr(
        f"max({_ENTRY_SORT_KEY}) AS last"
    )
    loads = materialize(load_log.groupBy(*LOAD_KEY).agg(*entry_bounds))
    dependencies = load_log.select(
        *LOAD_KEY, explode("inputs").alias("input")
    ).distinct()
    dependencies = lookup_join(dependencies, loads.drop("last"), LOAD_KEY, ["input"])
    input_ends = loads.selectExpr("load_id", "table_name AS input", "last AS input_end")
    finished_inputs = lookup_join(
        dependencies,
        input_ends,
        ["load_id", "input"],
        ["table_name"],
        where=expr("input_end < first"),
    )
    predecessors = finished_inputs.groupBy(*LOAD_KEY).agg(
        F.max("input_end").alias("awaited")
    )
    edge_columns = {"node": col("last.entry_id"), "parent": col("awaited.entry_id")}
    loads = materialize(
        loads.join(predecessors, list(LOAD_KEY), "left").withColumns(edge_columns)
    )

    runs = loads.groupBy("load_id").agg(
        expr("min(first.logged_at) AS run_start"), expr("max(last).entry_id AS node")
    )
    path_steps = materialize(loads.join(find_ancestors(loads, runs), "node"))
    path_lengths = (
        path_steps.groupBy("load_id").count().join(runs.drop("node"), "load_id")
    )
    ready_at = coalesce("awaited.logged_at", "run_start")
    return lookup_join(path_steps, path_lengths, ["load_id"], ["node"]).select(
        "load_id",
        expr("int(count - steps) AS step_no"),
        "table_name",
        col("first.logged_at").alias("started_at"),
        col("last.logged_at").alias("ended_at"),
        seconds_between("first.logged_at", "last.logged_at")
        .cast("double")
        .alias("work_seconds"),
        seconds_between(ready_at, "first.logged_at")
        .cast("double")
        .alias("wait_seconds"),
    )


def compute_lineage_impact(load_log: DataFrame) -> DataFrame:
    """Return all direct and transitive table dependencies, flagging cycles and failing upstream tables."""
    paths = shortest_paths(
        load_log.select(
            explode("inputs").alias("source"), col("table_name").alias("target")
        )
    )
    reversed_paths = paths.selectExpr(
        "target AS source", "source AS target", "true AS in_cycle"
    )
    last_load_failed = expr(
        f"max_by(status, {_ENTRY_SORT_KEY}) = 'failed' AS upstream_failed"
    )
    failing_tables = materialize(
        load_log.groupBy(col("table_name").alias("source"))
        .agg(last_load_failed)
        .where("upstream_failed")
    )
    flagged_paths = lookup_join(
        paths, failing_tables, ["source"], ["target"], "left"
    ).join(reversed_paths, ["source", "target"], "left")
    flagged_paths = flagged_paths.fillna(False).select(
        *paths.columns, "in_cycle", "upstream_failed"
    )
    return flagged_paths.withColumnsRenamed(
        {"source": "upstream_table", "target": "downstream_table"}
    )


def table_lineage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `compute_lineage_impact` on the scheduler's log to identify tables downstream of a failed load."""
    return compute_lineage_impact(read_input(spark, data_dir, "load_log"))
