"""Tests for physical plan properties that the jobs depend on at scale."""

import re
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from haulometer.digest.reports import digest_allocation
from haulometer.freight import demand
from haulometer.freight.reports import (
    allocation_clock,
    daily_demand,
    rebooking_after_cancel,
    route_weekly_trend,
)
from haulometer.freight.rules import get_latest_links
from haulometer.heavy.reports import revenue_by_distance, time_to_accept
from haulometer.operators import percentiles
from haulometer.operators.joins import BROADCAST_ROWS, broadcast_if_small, lookup_join
from haulometer.operators.periods import Calendar, DateRange
from haulometer.operators.sequences import aggregate_chains, with_previous
from haulometer.plans.freight_digest import freight_daily_history
from haulometer.plans.freight_review import freight_product_review
from haulometer.plans.monthly_review import monthly_review_publish
from haulometer.plans.moving_digest import moving_daily_digest
from haulometer.sessions.reports import listing_engagement, session_funnel
from haulometer.sources.schemas import SCHEMAS
from haulometer.sources.tables import Tables
from tests.rows import shipment
from tests.support import (
    LARGE_DATA_CONF,
    make_arrow_table,
    largest_task_share,
    collect_single_row,
    plan_of,
    session_settings,
)


def count_table_scans(dfs: list[DataFrame]) -> Counter:
    """Count the scans of each input table across the DataFrames' optimized plans."""
    scan_counts = Counter()
    for df in dfs:
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName() == "LogicalRelation":
                scan_counts[
                    leaf.relation()
                    .location()
                    .rootPaths()
                    .head()
                    .getName()
                    .removesuffix(".parquet")
                ] += 1
    return Counter(
        {name: count for name, count in scan_counts.items() if name in SCHEMAS}
    )


def test_scan_pushes_down_date_filters_and_prunes_columns(spark, sample_dir):
    plan = plan_of(
        daily_demand(
            spark, sample_dir, Calendar("day", DateRange.month(date(2026, 5, 1)))
        )
    )
    assert (
        "GreaterThanOrEqual(created_at,2026-04-30T18:30), LessThan(created_at,2026-05-31T18:30)"
        in plan
    )
    assert (
        "struct<customer_id:bigint,state:int,created_at:timestamp_ntz,estimated_fare:bigint>"
        in plan
    )


def test_partitions_outside_date_range_are_pruned(spark, tmp_path):
    for time in (
        "2026-04-01 12:00",
        "2026-04-30 18:30",
        "2026-05-31 18:29",
        "2026-05-31 18:30",
    ):
        partition_dir = (
            tmp_path / "freight_orders.parquet" / f"created_at_date={time[:10]}"
        )
        partition_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table("freight_orders", [shipment(time)]),
            partition_dir / f"{time[-2:]}.parquet",
        )
    orders_df = Tables(spark, str(tmp_path)).freight_orders
    # Corrupt an out-of-range partition so that the test fails if it is read.
    next(tmp_path.glob("*/*=2026-04-01/*")).write_text("not Parquet")
    may_demand_df = demand.daily_demand(
        orders_df, Calendar("month", DateRange.month(date(2026, 5, 1)))
    )
    assert collect_single_row(may_demand_df)["placed"] == 2


@pytest.mark.parametrize(
    ("report", "predicates"),
    [
        (
            revenue_by_distance,
            [
                "EqualNullSafe(order_status,4)",
                "EqualTo(order_type,0)",
                "IsNull(deleted_at)",
            ],
        ),
        (time_to_accept, ["GreaterThan(fo_trip_accepted_time,0)"]),
    ],
)
def test_filters_are_pushed_down_through_lookup_join(
    spark, sample_dir, written, report, predicates
):
    plans = "".join(map(plan_of, [report(spark, sample_dir), *written]))
    pushed_filters = "".join(re.findall("PushedFilters: .*", plans))
    assert [
        predicate for predicate in predicates if predicate not in pushed_filters
    ] == []


def test_latest_links_applies_partial_window_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"row_number\(\), 1, Partial",
        plan_of(get_latest_links(Tables(spark, sample_dir).batch_links)),
    )


def test_percentiles_scan_input_once_and_avoid_joins_on_typical_data(
    spark, sample_dir, written
):
    result = allocation_clock(spark, sample_dir)
    assert count_table_scans([result, *written]) == {"freight_orders": 1, "accounts": 1}
    assert len(written) == 1 and "Join" not in plan_of(result)


@pytest.mark.parametrize(
    ("value", "rounds"),
    [
        ("double(id)", 1),
        ("1e9 + id / 1e3", 3),
        ("1e9 + if(id < 10, id * 1e3, if(id < 20, id, id / 1e6))", 3),
    ],
    ids=["spread", "crowded", "crowded twice more"],
)
def test_percentile_bins_are_refined_until_sortable_in_one_task(
    spark, monkeypatch, written, value, rounds
):
    monkeypatch.setattr(percentiles, "BIN_VALUES", 200)
    histogram_df = spark.range(20_000).selectExpr(
        "0 AS cell", "0 AS series", f"{value} AS value", "1L AS weight"
    )
    candidates_df = percentiles._get_values_near_ranks(
        histogram_df, [percentiles._rank_expr(0, 0.5)]
    )
    assert 2 <= candidates_df.count() <= 2 * percentiles.BIN_VALUES
    assert sum("start" in df.columns for df in written) == rounds


@pytest.mark.parametrize("report", [session_funnel, listing_engagement])
def test_event_json_is_parsed_once(spark, sample_dir, report):
    assert plan_of(report(spark, sample_dir)).count("from_json") == 1


@pytest.mark.parametrize(
    "report",
    [digest_allocation, rebooking_after_cancel, route_weekly_trend, session_funnel],
)
@pytest.mark.usefixtures("nothing_is_small")
def test_large_table_plans_avoid_broadcasts_cartesian_products_and_python_udfs(
    spark, sample_dir, report
):
    with session_settings(spark, LARGE_DATA_CONF):
        assert not re.search(
            "Broadcast|Cartesian|Python", plan_of(report(spark, sample_dir))
        )


@pytest.mark.parametrize(
    ("kept", "is_broadcast"), [(1_000, True), (BROADCAST_ROWS + 1, False)]
)
def test_broadcast_depends_on_row_count_after_filtering(spark, kept, is_broadcast):
    filtered_df = spark.range(3 * BROADCAST_ROWS).where(col("id") < kept)
    assert (
        "Broadcast"
        in plan_of(spark.range(10**9).join(broadcast_if_small(filtered_df), "id"))
    ) == is_broadcast


@pytest.mark.parametrize("hot_value", ["7", "NULL"])
def test_lookup_join_distributes_skewed_key_across_tasks(spark, hot_value):
    skewed_df = spark.range(90_000, numPartitions=16).selectExpr(
        f"if(id % 3 = 0, {hot_value}, id) AS key", "md5(string(id)) AS x"
    )
    lookup_df = (
        spark.range(1_000).groupBy(col("id").alias("key")).agg(F.max("id").alias("y"))
    )
    with session_settings(spark, LARGE_DATA_CONF):
        joined_df = lookup_join(skewed_df, lookup_df, "key", row_id="x").where(
            "x IS DISTINCT FROM string(y)"
        )
        assert largest_task_share(joined_df) < 0.1


@pytest.mark.parametrize("gap", ["10 SECONDS", "10 MILLISECONDS", "0 SECONDS"])
@pytest.mark.usefixtures("nothing_is_small")
def test_skewed_timeline_of_any_duration_is_split_across_tasks_after_join_on_key(
    spark, gap
):
    skewed_df = spark.range(60_000).selectExpr(
        "id",
        "if(id % 3 = 0, 0, id) AS key",
        f"TIMESTAMP_NTZ '2026-01-01' + id * INTERVAL {gap} AS time",
    )
    with session_settings(spark, LARGE_DATA_CONF):
        filtered_df = skewed_df.join(spark.range(-5, 0).toDF("key"), "key", "left_anti")
        lagged_df = with_previous(filtered_df, ["key"], ["time", "id"], ["id"])
        valid_df = lagged_df.where(
            "previous.id <=> if(key = 0 AND id > 0, id - 3, NULL)"
        )
        assert valid_df.count() == 60_000 and largest_task_share(valid_df) < 0.1
        assert (
            "_bounds" not in plan_of(valid_df)
            and len(re.findall(r"\) Window", plan_of(valid_df))) == 1
        )
        chains_df = aggregate_chains(
            filtered_df,
            ["key"],
            ["time", "id"],
            [],
            expr("head.id % 6 != 0"),
            length="1",
        )
        valid_df = chains_df.where("length = if(key = 0, 2, 1)")
        assert valid_df.count() == 50_000 and largest_task_share(valid_df) < 0.1


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        (moving_daily_digest, {"move_orders": 5, "supervisor_actions": 1}),
        (monthly_review_publish, {"move_orders": 1, "supervisor_actions": 1}),
        (freight_daily_history, {"batch_links": 1}),
        (
            freight_product_review,
            {"freight_orders": 1, "app_events": 1, "batch_links": 1, "sheet_rows": 1},
        ),
    ],
)
def test_job_steps_share_table_scans(spark, sample_dir, written, job, scans):
    job(spark, sample_dir)
    scan_counts = count_table_scans(written)
    assert {table: scan_counts[table] for table in scans} == scans
