"""Tests for bucketed staging and the column-pruned tables shared across the monthly review."""

import re
from datetime import date
from functools import partial

from haulometer.moving.arrival import with_arrival_metrics
from haulometer.moving.catalog import SECTIONS
from haulometer.moving.funnel import with_lead_channel
from haulometer.operators import joins
from haulometer.operators.joins import (
    coalesce_if_tiny,
    selective_semi_join,
    lookup_join,
)
from haulometer.operators.periods import Calendar, DateRange
from haulometer.plans.monthly_review import publish_monthly_review
from haulometer.plans.review_inputs import stage_review_inputs
from haulometer.session import run_concurrently
from haulometer.sources import buckets
from haulometer.sources.store import Store
from haulometer.sources.tables import Tables
from haulometer.sources.workspace import stage
from tests.rows import (
    account,
    make_lead,
    make_move_order,
    make_start_action,
    make_ticket,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    largest_task_share,
    plan_of,
    rows_of,
    session_settings,
)

MAY = date(2026, 5, 1)


def test_bucketed_lookup_distributes_skewed_and_null_keys_without_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 1)
    skewed_df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(1_000).selectExpr("id AS key", "-id AS found")
    with session_settings(spark, LARGE_DATA_CONF):
        joined_df = lookup_join(
            *buckets.stage_bucketed_lookup(skewed_df, lookup_df, "key", str(tmp_path)),
            "key",
        )
        valid_df = joined_df.where("found <=> if(key < 1000, -key, NULL)")
        assert "Exchange" not in plan_of(joined_df)
        assert (
            valid_df.count() == joined_df.count() == 30_000
            and largest_task_share(valid_df) < 0.1
        )
    assert spark.catalog.listTables() == []


def test_review_stages_only_requested_months_and_joins_without_shuffle(
    spark, make_tables
):
    old_timestamps = dict.fromkeys(
        ("created_ts", "shifting_ts", "completed_ts", "updated_ts"), "2026-01-05"
    )
    attempt_fields = {
        "attempts": [{"is_active": True, "completed_at": "2026-04-30 18:30"}]
    }
    moves = [
        make_move_order(order_id=1, sr_id=1),
        make_move_order(order_id=2, **old_timestamps, **attempt_fields),
        make_move_order(order_id=3, **old_timestamps, attempts=[]),
    ]
    data_dir = make_tables(
        accounts=[account(1)],
        move_orders=[
            *moves,
            make_move_order(order_id=4, crn="MOV4", **old_timestamps, attempts=[]),
        ],
        move_leads=[
            make_lead(sr_id=sr_id, opp_created_ts="2025-01-01", source=4)
            for sr_id in (1, 9)
        ],
        supervisor_actions=[
            make_start_action(order_id, "2025-01-01") for order_id in (1, 3)
        ],
        support_tickets=[
            make_ticket("MOV4", "2026-05-02"),
            make_ticket(moves[2]["crn"], "2026-04-02"),
        ],
    )
    with session_settings(spark, LARGE_DATA_CONF):
        inputs = stage_review_inputs(Tables(spark, data_dir), DateRange(MAY))
        channel_dfs = inputs.channels()
        ticket_dfs = inputs.tickets()
        start_dfs = inputs.starts()
        joined_dfs = (
            with_lead_channel(*channel_dfs),
            lookup_join(*ticket_dfs, "crn"),
            with_arrival_metrics(*start_dfs, []),
        )
        assert [
            plan
            for plan in map(plan_of, joined_dfs)
            if "Exchange" in plan or "Join" not in plan
        ] == []
    assert rows_of(inputs.moves, "order_id") == [(1,), (2,)]
    assert rows_of(channel_dfs[1].select("sr_id", "channel").distinct()) == [
        (1, "others")
    ]
    assert rows_of(ticket_dfs[1].select("crn").distinct()) == [("MOV4",)]
    assert rows_of(start_dfs[1], "order_id") == [(1,)]


def test_review_matches_unstaged_sections_and_prunes_unused_columns(
    spark, rough_dir, written
):
    tables = Tables(spark, rough_dir)
    calendar = Calendar("month", DateRange(MAY))
    with session_settings(spark, {"spark.sql.debug.maxToStringFields": "200"}):
        published_rows = rows_of(publish_monthly_review(tables, Store(spark), MAY))
        staged_moves_df, *downstream_dfs = written
        read_schemas = "".join(
            re.findall(
                r"reviewed-moves-.*\n(?:.+\n)*?ReadSchema: (.*)",
                "".join(map(plan_of, downstream_dfs)),
            )
        )
    assert [
        name
        for name in staged_moves_df.columns
        if not re.search(f"[<,]{name}:", read_schemas)
    ] == []

    def compute_unstaged_section(name: str) -> list[tuple]:
        return rows_of(
            SECTIONS[name].values(
                tables, calendar, **({"digits": 2} if name == "tickets" else {})
            )
        )

    expected = run_concurrently(
        spark, {name: partial(compute_unstaged_section, name) for name in SECTIONS}
    )
    assert_same_rows(
        published_rows, [row for rows in expected.values() for row in rows]
    )


def test_semi_join_on_many_recent_ids_prefilters_by_id_block_before_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "UNCOUNTED_BYTES", -1)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 100)
    recent_ids_df = spark.range(990_000, 1_000_000, 2).union(spark.range(5, 6))
    with session_settings(spark, LARGE_DATA_CONF):
        matched_df = selective_semi_join(spark.range(1_000_000), recent_ids_df, "id")
        assert "BroadcastHashJoin LeftSemi" in plan_of(matched_df) and rows_of(
            matched_df
        ) == rows_of(recent_ids_df)


def test_coalesce_if_tiny_avoids_shuffle_only_below_size_threshold(spark, monkeypatch):
    summary_df = stage(spark.range(100).selectExpr("id % 2 AS key"), "summary")
    coalesced_df = coalesce_if_tiny(summary_df).groupBy("key").count()
    monkeypatch.setattr(joins, "UNCOUNTED_BYTES", -1)
    shuffled_df = coalesce_if_tiny(summary_df).groupBy("key").count()
    assert "Exchange" not in plan_of(coalesced_df) and "Exchange" in plan_of(
        shuffled_df
    )
    assert (
        rows_of(coalesced_df, "key", "count")
        == rows_of(shuffled_df, "key", "count")
        == [(0, 50), (1, 50)]
    )
