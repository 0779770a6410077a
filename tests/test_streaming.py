"""Tests that streaming results match batch results regardless of micro-batch boundaries, row order and restarts."""

import os
import random
import shutil
import time
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql.functions import inline

from haulometer.freight.history import HISTORY_TABLE, read_history
from haulometer.sources.store import Store
from haulometer.streaming import chains, changes, demand, runner, sessions
from tests.rows import cancelled_shipment, make_event, shipment
from tests.support import SQL_FILES, make_arrow_table, assert_matches_sql, rows_of

STREAMS = [
    (demand, "stream_daily_demand", "freight_orders"),
    (demand, "stream_route_week", "freight_orders"),
    (chains, "stream_demand_chains", "freight_orders"),
    (sessions, "stream_session_progress", "app_events"),
]


@pytest.fixture
def inbox(rough_dir, tmp_path) -> Path:
    """Create a data directory with the static tables and empty streaming source directories for orders and events."""
    data_dir = tmp_path / "inbox"
    for table in ("freight_orders", "app_events"):
        (data_dir / f"{table}.parquet").mkdir(parents=True)
    for table in ("accounts", "routes"):
        shutil.copy(f"{rough_dir}/{table}.parquet", data_dir)
    return data_dir


def write_stream_input(data_dir: Path, table_name: str, arrow_table) -> Path:
    source_dir = data_dir / f"{table_name}.parquet"
    path = source_dir / f"{len(list(source_dir.iterdir()))}.parquet"
    pq.write_table(arrow_table, path)
    return path


@pytest.mark.parametrize(
    ("module", "name", "table"), STREAMS, ids=[name for _, name, _ in STREAMS]
)
def test_empty_source_returns_no_rows(spark, inbox, module, name, table):
    assert not any((inbox / f"{table}.parquet").iterdir())
    assert getattr(module, name)(spark, str(inbox)).isEmpty()


def test_micro_batch_upserts_only_affected_sessions_and_deduplicates_events(
    spark, inbox, tmp_path
):
    original_event = make_event("vehicles_loaded", "2026-05-01 10:00")
    store = Store(spark, str(tmp_path / "output"))
    duplicate_event = original_event | {"event_timestamp": "2026-05-01 09:00"}
    for events in (
        [original_event, make_event("app_opened", "2026-05-01", "s2")],
        [duplicate_event, make_event("order_placed", "2026-05-02")],
    ):
        write_stream_input(inbox, "app_events", make_arrow_table("app_events", events))
        sessions_df = sessions.stream_session_progress(spark, str(inbox), store.folder)
    upserted_rows = rows_of(store.read("sessions").drop("written_in"))
    assert upserted_rows == [
        (
            "s1",
            2,
            datetime(2026, 5, 1, 9),
            datetime(2026, 5, 2),
            True,
            False,
            False,
            True,
        )
    ]
    assert rows_of(sessions_df, "app_session_id", "events") == [("s1", 2), ("s2", 1)]


def test_missing_source_path_raises_instead_of_idling(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        sessions.stream_session_progress(spark, str(tmp_path))


def test_stream_fails_when_checkpoint_does_not_match_stored_batches(
    spark, rough_dir, tmp_path
):
    with Store(spark, str(tmp_path)).release(5):
        pass
    with pytest.raises(StreamingQueryException, match="ends at batch 5"):
        sessions.stream_session_progress(spark, rough_dir, str(tmp_path))


@pytest.mark.usefixtures("nothing_is_small")
def test_account_filter_matches_sql_without_broadcast(spark, rough_dir):
    assert_matches_sql(
        demand.stream_route_week(spark, rough_dir),
        SQL_FILES["stream_route_week"],
        rough_dir,
    )


def test_late_arriving_orders_merge_and_split_chains(
    spark, inbox, tmp_path, monkeypatch
):
    # Force a full snapshot in the third micro-batch, so the fourth must apply its changes on top of it.
    monkeypatch.setattr(changes, "WHOLE_EVERY", 2)

    def run_micro_batch(*orders: dict) -> list[tuple]:
        write_stream_input(
            inbox, "freight_orders", make_arrow_table("freight_orders", orders)
        )
        chains_df = chains.stream_demand_chains(
            spark, str(inbox), str(tmp_path / "output")
        )
        return rows_of(chains_df, "first_order_id", "orders", "fulfilled")

    def make_attempt(day: int) -> dict:
        return cancelled_shipment(f"2026-05-{day:02} 05:00", order_id=day)

    assert run_micro_batch(make_attempt(1), make_attempt(10), make_attempt(12)) == [
        (1, 1, False),
        (10, 1, False),
        (12, 1, False),
    ]
    assert run_micro_batch(make_attempt(11)) == [(1, 1, False), (10, 3, False)]
    assert run_micro_batch(shipment("2026-05-11 06:00")) == [
        (1, 1, False),
        (10, 3, True),
        (12, 1, False),
    ]
    assert run_micro_batch(make_attempt(9)) == [
        (1, 1, False),
        (9, 4, True),
        (12, 1, False),
    ]


def test_chain_micro_batch_processes_only_affected_customers_and_hours(
    spark, rough_dir, inbox, tmp_path
):
    def make_attempts(*minutes: int) -> list[dict]:
        # Each attempt has a different pickup location from the previous one, except the late arrival at minute 25.
        make_attempt = partial(cancelled_shipment, customer_id=-7)
        return [
            make_attempt(
                f"2026-05-01 05:{minute}", order_id=-minute, pickup_lat=minute // 10
            )
            for minute in minutes
        ]

    store = Store(spark, str(tmp_path / "output"))
    write_stream_input(
        inbox, "freight_orders", pq.read_table(f"{rough_dir}/freight_orders.parquet")
    )
    write_stream_input(
        inbox,
        "freight_orders",
        make_arrow_table("freight_orders", make_attempts(10, 20, 30)),
    )
    chains.stream_demand_chains(spark, str(inbox), store.folder)
    # Corrupt the stored chains while the next micro-batch runs, so that reading them would fail the test.
    original_contents = {
        path: path.read_bytes()
        for path in tmp_path.glob("output/release-*/*/*.parquet")
    }
    for path in original_contents:
        path.write_text("not Parquet")
    write_stream_input(
        inbox, "freight_orders", make_arrow_table("freight_orders", make_attempts(25))
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(changes.UpsertTable, "read", lambda *_: None)
        chains.stream_demand_chains(spark, str(inbox), store.folder)
    for path, content in original_contents.items():
        path.write_bytes(content)

    expected = [(-30, 1), (-20, 2), (-10, 1)]
    assert rows_of(store.read("chains"), "first_order_id", "orders") == expected
    assert (
        rows_of(
            chains.CHAINS.read(store).where("customer_id = -7"),
            "first_order_id",
            "orders",
        )
        == expected
    )
    assert (
        store.part("hours").read_log(chains.SEGMENT_LOG).where("version = 1").count()
        == 1
    )
    assert any(tmp_path.glob("output/progress/state/*/*/*.changelog"))
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_chains_avoid_python_udfs_and_keep_one_state_row_per_hour(
    spark, inbox, tmp_path, monkeypatch
):
    plans = []
    store = Store(spark, str(tmp_path / "output"))

    def catch_up_spy(stream, *args, **kwargs):
        plans.append(stream._jdf.queryExecution().analyzed().toString())
        runner.catch_up(stream, *args, **kwargs)

    monkeypatch.setattr(chains, "catch_up", catch_up_spy)
    for minute in (30, 10, 20):
        order = cancelled_shipment(f"2026-05-01 05:{minute}", order_id=minute)
        write_stream_input(
            inbox, "freight_orders", make_arrow_table("freight_orders", [order])
        )
    chains_df = chains.stream_demand_chains(
        spark, str(inbox), store.folder, files_per_batch=1
    )

    assert rows_of(chains_df, "first_order_id", "orders") == [(10, 3)]
    assert not any(
        keyword in plan for plan in plans for keyword in ("Python", "Pandas", "Arrow")
    )
    state_df = spark.read.format("statestore").load(f"{store.folder}/progress")
    assert rows_of(
        state_df.select(inline("value.valueWithExtremumOrdering")), "orders"
    ) == [(3,)]


def test_chains_with_null_fields_or_duplicates_are_preserved_across_micro_batches(
    spark, inbox, tmp_path
):
    def run_micro_batch(*orders: dict) -> list[tuple]:
        write_stream_input(
            inbox, "freight_orders", make_arrow_table("freight_orders", orders)
        )
        chains_df = chains.stream_demand_chains(
            spark, str(inbox), str(tmp_path / "output")
        )
        return rows_of(chains_df, "first_order_id", "orders", "fulfilled")

    def make_attempt(order_id: int, time: str, **fields) -> dict:
        return cancelled_shipment(f"2026-05-01 {time}", order_id=order_id, **fields)

    null_timestamp_order = shipment("2026-05-01", order_id=1) | {"created_at": None}
    duplicate_order = make_attempt(2, "01:00", external_id=None)
    null_pickup_order = make_attempt(3, "02:00", pickup_lat=None)
    edge_case_orders = [
        null_timestamp_order,
        duplicate_order,
        duplicate_order,
        null_pickup_order,
        make_attempt(4, "03:00", customer_id=None),
    ]
    expected = [(1, 1, True), (2, 2, False), (3, 1, False)]
    assert run_micro_batch(*edge_case_orders) == expected
    assert run_micro_batch() == expected
    later_orders = [
        make_attempt(5, "05:10"),
        make_attempt(6, "05:20", pickup_lat=0),
        make_attempt(7, "05:30"),
        make_attempt(8, "06:00"),
    ]
    assert run_micro_batch(*later_orders) == [
        *expected,
        (5, 1, False),
        (6, 1, False),
        (7, 2, False),
    ]


def test_daily_demand_stream_preserves_history_columns_from_other_feeds(
    spark, inbox, tmp_path
):
    store = Store(spark, str(tmp_path / "history"))
    with store.release() as release:
        release.write(
            HISTORY_TABLE,
            spark.sql("SELECT DATE '2026-05-10' AS day, 7L AS net, 99L AS placed"),
        )
    write_stream_input(
        inbox,
        "freight_orders",
        make_arrow_table("freight_orders", [shipment("2026-05-10")]),
    )
    demand.stream_daily_demand(spark, str(inbox), store.folder)
    assert rows_of(read_history(store), "day", "net", "placed") == [
        (date(2026, 5, 10), 7, 1)
    ]
