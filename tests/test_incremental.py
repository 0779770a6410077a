"""Test that incremental daily tables match a full rebuild after any input change and recompute only affected days."""

from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.sql.functions import col, expr

from haulometer.digest.daily import refresh_days
from haulometer.freight.history import (
    RESTATEMENT_WINDOW,
    TRIP_ORDERS_STORE,
    refresh_history,
)
from haulometer.freight.riders import TRIP_ORDERS_TABLE, refresh_riders
from haulometer.freight.rules import get_customer_orders
from haulometer.freight.trips import return_trip_share, get_trip_orders
from haulometer.operators.periods import Calendar, DateRange
from haulometer.plans.moving_digest import DAILY_STORE, publish_moving_digest
from haulometer.session import run_concurrently
from haulometer.settings import REPORT_DATE
from haulometer.sources.checksums import get_recomputed_days
from haulometer.sources.store import Release, Store
from haulometer.sources.tables import Tables
from tests.rows import (
    account,
    make_lead,
    make_batch_link,
    make_move_order,
    shipment,
    make_start_action,
)
from tests.support import SQL_FILES, assert_same_rows, rows_of, run_sql

PREVIOUS_REPORT_DATE = REPORT_DATE - timedelta(days=1)


def test_trip_orders_refresh_detects_changes_regardless_of_timestamps(
    spark, make_tables
):
    # Order n is booked and linked in month n.
    orders = {
        n: shipment(f"2026-0{n}-10", order_id=n, customer_id=n) for n in range(1, 9)
    }
    links = {n: make_batch_link(n, n, f"2026-0{n}-12") for n in orders} | {
        "newer": make_batch_link(5, 55, "2026-09-01")
    }
    store = Store(spark)

    def refresh_and_collect(accounts=()) -> list[tuple]:
        data_dir = make_tables(
            freight_orders=[*orders.values()],
            batch_links=[*links.values()],
            accounts=accounts,
        )
        return rows_of(
            refresh_riders(Tables(spark, data_dir), store), "order_id", "batch_id", "kg"
        )

    assert refresh_and_collect() == [(n, 55 if n == 5 else n, 0) for n in orders]
    orders[2] |= {
        "loads": [{"entry_type": "CUSTOMER_DECLARED", "chargeable_weight": 7000}]
    }
    links["late"] = make_batch_link(4, 44, "2026-04-20")
    del orders[3], links["newer"]
    trip_orders = refresh_and_collect([account(6, is_internal=True)])
    assert trip_orders == [
        (1, 1, 0),
        (2, 2, 7),
        (4, 44, 0),
        (5, 5, 0),
        (7, 7, 0),
        (8, 8, 0),
    ]
    assert get_recomputed_days(store.latest()) == [
        date(2026, month, 10) for month in range(2, 7)
    ]
    release_by_month = {
        month.month: release.number
        for month, release in TRIP_ORDERS_TABLE.holders(store.latest()).items()
    }
    assert release_by_month == {1: 1, 2: 2, 4: 2, 5: 2, 7: 1, 8: 1}


def test_trip_orders_are_rebuilt_when_month_partition_is_missing(
    spark, make_tables, monkeypatch
):
    data_dir = make_tables(
        freight_orders=[shipment("2026-05-10", order_id=1)],
        batch_links=[make_batch_link(1, 9)],
    )
    tables = Tables(spark, data_dir)
    store = Store(spark)
    for expected_days in ([date(2026, 5, 10)], []):
        assert (
            rows_of(refresh_riders(tables, store), "batch_id") == [(9,)]
            and get_recomputed_days(store.latest()) == expected_days
        )
    original_names_in = Release.names_in
    monkeypatch.setattr(
        Release,
        "names_in",
        lambda release, name: original_names_in(release, name) * (release.number > 1),
    )
    assert (
        rows_of(refresh_riders(tables, store), "batch_id") == [(9,)]
        and len(get_recomputed_days(store.latest())) == 1
    )


def test_incremental_trip_orders_and_restated_history_match_full_rebuild(
    spark, sample_dir
):
    tables = Tables(spark, sample_dir)
    store = Store(spark)
    previous_range = DateRange(last=PREVIOUS_REPORT_DATE)
    updated_in_range = previous_range.holds("updated_at", utc=True)
    state_override = {"state": expr(f"if({updated_in_range}, state, 1)")}
    previous_tables = tables.replacing(
        freight_orders=previous_range.keep(
            tables.freight_orders, "created_at", utc=True
        ).withColumns(state_override),
        batch_links=tables.batch_links.where(updated_in_range),
    )
    run_args = {
        "first": (previous_tables, store, PREVIOUS_REPORT_DATE),
        "rebuild": (tables, Store(spark), REPORT_DATE),
    }
    rebuilt = run_concurrently(
        spark,
        {name: partial(refresh_history, *args) for name, args in run_args.items()},
    )["rebuild"]
    refreshed = refresh_history(tables, store, REPORT_DATE)
    is_restated = col("day") >= PREVIOUS_REPORT_DATE - RESTATEMENT_WINDOW
    assert_same_rows(
        rows_of(refreshed["history"].where(is_restated)),
        rows_of(rebuilt["history"].where(is_restated)),
    )
    stored_df = TRIP_ORDERS_TABLE.read(store.part(TRIP_ORDERS_STORE).latest())
    assert rows_of(stored_df.drop("day")) == rows_of(
        get_trip_orders(get_customer_orders(tables), tables.batch_links)
    )
    initial_day_count, incremental_day_count = (
        len(get_recomputed_days(release))
        for release in store.part(TRIP_ORDERS_STORE).releases()
    )
    assert initial_day_count > 300 and 0 < incremental_day_count < 15


@pytest.mark.parametrize("first_day", [date(2025, 9, 1), date(2026, 7, 24)])
def test_return_trips_for_date_range_match_filtered_full_history(
    spark, rough_dir, first_day
):
    tables = Tables(spark, rough_dir)
    trip_orders_df = get_trip_orders(get_customer_orders(tables), tables.batch_links)
    with Store(spark).release() as release:
        trip_orders_df = release.write("riders", trip_orders_df)
    actual_df = return_trip_share(
        trip_orders_df,
        tables.routes,
        tables.partners,
        Calendar("day", DateRange(first_day)),
    )
    expected_sql = f"FROM ({SQL_FILES['return_trip_share'].read_text()}) WHERE day >= '{first_day}'"
    assert_same_rows(rows_of(actual_df), run_sql(expected_sql, rough_dir).fetchall())


def test_daily_refresh_detects_changes_to_moves_accounts_leads_and_supervisor_actions(
    spark, make_tables
):
    # Move n is created, carried out, completed and updated on day n of May.
    timestamp_cols = ("created_ts", "shifting_ts", "completed_ts", "updated_ts")
    moves = {
        n: make_move_order(
            order_id=n,
            sr_id=n,
            customer_id=n,
            **dict.fromkeys(timestamp_cols, f"2026-05-0{n}"),
        )
        for n in range(1, 10)
    }
    source_rows = {
        "move_orders": moves,
        "accounts": {n: account(n) for n in moves},
        "move_leads": {
            n: make_lead(sr_id=n, opp_created_ts=f"2025-01-0{n}") for n in moves
        },
        "supervisor_actions": {n: make_start_action(n, f"2026-06-0{n}") for n in moves},
    }

    def refresh_and_collect(store: Store) -> list[list[tuple]]:
        tables = Tables(
            spark,
            make_tables(
                **{name: [*table.values()] for name, table in source_rows.items()}
            ),
        )
        return list(
            map(
                rows_of,
                refresh_days(tables, store, DateRange.month(date(2026, 5, 1))).values(),
            )
        )

    store = Store(spark)
    refresh_and_collect(store)
    moves[1] |= {"dry_run_distance_kms": 2.5}
    source_rows["move_leads"] |= {
        "late": make_lead(sr_id=4, opp_created_ts="2025-02-01", source=4),
        "own": make_lead(sr_id=99),
    }
    source_rows["supervisor_actions"]["late"] = make_start_action(6, "2026-07-01")
    del (
        moves[2],
        source_rows["accounts"][3],
        source_rows["move_leads"][5],
        source_rows["supervisor_actions"][7],
    )
    results = run_concurrently(
        spark,
        {
            "next": partial(refresh_and_collect, store),
            "rebuild": partial(refresh_and_collect, Store(spark)),
        },
    )
    assert results["next"] == results["rebuild"]
    assert get_recomputed_days(store.latest()) == [
        date(2026, 5, day) for day in range(1, 8)
    ]


def test_incremental_digest_recomputes_few_days_and_matches_reference_sql(
    spark, sample_dir
):
    tables = Tables(spark, sample_dir)
    store = Store(spark)
    previous_range = DateRange(last=PREVIOUS_REPORT_DATE)
    timestamp_cols = {
        "move_orders": "updated_ts",
        "move_leads": "opp_created_ts",
        "supervisor_actions": "event_ts",
    }
    previous_tables = tables.replacing(
        **{
            name: previous_range.keep(getattr(tables, name), column)
            for name, column in timestamp_cols.items()
        }
    )
    refresh_days(
        previous_tables,
        store.part(DAILY_STORE),
        DateRange(date(2026, 1, 1), PREVIOUS_REPORT_DATE),
    )
    publish_moving_digest(tables, store, REPORT_DATE)
    initial_day_count, incremental_day_count = (
        len(get_recomputed_days(release))
        for release in store.part(DAILY_STORE).releases()
    )
    assert initial_day_count > 200 and 0 < incremental_day_count < 25

    published_release = store.part(f"report_date={REPORT_DATE}").latest()
    dimension_cols = {
        "funnel": "channel",
        "allocation": "bucket",
        "experience": "vendor_tier",
    }
    for section in (*dimension_cols, "pricing", "trip_edits", "on_time"):
        result = run_sql(SQL_FILES[f"digest_{section}"].read_text(), sample_dir)
        columns, expected = [name for name, *_ in result.description], []
        for row in (dict(zip(columns, values)) for values in result.fetchall()):
            group_key = (
                row.pop("period"),
                row.pop("segment"),
                row.pop(dimension_cols.get(section), "all"),
            )
            expected += [
                (*group_key, metric, None if value is None else float(value))
                for metric, value in row.items()
            ]
        assert_same_rows(
            rows_of(published_release.read(f"sections/{section}").drop("section")),
            expected,
        )
