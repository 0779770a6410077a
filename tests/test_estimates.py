"""Tests for results that have no exact reference SQL: the cancellation model and the active-user sketches."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from haulometer.freight.reports import cancellation_risk
from haulometer.operators.periods import DateRange
from haulometer.sessions.audience import active_users
from haulometer.sessions.reports import approx_active_users
from haulometer.sources.store import Store
from haulometer.sources.tables import Tables
from tests.rows import account, cancelled_shipment, make_event, shipment
from tests.support import rows_of, run_sql


def test_risk_ranks_held_out_cancellations_higher(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    # Scoring must work in a session where other jobs have already used an Observation.
    spark.range(1).observe(Observation(), count("*")).collect()
    scored_df = cancellation_risk(spark, input_dir).join(
        Tables(spark, input_dir).freight_orders, "order_id"
    )
    risks, states = np.array(rows_of(scored_df, "risk", "state")).T
    assert ((risks > 0) & (risks < 1)).all()
    pairwise_signs = np.sign(risks[states == 4][:, None] - risks[states == 3][None, :])
    roc_auc = (pairwise_signs.mean() + 1) / 2
    assert roc_auc > 0.65
    assert risks[states >= 3].mean() == pytest.approx(
        (states == 4).sum() / (states >= 3).sum(), abs=0.05
    )


def test_risk_avoids_target_leakage_and_handles_unseen_or_invalid_features(
    spark, make_tables
):
    training_orders = [shipment("2026-03-01", route_id=1) for _ in range(20)]
    training_orders += [cancelled_shipment("2026-03-01", route_id=2) for _ in range(20)]
    holdout_orders = [
        shipment(
            "2026-06-01", order_id=1, route_id=2, assignments=[{"is_active": True}]
        ),
        cancelled_shipment("2026-06-01", order_id=2, route_id=2),
        shipment("2026-06-01", order_id=3, route_id=1),
        shipment("2026-06-01", order_id=4, route_id=999, estimated_fare=None),
        shipment(
            "2026-06-01",
            order_id=5,
            route_id=None,
            estimated_fare=-1,
            pickup_slot_start="2026-01-01",
        ),
    ]
    risk_by_order = dict(
        rows_of(
            cancellation_risk(
                spark, make_tables(freight_orders=training_orders + holdout_orders)
            )
        )
    )
    assert risk_by_order[1] == risk_by_order[2] > 0.8
    assert risk_by_order[3] < 0.2
    assert 0.2 < risk_by_order[4] < 0.8 and 0.2 < risk_by_order[5] < 0.8


@pytest.mark.parametrize(
    ("past_states", "expected"), [([], 0.5), ([1], 0.5), ([3, 3], 0.0), ([4], 1.0)]
)
def test_risk_is_constant_when_training_data_is_missing_a_class(
    spark, make_tables, past_states, expected
):
    orders = [shipment("2026-03-01", state=state) for state in past_states] + [
        shipment("2026-05-01", order_id=1)
    ]
    assert rows_of(cancellation_risk(spark, make_tables(freight_orders=orders))) == [
        (1, expected)
    ]


EXACT_ACTIVE_USERS_SQL = """
    SELECT grain, date_trunc(grain, event_timestamp + INTERVAL 330 MINUTE)::DATE,
           count(*), count(DISTINCT customer_id), count(DISTINCT app_session_id)
    FROM app_events, unnest(['day', 'week', 'month']) g(grain)
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM accounts WHERE is_internal)
    GROUP BY 1, 2 ORDER BY 1, 2
"""


def test_sketches_are_exact_at_low_cardinality(spark, rough_dir):
    assert (
        rows_of(approx_active_users(spark, rough_dir))
        == run_sql(EXACT_ACTIVE_USERS_SQL, rough_dir).fetchall()
    )


def test_high_cardinality_sketches_bound_error_and_size_and_ignore_duplicates(
    spark, make_tables, tmp_path
):
    events = [
        make_event(
            "app_opened", f"2026-05-{4 + i % 3:02}", f"s{i}", customer_id=i % 50_000
        )
        for i in range(120_000)
    ]
    events.append(make_event("app_opened", "2026-05-20", None, customer_id=1))
    accounts = [account(7, is_internal=True)]
    input_dir = make_tables(accounts=accounts, app_events=events)
    estimates = rows_of(approx_active_users(spark, input_dir, str(tmp_path)))
    for estimate, exact in zip(
        estimates, run_sql(EXACT_ACTIVE_USERS_SQL, input_dir).fetchall(), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.03)

    summaries_df = Store(spark, str(tmp_path)).read("daily_summaries")
    assert max(len(row.sessions) for row in summaries_df.collect()) < 130 * 1024
    assert rows_of(active_users(summaries_df)) == estimates

    replayed_df = approx_active_users(
        spark, make_tables(accounts=accounts, app_events=events[::-1] + events[:30_000])
    )
    assert [row[3:] for row in rows_of(replayed_df)] == [row[3:] for row in estimates]


def test_incremental_run_preserves_summaries_outside_date_range(
    spark, make_tables, tmp_path
):
    monday_event = make_event("app_opened", "2026-05-04")
    tuesday_event = make_event("app_opened", "2026-05-05", "s2")
    approx_active_users(
        spark, make_tables(app_events=[monday_event, tuesday_event]), str(tmp_path)
    )
    incremental_dir = make_tables(
        app_events=[tuesday_event, make_event("app_opened", "2026-05-05", "s3")]
    )
    result_df = approx_active_users(
        spark, incremental_dir, str(tmp_path), DateRange(first=date(2026, 5, 5))
    )
    assert rows_of(
        result_df.where("grain = 'week'"), "event_rows", "customers", "sessions"
    ) == [(3, 1, 3)]
