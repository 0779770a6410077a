"""Schemas for all input tables.

Timestamps have no time zone. House move, wallet and heavy-vehicle order timestamps (``*_ts``, ``order_time``,
``arrived_at``) are in local time; freight, ticket, app event and allocation attempt timestamps are in UTC.
Freight amounts are in minor currency units (hundredths) and weights are in grams; other amounts are in major units.
"""

from collections.abc import Collection

from pyspark.sql.types import StructType

SCHEMAS = {
    "accounts": """
        customer_id BIGINT, frequency INT, is_internal BOOLEAN,
        experiments ARRAY<STRUCT<experiment_key: STRING, arm: STRING>>
    """,
    "move_leads": """
        opp_id BIGINT, sr_id BIGINT, opp_created_ts TIMESTAMP_NTZ, source INT, source_details STRING,
        user_flag STRING, shifting_type STRING, pickup_city_name STRING, tier STRING,
        opportunity_latest_score INT
    """,
    "move_orders": """
        order_id BIGINT, sr_id BIGINT, crn STRING, customer_id BIGINT, vendor_id BIGINT,
        user_flag STRING, shifting_type STRING, package_name STRING, order_status STRING,
        pickup_city_name STRING, tier STRING, order_bucket STRING, allocation_channel STRING,
        cancellation_type STRING, cancelled_by STRING, vendor_bucket_type STRING, classification STRING,
        add_ons STRING, discount_coupon STRING,
        created_ts TIMESTAMP_NTZ, updated_ts TIMESTAMP_NTZ, shifting_ts TIMESTAMP_NTZ,
        rescheduled_ts TIMESTAMP_NTZ, vendor_accepted_ts TIMESTAMP_NTZ, supervisor_assigned_ts TIMESTAMP_NTZ,
        supervisor_accepted_ts TIMESTAMP_NTZ, trip_started_ts TIMESTAMP_NTZ,
        shifting_started_ts TIMESTAMP_NTZ, pickup_completed_ts TIMESTAMP_NTZ, completed_ts TIMESTAMP_NTZ,
        is_allocated INT, is_nano_order INT, is_test_user INT, is_deallocated_post_accept INT,
        no_vendor_before_slot INT, is_supervisor_changed INT, is_supervisor_changed_post_trip INT,
        is_edited_post_start INT, deallocation_count INT,
        allocation_tat_minutes DOUBLE, dry_run_distance_kms DOUBLE, pickup_km_deviation DOUBLE,
        drop_km_deviation DOUBLE, booking_surge_multiplier DOUBLE,
        total_order_fare DECIMAL(18, 2), vendor_order_fare DECIMAL(18, 2), fare_delta DECIMAL(18, 2),
        locations ARRAY<STRUCT<id: BIGINT, location_type: INT, lat: DOUBLE, lng: DOUBLE>>,
        attempts ARRAY<STRUCT<is_active: BOOLEAN, completed_at: TIMESTAMP_NTZ>>,
        modifications ARRAY<STRUCT<category: STRING, source: STRING, order_phase: STRING>>
    """,
    "supervisor_actions": """
        id BIGINT, order_id BIGINT, action STRING, event_ts TIMESTAMP_NTZ,
        location STRUCT<lat: DOUBLE, lng: DOUBLE>
    """,
    "support_tickets": """
        ticket_number STRING, crn STRING, created_at TIMESTAMP_NTZ, raised_by STRING,
        order_status_when_ticket_created STRING, hs_package STRING, shifting_type STRING,
        issue STRING, issue_description STRING, action_taken STRING
    """,
    "sheet_rows": "row_id BIGINT, sheet STRING, cells ARRAY<STRING>",
    "partners": """
        partner_id BIGINT, business_line STRING, is_listed BOOLEAN, onboarded_on DATE,
        configs ARRAY<STRUCT<service_types: ARRAY<STRING>, excluded_package_ids: ARRAY<INT>>>,
        withdrawals ARRAY<STRUCT<status: STRING, amount: DECIMAL(18, 2), created_at: TIMESTAMP_NTZ>>,
        payment_links ARRAY<STRUCT<
            status: INT, flow: STRING, amount: DECIMAL(18, 2), created_at: TIMESTAMP_NTZ>>,
        vehicles ARRAY<STRUCT<
            registration_number: STRING, service_zone_name: STRING, service_zone_type: STRING>>,
        login_days ARRAY<STRUCT<
            day: DATE, geo_region_id: BIGINT, tier: STRING, vehicle_mapping: STRING,
            business_login_hours: DOUBLE>>
    """,
    "routes": """
        route_id BIGINT, route_label STRING, route_name STRING, pickup_city STRING, drop_city STRING,
        is_active STRING, corridor STRING, experiment_key STRING, go_live DATE,
        slots ARRAY<STRUCT<
            route_configuration_id: STRING, start_time: STRING, end_time: STRING, edd_buffer_in_days: INT,
            created_at: TIMESTAMP_NTZ>>
    """,
    "freight_orders": """
        order_id BIGINT, external_id STRING, customer_id BIGINT, route_id BIGINT,
        route_configuration_id STRING, state INT,
        created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ, pickup_slot_start TIMESTAMP_NTZ,
        pickup_slot_end TIMESTAMP_NTZ, estimated_delivery_ts TIMESTAMP_NTZ,
        pickup_lat DOUBLE, pickup_lng DOUBLE, drop_lat DOUBLE, drop_lng DOUBLE, estimated_fare BIGINT,
        fares ARRAY<STRUCT<
            total_fare: BIGINT, discount_amount_minor_units: BIGINT, is_current_fare: BOOLEAN,
            fare_reason_code: STRING>>,
        loads ARRAY<STRUCT<entry_type: STRING, chargeable_weight: BIGINT, is_active: BOOLEAN>>,
        assignments ARRAY<STRUCT<
            vehicle_name: STRING, registration_number: STRING, is_active: BOOLEAN,
            created_at: TIMESTAMP_NTZ>>,
        cancellations ARRAY<STRUCT<created_at: TIMESTAMP_NTZ, reason: STRING, cancellation_source: INT>>,
        combos ARRAY<STRUCT<
            order_ids: STRING, order_count: INT, inserted_at: TIMESTAMP_NTZ, total_distance_km: DOUBLE>>
    """,
    "freight_claims": """
        claim_id BIGINT, external_id STRING, reported_at TIMESTAMP_NTZ, claim_type STRING, status STRING,
        amount DECIMAL(18, 2), assessment STRUCT<liable_party: STRING, assessed_at: TIMESTAMP_NTZ>
    """,
    "batch_links": """
        link_id BIGINT, order_id BIGINT, batch_id BIGINT, status INT,
        created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ, batch_status INT,
        jobs ARRAY<STRUCT<job_status: INT, weight_capacity: DOUBLE>>
    """,
    "app_events": """
        event_id BIGINT, app_session_id STRING, customer_id BIGINT, event_name STRING,
        event_timestamp TIMESTAMP_NTZ, variable_attr STRING, arrival_timestamp TIMESTAMP_NTZ
    """,
    "heavy_demand": """
        unique_id STRING, customer_id BIGINT, geo_region_id BIGINT, tier STRING, vehicle_mapping STRING,
        order_status INT, order_type INT, order_time TIMESTAMP_NTZ, deleted_at TIMESTAMP_NTZ,
        fo_driver_id BIGINT, fo_trip_accepted_time BIGINT, arrived_at TIMESTAMP_NTZ,
        cancel_attribution STRING, so_is_express_booking BOOLEAN, so_driver_assignment_type INT,
        so_quotation STRING,
        from_address_lat DOUBLE, from_address_long DOUBLE, to_address_lat DOUBLE, to_address_long DOUBLE,
        dispatch STRUCT<
            num_batches_created: INT, fetched: INT, ranked: INT, notified: INT, accepted: INT, rejected: INT>,
        fares ARRAY<STRUCT<
            fare_type: INT, is_current: BOOLEAN, travel_distance: DOUBLE, fare: DECIMAL(18, 2),
            coupon_discount: DECIMAL(18, 2), referral_discount: DECIMAL(18, 2),
            subscription_discount: DECIMAL(18, 2)>>,
        quotations ARRAY<STRUCT<uuid: STRING, google_distance_in_kms: DOUBLE>>
    """,
}

# The timestamps that assign each fact table's rows to reporting periods, primary first.
# Those that are not source columns are defined in DERIVED_TIMES.
REPORTED_TIMES = {
    "move_leads": ("opp_created_ts",),
    "move_orders": (
        "created_ts",
        "updated_ts",
        "shifting_ts",
        "shifting_started_ts",
        "completed_ts",
        "last_attempt_at",
    ),
    "supervisor_actions": ("event_ts",),
    "support_tickets": ("created_at",),
    "freight_orders": ("created_at", "updated_at"),
    "batch_links": ("created_at",),
    "app_events": ("event_timestamp",),
    "heavy_demand": ("order_time",),
}
DERIVED_TIMES = {"last_attempt_at": "array_max(attempts.completed_at)"}


def declared_columns(table_name: str, without: Collection[str] = ()) -> list[str]:
    """Return the column names in a table's schema, excluding those in ``without``."""
    return [
        name
        for name in StructType.fromDDL(SCHEMAS[table_name]).names
        if name not in without
    ]
