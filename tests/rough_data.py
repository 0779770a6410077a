"""Generate a deliberately corrupted copy of the sample tables for tests.

Only the table constraints are preserved: keys and a few non-nullable columns. Any other value may be set to
null at any nesting level, timestamps get fractional seconds or are truncated to create ties, array elements are
duplicated, and each join key is skewed so that one value covers a third of the rows.
"""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from haulometer.sources.schemas import SCHEMAS

NON_NULLABLE_COLUMNS = {
    "accounts": {"customer_id", "is_internal"},
    "move_leads": {"opp_id", "opp_created_ts"},
    "move_orders": {"order_id", "created_ts", "updated_ts"},
    "supervisor_actions": {"id", "action", "event_ts"},
    "support_tickets": {"ticket_number", "created_at"},
    "sheet_rows": {"row_id", "sheet", "cells"},
    "partners": {"partner_id", "business_line", "is_listed"},
    "routes": {"route_id", "route_label"},
    "freight_orders": {"order_id", "external_id", "state", "created_at", "updated_at"},
    "batch_links": {"link_id", "order_id", "batch_id", "created_at", "updated_at"},
    "app_events": {"event_id", "event_name", "event_timestamp", "arrival_timestamp"},
    "heavy_demand": {"unique_id", "order_time"},
    "freight_claims": {"claim_id", "reported_at"},
}

# Key columns to skew. The columns in each group are copied between rows together.
SKEWED_KEYS = {
    "move_leads": [["sr_id"]],
    "move_orders": [["sr_id"], ["crn"], ["vendor_id"]],
    "supervisor_actions": [["order_id"]],
    "support_tickets": [["crn"], ["ticket_number"]],
    "freight_orders": [
        ["customer_id", "pickup_lat", "pickup_lng", "drop_lat", "drop_lng"],
        ["assignments"],
    ],
    "batch_links": [["batch_id"]],
    "app_events": [["customer_id"], ["app_session_id"], ["event_id"]],
    "heavy_demand": [
        [
            "customer_id",
            "from_address_lat",
            "from_address_long",
            "to_address_lat",
            "to_address_long",
        ],
        ["so_quotation"],
    ],
}

TABLES_ALLOWING_DUPLICATES = {"supervisor_actions", "support_tickets", "app_events"}


def write_dirty_tables(source_dir: str, target_dir: str, seed: int) -> None:
    rng = random.Random(seed)
    for table in SCHEMAS:
        source_table = pq.read_table(f"{source_dir}/{table}.parquet")
        rows = source_table.to_pylist()
        for key_columns in SKEWED_KEYS.get(table, []):
            _inject_key_skew(rows, key_columns, rng)
        rows = [
            {
                name: _corrupt_value(
                    value, rng, name not in NON_NULLABLE_COLUMNS[table]
                )
                for name, value in row.items()
            }
            for row in rows
        ]
        if table == "supervisor_actions":
            rows = list({row["id"]: row for row in rows}.values())
        if table in TABLES_ALLOWING_DUPLICATES:
            rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            f"{target_dir}/{table}.parquet",
        )


def _inject_key_skew(
    rows: list[dict], key_columns: list[str], rng: random.Random
) -> None:
    existing_keys = [
        {name: row[name] for name in key_columns}
        for row in rows
        if all(row[name] for name in key_columns)
    ]
    hot_key = rng.choice(existing_keys)
    for row in rows:
        draw = rng.random()
        if draw < 0.38:
            row.update(hot_key if draw < 0.33 else rng.choice(existing_keys))


def _corrupt_value(value, rng: random.Random, nullable: bool = True):
    draw = rng.random()
    if value is None or (nullable and draw < 0.04):
        return None
    if isinstance(value, dict):
        # Keep address version IDs non-null: without them, the latest version is ambiguous.
        return {
            name: _corrupt_value(item, rng, name != "id")
            for name, item in value.items()
        }
    if isinstance(value, list):
        items = [_corrupt_value(item, rng) for item in value]
        if value and isinstance(value[0], dict):
            items += items[:1] if draw > 0.9 else []
            rng.shuffle(items)
        return items
    if isinstance(value, datetime):
        if draw > 0.85:
            return value.replace(minute=0, second=0, microsecond=0)
        return (
            value + timedelta(microseconds=rng.randrange(10**6))
            if draw > 0.6
            else value
        )
    if isinstance(value, str) and nullable and draw > 0.97:
        return rng.choice([value.upper(), f" {value}", f"{value} ", value[:-3], ""])
    return value
