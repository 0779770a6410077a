"""Input checks to run before reporting: feed freshness, join cardinality and stale open orders."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, expr, lit

from haulometer.freight.rules import UNDER_WAY, with_pickup_city
from haulometer.functions.expressions import first_match, alias_columns
from haulometer.functions.measures import percent, total
from haulometer.functions.times import local_day, to_local
from haulometer.operators.joins import union_by_name
from haulometer.sources.tables import Tables

# Feed name -> (event timestamp column, whether it is stored in UTC).
FEED_TIMESTAMP_COLUMNS = {
    "freight_orders": ("created_at", True),
    "app_events": ("event_timestamp", True),
    "support_tickets": ("created_at", True),
    "move_leads": ("opp_created_ts", False),
    "move_orders": ("created_ts", False),
    "supervisor_actions": ("event_ts", False),
    "heavy_demand": ("order_time", False),
}
COMPLETE_FROM_HOUR = 23

# The joins that reports rely on, as (left table, left join key, right table, right join key).
JOIN_RELATIONSHIPS = {
    "order_leads": ("move_orders", "sr_id", "move_leads", "sr_id"),
    "order_vendor": ("move_orders", "vendor_id", "partners", "partner_id"),
    "ticket_order": ("support_tickets", "crn", "move_orders", "crn"),
    "order_links": ("freight_orders", "order_id", "batch_links", "order_id"),
    "event_orders": ("app_events", "customer_id", "freight_orders", "customer_id"),
}

STALE_DAYS = 7


class StaleFeedError(RuntimeError):
    """Raised when a feed has not been loaded through the end of the report day."""


class FeedFreshnessObserver:
    """Collects each feed's latest timestamp as an observed metric while another step reads or writes the feed.

    That step must scan ``tables`` once and in full. Observing a table blocks predicate pushdown, so other steps
    should keep using the unobserved tables. In Spark 4.1, a session that has used an observation can no longer be
    serialized to tasks; an MLlib model with a training summary must then be saved and reloaded before scoring.
    """

    def __init__(self, tables: Tables, feeds: Iterable[str]) -> None:
        self._plain = tables
        self._observations = {feed: Observation() for feed in feeds}
        observed_tables = {
            feed: getattr(tables, feed).observe(
                observation, _max_local_timestamp(feed).cast("string").alias("latest")
            )
            for feed, observation in self._observations.items()
        }
        self.tables = tables.replacing(**observed_tables)

    def latest_local(self, feed: str) -> datetime | None:
        """Return the feed's latest local timestamp, or None if it is empty. Call after the observed step has run."""
        # If none of a scan's rows remain downstream, Spark prunes the scan from the plan along with its metrics.
        observation = self._observations[feed]
        if observation._jo.getRow().length() and (latest := observation.get["latest"]):
            return datetime.fromisoformat(latest)
        return getattr(self._plain, feed).select(_max_local_timestamp(feed)).first()[0]

    def require_fresh(self, report_day: date) -> None:
        """Raise ``StaleFeedError`` unless every feed has data through 23:00 on the report day."""
        cutoff = datetime(
            report_day.year, report_day.month, report_day.day, COMPLETE_FROM_HOUR
        )
        for feed in self._observations:
            if ((latest := self.latest_local(feed)) or datetime.min) < cutoff:
                raise StaleFeedError(
                    f"{feed} reaches only to {latest}, too early to report {report_day}"
                )


def _max_local_timestamp(feed: str) -> Column:
    ts_col, is_utc = FEED_TIMESTAMP_COLUMNS[feed]
    return to_local(F.max(ts_col)) if is_utc else F.max(ts_col)


def check_feed_freshness(
    tables: Tables,
    report_days: Iterable[date],
    feeds: Iterable[str] = tuple(FEED_TIMESTAMP_COLUMNS),
) -> DataFrame:
    """Return each feed's latest local timestamp, and whether it is at or after 23:00 on each report day."""

    def get_latest_timestamp(feed: str) -> DataFrame:
        return getattr(tables, feed).select(
            *alias_columns(feed=lit(feed), latest_local=_max_local_timestamp(feed))
        )

    cutoff_expr = (
        f"CAST(report_day AS TIMESTAMP_NTZ) + INTERVAL {COMPLETE_FROM_HOUR} HOURS"
    )
    return (
        union_by_name([get_latest_timestamp(feed) for feed in feeds])
        .select(
            "feed", explode(lit(list(report_days))).alias("report_day"), "latest_local"
        )
        .withColumn("fresh", expr(f"(latest_local >= {cutoff_expr}) IS TRUE"))
    )


def join_health(
    left: DataFrame, left_key: str, right: DataFrame, right_key: str
) -> DataFrame:
    """Return a one-row profile of a left join: unmatched rows, fan-out and output row count.

    Uses per-key row counts instead of executing the join, so it is safe to run even when the fan-out is large.
    """
    keys = left.selectExpr(f"{left_key} AS key", "true AS on_left").unionByName(
        right.selectExpr(f"{right_key} AS key", "false AS on_left").where(
            "key IS NOT NULL"
        )
    )
    key_counts = keys.groupBy("key").agg(
        *alias_columns(copies="count_if(on_left)", matches="count_if(NOT on_left)")
    )
    summary = key_counts.where("copies > 0").agg(
        *alias_columns(
            left_rows=total("copies"),
            null_keys=total("copies", "key IS NULL"),
            orphans=total("copies", "key IS NOT NULL AND matches = 0"),
            fanned_out=total("copies", "matches >= 2"),
            joined_rows=total("CAST(copies AS DECIMAL(18)) * greatest(matches, 1)"),
            max_matches="coalesce(max(matches), 0)",
        )
    )
    # Hot keys on both sides can overflow a bigint; joined_rows is then null, but inflation_pct is still correct.
    return summary.withColumns(
        {
            "joined_rows": col("joined_rows").try_cast("bigint"),
            "inflation_pct": percent("joined_rows - left_rows", "left_rows"),
        }
    )


def check_join_relationships(tables: Tables) -> DataFrame:
    """Run ``join_health`` on each of the ``JOIN_RELATIONSHIPS``."""
    profiles = {
        name: join_health(
            getattr(tables, left), left_key, getattr(tables, right), right_key
        )
        for name, (left, left_key, right, right_key) in JOIN_RELATIONSHIPS.items()
    }
    return union_by_name(
        [
            profile.select(lit(name).alias("link"), "*")
            for name, profile in profiles.items()
        ]
    )


def stale_open_orders(
    orders: DataFrame, routes: DataFrame, report_end: date
) -> DataFrame:
    """Count open freight orders by city and age bucket as of ``report_end``.

    Orders created on that day are ``expected``. Those created after it (``beyond``) or at least a week before it
    (``stale``) are marked with ``red_flag``.
    """
    age_buckets = {
        "beyond": "age < 0",
        "expected": "age = 0",
        "stale": f"age >= {STALE_DAYS}",
    }
    return (
        with_pickup_city(orders.where(UNDER_WAY), routes)
        .withColumn("age", datediff(lit(report_end), local_day("created_at")))
        .groupBy("city", first_match(age_buckets, "recent").alias("finding"))
        .agg(*alias_columns(orders="count(*)", oldest=local_day("min(created_at)")))
        .withColumn("red_flag", expr("finding IN ('beyond', 'stale')"))
    )
