"""Weekly freight report. Rates are computed over closed orders only."""

from calendar import SUNDAY
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from haulometer.freight import fulfilment, service, trips
from haulometer.freight.rules import get_customer_orders
from haulometer.operators.periods import Calendar, DateRange
from haulometer.quality.inputs import stale_open_orders
from haulometer.settings import REPORT_DATE
from haulometer.sources.store import Store
from haulometer.sources.tables import Tables

LAST_FULL_WEEK = REPORT_DATE - timedelta(weeks=1)


def publish_weekly_report(
    tables: Tables, store: Store, last_week: date, week_start: int = SUNDAY
) -> dict[str, DataFrame]:
    """Publish all weeks through the one containing ``last_week``, and return the tables.

    ``open_orders`` is written first and reports what the rates exclude. Its alerts never fail the report.
    """
    tables.verify("freight_orders", "routes", "accounts", "batch_links")
    report_end = DateRange.week(last_week, week_start).last
    weeks = Calendar("week", DateRange(last=report_end), week_start)
    orders = get_customer_orders(tables)
    with store.release() as release:
        open_orders = release.write(
            "open_orders", stale_open_orders(orders, tables.routes, report_end)
        )
        outputs = release.write_all(
            {
                "cities": lambda: fulfilment.compute_closed_order_rates(
                    orders, tables.routes, weeks
                ),
                "allocation_times": lambda: service.compute_allocation_latency(
                    orders, weeks
                ),
                "weights": lambda: service.compute_weight_profile(
                    orders, tables.routes, weeks
                ),
                "corridors": lambda: trips.compute_corridor_clubbing(
                    orders, tables.batch_links, tables.routes, weeks
                ),
            }
        )
    return {"open_orders": open_orders, **outputs}


def freight_weekly_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_week: date = LAST_FULL_WEEK,
    week_start: int = SUNDAY,
) -> DataFrame:
    """Publish the weekly freight report, and return fulfilment and cancellations per city and for the network."""
    return publish_weekly_report(
        Tables(spark, data_dir), Store(spark, output_dir), last_week, week_start
    )["cities"]
