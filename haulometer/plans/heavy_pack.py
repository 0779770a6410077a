"""Monthly heavy-vehicle report pack."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from haulometer.heavy import fulfilment, supply
from haulometer.heavy.demand import (
    get_requests_with_distance,
    extend_range_for_rebookings,
)
from haulometer.operators.periods import Calendar, DateRange
from haulometer.sources.store import Store
from haulometer.sources.tables import Tables

_EXCLUDED_COLUMNS = (
    "dispatch",
    "arrived_at",
    "so_is_express_booking",
    "so_driver_assignment_type",
)


def publish_heavy_pack(
    tables: Tables,
    store: Store,
    first_month: date | None = None,
    last_month: date | None = None,
) -> dict[str, DataFrame]:
    """Publish the report pack for a range of months (all by default), and return its tables.

    Distances are computed once and staged with the request columns in ``requests``, including open requests,
    so that no report needs a join to get them. ``demand_distance`` contains only the distances of closed requests.
    """
    tables.verify("heavy_demand", "accounts", "partners")
    calendar = Calendar("month", DateRange.months(first_month, last_month))
    extended_range = extend_range_for_rebookings(calendar.span)
    requests = get_requests_with_distance(
        tables.heavy_demand, tables.accounts, extended_range, every_quotation=True
    )
    with store.release() as release:
        staged = release.write("requests", requests.drop(*_EXCLUDED_COLUMNS))
        outputs = release.write_all(
            {
                "demand_distance": lambda: fulfilment.demand_distance(
                    calendar.span.keep(staged, "order_time")
                ),
                "card": lambda: fulfilment.build_fulfilment_summary(staged, calendar),
                "fulfilment": lambda: fulfilment.compute_fulfilment_rates(
                    staged, calendar
                ),
                "revenue_by_distance": lambda: fulfilment.revenue_by_distance(
                    staged, calendar
                ),
                "time_to_accept": lambda: fulfilment.time_to_accept(staged, calendar),
                "active_partners": lambda: supply.active_partners(
                    tables.partners, calendar
                ),
            }
        )
        outputs["unique_fulfilment"] = release.write(
            "unique_fulfilment", fulfilment.unique_fulfilment(outputs["card"])
        )
    return outputs


def heavy_monthly_pack(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_month: date | None = None,
    last_month: date | None = None,
) -> DataFrame:
    """Publish the heavy-vehicle report pack, and return allocation and fulfilment by category and distance."""
    return publish_heavy_pack(
        Tables(spark, data_dir), Store(spark, output_dir), first_month, last_month
    )["fulfilment"]
