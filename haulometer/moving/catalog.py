"""Catalog of house-move metrics: the section that computes each one and the breakdowns it supports.

To add a metric, add a column to a section's compute function and register it here. It can then be requested by
name and is published with the monthly review.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from haulometer.moving import (
    allocation,
    arrival,
    durations,
    edits,
    fares,
    funnel,
    outcomes,
    tickets,
    vendors,
)
from haulometer.operators.periods import PeriodSpec
from haulometer.sources.tables import Tables


class Metric(NamedTuple):
    """A metric read from ``column`` of a section's output; ``where`` selects the row within each period."""

    column: str
    where: str = "true"


@dataclass(frozen=True)
class Section:
    """A group of metrics computed by one function from the ``inputs`` tables."""

    compute: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    metrics: Mapping[str, Metric]
    by_city: bool = False
    monthly_only: bool = False

    def values(
        self,
        tables: Tables,
        cut: PeriodSpec,
        names: Iterable[str] | None = None,
        **options,
    ) -> DataFrame:
        """Return (period, metric, value) rows for ``names`` (default: all), passing ``options`` to ``compute``."""
        wide_df = self.compute(
            *(getattr(tables, name) for name in self.inputs), cut, **options
        )
        selected_metrics = (
            self.metrics
            if names is None
            else {name: self.metrics[name] for name in names}
        )
        structs = (
            f"named_struct('metric', '{name}', 'value', CAST({column} AS DOUBLE), 'applies', {where})"
            for name, (column, where) in selected_metrics.items()
        )
        return (
            wide_df.selectExpr(cut.key, f"inline(array({', '.join(structs)}))")
            .where("applies")
            .drop("applies")
        )


def _metrics_where(where: str = "true", /, **columns: str) -> dict[str, Metric]:
    """Build metrics from ``name=column`` keyword arguments, all sharing the ``where`` filter."""
    return {name: Metric(column, where) for name, column in columns.items()}


def _metrics_by_dimension(
    dimension: str,
    suffixes: Mapping[str, str],
    name_templates: Mapping[str, str],
    where: str = "true",
) -> dict[str, Metric]:
    """Build metrics for each value of ``dimension``, substituting its suffix for ``{}`` in each name template."""
    return {
        template.format(suffix): Metric(column, f"{dimension} = '{value}' AND {where}")
        for value, suffix in suffixes.items()
        for template, column in name_templates.items()
    }


_CHANNEL_SUFFIXES = {channel: f"_{channel}" for channel in funnel.CHANNEL_CONDITIONS}
_STAGE_SUFFIXES = {
    stage: f"_{stage}" for stage in tickets.TICKET_STAGES if stage != "all"
}
_BUCKET_SUFFIXES = {"all": "", "SPOT": "_spot", "SCHEDULED": "_scheduled"}

# The metric names are published IDs that dashboards and stored history depend on.
SECTIONS = {
    "funnel": Section(
        funnel.channel_funnel,
        ("move_leads", "move_orders", "accounts"),
        _metrics_where(
            "channel = 'all' AND all_leads > 0", leads_overall_intra_city="leads"
        )
        | _metrics_where("channel = 'all' AND all_orders > 0", orders_overall="orders")
        | _metrics_where("channel = 'all'", conversion_overall="conversion_pct")
        | _metrics_where(
            "channel = 'website' AND all_orders > 0",
            pct_orders_website="order_share_pct",
        )
        | _metrics_by_dimension(
            "channel",
            _CHANNEL_SUFFIXES,
            {"leads{}": "leads", "pct_leads{}": "lead_share_pct"},
            "all_leads > 0",
        )
        | _metrics_by_dimension(
            "channel",
            _CHANNEL_SUFFIXES,
            {"orders{}": "orders", "pct_orders{}": "order_share_pct"},
            "all_orders > 0",
        )
        | _metrics_by_dimension(
            "channel", _CHANNEL_SUFFIXES, {"conversion{}": "conversion_pct"}
        ),
        by_city=True,
    ),
    "callbacks": Section(
        funnel.callback_rate,
        ("move_leads",),
        _metrics_where(
            gac_ctr_pct="callback_pct", gac_leads="leads", gac_callbacks="callbacks"
        ),
    ),
    "tickets": Section(
        tickets.tickets_per_order,
        ("move_orders", "support_tickets"),
        _metrics_where(
            "stage = 'all'",
            orders_base="orders_base",
            tpo_overall="tpo",
            tpo_customer_raised="tpo_customer",
            tpo_vendor_raised="tpo_vendor",
        )
        | _metrics_by_dimension(
            "stage",
            _STAGE_SUFFIXES,
            {
                "tpo{}": "tpo",
                "tpo{}_customer": "tpo_customer",
                "tpo{}_vendor": "tpo_vendor",
            },
        ),
    ),
    "vendor_tickets": Section(
        tickets.vendor_ticket_issues,
        ("move_orders", "support_tickets"),
        _metrics_where(
            vendor_tpo="vendor_tpo",
            l1_top5_issues_vendor_raised_changes_in_order_requirement="requirement_pct",
            l1_top5_issues_vendor_raised_supervisor_reject_order="reject_pct",
            l1_top5_issues_vendor_raised_cancellation="cancellation_pct",
            l1_top5_issues_vendor_raised_customer_unreachable="unreachable_pct",
            l1_top5_issues_vendor_raised_payment_related="payment_pct",
        ),
    ),
    "durations": Section(
        durations.stage_durations,
        ("move_orders",),
        _metrics_where(
            p80_vendor_accepted_to_sup_assigned="p80_accept",
            p80_sup_assigned_to_trip_started="p80_prepare",
            p80_trip_started_to_shifting_started="p80_travel",
            p80_shifting_started_to_pickup_complete="p80_pickup",
            p80_pickup_complete_to_order_complete="p80_deliver",
            p50_trip_duration="p50_trip",
            p80_trip_duration="p80_trip",
        ),
        by_city=True,
    ),
    "edits": Section(
        edits.edit_adoption,
        ("move_orders",),
        _metrics_where(
            edit_base_orders="orders",
            no_of_successful_edits="edits",
            edits_per_order="edits_per_order",
            pct_orders_edited="edited_pct",
            pct_support_edited_orders="support_pct",
            location_adoption_pct="location_pct",
            pct_orders_location_modified="location_pct",
            items_adoption_pct="items_pct",
            addons_adoption_pct="addons_pct",
            slot_adoption_pct="slot_pct",
            pct_edits_after_shifting_started="late_edit_pct",
        ),
        by_city=True,
    ),
    "add_ons": Section(
        edits.addon_adoption,
        ("move_orders",),
        _metrics_where(
            addon_base_orders="orders",
            pct_orders_with_any_addon="any_pct",
            pct_orders_with_packing="packing_pct",
            pct_orders_with_ac="ac_pct",
            pct_orders_with_carpentry="carpentry_pct",
            pct_orders_with_rope_pulling="rope_pct",
            pct_orders_with_bigger_vehicle="vehicle_pct",
            pct_orders_with_extra_labour="labour_pct",
        ),
    ),
    "arrival": Section(
        arrival.on_time_arrival,
        ("move_orders", "supervisor_actions"),
        _metrics_where(
            ota_total_completed_orders="orders",
            ota_on_time_orders="on_time",
            ota_unset_orders="unset",
            ota_delay_orders="delayed",
            ota_delay_gt_60_mins_orders="long_delay",
            ota_delay_gt_60_mins_pct="long_delay_share",
            ota_pct="ota_pct",
        ),
    ),
    "outcomes": Section(
        outcomes.move_outcomes,
        ("move_orders",),
        _metrics_where(weekend_order_share_pct="weekend_pct")
        | _metrics_where(
            "intra_city_orders > 0",
            completion_score_pct="completion_score_pct",
            nps="nps",
            detractor_pct="detractor_pct",
            cac_post_trip_started_pct="post_start_cancel_pct",
        ),
    ),
    "allocation": Section(
        allocation.allocation_quality,
        ("move_orders",),
        _metrics_where("bucket = 'all'", alloc_total_orders="orders")
        | _metrics_where("bucket = 'SPOT'", total_spot_orders="orders")
        | _metrics_where("bucket = 'SCHEDULED'", total_scheduled_orders="orders")
        | _metrics_by_dimension(
            "bucket",
            _BUCKET_SUFFIXES,
            {
                "allocated_orders{}": "allocated",
                "allocation_pct{}": "allocation_pct",
                "allocation_share_via_engine_pct{}": "engine_pct",
                "allocation_share_via_open_pool_pct{}": "open_pool_pct",
                "deallocation_pct{}": "deallocation_pct",
                "completion_pct{}": "completion_pct",
                "cac_pct{}": "cac_pct",
                "pac_pct{}": "pac_pct",
                "poac_pct{}": "poac_pct",
                "pct_no_vendor_before_slot{}": "no_vendor_pct",
                "orders_with_more_than_2_deallocations{}": "over_two_deallocations",
                "pct_orders_with_more_than_2_deallocations{}": "over_two_deallocations_pct",
                "reschedule_pct{}": "reschedule_pct",
            },
        ),
    ),
    "allocation_times": Section(
        allocation.allocation_times,
        ("move_orders",),
        _metrics_by_dimension(
            "bucket",
            _BUCKET_SUFFIXES,
            {
                "allocation_time_p80{}_minutes": "p80_allocation",
                "allocation_time_p80{}_within_2days_minutes": "p80_allocation_near",
                "dry_run_p75_kms{}": "p75_dry_run",
                "p80_pickup_km_deviation{}": "p80_pickup_deviation",
                "p80_drop_km_deviation{}": "p80_drop_deviation",
                "pct_supervisor_changed{}": "supervisor_changed_pct",
                "pct_supervisor_changed_post_trip{}": "changed_post_trip_pct",
            },
        ),
    ),
    "fares": Section(
        fares.fare_movement,
        ("move_orders",),
        _metrics_where(
            "orders > 0",
            total_orders="orders",
            no_of_orders_with_surge="surged",
            pct_orders_with_surge="surge_pct",
            pct_orders_positive_surge="surge_up_pct",
            pct_orders_negative_surge="surge_down_pct",
            orders_with_shifting_started="started",
            pct_cases_with_price_change_post_shifting_start="changed_pct",
            pct_orders_fare_increased="increased_pct",
            median_fare_increase_amt="median_increase",
            pct_orders_fare_decreased="decreased_pct",
            median_fare_decrease_amt="median_decrease",
            pct_edited_orders_with_fare_change="edited_changed_pct",
        )
        | _metrics_where("valued > 0", aov="aov")
        | _metrics_where("coupon_pct IS NOT NULL", pct_orders_with_coupon="coupon_pct"),
        monthly_only=True,
    ),
    "earnings": Section(
        vendors.vendor_earnings,
        ("move_orders",),
        _metrics_where(
            active_vendor_count="active_vendors",
            total_order_count="orders",
            p50_earnings_per_vendor="p50_earnings",
            p80_earnings_per_vendor="p80_earnings",
            p50_orders_per_vendor="p50_orders",
            p80_orders_per_vendor="p80_orders",
        ),
    ),
    "vendor_tiers": Section(
        vendors.revenue_by_vendor_tier,
        ("move_orders",),
        {
            f"revenue_pct_{tier.lower()}": Metric(f"{tier.lower()}_pct")
            for tier in vendors.VENDOR_TIERS
        },
    ),
    "wallet": Section(
        vendors.wallet_activity,
        ("partners",),
        _metrics_where(
            withdrawals_per_vendor="withdrawal_per_vendor",
            p50_withdrawal_amount="withdrawal_p50_amount",
            withdrawal_failure_pct="withdrawal_failure_pct",
            recharges_per_vendor="recharge_per_vendor",
            p50_recharge_amount="recharge_p50_amount",
            recharge_failure_pct="recharge_failure_pct",
        ),
    ),
}

SECTION_BY_METRIC = {
    metric: name for name, section in SECTIONS.items() for metric in section.metrics
}
