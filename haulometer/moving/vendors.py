"""Vendor metrics for house moves: earnings, tiers and wallet activity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline

from haulometer.functions.expressions import all_of, alias_columns
from haulometer.functions.lists import array_any_match
from haulometer.functions.measures import percent, ratio, percent_where
from haulometer.moving.rules import (
    COMPLETED,
    FINISHED_MOVE,
    FLAGGED_NOT_NANO,
    HAS_VENDOR,
    INTRA_CITY,
)
from haulometer.operators.percentiles import percentiles
from haulometer.operators.periods import MONTHLY, PeriodSpec

VENDOR_TIERS = ("GoldPlus", "Gold", "Silver", "Bronze", "New")
WALLET_TRANSACTION_TYPES = ("withdrawal", "recharge")

# A full-service config has no labour-only service types and excludes none of packages 34 to 36.
_FULL_SERVICE_CONFIG = all_of(
    "array_size(array_intersect(it.service_types, array('Labour', 'Helper'))) = 0",
    "array_size(array_intersect(it.excluded_package_ids, array(34, 35, 36))) = 0",
)


def vendor_earnings(orders: DataFrame, cut: PeriodSpec = MONTHLY) -> DataFrame:
    """Count active vendors and compute percentiles of their earnings and order counts, by order update time.

    Orders with a null vendor are treated as one additional vendor in the percentiles.
    """
    vendor_totals = (
        cut.label(
            orders.where(all_of(INTRA_CITY, COMPLETED, FLAGGED_NOT_NANO)), "updated_ts"
        )
        .groupBy(cut.key, "vendor_id")
        .agg(*alias_columns(earnings="sum(vendor_order_fare)", moves="count(*)"))
    )
    counts = vendor_totals.groupBy(cut.key).agg(
        *alias_columns(orders="sum(moves)", active_vendors="count(vendor_id)")
    )
    percentile_specs = {
        "p50_earnings": ("earnings", 0.5),
        "p80_earnings": ("earnings", 0.8),
        "p50_orders": ("moves", 0.5),
        "p80_orders": ("moves", 0.8),
    }
    return counts.join(
        percentiles(vendor_totals, [cut.key], percentile_specs, 2), cut.key
    )


def revenue_by_vendor_tier(orders: DataFrame, cut: PeriodSpec = MONTHLY) -> DataFrame:
    """Compute each tier's percentage of revenue by completion time, using each vendor's latest tier in the period."""
    vendor_revenue = (
        cut.label(orders.where(all_of(FINISHED_MOVE, HAS_VENDOR)), "completed_ts")
        .groupBy(cut.key, "vendor_id")
        .agg(
            *alias_columns(
                tier="max_by(coalesce(vendor_bucket_type, 'New'), struct(completed_ts, order_id))",
                hundredths="sum(CAST(total_order_fare * 100 AS BIGINT))",
            )
        )
    )
    return vendor_revenue.groupBy(cut.key).agg(
        *(
            percent(
                f"sum(if(tier = '{tier}', hundredths, NULL))", "sum(hundredths)", 2
            ).alias(f"{tier.lower()}_pct")
            for tier in VENDOR_TIERS
        )
    )


def wallet_activity(partners: DataFrame, cut: PeriodSpec = MONTHLY) -> DataFrame:
    """Compute failure rate, transactions per vendor and median amount for wallet withdrawals and recharges.

    Withdrawals include only listed full-service vendors; recharges include all partners.
    """
    withdrawals = (
        partners.where(
            col("is_listed") & array_any_match("configs", _FULL_SERVICE_CONFIG)
        )
        .select("partner_id", inline("withdrawals"))
        .selectExpr(
            "'withdrawal' AS side",
            "partner_id",
            "created_at",
            "amount",
            "status = 'Failure' AS failed",
        )
    )
    recharges = (
        partners.select("partner_id", inline("payment_links"))
        .where("flow = 'VendorWalletRecharge'")
        .selectExpr(
            "'recharge' AS side",
            "partner_id",
            "created_at",
            "amount",
            "status = 2 AS failed",
        )
    )
    group_cols = [cut.key, "side"]
    transactions = cut.label(withdrawals.unionByName(recharges), "created_at")
    rates = transactions.groupBy(*group_cols).agg(
        *alias_columns(
            failure_pct=percent_where("failed", digits=2),
            per_vendor=ratio("count(*)", "count(DISTINCT partner_id)", 2),
        )
    )
    metrics_by_type = rates.join(
        percentiles(transactions, group_cols, {"p50_amount": ("amount", 0.5)}),
        group_cols,
        "left",
    )
    return metrics_by_type.groupBy(cut.key).agg(
        *(
            expr(
                f"max(if(side = '{transaction_type}', {metric}, NULL)) AS {transaction_type}_{metric}"
            )
            for transaction_type in WALLET_TRANSACTION_TYPES
            for metric in ("failure_pct", "per_vendor", "p50_amount")
        )
    )
