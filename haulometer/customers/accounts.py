"""Filter and enrich rows using customer account attributes.

The accounts table grows with the business, so each function selects only the accounts it needs and broadcasts them
only if the result is small. Otherwise the join shuffles, and adaptive query execution splits skewed partitions.
"""

from pyspark.sql import DataFrame

from haulometer.operators.joins import broadcast_if_small
from haulometer.sources.tables import Tables

CUSTOMER_TYPES = ("Business", "Personal")

_IS_BUSINESS_ACCOUNT = "frequency BETWEEN 1 AND 4"


def get_internal_customer_ids(accounts: DataFrame) -> DataFrame:
    """Return the customer IDs of staff and test accounts."""
    return accounts.where("is_internal").select("customer_id")


def filter_external_customers(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Keep rows with a non-null, non-internal customer ID, including customers without an account."""
    internal_ids = broadcast_if_small(get_internal_customer_ids(accounts))
    return df.where("customer_id IS NOT NULL").join(
        internal_ids, "customer_id", "left_anti"
    )


def filter_known_customers(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Keep rows whose customer has an account."""
    return df.join(
        broadcast_if_small(accounts.select("customer_id")), "customer_id", "left_semi"
    )


def filter_business_customers(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Keep rows for external customers with a business account."""
    return filter_known_customers(
        df, accounts.where(f"{_IS_BUSINESS_ACCOUNT} AND NOT is_internal")
    )


def filter_business_tables(tables: Tables) -> Tables:
    """Return ``tables`` with freight orders and app events filtered to business customers."""
    table_names = ("freight_orders", "app_events")
    return tables.replacing(
        **{
            name: filter_business_customers(getattr(tables, name), tables.accounts)
            for name in table_names
        }
    )


def with_account_flags(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``is_external`` and ``is_business`` flags to every row.

    The flags use the same criteria as ``filter_external_customers`` and ``filter_business_customers``.
    """
    non_personal_accounts = accounts.where(
        f"is_internal OR {_IS_BUSINESS_ACCOUNT}"
    ).select("customer_id", "is_internal")
    return df.join(
        broadcast_if_small(non_personal_accounts), "customer_id", "left"
    ).selectExpr(
        *df.columns,
        "customer_id IS NOT NULL AND is_internal IS NOT TRUE AS is_external",
        "is_internal IS FALSE AS is_business",
    )


def with_customer_type(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Filter to external customers and add ``customer_type``, defaulting to Personal if there is no account."""
    external_df = with_account_flags(df, accounts).where("is_external")
    return external_df.selectExpr(
        *df.columns, "if(is_business, 'Business', 'Personal') AS customer_type"
    )
