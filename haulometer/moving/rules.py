"""SQL filter conditions shared by house-move metrics. Null values do not satisfy these conditions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from haulometer.functions.expressions import all_of

INTRA_CITY = "shifting_type = 'intra_city'"
COMPLETED = "order_status = 'completed'"
HAS_VENDOR = "vendor_id IS NOT NULL"
HAS_MOVE_REFERENCE = "crn LIKE '%MOV%'"
NORMAL_USER = "user_flag ILIKE 'normal'"
NON_TEST_USER = "is_test_user = 0"

# Nano packages are labour only. These four definitions disagree on some orders, so each metric
# keeps the one it has historically been reported with.
NANO_PREFIX = "package_name ILIKE 'nano%'"
NANO_SUBSTRING = "package_name ILIKE '%nano%'"
NANO_FLAG = "is_nano_order = 1"
NANO_NAME = (
    "package_name IN ('Nano Shifting', 'Nano Shifting Medium', 'Nano Shifting Large')"
)

FLAGGED_NOT_NANO = "is_nano_order = 0"
FULL_SERVICE = f"NOT {NANO_PREFIX}"
FINISHED_MOVE = all_of(INTRA_CITY, COMPLETED, FULL_SERVICE)

ALLOCATED = "is_allocated = 1"
DEALLOCATED = "is_deallocated_post_accept = 1"
# Cancellations attributed to the customer, the partner or the platform.
CANCELLED_BY_ANYONE = "cancellation_type IN ('CAC', 'PAC', 'PoAC')"

SURGE_UP = "booking_surge_multiplier > 1"
SURGE_DOWN = "booking_surge_multiplier < 1"
SURGED = "booking_surge_multiplier != 1"

RATED = "classification IS NOT NULL"
PROMOTER = "classification = 'Promoter'"
DETRACTOR = "classification = 'Detractor'"


def filter_by_city(df: DataFrame, city: str | None) -> DataFrame:
    """Filter leads or orders by exact match on pickup city. Return all rows if ``city`` is None."""
    return df if city is None else df.where(col("pickup_city_name") == city)
