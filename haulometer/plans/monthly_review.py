"""Monthly house-move review: every catalog metric in one long-format table."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from haulometer.moving.catalog import SECTIONS
from haulometer.operators.joins import union_by_name
from haulometer.operators.periods import Calendar, DateRange
from haulometer.plans.review_inputs import stage_review_inputs
from haulometer.sources.store import Store
from haulometer.sources.tables import Tables

METRIC_TABLE = "monthly_metrics"
HEADLINE_METRICS = (
    "leads_overall_intra_city",
    "allocation_pct",
    "completion_score_pct",
    "p80_trip_duration",
    "aov",
)

# The review rounds tickets per order to fewer decimal places than the catalog default.
_SECTION_OPTIONS = {"tickets": {"digits": 2}}


def publish_monthly_review(
    tables: Tables, store: Store, first_month: date | None = None
) -> DataFrame:
    """Compute all sections from ``first_month`` onwards and publish them as (month, metric, value), including nulls.

    The sections share column-pruned staging tables. The new table fully replaces the previous one, and
    only if every section succeeds.
    """
    tables.verify(*{name for section in SECTIONS.values() for name in section.inputs})
    calendar = Calendar("month", DateRange.months(first_month, None))
    inputs = stage_review_inputs(tables, calendar.span)

    def compute_section_metrics(name: str) -> DataFrame:
        staged_tables, prepared_inputs = inputs.of_section(name)
        return SECTIONS[name].values(
            staged_tables, calendar, **prepared_inputs, **_SECTION_OPTIONS.get(name, {})
        )

    with store.release() as release:
        sections = release.write_all(
            {
                f"sections/{name}": partial(compute_section_metrics, name)
                for name in SECTIONS
            }
        )
        return release.write(METRIC_TABLE, union_by_name(list(sections.values())))


def monthly_review_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_month: date | None = None,
    shown: Sequence[str] = HEADLINE_METRICS,
) -> DataFrame:
    """Publish the monthly review, and return the metrics listed in ``shown`` from the published table."""
    published_df = publish_monthly_review(
        Tables(spark, data_dir), Store(spark, output_dir), first_month
    )
    return published_df.where(col("metric").isin(list(shown)))
