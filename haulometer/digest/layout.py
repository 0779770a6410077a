"""Single-pass aggregation over overlapping periods and dimensions, including totals.

An order contributes to about ten cells of a digest table. To avoid duplicating it ten times, it is tagged with a
period bitmask and its dimension values and pre-aggregated. Only that small result is exploded into the cells.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from haulometer.functions.expressions import SqlExpr, column, alias_columns
from haulometer.moving.rules import NANO_FLAG, NANO_PREFIX, NANO_SUBSTRING
from haulometer.operators.grouping import explode_by_conditions, with_totals
from haulometer.operators.percentiles import PercentileSpecs, histogram
from haulometer.operators.periods import Periods


@dataclass(frozen=True)
class Dimension:
    """A grouping by the SQL expression ``member``. Rows where it is null count only towards the ``total``."""

    name: str
    member: str
    total: str | None = None


def _build_segment_dimension(is_nano: str) -> Dimension:
    return Dimension(
        "segment",
        f"CASE ({is_nano}) WHEN false THEN 'nn' WHEN true THEN 'nano' END",
        "all",
    )


SEGMENTS = ("all", "nn", "nano")
NETWORK = "Network"

# The predicate separating Nano from non-Nano (nn) varies by measure. The last two treat a null package as non-Nano.
SEGMENT_BY_PREFIX = _build_segment_dimension(NANO_PREFIX)
SEGMENT_BY_FLAG = _build_segment_dimension(NANO_FLAG)
BOOKING_SEGMENT = _build_segment_dimension(f"({NANO_PREFIX}) IS TRUE")
TICKET_SEGMENT = _build_segment_dimension(f"({NANO_SUBSTRING}) IS TRUE")

CITY = Dimension(
    "city",
    "if(tier = 'Tier 1' OR pickup_city_name IS NULL, pickup_city_name, 'Tier 2 (combined)')",
    NETWORK,
)
SIZE = Dimension(
    "size",
    """CASE WHEN package_name ILIKE ANY ('Nano%', 'Micro%') THEN 'Nano/Micro'
            WHEN package_name ILIKE ANY ('1 RK%', '1 BHK%') THEN '1BHK'
            WHEN package_name ILIKE '2 BHK%' THEN '2BHK'
            WHEN package_name ILIKE '3 BHK%' THEN '3BHK'
            WHEN package_name ILIKE ANY ('4 BHK%', '5 BHK%') THEN '4+BHK' END""",
    "all",
)


@dataclass(frozen=True)
class Layout:
    """The grain of a digest table: one cell for each combination of ``periods`` and ``dimensions`` values."""

    periods: Periods
    dimensions: tuple[Dimension, ...] = ()

    def by(self, *dimensions: Dimension) -> "Layout":
        """Return a copy of this layout with additional dimensions."""
        return Layout(self.periods, self.dimensions + dimensions)

    def without_totals(self) -> "Layout":
        """Return a copy of this layout without total cells."""
        return Layout(
            self.periods,
            tuple(replace(dimension, total=None) for dimension in self.dimensions),
        )

    @property
    def names(self) -> list[str]:
        """The dimension column names."""
        return [dimension.name for dimension in self.dimensions]

    @property
    def keys(self) -> list[str]:
        """The columns that identify a cell."""
        return [self.periods.key, *self.names]

    def classify(self, df: DataFrame) -> DataFrame:
        """Add the dimension columns and drop rows with a null in any dimension that has no total."""
        df = df.withColumns(
            {dimension.name: column(dimension.member) for dimension in self.dimensions}
        )
        required_columns = [
            dimension.name for dimension in self.dimensions if not dimension.total
        ]
        return df.dropna(subset=required_columns) if required_columns else df

    def mark(self, df: DataFrame, time_column: str) -> DataFrame:
        """Filter to the periods' span on ``time_column`` (local time), then add dimensions and ``period_bits``."""
        filtered_df = self.periods.span.keep(df, time_column)
        return self.classify(filtered_df).withColumn(
            "period_bits", self.periods.bits(time_column)
        )

    def sums(self, tagged_df: DataFrame, **additive_aggs: SqlExpr) -> DataFrame:
        """Compute additive aggregates, such as counts and sums, returning one row per non-empty cell."""
        partial_agg_df = tagged_df.groupBy(
            *map(column, ["period_bits", *self.names])
        ).agg(*alias_columns(**additive_aggs))
        grouped = self._spread(partial_agg_df).groupBy(*map(column, self.keys))
        return grouped.agg(
            *(column(f"sum({name}) AS {name}") for name in additive_aggs)
        )

    def histogram(
        self, tagged_df: DataFrame, percentile_specs: PercentileSpecs
    ) -> DataFrame:
        """Build a histogram per cell for computing percentiles."""
        return self._spread(
            histogram(tagged_df, ["period_bits", *self.names], percentile_specs)
        )

    def merged_histogram(self, tagged_df: DataFrame) -> DataFrame:
        """Merge partial histograms into the same format that ``histogram`` returns."""
        by_value = tagged_df.groupBy("period_bits", *self.names, "series", "value")
        return self._spread(by_value.agg(*alias_columns(weight="sum(weight)")))

    def once_per(self, tagged_df: DataFrame, *entity_keys: str) -> DataFrame:
        """Deduplicate by entity keys and dimension values, merging the period bitmasks with a bitwise OR."""
        return tagged_df.groupBy(*self.names, *entity_keys).agg(
            *alias_columns(period_bits="bit_or(period_bits)")
        )

    def distinct_counts(
        self, tagged_df: DataFrame, entity_key: str, **conditions: SqlExpr
    ) -> DataFrame:
        """Count distinct entities per cell and condition. These are non-additive, so totals are expanded first."""
        entities = self.once_per(
            explode_by_conditions(self.with_totals(tagged_df), "_count", conditions),
            "_count",
            entity_key,
        )
        return self.without_totals().sums(
            entities, **{name: f"count_if(_count = '{name}')" for name in conditions}
        )

    def with_totals(self, df: DataFrame) -> DataFrame:
        """Duplicate each classified row for every total it contributes to."""
        return with_totals(
            df,
            **{
                dimension.name: dimension.total
                for dimension in self.dimensions
                if dimension.total
            },
        )

    def _spread(self, partial_agg_df: DataFrame) -> DataFrame:
        return self.with_totals(self.periods.expand(partial_agg_df))
