"""Tests for the shared operators against pure-Python references, using random rows with ties and skewed keys."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import groupby, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, nullifzero

from haulometer.operators.components import connected_components
from haulometer.operators.grouping import (
    count_distinct_entities,
    first_per_key_with_ties,
    with_totals,
)
from haulometer.operators.joins import semi_join, lookup_join
from haulometer.operators.percentiles import percentiles, percentiles_from_histogram
from haulometer.operators.periods import Calendar, DateRange, Periods, add_months
from haulometer.operators.ranges import number_rows
from haulometer.operators.reshape import build_label_grid, to_long
from haulometer.operators.sequences import aggregate_chains, with_next, with_previous
from tests.support import assert_same_rows, collect_single_row, rows_of


@pytest.mark.parametrize("bin_values", [100_000, 7])
def test_percentiles_match_numpy(spark, monkeypatch, bin_values):
    monkeypatch.setattr("haulometer.operators.percentiles.BIN_VALUES", bin_values)
    rng = random.Random(1)
    groups = {
        "spread": [rng.lognormvariate(0, 4) * rng.choice([-1, 1]) for _ in range(500)],
        "one bin": [1e6 + rng.random() for _ in range(300)],
        "crowds within crowds": [
            1e6 + rng.random() * 10.0**-power for power in (0, 3, 6) for _ in range(300)
        ],
        "near zero": [10.0 ** -rng.uniform(4, 300) for _ in range(600)],
        "mostly copies": [7.0] * 200 + [rng.random() * 20 for _ in range(100)],
        "single": [3.5],
        None: [0.0, 1.0, 2.0, 3.0],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ] + [("no values", None)]
    fractions = (0, 0.25, 0.5, 0.8, 0.999, 1)
    percentile_specs = {
        f"p{index}": ("x", fraction) for index, fraction in enumerate(fractions)
    }
    result = percentiles(
        spark.createDataFrame(rows, "name string, x double"),
        ["name"],
        percentile_specs,
        count_as="n",
    )
    expected = [
        (group, len(values), *np.quantile(values, fractions))
        for group, values in groups.items()
    ]
    assert_same_rows(rows_of(result), expected)


def test_decimal_percentiles_round_exactly(spark):
    amounts_df = spark.createDataFrame(
        [(1, Decimal("1.00")), (1, Decimal("1.01"))], "id int, x decimal(18, 2)"
    )
    assert (
        collect_single_row(
            percentiles(amounts_df, ["id"], {"median": ("x", 0.5)}, digits=2)
        )["median"]
        == 1.01
    )


def test_bin_refinement_terminates_on_values_beyond_double_precision(
    spark, monkeypatch
):
    monkeypatch.setattr("haulometer.operators.percentiles.BIN_VALUES", 5)
    near_equal_df = spark.range(1001).selectExpr(
        "0 AS id", "0 AS series", f"{2**62} + id AS value", "1L AS weight"
    )
    repeated_df = spark.range(50).selectExpr(
        "1 AS id", "0 AS series", "7L AS value", "2L AS weight"
    )
    medians_df = percentiles_from_histogram(
        near_equal_df.union(repeated_df), ["id"], {"median": ("x", 0.5)}, count_as="n"
    )
    assert rows_of(medians_df) == [(0, 1001, float(2**62 + 500)), (1, 100, 7.0)]


def test_percentiles_of_empty_input_are_empty(spark):
    assert percentiles(
        spark.range(0).selectExpr("id", "id AS x"), ["id"], {"p80": ("x", 0.8)}
    ).isEmpty()


def test_percentiles_reject_out_of_range_fraction(spark):
    with pytest.raises(ValueError, match="fraction"):
        percentiles(
            spark.range(1).selectExpr("id", "id AS x"), ["id"], {"p80": ("x", 80)}
        )


@pytest.fixture(scope="module")
def timelines(spark):
    """Return sorted rows and a shuffled DataFrame of them, with one hot key and zero to dozens of rows per hour."""
    rng = random.Random(2)
    start = datetime(2026, 5, 1)
    rows = [
        (
            rng.choice([0, 0, 0, 1, row_id]),
            start + timedelta(minutes=int(rng.expovariate(1 / 400))),
            row_id,
        )
        for row_id in range(600)
    ]
    rows = sorted((*row, rng.random() < 0.85) for row in rows)
    shuffled = rng.sample(rows, len(rows))
    return rows, spark.createDataFrame(
        shuffled, "key int, time timestamp_ntz, id int, sticky boolean"
    )


@pytest.fixture(params=[1, 128], ids=["short ranges", "long ranges"])
def any_ranges(request, monkeypatch, nothing_is_small):
    monkeypatch.setattr("haulometer.operators.ranges.ROWS_PER_CANDIDATE", request.param)


@pytest.mark.usefixtures("any_ranges")
def test_row_numbers_match_sorted_list(timelines):
    rows, df = timelines
    expected = [
        (row[2], index)
        for _, key_rows in groupby(rows, key=lambda row: row[0])
        for index, row in enumerate(key_rows)
    ]
    null_skewed_df = df.withColumn("key", nullifzero("key"))
    assert rows_of(
        number_rows(null_skewed_df, ["key"], ["time"], "place", ties=["id"]),
        "id",
        "place",
    ) == sorted(expected)
    assert rows_of(number_rows(df, [], ["id"], "place"), "id", "place") == [
        (n, n) for n in range(len(rows))
    ]


@pytest.mark.usefixtures("any_ranges")
def test_previous_and_next_rows_match_sorted_list(timelines):
    rows, df = timelines
    next_ids = {a[2]: b[2] for a, b in pairwise(rows) if a[0] == b[0]}
    previous_ids = {next_id: row_id for row_id, next_id in next_ids.items()}
    result = with_next(
        with_previous(df, ["key"], ["time", "id"], ["id"]),
        ["key"],
        ["time", "id"],
        ["id"],
    )
    expected = [
        (row[2], previous_ids.get(row[2]), next_ids.get(row[2])) for row in rows
    ]
    assert_same_rows(rows_of(result, "id", "previous.id", "next.id"), expected)


@pytest.mark.usefixtures("any_ranges")
@pytest.mark.parametrize("always", [False, True])
def test_chains_match_sequential_aggregation(timelines, always):
    rows, df = timelines
    expected = []
    for _, timeline in groupby(rows, key=lambda row: row[0]):
        continues_chain = False
        for _, _, row_id, links_to_next in timeline:
            head_id, _, length = (
                expected.pop() if continues_chain else (row_id, None, 0)
            )
            expected.append((head_id, row_id, length + 1))
            continues_chain = links_to_next or always
    chains_df = aggregate_chains(
        df,
        ["key"],
        ["time", "id"],
        ["sticky"],
        col("previous.sticky") | always,
        length="1",
    )
    assert_same_rows(rows_of(chains_df, "head.id", "tail.id", "length"), expected)


@pytest.mark.parametrize("edges_per_chunk", [60, 10_000])
def test_connected_components_match_set_merging(spark, edges_per_chunk):
    rng = random.Random(3)
    ids = rng.sample(range(10**12), 700)
    path_edges = list(pairwise(ids[:300]))
    star_edges = [(ids[300], leaf) for leaf in ids[301:500]]
    random_edges = [tuple(rng.sample(ids[500:], 2)) for _ in range(90)]
    edges = (
        path_edges
        + star_edges
        + random_edges
        + random_edges[:20]
        + [(ids[-1], ids[-1])]
    )

    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    result = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), edges_per_chunk
    )
    assert rows_of(result) == sorted(
        (node, min(component)) for node, component in component_by_node.items()
    )


def test_connected_components_of_empty_input_are_empty(spark):
    assert connected_components(
        spark.range(0).selectExpr("id AS a", "id AS b")
    ).isEmpty()


def test_null_join_keys_never_match_but_are_kept_by_lookup_join(spark):
    df = spark.sql("VALUES (1, 1), (2, NULL), (3, 9) AS t(id, key)")
    lookup_df = spark.sql("VALUES (1, 'one'), (NULL, 'none') AS t(key, name)")
    assert rows_of(lookup_join(df, lookup_df, "key"), "id", "name") == [
        (1, "one"),
        (2, None),
        (3, None),
    ]
    assert rows_of(semi_join(df, lookup_df.union(lookup_df), "key"), "id") == [(1,)]


def test_null_dimension_value_counts_only_in_total(spark):
    df = spark.sql("VALUES ('a'), (NULL), ('all') AS t(city)")
    assert rows_of(with_totals(df, city="all").groupBy("city").count()) == [
        ("a", 1),
        ("all", 3),
    ]


def test_entities_are_counted_once_per_condition(spark):
    df = spark.sql(
        "VALUES (1, 'x', 1), (1, 'x', 1), (1, 'x', 2), (1, 'y', NULL) AS t(month, name, step)"
    )
    counts_df = count_distinct_entities(
        df, ["month"], "name", anything="true", one="step = 1", two="step = 2"
    )
    assert rows_of(counts_df) == [(1, 2, 1, 1)]


def test_first_per_key_keeps_ties_and_removes_duplicates(spark):
    df = spark.sql(
        "VALUES (1, 2, 'a'), (1, 2, 'a'), (1, 2, 'b'), (1, 1, 'c') AS t(key, time, place)"
    )
    assert rows_of(first_per_key_with_ties(df, ["key"], [desc("time")]), "place") == [
        ("a",),
        ("b",),
    ]


def test_to_long_preserves_nulls(spark):
    wide_df = spark.sql("VALUES (1, 2, NULL) AS t(id, a, b)")
    assert rows_of(to_long(wide_df, ["id"])) == [(1, "a", 2.0), (1, "b", None)]


def test_label_grid_has_every_combination(spark):
    assert rows_of(build_label_grid(spark, a="xy", b=[1, 2])) == [
        ("x", 1),
        ("x", 2),
        ("y", 1),
        ("y", 2),
    ]


def test_date_range_clips_week_but_keeps_its_label(spark):
    timestamps_df = spark.sql(
        "VALUES (TIMESTAMP_NTZ '2026-04-30 23:59:59'), (TIMESTAMP_NTZ '2026-05-01'), (NULL) AS t(time)"
    )
    monday = date(2026, 4, 27)
    assert (
        rows_of(
            Calendar("week", DateRange.week(monday)).label(timestamps_df, "time"),
            "week",
        )
        == [(monday,)] * 2
    )
    assert rows_of(
        Calendar("week", DateRange.month(date(2026, 5, 9))).label(
            timestamps_df, "time"
        ),
        "week",
    ) == [(monday,)]


def test_bitmask_matches_labels_for_overlapping_periods(spark):
    periods = Periods(
        {
            "may": DateRange.month(date(2026, 5, 1)),
            "week": DateRange.week(date(2026, 5, 1)),
        }
    )
    hourly_df = spark.range(24 * 40).selectExpr(
        "TIMESTAMP_NTZ '2026-04-25 00:30:00' + id * INTERVAL 1 HOUR AS time"
    )
    expanded_df = periods.expand(
        hourly_df.withColumn("period_bits", periods.bits("time", utc=True))
    )
    assert rows_of(expanded_df) == rows_of(periods.label(hourly_df, "time", utc=True))
    assert rows_of(expanded_df.groupBy("period").count()) == [
        ("may", 31 * 24),
        ("week", 7 * 24),
    ]


def test_add_months_clamps_to_month_end():
    assert add_months(date(2026, 3, 31), -1) == date(2026, 2, 28)
    assert add_months(date(2026, 1, 15), -13) == date(2024, 12, 15)
