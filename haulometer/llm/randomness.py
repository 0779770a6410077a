"""Statistical randomness tests for encoded tokens, implemented as Spark expressions.

The null hypothesis is that the characters were drawn uniformly and independently from the encoding's alphabet, as
in a generated key. Names, paths, counters and padding give small p-values.
"""

from collections.abc import Callable
from functools import reduce
from math import pi, sqrt
from operator import add
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    btrim,
    cbrt,
    coalesce,
    col,
    create_map,
    desc,
    exp,
    floor,
    greatest,
    least,
    length,
    lit,
    log2,
    position,
    regexp,
    regexp_count,
    replace,
    signum,
    size,
    split,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from haulometer.llm.expressions import let

# Alphabets of common encodings, smallest first. A token is assigned the first that contains all its characters.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
    "mixed base64": ascii_uppercase + ascii_lowercase + digits + "+/-_",
}

_CHARACTER_CLASSES = ("[A-Z]", "[a-z]", "[^A-Za-z]")

# P-values are clamped to _MIN_P_VALUE and bucketed on a log scale, with _GRID_STEPS buckets per factor of two.
_GRID_STEPS = 8
_MIN_P_VALUE = 2.0**-64


def detect_alphabet(token: Column) -> Column:
    """Return the smallest alphabet that contains every character of the token, or null."""
    candidates = (
        when(btrim(token, lit(alphabet)) == "", alphabet)
        for alphabet in ALPHABETS.values()
    )
    return coalesce(*candidates)


def run_randomness_tests(token: Column) -> Column:
    """Return a struct of p-values (``symbols``, ``classes``, ``runs``, ``serial``) for a multi-character token."""

    def compute_p_values(alphabet: Column, values: Column) -> Column:
        return struct(
            _symbol_uniformity_test(token, alphabet).alias("symbols"),
            _class_uniformity_test(token, alphabet).alias("classes"),
            _runs_test(values).alias("runs"),
            _serial_correlation_test(values, length(alphabet)).alias("serial"),
        )

    def run_for_alphabet(alphabet: Column) -> Column:
        centred = transform(
            split(token, ""),
            lambda c: position(c, alphabet) - (length(alphabet) + 1) / 2,
        )
        return let(centred, lambda values: compute_p_values(alphabet, values))

    return let(detect_alphabet(token), run_for_alphabet)


def combined_p_value(token: Column) -> Column:
    """Combine the p-values using the Bonferroni correction, since the tests are not independent."""
    return let(
        run_randomness_tests(token),
        lambda p: least(4 * least(p.symbols, p.classes, p.runs, p.serial), lit(1.0)),
    )


def fit_random_token_test(
    tokens: DataFrame, false_discovery_rate: float
) -> Callable[[Column], Column]:
    """Fit thresholds on the distinct ``token`` values and return a predicate for tokens that may be random.

    A discovery is a token for which randomness is rejected. The Benjamini-Hochberg procedure keeps the expected
    fraction of truly random tokens among them below ``false_discovery_rate``. It runs separately per length bucket:
    structure is easier to detect in long tokens, which would otherwise loosen the threshold for short ones.
    """
    bucketed = tokens.select(
        xxhash64("token"),
        _length_bucket(col("token")).alias("band"),
        _p_value_bucket(col("token")).alias("grade"),
    )
    window = Window.partitionBy("band")
    cumulative_share = F.sum("count").over(window.orderBy(desc("grade"))) / F.sum(
        "count"
    ).over(window)
    histogram = (
        bucketed.distinct()
        .groupBy("band", "grade")
        .count()
        .withColumn("share", cumulative_share)
    )
    discoveries = histogram.where(
        F.pow(2, -col("grade") / _GRID_STEPS) <= false_discovery_rate * col("share")
    )
    # Safe to collect: there are at most 62 length buckets.
    entries = [
        lit(value)
        for row in discoveries.groupBy("band").agg(F.min("grade")).collect()
        for value in row
    ]
    cutoffs = create_map(*entries).cast("map<bigint, bigint>")
    return lambda token: coalesce(
        _p_value_bucket(token) < try_element_at(cutoffs, _length_bucket(token)),
        lit(True),
    )


def _length_bucket(token: Column) -> Column:
    return floor(2 * log2(length(token)))


def _p_value_bucket(token: Column) -> Column:
    return floor(
        -_GRID_STEPS * log2(greatest(combined_p_value(token), lit(_MIN_P_VALUE)))
    )


def _symbol_uniformity_test(token: Column, alphabet: Column) -> Column:
    """Run Pearson's chi-squared test on the symbol frequencies.

    Most symbols have an expected count below one, so the statistic is compared with a chi-squared distribution
    matched to its exact mean, variance and skewness.
    """
    n = length(token).cast("double")
    k = length(alphabet).cast("double")
    counts = transform(
        split(alphabet, ""), lambda symbol: n - length(replace(token, symbol))
    )
    statistic = k / n * _array_sum(counts, lambda count: count * count) - n
    variance = 2 * (k - 1) * (n - 1) / n
    dof = 8 * variance**3 / (2 * variance * (k + 2 * n - 6) / n) ** 2
    return _chi_squared_tail(
        dof + (statistic - (k - 1)) * F.sqrt(2 * dof / variance), dof
    )


def _class_uniformity_test(token: Column, alphabet: Column) -> Column:
    """Run a chi-squared test on uppercase, lowercase and other characters, which has more power on short tokens."""
    terms, n_classes = [], lit(0)
    for pattern in map(lit, _CHARACTER_CLASSES):
        expected = regexp_count(alphabet, pattern) / length(alphabet) * length(token)
        terms.append(
            zeroifnull(
                try_divide((regexp_count(token, pattern) - expected) ** 2, expected)
            )
        )
        n_classes += regexp(alphabet, pattern).cast("int")
    return _chi_squared_tail(reduce(add, terms), n_classes - 1)


def _runs_test(values: Column) -> Column:
    """Apply the runs test around the alphabet midpoint, which consecutive symbols should cross half of the time."""
    return _two_sided_p_value(
        _array_sum(_neighbour_products(values), signum) / F.sqrt(size(values) - 1)
    )


def _serial_correlation_test(values: Column, k: Column) -> Column:
    """Test lag-1 autocorrelation, using the mean and variance of a uniform distribution over ``k`` symbols."""
    product_sum = _array_sum(_neighbour_products(values), lambda product: product)
    return _two_sided_p_value(
        product_sum / ((k * k - 1) / 12) / F.sqrt(size(values) - 1)
    )


def _neighbour_products(values: Column) -> Column:
    return transform(
        F.slice(values, 2, size(values)),
        lambda value, prev_index: value * values[prev_index],
    )


def _array_sum(values: Column, term: Callable[[Column], Column]) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + term(value))


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the upper tail (Wilson-Hilferty): the cube root of a chi-squared variable is nearly normal."""
    variance = 2 / (9 * dof)
    return _normal_tail((cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance))


def _two_sided_p_value(z: Column) -> Column:
    return 2 * _normal_tail(F.abs(z))


def _normal_tail(z: Column) -> Column:
    """Approximate the standard normal P(Z > z) within 0.3% relative error (Börjesson and Sundberg, 1979)."""

    def approximate_tail(z: Column) -> Column:
        upper_tail = (
            exp(-z * z / 2)
            / sqrt(2 * pi)
            / (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51))
        )
        return when(z >= 0, upper_tail).otherwise(1 - upper_tail)

    return let(z, approximate_tail)
