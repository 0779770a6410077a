"""Detect and redact credentials in text using only built-in Spark functions.

Three regexes match known secret formats. In addition, every long encoded token is reported unless the tests in
``randomness`` show that it is not random.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    greatest,
    isnotnull,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from haulometer.llm.expressions import find_matches, let, prefix_scan
from haulometer.llm.randomness import fit_random_token_test

# Patterns for an assignment to a secret-like name, a cloud access key id, and a long hexadecimal number.
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEX_NUMBER = "[0-9a-f]{24,}"
MIN_ASSIGNED_CHARS = 6

# Shorter tokens cannot be reliably tested for randomness. Plain words and numbers do not count as encoded.
ENCODED_TOKEN = "[A-Za-z0-9+/_-]{20,}"
PLAIN_TOKEN = "^(?:[A-Z]?[a-z+/_-]*|[A-Z+/_-]*|[0-9+/_-]*)$"

# Listed in tie-break order for spans with the same start offset.
KINDS = ("assign", "access", "hex", "random")

FALSE_DISCOVERY_RATE = 0.01
MASK = "[SECRET]"


def find_secrets(
    documents: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Add a ``secrets`` column of (``kind``, ``start``, ``end``) spans found in the full ``text``, sorted by start.

    Offsets are 0-based code points and ends are exclusive. Spans of the same kind never overlap; spans of different
    kinds may. Null or empty texts have no spans. Only ``random`` spans depend on other rows, through false discovery
    rate control over the distinct tokens. All rows and columns are preserved, except that an existing ``secrets``
    column is overwritten. Empty input returns no rows.
    """
    return documents.withColumn(
        "secrets", _find_secret_spans(documents, false_discovery_rate)
    )


def redact_secrets(
    documents: DataFrame,
    mask: str = MASK,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Replace each ``find_secrets`` span with ``mask``, merging overlapping spans. Everything else is unchanged."""
    text = col("text").cast("string")

    def mask_spans(spans: Column) -> Column:
        def rebuild_text(max_ends: Column) -> Column:
            def build_segment(span: Column, index: Column) -> Column:
                preceding_text = substr(
                    text, max_ends[index] + 1, span.start - max_ends[index]
                )
                return when(
                    span.start >= max_ends[index], concat(preceding_text, lit(mask))
                )

            return concat(
                array_join(transform(spans, build_segment), ""),
                substr(text, element_at(max_ends, -1) + 1),
            )

        return when(
            size(spans) > 0, let(prefix_scan(spans.end, greatest), rebuild_text)
        ).otherwise(text)

    return documents.withColumn(
        "text", let(_find_secret_spans(documents, false_discovery_rate), mask_spans)
    )


def _find_secret_spans(documents: DataFrame, false_discovery_rate: float) -> Column:
    text = coalesce(col("text").cast("string"), lit(""))
    tokens = documents.select(
        explode(regexp_extract_all(text, lit(ENCODED_TOKEN), 0)).alias("token")
    )
    looks_random = fit_random_token_test(
        tokens.where(~col("token").rlike(PLAIN_TOKEN)), false_discovery_rate
    )

    def find_spans(
        kind: str, pattern: str, predicate: Callable[[Column], Column] = isnotnull
    ) -> Column:
        matches = F.filter(
            find_matches(text, pattern), lambda match: predicate(match.value)
        )
        rank = lit(KINDS.index(kind)).alias("rank")
        return transform(
            matches,
            lambda match: struct(
                match.start.alias("start"), rank, match.end.alias("end")
            ),
        )

    spans = concat(
        find_spans("assign", ASSIGNMENT, _has_min_value_length),
        find_spans("access", ACCESS_KEY),
        find_spans("hex", HEX_NUMBER),
        find_spans(
            "random",
            ENCODED_TOKEN,
            lambda value: ~value.rlike(PLAIN_TOKEN) & looks_random(value),
        ),
    )
    return transform(sort_array(spans), _with_kind)


def _has_min_value_length(assignment: Column) -> Column:
    """Check the value length after matching, so that a match with too short a value still consumes its text."""
    return length(regexp_extract(assignment, ASSIGNMENT, 2)) >= MIN_ASSIGNED_CHARS


def _with_kind(span: Column) -> Column:
    return struct(
        lit(list(KINDS))[span.rank].alias("kind"),
        span.start.alias("start"),
        span.end.alias("end"),
    )
