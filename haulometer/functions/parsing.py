"""Parsers for manually entered text and JSON. Malformed input returns null instead of raising an error."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    inline_outer,
    lit,
    try_to_date,
    when,
)

from haulometer.functions.expressions import SqlExpr, column

DAY_FIRST = "d/M/yyyy"
MONTH_FIRST = "M/d/yyyy"
MONTH_NAME = "d-MMM-yy"
ISO_DATE = "yyyy-MM-dd"

# Spark's parsers accept padding and signs, so validate input against each format's regex before parsing.
_YEAR_PATTERN = r"(?!0000)\d{4}"
_DATE_PATTERNS = {
    DAY_FIRST: rf"\d\d?/\d\d?/{_YEAR_PATTERN}",
    MONTH_FIRST: rf"\d\d?/\d\d?/{_YEAR_PATTERN}",
    MONTH_NAME: r"\d\d?-[A-Za-z]{3}-\d\d",
    ISO_DATE: rf"{_YEAR_PATTERN}-\d\d-\d\d",
}


def _null_unless_matches(text: SqlExpr, pattern: str) -> Column:
    text = column(text)
    return when(text.rlike(rf"\A{pattern}\z"), text)


def parse_date(text: SqlExpr, formats: Sequence[str]) -> Column:
    """Parse ``text`` with the first format that matches the entire string and yields a valid date."""
    return coalesce(
        *(
            try_to_date(_null_unless_matches(text, _DATE_PATTERNS[fmt]), fmt)
            for fmt in formats
        )
    )


def parse_timestamp(text: SqlExpr) -> Column:
    """Parse a timestamp in strict yyyy-MM-dd HH:mm:ss format."""
    return _null_unless_matches(
        text, rf"{_DATE_PATTERNS[ISO_DATE]} \d\d:\d\d:\d\d"
    ).try_cast("timestamp_ntz")


def parse_amount(text: SqlExpr) -> Column:
    """Parse a plain decimal number: digits with an optional minus sign and fractional part."""
    return _null_unless_matches(text, r"-?\d+(\.\d+)?").try_cast("decimal(18, 6)")


def with_json_fields(df: DataFrame, text: str, **field_types: str) -> DataFrame:
    """Add top-level fields from the JSON column ``text``; all are null if it is truncated or has trailing content.

    Spark's parser ignores content after the end of an object. To detect it, the text is wrapped in an outer object
    with a final sentinel field, which is parsed only if there is no trailing content.
    """
    fields_ddl = ", ".join(
        f"{name}: {field_type}" for name, field_type in field_types.items()
    )
    wrapped = concat(lit('{"_json":'), text, lit(',"_whole":true}'))
    parsed = from_json(
        wrapped,
        f"_json STRUCT<{fields_ddl}>, _whole BOOLEAN",
        {"allowSingleQuotes": "false"},
    )
    # Use a generator (inline_outer) so the JSON is parsed once rather than for every downstream field reference.
    return df.select("*", inline_outer(array(parsed))).selectExpr(
        "* EXCEPT (_json, _whole)",
        *(f"if(_whole, _json.{name}, NULL) AS {name}" for name in field_types),
    )
