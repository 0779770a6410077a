"""Read manually maintained spreadsheets as (row_id, sheet, cells) rows and parse them into typed feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from haulometer.functions.expressions import first_match, alias_columns
from haulometer.functions.parsing import (
    DAY_FIRST,
    ISO_DATE,
    MONTH_FIRST,
    MONTH_NAME,
    parse_amount,
    parse_date,
    parse_timestamp,
)

# The column names of each sheet, left to right.
SHEET_CELLS = {
    "social_escalations": ("reference", "reason", "received"),
    "office_escalations": ("reference", "reason", "received"),
    "offline_orders": ("reference", "status", "fare", "month"),
    "trip_log": ("external_id", "reached_pickup", "reached_drop", "cost"),
    "vendor_plates": ("plate", "vendor"),
}

# Each team's date formats, most likely first: 5/1/2026 means 5 January in one sheet and 1 May in the other.
ESCALATION_DATE_FORMATS = {
    "social_escalations": (DAY_FIRST, MONTH_NAME, MONTH_FIRST),
    "office_escalations": (MONTH_NAME, MONTH_FIRST),
}


def read_sheet_csv(
    spark: SparkSession, path: str, sheet: str, header: bool = True
) -> DataFrame:
    """Read a sheet's CSV exports into the ``sheet_rows`` schema, with every cell as a string.

    Cells may contain commas, doubled quotes and line breaks. ``row_id`` increases monotonically within each file and
    uses a negative range reserved for the sheet, so it cannot collide with IDs from other sheets or the table.
    """
    columns = SHEET_CELLS[sheet]
    schema = ", ".join(f"{name} STRING" for name in columns)
    raw_df = spark.read.csv(
        path, schema=schema, header=header, multiLine=True, escape='"'
    )
    row_id = monotonically_increasing_id() - (
        (1 + list(SHEET_CELLS).index(sheet)) << 58
    )
    return raw_df.select(
        *alias_columns(row_id=row_id, sheet=lit(sheet), cells=array(*columns))
    )


def parse_escalations(sheet_rows: DataFrame) -> DataFrame:
    """Parse every row of both escalation sheets into a normalised reference, key, date and validation ``status``.

    A reference containing OV or MV is treated as a mistyped move reference and rebuilt from its digits.
    The status is ``bad_reference``, ``bad_date`` or ``ok``; the raw ``cells`` are kept for reporting rejected rows.
    """
    received_on = coalesce(
        *(
            when(col("sheet") == sheet, parse_date("received", formats))
            for sheet, formats in ESCALATION_DATE_FORMATS.items()
        )
    )
    crn = expr(
        "if(reference RLIKE '(?i)[OM]V', 'MOV' || regexp_replace(reference, '[^0-9]', ''), NULL)"
    )
    parsed_df = _parse_sheet_rows(sheet_rows, *ESCALATION_DATE_FORMATS).withColumns(
        {"crn": crn, "received_on": received_on}
    )
    return parsed_df.select(
        "row_id",
        "sheet",
        "crn",
        expr("crn || ' - ' || trim(reason)").alias("escalation_key"),
        "received_on",
        first_match(
            {"bad_reference": "crn IS NULL", "bad_date": "received_on IS NULL"}, "ok"
        ).alias("status"),
        "cells",
    )


def offline_orders(sheet_rows: DataFrame) -> DataFrame:
    """Parse freight orders booked outside the app, keeping only rows dated the first day of a month."""
    parsed_df = _parse_sheet_rows(sheet_rows, "offline_orders").select(
        "reference",
        "status",
        *alias_columns(
            fare=parse_amount("fare"), month=parse_date("month", [ISO_DATE])
        ),
    )
    return parsed_df.where("day(month) = 1")


def trip_log(sheet_rows: DataFrame) -> DataFrame:
    """Parse the trip log into each order's local arrival times and the total cost of its trip."""
    return _parse_sheet_rows(sheet_rows, "trip_log").select(
        "row_id",
        "external_id",
        *alias_columns(
            reached_pickup=parse_timestamp("reached_pickup"),
            reached_drop=parse_timestamp("reached_drop"),
            cost=parse_amount("cost"),
        ),
    )


def vendor_plates(sheet_rows: DataFrame) -> DataFrame:
    """Return raw registration numbers with the name of the vendor that operates each truck."""
    return _parse_sheet_rows(sheet_rows, "vendor_plates").select("plate", "vendor")


def _parse_sheet_rows(sheet_rows: DataFrame, *sheets: str) -> DataFrame:
    """Select rows from sheets that share a layout and expand ``cells`` into columns. Missing cells become null."""
    column_exprs = (
        f"get(cells, {index}) AS {name}"
        for index, name in enumerate(SHEET_CELLS[sheets[0]])
    )
    return sheet_rows.where(col("sheet").isin(*sheets)).selectExpr("*", *column_exprs)
