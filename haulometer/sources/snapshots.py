"""Read digest snapshots: text files of ``;``-delimited records, each with a key and values delimited by ``|``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    lit,
    posexplode,
    regexp_extract,
    split_part,
    substring_index,
    url_decode,
    when,
)

_PARTITION_PATH_PATTERN = r".*[/=](\d{4}-\d\d-\d\d)/(?:segment=)?([^/]+)/"
_NUMBER_PATTERN = r"\A[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\z"


def read_snapshots(
    spark: SparkSession,
    snapshot_dir: str,
    fields: Sequence[str],
    file_pattern: str = "*",
    key_parts: int = 1,
    section: str | None = None,
) -> DataFrame:
    """Load all snapshots under ``snapshot_dir`` as (snapshot, segment, record_key, field, value) rows.

    Files are stored under ``<date>/<segment>/`` or ``snapshot=<date>/segment=<segment>/``. The first ``key_parts``
    values of a record form its key, such as a city and a week, and ``fields`` names the rest. Missing, empty
    and non-numeric values become null; blank records are skipped. If a file contains several tables on lines
    prefixed with ``NAME=``, ``section`` selects one.
    """
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter=file_pattern)
    if section is None:
        # The reader splits on the record delimiter, so even a single large file is read in parallel.
        raw_records = reader.text(snapshot_dir, lineSep=";").selectExpr(
            "_metadata.file_path AS path", "value AS record"
        )
    else:
        section_lines = reader.text(snapshot_dir).where(
            col("value").startswith(f"{section}=")
        )
        raw_records = section_lines.selectExpr(
            "_metadata.file_path AS path",
            "explode(split(substr(value, instr(value, '=') + 1), ';')) AS record",
        )
    exploded_df = (
        raw_records.withColumn("record", btrim("record", lit(" \t\r\n")))
        .where("record != ''")
        .select("*", posexplode(lit(list(fields))).alias("place", "field"))
    )
    raw_value = split_part("record", lit("|"), col("place") + key_parts + 1)
    return exploded_df.select(
        regexp_extract("path", _PARTITION_PATH_PATTERN, 1)
        .try_cast("date")
        .alias("snapshot"),
        url_decode(regexp_extract("path", _PARTITION_PATH_PATTERN, 2)).alias("segment"),
        substring_index("record", "|", key_parts).alias("record_key"),
        "field",
        when(raw_value.rlike(_NUMBER_PATTERN), raw_value).cast("double").alias("value"),
    )
