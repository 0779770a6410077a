"""Ingest manually maintained sheets and archived files into typed tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from haulometer.operators.joins import union_by_name
from haulometer.sources import sheets
from haulometer.sources.snapshots import read_snapshots
from haulometer.sources.store import Store
from haulometer.sources.tables import Tables


def publish_escalations(sheet_rows: DataFrame, store: Store) -> DataFrame:
    """Publish valid rows to ``escalations`` and invalid rows, with raw cells, to ``rejected``. Return their union."""
    parsed_df = sheets.parse_escalations(sheet_rows)
    with store.release() as release:
        outputs = release.write_all(
            {
                "escalations": lambda: parsed_df.where("status = 'ok'").drop("cells"),
                "rejected": lambda: parsed_df.where("status != 'ok'"),
            }
        )
    return union_by_name(list(outputs.values())).drop("cells")


def escalation_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    social_csv: str | None = None,
    office_csv: str | None = None,
) -> DataFrame:
    """Clean and publish the two escalation sheets. Each is read from its CSV path if given, else from ``data_dir``."""
    csv_paths = {"social_escalations": social_csv, "office_escalations": office_csv}
    feeds = [
        sheets.read_sheet_csv(spark, path, sheet)
        for sheet, path in csv_paths.items()
        if path
    ]
    if sheets_without_csv := [sheet for sheet, path in csv_paths.items() if not path]:
        feeds.append(
            Tables(spark, data_dir).sheet_rows.where(
                col("sheet").isin(sheets_without_csv)
            )
        )
    return publish_escalations(union_by_name(feeds), Store(spark, output_dir))


def snapshot_import(
    spark: SparkSession,
    snapshot_dir: str,
    fields: Sequence[str],
    output_dir: str | None = None,
    file_pattern: str = "*",
    key_parts: int = 1,
    section: str | None = None,
) -> DataFrame:
    """Publish the packed digest snapshots in ``snapshot_dir`` as the long-format table ``snapshots``, and return it."""
    snapshots = read_snapshots(
        spark, snapshot_dir, fields, file_pattern, key_parts, section
    )
    with Store(spark, output_dir).release() as release:
        return release.write("snapshots", snapshots)
