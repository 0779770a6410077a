"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages except the last
preserve their input columns, regardless of name. Every stage processes texts of any length without truncation and
returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from haulometer.llm import chosen_path, decontamination, language, secret_scan
from haulometer.llm.queries import packing_layout
from haulometer.llm.tables import read_table
from haulometer.sources.workspace import stage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the document labels and drop documents that match no known language.

    Each text is scored by a model that was not trained on it, so an incorrect label cannot make it pass the filter.
    Texts with no letters, including null and empty texts, are dropped. Rows without a lang are scored like any other,
    and duplicate rows get the same result.
    """
    return language.drop_unidentified(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest doc_id in each cluster.

    Identical rows are deduplicated to one, and null IDs sort last. Null and empty texts never count as duplicates.
    """
    return chosen_path.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of an item from the ``benchmark`` table in ``sf_dir``.

    Matching uses only the text, so IDs may be null and duplicate rows get the same result. Null and empty texts
    are kept.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``, keeping all rows, including duplicates.

    Empty text stays empty, and null text stays null with a null ``n_chars``.
    """
    return secret_scan.redact_secrets(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a sequence of at most 4096 tokens.

    A null or empty text produces one chunk containing only the EOS token. All rows are packed, including those with
    null or duplicate IDs.
    """
    return packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each output to shared storage for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), stage_name)
    return docs
