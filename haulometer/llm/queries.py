"""Queries that run the operators on full tables in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    transform,
)

from haulometer.llm import (
    chosen_path,
    decontamination,
    embedding_dedup,
    language,
    license_scan,
    main_text,
    merkle,
    packing,
    prefix_trie,
    quality,
    secret_scan,
    token_files,
    warc,
)
from haulometer.llm.tables import read_table
from haulometer.llm.tokenizer import Encoder
from haulometer.sources.workspace import new_work_folder

# End-of-document token ids for packed sequences and token files.
PACKING_END_ID = 1
TOKEN_FILE_END_ID = 2


def packing_layout(documents: DataFrame) -> DataFrame:
    """Return each document chunk's position in the packed sequences, with a checksum replacing its token ids."""
    chunks = packing.chunk_documents(documents, Encoder(), PACKING_END_ID)
    return packing.pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a layout packing documents, chunked if long, into as few 4096-token sequences as the packer can find."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC archives, read each back through the index, and return the record metadata."""
    archive_dir = output_dir or new_work_folder(spark, "warc")
    pages = read_table(spark, data_dir, "pages")
    warc.write_archives(pages, archive_dir)
    return warc.fetch_urls(pages, archive_dir).selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
        "record_type",
        "refers_to",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the ``held_out`` third from model training."""
    held_out = expr("crc32(string(doc_id)) % 3 <=> 1")
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out.alias("held_out"), "text", "lang"
    )
    model = language.train_language_model(documents.where("NOT held_out"))
    return language.identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token files, then read them back and return each one's offset, length and checksum."""
    token_dir = output_dir or new_work_folder(spark, "tokens")
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"),
        token_dir,
        Encoder(),
        TOKEN_FILE_END_ID,
    )
    stored = token_files.read_token_files(spark, token_dir)
    return stored.selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of the pattern-matched spans, and all spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return secret_scan.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_secrets, ("assign", "access", "hex")),
        sha2(
            format_spans(F.filter("secrets", lambda span: span.kind != "random")), 256
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets("random"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.95, its connected component, and whether to keep it."""
    return embedding_dedup.link_embeddings(read_table(spark, data_dir, "embeddings"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, with the matched item, its position and the match quality."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.flag_contaminated(
        documents, read_table(spark, data_dir, "benchmark")
    ).drop("text")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's links at Jaccard similarity >= 0.8 on five-word shingles, and its class."""
    return chosen_path.jaccard_join(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of every page and its length in code points."""
    texts = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "path"
    )


def file_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared or inherited licence. A missing ``path`` column defaults to ``source/doc_id``."""
    documents = read_table(spark, data_dir, "documents")
    if "path" not in documents.columns:
        documents = documents.withColumn("path", concat_ws("/", "source", "doc_id"))
    return license_scan.scan_licenses(documents)


def shared_prefixes(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return the conversation trie's nodes, keyed by minimum conversation id and depth. Tokens are bytes here."""
    return prefix_trie.with_ends_digest(
        prefix_trie.build_trie(turns, conversations)
    ).selectExpr(
        *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"),
        *("saved_bytes AS saved_tokens", "ends_sha256"),
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix, its conversation count, and the savings from sharing it."""
    return shared_prefixes(read_table(spark, data_dir, "conversations"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's leaf in the corpus Merkle tree, with its inclusion proof and the root."""
    return merkle.build_manifest(read_table(spark, data_dir, "documents"))


def manifest_audit(
    spark: SparkSession, data_dir: str, manifest_dir: str, root: str
) -> DataFrame:
    """Verify each document against a saved ``document_manifest`` and the trusted Merkle ``root``."""
    return merkle.verify_documents(
        read_table(spark, data_dir, "documents"), spark.read.parquet(manifest_dir), root
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, tokenisation metrics, and quality filter result."""
    return quality.evaluate_quality(read_table(spark, data_dir, "documents"))
