"""Detect exact and edited copies of benchmark items in training documents.

Each item's rarer short n-grams are used as join keys (seeds) to find candidate passages. Each candidate is then
aligned with the item word by word, so substitutions, insertions and deletions only lower its score.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
)

from haulometer.llm.alignment import MATCH, align
from haulometer.llm.arrays import lengths_to_offsets, from_binary, ranges, to_binary
from haulometer.llm.keys import (
    FINGERPRINT_TYPE,
    fingerprint,
    stage_for_join,
    with_text_fingerprint,
)
from haulometer.llm.tasks import (
    BATCH_BYTES,
    Batches,
    Columns,
    map_batches,
    map_partitions,
)
from haulometer.llm.words import (
    NON_ALPHANUMERIC_PATTERN,
    Words,
    ngram_hashes,
    split_words,
)
from haulometer.sources.workspace import stage

SEED_WORDS = 3

# An alignment counts as contamination at this fraction of an exact copy's score. It must score the equivalent of at
# least MIN_WORDS matching words (or all of a shorter item), and SUFFICIENT_MATCH_WORDS always qualifies.
MIN_SCORE = 0.5
MIN_WORDS = 8
SUFFICIENT_MATCH_WORDS = 13

# Maximum size of the Bloom filter that drops most corpus n-grams before the join.
FILTER_BYTES = 32 << 20

# A common phrase has many distinct words both before and after it, while an n-gram from a copied passage does not,
# however often it is copied. Rarity is therefore based on this context variety, relative to the item's median, so at
# least half of every item's n-grams are rare regardless of corpus size.
_IS_RARE = "variety <= 2 * median(variety) OVER (PARTITION BY item) + 10"

# This many distinct common n-grams from an item in one window count as a rare n-gram.
_COMMON_SEEDS = 3

# A text with more windows than this has them split across multiple rows for the join.
_WINDOWS_PER_ROW = 10_000

_ALIGNMENT_SCHEMA = "points int, start_word int, end_word int"
_NEW_COLUMNS = ("contaminated", "n_items", "item_id", "score", "start_word", "end_word")


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    min_score: float = MIN_SCORE,
    seed_words: int = SEED_WORDS,
    every_seed: bool = False,
) -> DataFrame:
    """Add a ``contaminated`` column marking documents whose ``text`` contains a match for a benchmark ``text``.

    Also adds ``n_items``, the number of distinct item texts matched, and for the best match (lowest id on a tie) its
    ``item_id``, its ``score`` (at most 1), and the aligned span from ``start_word`` to ``end_word`` (exclusive). These
    four are null for clean documents. Words are lowercased alphanumeric runs, or single characters in scripts without
    spaces. Items are evaluated independently, so a passage shared by many items is aligned with and counted for each
    of them.

    A passage is aligned if it contains one rare n-gram or three common n-grams from the item, regardless of how many
    documents contain the passage. With ``every_seed``, any single n-gram qualifies, at the cost of an alignment
    wherever a common phrase occurs.

    Null or empty documents are clean, and null or empty items match nothing. An item shorter than ``seed_words`` only
    matches a document consisting of exactly those words. Ids are not used for matching, so they may be null or
    duplicated, and either table may be empty. All rows and columns are preserved, except that existing columns with
    the output names are replaced.
    """
    matches = _find_contaminated_passages(
        documents, benchmark, min_score, seed_words, every_seed
    )
    best_match = F.min(
        expr("struct(-score, item_id IS NULL, item_id, score, start_word, end_word)")
    )
    summary = matches.groupBy("fingerprint").agg(
        count_distinct("item").alias("n_items"), best_match.alias("best")
    )
    flagged = with_text_fingerprint(documents.drop(*_NEW_COLUMNS)).join(
        stage_for_join(summary, "leaks"), "fingerprint", "left"
    )
    return flagged.selectExpr(
        "row.*",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        *(f"best.{name}" for name in _NEW_COLUMNS[2:]),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    min_score: float = MIN_SCORE,
    seed_words: int = SEED_WORDS,
    every_seed: bool = False,
) -> DataFrame:
    """Drop the documents that ``flag_contaminated`` would flag, preserving all columns."""
    contaminated = (
        _find_contaminated_passages(
            documents, benchmark, min_score, seed_words, every_seed
        )
        .select("fingerprint")
        .distinct()
    )
    return (
        with_text_fingerprint(documents)
        .join(stage_for_join(contaminated, "leaks"), "fingerprint", "left_anti")
        .select("row.*")
    )


def _find_contaminated_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    min_score: float,
    seed_words: int,
    every_seed: bool,
) -> DataFrame:
    """Return one row per passage-item pair that meets the alignment threshold, with texts and items deduplicated."""
    items = benchmark.groupBy(expr("string(text) AS text")).agg(
        expr("min(bigint(item_id)) AS item_id")
    )
    schema = "item_id bigint, n_words int, words binary, ngrams array<bigint>"
    items = map_batches(items, partial(_hash_items, seed_words), schema)
    items = stage(
        items.withColumn("item", monotonically_increasing_id()), "benchmark-items"
    )

    texts = documents.selectExpr("string(text) AS text").withColumn(
        "fingerprint", fingerprint("text")
    )
    windows = _find_candidate_windows(texts, items, seed_words, every_seed)
    schema = f"fingerprint {FINGERPRINT_TYPE}, item bigint, start int, passage binary"
    candidate_texts = texts.join(stage_for_join(windows, "windows"), "fingerprint")
    passages = map_partitions(candidate_texts, _extract_passages, schema).distinct()

    pairs = passages.join(stage_for_join(items.drop("ngrams"), "item-words"), "item")
    schema = f"fingerprint {FINGERPRINT_TYPE}, item bigint, item_id bigint, n_words int, {_ALIGNMENT_SCHEMA}"
    required_words = expr(
        f"least(greatest({min_score} * n_words, {MIN_WORDS}), {SUFFICIENT_MATCH_WORDS}, n_words)"
    )
    aligned = map_batches(pairs, _align_passages, schema).where(
        col("points") >= MATCH * required_words
    )
    return aligned.withColumn("score", col("points") / (MATCH * col("n_words")))


def _find_candidate_windows(
    texts: DataFrame, items: DataFrame, seed_words: int, every_seed: bool
) -> DataFrame:
    """For each text with a seed match, return the word ``windows`` that could contain the seed's item."""
    ngrams = (
        items.select("item", "n_words", posexplode("ngrams").alias("place", "ngram"))
        .groupBy("item", "n_words", "ngram")
        .agg(F.min("place").alias("first_place"), F.max("place").alias("last_place"))
    )
    find_hits = partial(
        _find_candidate_hits,
        texts.sparkSession.sparkContext.broadcast(_build_bloom_filter(items)),
        seed_words,
    )
    schema = f"fingerprint {FINGERPRINT_TYPE}, position int, ngram bigint, before int, after int"
    hits = stage(map_batches(texts, find_hits, schema), "ngram-hits")
    seeds = (
        ngrams.withColumn("is_rare", lit(True))
        if every_seed
        else _find_seeds(ngrams, hits)
    )

    # Bucket seeds by implied item start, one item length per bucket. Each bucket is one window, padded for insertions.
    windows = (
        hits.join(stage_for_join(seeds, "seeds"), "ngram")
        .groupBy("fingerprint", "item", expr("(position - first_place) div n_words"))
        .agg(
            expr(
                "int(greatest(min(position - last_place - n_words div 2), 0)) AS start"
            ),
            expr("int(max(position - first_place + n_words + n_words div 2)) AS stop"),
            expr("bool_or(is_rare) AS has_rare_seed"),
            expr("count(DISTINCT ngram) AS n_seeds"),
        )
        .where(f"has_rare_seed OR n_seeds >= {_COMMON_SEEDS}")
        .withColumn(
            "place",
            expr(
                "row_number() OVER (PARTITION BY fingerprint ORDER BY item, start, stop)"
            ),
        )
    )
    grouped = windows.groupBy(
        "fingerprint", expr(f"place div {_WINDOWS_PER_ROW} AS part")
    )
    return grouped.agg(
        collect_list(struct("item", "start", "stop")).alias("windows")
    ).drop("part")


def _find_seeds(ngrams: DataFrame, hits: DataFrame) -> DataFrame:
    """Return the item n-grams that occur in the corpus, with an ``is_rare`` flag."""
    variety = expr("least(count(DISTINCT before), count(DISTINCT after)) AS variety")
    true_hits = hits.join(
        stage_for_join(ngrams.select("ngram").distinct(), "item-ngrams"),
        "ngram",
        "left_semi",
    )
    varieties = stage(true_hits.groupBy("ngram").agg(variety), "ngram-varieties")
    seeds = ngrams.join(varieties, "ngram", "left").fillna(0, "variety")
    return (
        seeds.withColumn("is_rare", expr(_IS_RARE))
        .where("variety > 0")
        .select(*ngrams.columns, "is_rare")
    )


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a Bloom filter that sets one bit per item n-gram, indexed by the low bits of its hash.

    False positives only send more rows to the join.
    """
    n_ngrams = items.agg(F.sum(size("ngrams"))).first()[0] or 1
    n_bits = min(1 << (256 * n_ngrams).bit_length(), 8 * FILTER_BYTES)
    bitmasks = (
        items.selectExpr("explode(ngrams) AS ngram")
        .groupBy(expr(f"(ngram & {n_bits - 1}) div 64 AS place"))
        .agg(expr("bit_or(shiftleft(1L, int(ngram & 63))) AS bits"))
        .toArrow()
    )
    bit_filter = np.zeros(n_bits // 64, np.int64)
    bit_filter[bitmasks["place"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bit_filter


def _split_batch_words(batch: pa.RecordBatch) -> Words:
    return split_words(batch["text"], NON_ALPHANUMERIC_PATTERN, cut_unspaced=True)


def _hash_items(seed_words: int, batch: pa.RecordBatch) -> Columns:
    words = _split_batch_words(batch)
    hashes = words.hashes()
    ngrams, offsets = ngram_hashes(hashes, words.bounds, seed_words)
    return {
        "item_id": batch["item_id"],
        "n_words": words.counts,
        "words": to_binary(hashes, words.bounds),
        "ngrams": pa.ListArray.from_arrays(offsets, ngrams.view(np.int64)),
    }


def _find_candidate_hits(
    bit_filter: Broadcast, seed_words: int, batch: pa.RecordBatch
) -> Columns:
    words = _split_batch_words(batch)
    hashes = words.hashes()
    ngrams, offsets = ngram_hashes(hashes, words.bounds, seed_words)
    ngrams = ngrams.view(np.int64)
    bits = bit_filter.value
    hit_indices = np.flatnonzero(bits[ngrams >> 6 & len(bits) - 1] >> (ngrams & 63) & 1)
    rows = np.searchsorted(offsets, hit_indices, side="right") - 1
    positions = hit_indices - offsets[rows]

    def get_word_hashes(word_positions: np.ndarray) -> np.ndarray:
        in_bounds = (word_positions >= 0) & (word_positions < words.counts[rows])
        return (
            hashes.take(words.bounds[rows] + word_positions, mode="clip").astype(
                np.int32
            )
            * in_bounds
        )

    return {
        "fingerprint": batch["fingerprint"].take(rows),
        "position": positions,
        "ngram": ngrams[hit_indices],
        "before": get_word_hashes(positions - 1),
        "after": get_word_hashes(positions + seed_words),
    }


def _extract_passages(batches: Batches) -> Iterator[Columns]:
    """Yield each window's word hashes in chunks of a few megabytes, since one text can have a window per item."""
    for batch in batches:
        words = _split_batch_words(batch)
        hashes = words.hashes()
        rows = np.repeat(np.arange(batch.num_rows), batch["windows"].value_lengths())
        item, start, stop = (
            field.to_numpy() for field in batch["windows"].flatten().flatten()
        )
        offsets = words.bounds[rows] + start
        lengths = np.minimum(stop, words.counts[rows]) - start
        split_points = (
            np.flatnonzero(
                np.diff(
                    lengths_to_offsets(lengths)[:-1] * hashes.itemsize // BATCH_BYTES
                )
            )
            + 1
        )
        for chunk in np.split(np.arange(len(rows)), split_points):
            passages = to_binary(
                hashes[ranges(offsets[chunk], lengths[chunk])],
                lengths_to_offsets(lengths[chunk]),
            )
            fingerprints = batch["fingerprint"].take(rows[chunk])
            yield {
                "fingerprint": fingerprints,
                "item": item[chunk],
                "start": start[chunk],
                "passage": passages,
            }


def _align_passages(batch: pa.RecordBatch) -> Columns:
    sequences = (from_binary(batch[name], "u8") for name in ("words", "passage"))
    points, start, end = align(
        *(np.split(hashes, offsets[1:-1]) for hashes, offsets in sequences)
    )
    passage_start = batch["start"].to_numpy()
    passthrough = {
        name: batch[name] for name in ("fingerprint", "item", "item_id", "n_words")
    }
    return {
        **passthrough,
        "points": points,
        "start_word": passage_start + start,
        "end_word": passage_start + end,
    }
