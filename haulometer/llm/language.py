"""Language identification by whole words, backing off to character n-grams (after Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word gets
the mean score of its known n-grams, backing off from the highest order until there is a match.

The model is fitted on a size-limited sample and retains every observed feature. The limit keeps it small enough to
broadcast, so scoring needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, inline, lit, pmod, struct

from haulometer.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    ranges,
    row_sums,
    to_binary,
)
from haulometer.llm.keys import stage_for_join
from haulometer.llm.tasks import Batches, Columns, make_batch_udf, map_partitions
from haulometer.llm.words import NON_LETTER_PATTERN, hash_words, split_words
from haulometer.sources.workspace import stage

UNDETERMINED = "und"

# A document is accepted when one language is at least as likely as all others combined.
MIN_SCORE = 0.5

MAX_NGRAM_ORDER = 5

# Maximum training sample size, in UTF-8 bytes of labelled text. Prose yields about one 18-byte model entry per
# 20 input bytes, and even random letters yield fewer than two entries per byte.
SAMPLE_BYTES = 8_000_000

# Feature order reserved for whole words; the order of an n-gram is its length.
WORD_ORDER = 0

# Smoothing: a feature unseen in a language gets this fraction of the lowest frequency of its order.
_UNSEEN_SHARE = 0.1

_FOLDS = 2


@dataclass(frozen=True)
class FeatureTable:
    """Sparse lookup table for one feature order, sorted by hash. Feature ``i`` has entries ``bounds[i]:bounds[i + 1]``.

    There is one entry per language containing the feature. Its gain is its log frequency minus an unseen feature's.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    def find(self, features: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each feature's start offset and entry count. The count is 0 for unknown features."""
        if not len(self.hashes):
            return np.zeros(len(features), int), np.zeros(len(features), int)
        encoded = features.dictionary_encode()
        hashes = hash_words(encoded.dictionary)
        codes = encoded.indices.to_numpy()
        rows = np.minimum(self.hashes.searchsorted(hashes), len(self.hashes) - 1)
        starts = self.bounds[rows]
        return (
            starts[codes],
            ((self.bounds[rows + 1] - starts) * (self.hashes[rows] == hashes))[codes],
        )


@dataclass(frozen=True)
class LanguageModel:
    """Language identification model with language labels and one feature table per order.

    ``coverage`` is the expected fraction of in-vocabulary words in unseen text, per language.
    """

    languages: list[str]
    tables: list[FeatureTable]
    coverage: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and score for each text; see ``identify_languages``."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        words = split_words(texts, NON_LETTER_PATTERN, cut_unspaced=True)
        word_ids, lang_ids, gains, match_weights = self._score_words(words.vocabulary)

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return row_sums(word_values[words.codes], words.bounds)

        n_words = len(words.vocabulary)
        lang_masks = (lang_ids == lang_id for lang_id in range(len(self.languages)))
        totals = np.stack(
            [
                sum_per_text(np.bincount(word_ids[mask], gains[mask], n_words))
                for mask in lang_masks
            ],
            axis=1,
        )
        best_lang_ids = totals.argmax(axis=1)
        n_scored = sum_per_text(np.sign(match_weights))

        # Words are not independent observations, so scale the logits to grow with the square root of the word count.
        logits = (totals - totals.max(axis=1, keepdims=True)) / np.sqrt(
            np.maximum(n_scored, 1)
        )[:, None]
        n_recognised = np.minimum(
            sum_per_text(match_weights) / self.coverage[best_lang_ids], n_scored
        )
        has_letter = _has_letter(texts)
        scores = (
            has_letter
            * n_recognised
            / np.maximum(words.counts, 1)
            / np.exp(logits).sum(axis=1)
        )
        return (
            np.where(has_letter, np.array(self.languages)[best_lang_ids], UNDETERMINED),
            scores,
        )

    def accepts(self, texts: pa.Array, min_score: float) -> np.ndarray:
        """Return a mask of texts scoring at least ``min_score``. An empty model accepts any text with a letter."""
        return (
            self.predict(texts)[1] >= min_score
            if self.languages
            else _has_letter(texts)
        )

    def _score_words(self, words: pa.Array) -> tuple[np.ndarray, ...]:
        """Return parallel arrays of word ids, language ids and partial gains, plus a 0-1 match weight per word."""
        matches = []
        unscored = np.arange(len(words))
        match_weights = np.zeros(len(words))
        max_order = len(self.tables) - 1
        for order in (WORD_ORDER, *range(max_order, 0, -1)):
            table, (features, word_indices) = self.tables[order], _extract_features(
                words.take(unscored), order
            )
            starts, counts = table.find(features)
            n_known = np.bincount(word_indices[counts > 0], minlength=len(unscored))
            entries = ranges(starts, counts)
            entry_words = np.repeat(word_indices, counts)
            matches.append(
                (
                    unscored[entry_words],
                    table.languages[entries],
                    table.gains[entries] / n_known[entry_words],
                )
            )
            n_features = np.maximum(
                np.bincount(word_indices, minlength=len(unscored)), 1
            )
            match_weights[unscored] = (
                n_known / n_features * (1 if order == WORD_ORDER else order / max_order)
            )
            unscored = unscored[n_known == 0]
            if not len(unscored):
                break
        return *map(np.concatenate, zip(*matches)), match_weights


def train_language_model(
    labelled_df: DataFrame,
    longest_ngram: int = MAX_NGRAM_ORDER,
    sample_bytes: int = SAMPLE_BYTES,
) -> LanguageModel:
    """Fit word and n-gram frequencies on the (``lang``, ``text``) rows selected by ``sample_training_data``.

    If there are no labelled words, as in an empty table, the model has no languages.
    """
    return _fit(sample_training_data(labelled_df, sample_bytes), longest_ngram)


def sample_training_data(
    labelled_df: DataFrame, sample_bytes: int = SAMPLE_BYTES
) -> DataFrame:
    """Sample up to ``sample_bytes`` of distinct, untruncated (``lang``, ``text``) rows, stratified by language.

    Languages get equal quotas, and unused quota is redistributed. Rows with a null text or lang are dropped. The rest
    are hashed into buckets (``lot``), each about 4% more likely than the previous one, and buckets are selected in
    order while they fit the language's quota. A bucket that exceeds the quota on its own, e.g. because of many
    duplicates, is skipped. The sample is independent of row order.
    """
    texts = labelled_df.selectExpr(
        "string(lang) AS lang", "string(text) AS text"
    ).dropna()
    texts = texts.withColumn(
        "lot", expr("int(16 * log2(1D + shiftrightunsigned(xxhash64(text), 1)))")
    )
    buckets = stage(
        texts.groupBy("lang", "lot").agg(expr("sum(octet_length(text)) AS size")),
        "language-lots",
    )
    quota = _compute_language_quota(
        buckets.groupBy("lang").agg(F.sum("size").alias("size")), sample_bytes
    )
    buckets = buckets.where(f"size <= {quota}").selectExpr(
        "*", "sum(size) OVER (PARTITION BY lang ORDER BY lot) AS total"
    )
    sampled_buckets = stage_for_join(buckets.where(f"total <= {quota}"), "drawn-lots")
    return (
        texts.join(sampled_buckets, ["lang", "lot"], "left_semi")
        .select("lang", "text")
        .distinct()
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1 to each row, based only on its full ``text``.

    The score is the predicted language's probability among the model's languages, multiplied by the fraction of
    recognised words. Words that match only a few short n-grams are down-weighted, so unknown scripts and random
    letters do not score highly for whichever language happens to be closest.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Other texts get one of the model's languages, with ties broken by name, and score 0 if all letters are unknown.
    All rows, including duplicates, and all columns are preserved, except that existing ``lang_pred`` and ``score``
    columns are replaced. Empty input returns no rows.
    """
    spark = documents.sparkSession
    documents = documents.drop("lang_pred", "score")
    broadcast_model = spark.sparkContext.broadcast(model)
    predict_udf = make_batch_udf(
        spark,
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )
    predictions = documents.select(
        struct("*").alias("row"), predict_udf(expr("string(text)")).alias("prediction")
    )
    return predictions.select("row.*", inline(array("prediction")))


def drop_unidentified(
    documents: DataFrame,
    model: LanguageModel | None = None,
    min_score: float = MIN_SCORE,
    sample_bytes: int = SAMPLE_BYTES,
) -> DataFrame:
    """Filter to rows whose ``identify_languages`` score is at least ``min_score``, preserving all columns.

    If ``model`` is omitted, train on the documents' ``lang`` labels. Texts are split into two folds, with duplicates
    in the same fold, and scored out-of-fold to avoid data leakage.
    A model with no languages rejects only texts without letters.
    """
    spark = documents.sparkSession
    text = expr("string(text)")
    models = [model]
    if model is None:
        sample = stage(sample_training_data(documents, sample_bytes), "language-sample")
        models = [
            _fit(sample.where(_assign_fold(text, _FOLDS) != fold), MAX_NGRAM_ORDER)
            for fold in range(_FOLDS)
        ]
    filter_udf = make_batch_udf(
        spark,
        partial(
            _compute_accepted_mask, spark.sparkContext.broadcast(models), min_score
        ),
        "kept boolean",
    )
    return documents.where(
        filter_udf(
            struct(text.alias("text"), _assign_fold(text, len(models)).alias("fold"))
        ).kept
    )


def _compute_language_quota(language_sizes: DataFrame, budget_bytes: int) -> int:
    """Return the per-language byte quota for a budget, with each language using at most its own ``size``."""
    preceding = "OVER (ORDER BY size ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    quota_expr = f"({budget_bytes} - zeroifnull(sum(size) {preceding})) div (count(*) OVER () - count(*) {preceding})"
    return (
        language_sizes.select(expr(quota_expr).alias("share"))
        .agg(F.max("share"))
        .first()[0]
        or 0
    )


def _assign_fold(text: Column, n_folds: int) -> Column:
    return pmod(F.hash(text), lit(n_folds))


def _compute_accepted_mask(
    models: Broadcast, min_score: float, rows: pa.StructArray
) -> Sequence[np.ndarray]:
    texts, folds = rows.flatten()
    accepted = np.zeros(len(rows), bool)
    for fold, model in enumerate(models.value):
        if len(row_indices := np.flatnonzero(folds.to_numpy() == fold)):
            accepted[row_indices] = model.accepts(texts.take(row_indices), min_score)
    return [accepted]


def _has_letter(texts: pa.Array) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def _extract_features(words: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Return all features of the given order and their source word indices. Spaces mark word boundaries."""
    if order == WORD_ORDER:
        return words, np.arange(len(words))
    padded = (
        pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
        if order > 1
        else words
    )
    data, word_offsets = from_binary(padded, "u1")
    # In UTF-8, every byte except a continuation byte (10xxxxxx) starts a character.
    char_offsets = np.append(np.flatnonzero(data >> 6 != 0b10), len(data))
    word_starts = np.searchsorted(char_offsets, word_offsets)
    counts = np.maximum(np.diff(word_starts) - order + 1, 0)
    starts = ranges(word_starts[:-1], counts)
    lengths = char_offsets[starts + order] - char_offsets[starts]
    ngrams = to_binary(
        data[ranges(char_offsets[starts], lengths)], lengths_to_offsets(lengths)
    ).view(pa.string())
    return ngrams, np.repeat(np.arange(len(words)), counts)


def _fit(sample: DataFrame, longest_ngram: int) -> LanguageModel:
    schema = "lang string, order tinyint, feature bigint, n bigint"
    counts = map_partitions(sample, partial(_count_features, longest_ngram), schema)
    entries = (
        counts.groupBy("lang", "order", "feature")
        .agg(F.sum("n").cast("int").alias("n"))
        .toArrow()
    )
    labels = entries["lang"].unique().sort()
    lang_ids = pc.index_in(entries["lang"], labels).cast(pa.uint16()).to_numpy()
    orders, features, counts = (
        entries[name].to_numpy() for name in ("order", "feature", "n")
    )

    def compute_totals(rows: np.ndarray) -> np.ndarray:
        """Sum counts per language, adding 1 for unseen features to keep every frequency between 0 and 1."""
        return np.bincount(lang_ids[rows], counts[rows], len(labels)) + 1

    def build_table(order: int) -> FeatureTable:
        rows = np.flatnonzero(orders == order)
        rows = rows[features[rows].view(np.uint64).argsort()]
        hashes, n_entries = np.unique(
            features[rows].view(np.uint64), return_counts=True
        )
        frequencies = counts[rows] / compute_totals(rows)[lang_ids[rows]]
        gains = np.log(frequencies / (_UNSEEN_SHARE * frequencies.min(initial=1)))
        return FeatureTable(
            hashes,
            lengths_to_offsets(n_entries).astype(np.int32),
            lang_ids[rows],
            gains.astype(np.float32),
        )

    # Good-Turing estimate: unseen words have the same total probability as words seen exactly once.
    coverage = compute_totals((orders == WORD_ORDER) & (counts > 1)) / compute_totals(
        orders == WORD_ORDER
    )
    return LanguageModel(
        labels.to_pylist(),
        [build_table(order) for order in range(longest_ngram + 1)],
        coverage,
    )


def _count_features(longest_ngram: int, batches: Batches) -> Iterator[Columns]:
    """Yield feature counts per batch and language, extracting n-grams once per distinct word."""
    for batch in batches:
        for lang in batch["lang"].unique():
            words = split_words(
                batch["text"].filter(pc.equal(batch["lang"], lang)),
                NON_LETTER_PATTERN,
                cut_unspaced=True,
            )
            word_counts = np.bincount(words.codes)
            for order in range(longest_ngram + 1 if len(word_counts) else 0):
                features, word_indices = _extract_features(words.vocabulary, order)
                encoded = features.dictionary_encode()
                counts = np.bincount(
                    encoded.indices.to_numpy(), word_counts[word_indices]
                ).astype(np.int64)
                yield {
                    "lang": pa.repeat(lang, len(counts)),
                    "order": np.full(len(counts), order, np.int8),
                    "feature": hash_words(encoded.dictionary).view(np.int64),
                    "n": counts,
                }
