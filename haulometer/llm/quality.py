"""Document quality filters based on length, repetition and per-language tokenisation outliers.

No single threshold fits all languages, since a vocabulary needs more tokens for some than for others. Each language
and script therefore gets *bands* (accepted ranges) derived from the quartiles of its own documents. A document is
rejected if it is an outlier on one metric or borderline on several. Texts are read once and never shuffled.
"""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    percentile,
    struct,
)

from haulometer.functions.expressions import first_match, alias_columns
from haulometer.llm.fertility import (
    METRICS,
    Vocabulary,
    load_default_vocabularies,
    detect_dominant_scripts,
    measure_fertility,
)
from haulometer.llm.keys import FINGERPRINT_TYPE, fingerprint, stage_for_join
from haulometer.llm.tasks import Columns, map_batches
from haulometer.llm.text_counts import compute_text_counts, split_on_whitespace
from haulometer.sources.workspace import stage

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Minimum number of distinct texts required to fit bands for a language or script.
MIN_BAND_TEXTS = 20

# A band extends this many interquartile ranges beyond the quartiles, and at least the metric's minimum margin,
# so that a large group of near-duplicates cannot shrink it to zero width.
IQR_MULTIPLIER = 3
MIN_MARGINS = {"chars_per_token": 0.6, "fallback_share": 0.05, "token_entropy": 0.1}

# Metrics are noisier below this word count, so margins are scaled by sqrt(MIN_STABLE_WORDS / n_words).
MIN_STABLE_WORDS = 60

# Lower bound on the token entropy of prose in any language.
MIN_ENTROPY = 0.4

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_BASE_RULES = {
    "too_short": f"n_words < {MIN_WORDS}",
    "repetitive": f"100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words",
}
_BAND_RULES = {
    "byte_fallback": ("fallback_share", "high"),
    "fragmented": ("chars_per_token", "low"),
    "low_entropy": ("token_entropy", "low"),
    "long_tokens": ("chars_per_token", "high"),
}


def evaluate_quality(
    documents: DataFrame,
    vocabularies: Sequence[Vocabulary] | None = None,
    bands: DataFrame | None = None,
) -> DataFrame:
    """Return counts, metrics and a ``kept`` flag for each row (``doc_id``, ``text`` and optional ``lang``).

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
    characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier one, and ``n_repeat_words``
    the words in any repeated 8-gram. ``base_failed`` is set if a text has under 20 words or over 30% of them are
    repeated. Any other text is kept if it contains a letter and falls within ``bands``, which default to the result
    of ``fit_bands`` on these documents. Its outlier scores, each a fraction of the metric's margin, must also sum
    to at most 1. ``reason`` is the first rule that failed.

    Null or empty texts have no words, and long texts are not truncated. Rows with a null or rare lang fall back to
    their script's bands, or to ``MIN_ENTROPY`` alone if the script is also rare. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input returns no rows.
    """
    evaluated = _apply_quality_rules(measure_documents(documents, vocabularies), bands)
    return evaluated.select(
        "doc_id", *COUNTS, "base_failed", "kept", "reason", "script", *METRICS
    )


def drop_low_quality(
    documents: DataFrame,
    vocabularies: Sequence[Vocabulary] | None = None,
    bands: DataFrame | None = None,
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, preserving all columns."""
    rejected = _apply_quality_rules(
        measure_documents(documents, vocabularies), bands
    ).where("NOT kept")
    rejected = stage_for_join(
        rejected.select("fingerprint").distinct(), "rejected-texts"
    )
    keyed = documents.select(struct("*").alias("row"), _fingerprint(documents))
    return keyed.join(rejected, "fingerprint", "left_anti").select("row.*")


def measure_documents(
    documents: DataFrame, vocabularies: Sequence[Vocabulary] | None = None
) -> DataFrame:
    """Return a staged table of each document's ``lang``, ``script``, counts, metrics and ``base_failed`` flag."""
    broadcast_vocabs = documents.sparkSession.sparkContext.broadcast(
        vocabularies or load_default_vocabularies()
    )
    texts = documents.select(
        *alias_columns(
            doc_id="bigint(doc_id)",
            lang=_language(documents),
            text="coalesce(string(text), '')",
        ),
        _fingerprint(documents),
    )
    fields = [
        *(f"{name} bigint" for name in COUNTS),
        *(f"{name} double" for name in METRICS),
    ]
    schema = f"doc_id bigint, lang string, fingerprint {FINGERPRINT_TYPE}, script string, {', '.join(fields)}"
    metrics = stage(
        map_batches(texts, partial(_measure_batch, broadcast_vocabs), schema),
        "quality-measures",
    )
    return metrics.withColumn("base_failed", expr(" OR ".join(_BASE_RULES.values())))


def fit_bands(metrics: DataFrame) -> DataFrame:
    """Compute each metric's quartiles (``low``, ``high``) per ``script`` and ``lang``; a null lang is script-wide.

    Uses all ``measure_documents`` rows that pass the base rules, after deduplication. Metrics are rounded to
    three decimals, so that a group of any size has at most a few thousand distinct values.
    """
    texts = metrics.where("NOT base_failed AND script IS NOT NULL")
    texts = texts.select(
        "fingerprint",
        "script",
        "lang",
        *(F.round(name, 3).alias(name) for name in METRICS),
    )
    return (
        texts.distinct()
        .withColumn("lang", explode(expr("array_distinct(array(lang, NULL))")))
        .groupBy("script", "lang")
        .agg(
            *alias_columns(
                n_texts="count(*)",
                **{name: percentile(name, [0.25, 0.75]) for name in METRICS},
            )
        )
        .where(col("n_texts") >= MIN_BAND_TEXTS)
        .withColumns(
            {
                name: expr(f"struct({name}[0] AS low, {name}[1] AS high)")
                for name in METRICS
            }
        )
    )


def _apply_quality_rules(metrics: DataFrame, bands: DataFrame | None) -> DataFrame:
    bands = stage_for_join(
        fit_bands(metrics) if bands is None else bands, "quality-bands"
    )
    language_bands = bands.select("script", "lang", struct(*METRICS).alias("own"))
    script_bands = bands.where("lang IS NULL").select(
        "script", struct(*METRICS).alias("pooled")
    )
    scores = {
        reason: _outlier_score(metric, side)
        for reason, (metric, side) in _BAND_RULES.items()
    }
    rules = {
        **_BASE_RULES,
        "no_letters": "script IS NULL",
        **{reason: score > 1 for reason, score in scores.items()},
    }
    rules["low_entropy"] |= col("token_entropy") < MIN_ENTROPY
    rules["several_measures"] = sum(scores.values()) > 1
    return (
        metrics.join(language_bands, ["script", "lang"], "left")
        .join(script_bands, "script", "left")
        .withColumn("band", coalesce("own", "pooled"))
        .withColumn("reason", first_match(rules))
        .withColumn("kept", isnull("reason"))
    )


def _outlier_score(metric: str, side: str) -> Column:
    """Return the distance beyond the ``side`` quartile, scaled so that 1 is the band limit; 0 without a band."""
    value, band = col(metric), col("band")[metric]
    margin = greatest(IQR_MULTIPLIER * (band.high - band.low), lit(MIN_MARGINS[metric]))
    margin *= expr(
        f"sqrt({MIN_STABLE_WORDS} / least(greatest(n_words, 1), {MIN_STABLE_WORDS}))"
    )
    return greatest(
        (value - band.high if side == "high" else band.low - value) / margin, lit(0)
    )


def _language(documents: DataFrame) -> Column:
    return (col("lang") if "lang" in documents.columns else lit(None)).cast("string")


def _fingerprint(documents: DataFrame) -> Column:
    """Hash the language and text, the only fields that affect a document's quality result."""
    return fingerprint(
        struct(_language(documents), expr("coalesce(string(text), '')"))
    ).alias("fingerprint")


def _measure_batch(vocabularies: Broadcast, batch: pa.RecordBatch) -> Columns:
    words = split_on_whitespace(batch["text"])
    counts = compute_text_counts(batch["text"], words)
    return {
        **{name: batch[name] for name in ("doc_id", "lang", "fingerprint")},
        "script": detect_dominant_scripts(words),
        **counts,
        **measure_fertility(words, counts["word_chars"], vocabularies.value),
    }
