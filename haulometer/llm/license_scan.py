"""Licence detection for every file in a directory tree, using only built-in Spark functions.

Legal passages are matched to templates by cosine similarity of sparse TF-IDF vectors of word unigrams and bigrams.
A file that declares no licence inherits one from the nearest ancestor directory with a licence file.
"""

import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_position,
    array_size,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    from_json,
    greatest,
    inline,
    lit,
    log,
    lower,
    max_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from haulometer.llm.expressions import let
from haulometer.llm.keys import fingerprint, stage_for_join
from haulometer.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from haulometer.session import get_shuffle_partitions
from haulometer.sources.workspace import stage

MIN_COSINE = 0.5

# SPDX's term for a licence that could not be determined.
UNRECOGNISED_LICENSE = "NOASSERTION"

LICENSE_FILE = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][\w-]+(\.\d+)?)?(\.(txt|md|rst|lesser))?$"
)

# Matched against lowercased text to find legal passages. The enclosing sentence, paragraph and block are scored.
_LEGAL_KEYWORDS = (
    *(
        "licens",
        "licenc",
        "copyright",
        "rights reserved",
        "released under",
        "public domain",
    ),
    *("permission", "warrant", "redistribut"),
)
_LEGAL_KEYWORD_PATTERN = "|".join(_LEGAL_KEYWORDS).replace(
    " ", r"\W+(?:(?:rem|dnl)\W+)?"
)

# A block is a comment or the text between two comments. Consecutive single-line comments form one block.
_COMMENT_PREFIX = r"\h*+(?:[#;%!]|//|--|(?:REM|dnl)\b)"
_COMMENT_BOUNDARY = rf"(?md)^(?:(?={_COMMENT_PREFIX}).*+\n(?!{_COMMENT_PREFIX})|(?!{_COMMENT_PREFIX}).*+\n(?={_COMMENT_PREFIX}))"
_LINE_END = r"\*/\h*+\R\h*+/\*|-->\h*+\R\h*+<!--|\r\n?"
_BLOCK_END = r"""\f|/\*|\*/|<!--|-->|"{3}|'{3}"""
_LINE_PREFIX = r"(?md)^[^\p{L}\d\n]*+(?:(?:REM|dnl)\b[^\p{L}\d\n]*+)?"
_PARAGRAPH_END = r"\n\s*\n"
_SENTENCE_END = r"(?<=\.)(?<!\b[vV]\.)(?:\h*+\n|\s[^\p{L}\d.]*+(?=\p{Lu}))"

# Version numbers in a text: those with a version prefix or in x.y form, falling back to standalone digits.
_STATED_VERSION = (
    r"(?i)(?:(?:\bversion|\bv|gplv)\W*|(?<![\d.])(?=\d\.\d\b))(\d+(?:\.\d+)?)"
)
_LONE_DIGIT = r"\b(\d)\b"
# The version in a licence id. CC0 is excluded because it has only one version, which notices need not state.
_VERSION_OF_ID = r"^(?!CC0).*-(\d+\.\d+)$"

# Lower ranks take priority. "All rights reserved" ranks last because it often accompanies the actual licence.
# Versioned licence matches with no stated version rank second, since another passage may specify it.
_RANK = f"CASE WHEN license = '{RIGHTS_RESERVED}' THEN 2 WHEN version > 0 AND size(stated) = 0 THEN 1 ELSE 0 END"
_MATCH_STRUCT = "struct(rank, -cosine AS distance, license, cosine)"
_NO_MATCH_STRUCT = f"struct(3 AS rank, 0D AS distance, '{UNRECOGNISED_LICENSE}' AS license, double(NULL) AS cosine)"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Detect the ``license`` of each (``doc_id``, ``path``, ``text``) row using (licence, text) ``templates``.

    Also returns the match's ``cosine``, its ``origin`` (``header``, ``license_file`` or ``inherited``) and the
    ``license_path`` of the declaring file; all four are null if no licence is found. Headers may appear anywhere
    in the text, wrapped at any width. An unmatched licence file yields ``NOASSERTION`` and overrides those in
    ancestor directories. The closest match wins, with ties broken by name, but a sentence takes precedence over its
    individual lines. A text that does not state the version of its closest template also yields ``NOASSERTION``.

    Null or empty text declares no licence, and files without a path are excluded from inheritance. Duplicate rows
    and null ids are preserved. Other columns are ignored, and empty input returns no rows.
    """
    files = stage(_with_passages(files), "legal-passages")
    notice_matches = _classify_notices(files, templates, min_cosine)
    files = files.drop("passages").join(
        stage_for_join(notice_matches, "license-matches"), "notice", "left"
    )
    files = files.withColumn(
        "own", expr(f"if(own IS NULL AND is_license_file, {_NO_MATCH_STRUCT}, own)")
    )

    files = files.join(
        stage_for_join(_find_nearest_licenses(files), "directory-licenses"),
        "directory",
        "left",
    )
    return files.selectExpr(
        "doc_id",
        "path",
        "coalesce(own, nearest.own).license AS license",
        "coalesce(own, nearest.own).cosine AS cosine",
        """CASE WHEN is_license_file THEN 'license_file' WHEN own IS NOT NULL THEN 'header'
                WHEN nearest IS NOT NULL THEN 'inherited' END AS origin""",
        "if(own IS NULL, nearest.path, path) AS license_path",
    )


def match_templates(
    passages: DataFrame, templates: Sequence[tuple[str, str]], min_cosine: float = 0.0
) -> DataFrame:
    """Score distinct (``notice``, ``passage``) rows against each template, returning its ``license`` and ``cosine``.

    Only similarities above 0 and at least ``min_cosine`` are returned.
    """
    # The templates already fit in driver memory, so they are small enough to broadcast.
    postings = broadcast(
        stage(_template_postings(passages.sparkSession, templates), "license-terms")
    )
    doc_frequencies = postings.select(
        "term", array_size("postings").alias("n_templates")
    )
    terms = _term_frequencies(
        passages.withColumn("id", xxhash64("passage")), "passage", "notice", "id"
    )
    vectors = (
        terms.join(doc_frequencies, "term", "left")
        .withColumn("weight", col("tf") * _idf(zeroifnull("n_templates"), templates))
        .groupBy("notice", "id")
        .agg(
            expr("sqrt(sum(weight * weight)) AS norm"),
            expr(
                "sqrt(sum(weight * weight) FILTER (WHERE n_templates > 0)) AS known_norm"
            ),
            expr(
                "collect_list(struct(term, weight)) FILTER (WHERE n_templates > 0) AS known"
            ),
        )
    )
    # known_norm / norm is an upper bound on cosine similarity, so it prunes most prose before the join.
    return (
        vectors.where(F.round(col("known_norm") / col("norm"), 9) >= min_cosine)
        .select("notice", "id", "norm", inline("known"))
        .join(postings, "term")
        .select("notice", "id", expr("weight / norm AS weight"), inline("postings"))
        .groupBy("notice", "id", "template", "license")
        .agg(F.round(F.sum(col("weight") * col("template_weight")), 9).alias("cosine"))
        .where(col("cosine") >= min_cosine)
        .drop("id", "template")
    )


def _classify_notices(
    files: DataFrame, templates: Sequence[tuple[str, str]], min_cosine: float
) -> DataFrame:
    """Return the best match (``own``) for each matched ``notice``, deduplicating passages before scoring.

    The matching variant with the most lines determines a passage's licence. A fragment can be closer to another
    template simply because it omits the words that distinguish the two.
    """
    variants = (
        files.where("notice IS NOT NULL")
        .select("notice", posexplode("passages").alias("source", "readings"))
        .select("notice", "source", explode("readings").alias("passage"))
    )
    best_matches = stage_for_join(
        _find_closest_templates(
            variants.select("passage").distinct(), templates, min_cosine
        ),
        "wordings",
    )
    sort_key = expr(
        f"struct(license = '{RIGHTS_RESERVED}', -n_lines, -cosine, license)"
    )
    return (
        variants.select("notice", "source", fingerprint("passage").alias("wording"))
        .join(best_matches, "wording")
        .groupBy("notice", "source", "license", "rank")
        .agg(F.min(sort_key).alias("preference"), F.max("cosine").alias("cosine"))
        .groupBy("notice", "source")
        .agg(expr(f"min_by({_MATCH_STRUCT}, preference) AS own"))
        .groupBy("notice")
        .agg(F.min("own").alias("own"))
    )


def _find_closest_templates(
    passages: DataFrame, templates: Sequence[tuple[str, str]], min_cosine: float
) -> DataFrame:
    """Return the closest template's ``license`` per matched ``wording``, or ``NOASSERTION`` on a version mismatch."""
    versions, digits = (
        regexp_extract_all("passage", lit(pattern))
        for pattern in (_STATED_VERSION, _LONE_DIGIT)
    )
    metadata = struct(
        fingerprint("passage").alias("wording"),
        size(split("passage", "\n")).alias("n_lines"),
        when(size(versions) > 0, versions)
        .otherwise(digits)
        .cast("array<double>")
        .alias("stated"),
    )
    matches = match_templates(
        passages.select(metadata.alias("notice"), "passage"), templates, min_cosine
    )
    return (
        matches.withColumn(
            "version", regexp_extract("license", _VERSION_OF_ID, 1).try_cast("double")
        )
        .withColumn(
            "agrees", expr("version IS NULL OR array_contains(notice.stated, version)")
        )
        .groupBy("notice")
        .agg(
            expr(
                "min(struct(-cosine, NOT agrees, license, cosine, version, agrees)) AS best"
            )
        )
        .select("notice.*", "best.*")
        .selectExpr(
            "wording",
            "n_lines",
            "cosine",
            f"{_RANK} AS rank",
            f"if(agrees, license, '{UNRECOGNISED_LICENSE}') AS license",
        )
    )


def _with_passages(files: DataFrame) -> DataFrame:
    """Extract each file's ``directory``, its legal ``passages`` and their fingerprint (``notice``).

    Passages are the blocks, paragraphs and sentences with a legal keyword, plus those sentences concatenated. Licence
    files also add all remaining paragraphs and the full text. Each is an array of variants; only sentences have several.
    """
    files = files.selectExpr("doc_id", "string(path) AS path", "string(text) AS text")
    files = files.withColumn(
        "steps", expr("filter(split(path, '/'), step -> step NOT IN ('', '.'))")
    )
    files = files.withColumn(
        "is_license_file",
        try_element_at("steps", lit(-1)).rlike(LICENSE_FILE).eqNullSafe(True),
    )

    text = col("text")
    empty_array = array().cast("array<string>")
    delimited_text = regexp_replace(
        regexp_replace(text, _LINE_END, "\n"), _COMMENT_BOUNDARY, "$0\f"
    )
    blocks = transform(
        _extract_legal_parts(array(delimited_text), _BLOCK_END),
        lambda block: regexp_replace(block, _LINE_PREFIX, ""),
    )
    files = files.withColumn("blocks", when(_has_legal_keyword(text), blocks))
    files = files.withColumn(
        "paragraphs", _extract_legal_parts(col("blocks"), _PARAGRAPH_END)
    )
    files = files.withColumn(
        "sentences",
        coalesce(_extract_legal_parts(col("paragraphs"), _SENTENCE_END), empty_array),
    )

    header_parts = concat("blocks", "paragraphs", array(array_join("sentences", " ")))
    file_parts = when(
        col("is_license_file"), array_append(split(text, _PARAGRAPH_END), text)
    )
    longer_parts = array_except(
        concat(coalesce(header_parts, empty_array), coalesce(file_parts, empty_array)),
        "sentences",
    )
    files = files.withColumn(
        "passages",
        concat(
            transform("sentences", _sentence_variants),
            transform(longer_parts, lambda part: array(part)),
        ),
    )
    return files.select(
        *("doc_id", "path", "is_license_file", "passages"),
        expr(
            "array_join(slice(steps, 1, greatest(size(steps) - 1, 0)), '/') AS directory"
        ),
        when(size("passages") > 0, fingerprint("passages")).alias("notice"),
    )


def _has_legal_keyword(text: Column) -> Column:
    return lower(text).rlike(_LEGAL_KEYWORD_PATTERN)


def _extract_legal_parts(texts: Column, split_pattern: str) -> Column:
    return flatten(
        transform(
            texts, lambda text: F.filter(split(text, split_pattern), _has_legal_keyword)
        )
    )


def _sentence_variants(sentence: Column) -> Column:
    """Return the full sentence, variants without leading and/or trailing non-keyword lines, and each keyword line.

    Line breaks are ambiguous: they may wrap a sentence or separate a notice from unrelated lines with no full stop.
    """

    def build_variants(lines: Column, keyword_mask: Column) -> Column:
        first = array_position(keyword_mask, True).cast("int")
        last = size(lines) + 1 - array_position(reverse(keyword_mask), True).cast("int")
        bounds = [
            (start, stop)
            for start in (lit(1), greatest(first, lit(1)))
            for stop in (last, size(lines))
        ]
        spans = [
            array_join(F.slice(lines, start, stop - start + 1), "\n")
            for start, stop in bounds
        ]
        return array_union(array(*spans), F.filter(lines, lambda _, i: keyword_mask[i]))

    return let(
        split(sentence, "\n"),
        lambda lines: let(
            transform(lines, _has_legal_keyword), partial(build_variants, lines)
        ),
    )


def _term_frequencies(df: DataFrame, text: str, *keys: str) -> DataFrame:
    """Compute sublinear ``tf`` for unigrams and bigrams. "Licence v2.0" yields the same tokens as "license 2"."""
    normalised = regexp_replace(
        replace(lower(text), lit("licenc"), lit("licens")), r"v(?=\d)|(?<=\d)\.0\b", " "
    )
    words = regexp_extract_all(normalised, lit(r"\p{L}+|\d+(\.\d+)?"), 0)

    def append_bigrams(words: Column) -> Column:
        return concat(
            words,
            transform(
                F.slice(words, 2, size(words)),
                lambda word, i: concat_ws(" ", words[i], word),
            ),
        )

    # Everything up to the cosine is computed per text, so this is the only shuffle. Set the partition count
    # explicitly, since Spark would size partitions by the input texts rather than the much larger exploded output.
    repartitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    terms = repartitioned_df.select(
        *keys, explode(let(words, append_bigrams)).alias("term")
    )
    return terms.groupBy(*keys, "term").agg((1 + log(count("*"))).alias("tf"))


def _idf(n_templates_with_term: Column, templates: Sequence[tuple[str, str]]) -> Column:
    """Compute smoothed IDF over the templates only, which distinguishes licences and keeps file scores independent."""
    return 1 + log((1 + len(templates)) / (1 + n_templates_with_term))


def _template_postings(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index from each ``term`` to the templates containing it and its normalised TF-IDF weights."""
    template_array = from_json(lit(json.dumps(list(templates))), "array<array<string>>")
    templates_df = spark.range(1, numPartitions=1).select(posexplode(template_array))
    templates_df = templates_df.selectExpr(
        "pos AS template", "col[0] AS license", "col[1] AS wording"
    )
    terms = _term_frequencies(templates_df, "wording", "template", "license")
    terms = terms.withColumn(
        "weight",
        col("tf") * _idf(count("*").over(Window.partitionBy("term")), templates),
    )
    terms = terms.withColumn(
        "norm", expr("sqrt(sum(weight * weight) OVER (PARTITION BY template, license))")
    )
    posting = struct("template", "license", expr("weight / norm AS template_weight"))
    return terms.groupBy("term").agg(collect_list(posting).alias("postings"))


def _find_nearest_licenses(files: DataFrame) -> DataFrame:
    """Return the match and path of the ``nearest`` licence file in or above each ``directory`` containing files."""
    directory_licenses = files.where("is_license_file").groupBy(
        col("directory").alias("ancestor")
    )
    directory_licenses = directory_licenses.agg(
        F.min(struct("own", "path")).alias("stated")
    )
    ancestors = "transform(sequence(0, size(split(directory, '/'))), depth -> substring_index(directory, '/', depth))"
    return (
        files.select("directory")
        .dropna()
        .distinct()
        .selectExpr("directory", f"posexplode({ancestors}) AS (depth, ancestor)")
        .join(stage_for_join(directory_licenses, "license-files"), "ancestor")
        .groupBy("directory")
        .agg(max_by("stated", "depth").alias("nearest"))
    )
