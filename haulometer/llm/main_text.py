"""Extract the main text of web pages by voting on content paths per host.

Scoring a page in isolation is unreliable: its comments may be longer than its article. Since a host renders its pages
from a few templates, each page votes for the DOM path of its best container, and the winning paths drive extraction.
Voting also classifies ambiguous blocks within the content: one that repeats across most articles is boilerplate.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, lower, nullif, regexp_extract

from haulometer.functions.expressions import alias_columns
from haulometer.llm.html_names import ElementCategory
from haulometer.llm.html_tree import CONTAINERS, HEADINGS, Block, Outline, parse_outline
from haulometer.llm.keys import stage_for_join
from haulometer.llm.tasks import Columns, map_batches
from haulometer.operators.joins import lookup_join, union_by_name
from haulometer.sources.workspace import stage

# Minimum share of a host's votes that a path needs to win. This limits each host to ten winning paths.
MIN_VOTE_SHARE = 0.1

# An ambiguous block is boilerplate if it appears in at least this share and this number of the pages voting for a path.
MIN_REPEAT_SHARE = 0.5
MIN_REPEATS = 3

# Share of its child containers' text weight that a container inherits. A parent therefore outscores its best child
# only if it has about 50% more text.
_INHERITED_SHARE = 0.7
_LANDMARK_FACTOR = 2.0

# Score multiplier, applied once per boilerplate element among a container and its ancestors.
_BOILERPLATE_FACTOR = 0.5
_MIN_ARTICLE_CHARS = 200

_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\.)?([^/?#:\s]*)"


class Container(NamedTuple):
    """A candidate block for the main content. ``is_titled`` is true if it is the nearest container around an ``h1``.

    ``path`` is its page-local path id. ``suspicion`` counts the boilerplate elements among the block and its ancestors.
    ``is_story`` is true if it looks like an article regardless of that count.
    """

    block: Block
    path: int
    score: float
    is_titled: bool
    suspicion: int
    is_story: bool


class Paths:
    """Interns a page's DOM paths as integer ids, so that cost stays linear in nesting depth."""

    def __init__(self) -> None:
        self._numbers: dict[tuple[int | None, str], int] = {}

    def below(self, parent: int | None, step: str) -> int:
        return self._numbers.setdefault((parent, step), len(self._numbers))

    def number(self, path: str) -> int:
        path_id = None
        for step in path.split(">"):
            path_id = self.below(path_id, step)
        return path_id

    def spelt(self, path_id: int | None) -> str:
        edges, steps = list(self._numbers), []
        while path_id is not None:
            path_id, step = edges[path_id]
            steps.append(step)
        return ">".join(reversed(steps))


def extract_main_text(
    pages: DataFrame, min_vote_share: float = MIN_VOTE_SHARE
) -> DataFrame:
    """Extract the article from each row's full ``html``, returning ``page_id``, ``url``, ``text`` and its DOM ``path``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and comments are removed.
    Character references are decoded, and whitespace within and between blocks is collapsed to a single space.

    Each page uses the host's winning path that scores highest on it, with ties broken by vote count. A page with no
    matching path or no host falls back to its own best path. Null or empty html yields empty text. Every row gets one
    vote, including duplicates and rows with a null page_id. Other columns are ignored, and empty input returns no
    rows.
    """
    winners = stage_for_join(select_content_paths(pages, min_vote_share), "host-paths")
    pages = pages.select(
        expr("bigint(page_id) AS page_id"),
        expr("string(url) AS url"),
        *_host_and_html(),
    )
    schema = "page_id bigint, url string, text string, path string"
    return map_batches(pages.join(winners, "host", "left"), _extract_batch, schema)


def select_content_paths(
    pages: DataFrame, min_vote_share: float = MIN_VOTE_SHARE
) -> DataFrame:
    """Return each ``host`` and the ``paths`` with at least ``min_vote_share`` of its votes, by descending vote count.

    ``repeated`` holds the signatures of the ambiguous blocks classified as boilerplate for those paths.
    """
    schema = "host string, path string, article binary, blocks array<binary>"
    vote_counts = (
        map_batches(pages.select(*_host_and_html()), _compute_batch_votes, schema)
        .dropna(subset=["host", "path"])
        .withColumn("block", explode(expr("array_append(blocks, NULL)")))
        .groupBy("host", "path", "block")
        .agg(
            *alias_columns(
                count="count(*)",
                varies="min(xxhash64(article)) != max(xxhash64(article))",
            )
        )
    )
    vote_counts = stage(vote_counts, "path-votes")
    # Avoid a per-host window: a host with generated class names may have as many paths as pages.
    paths = vote_counts.where("block IS NULL").selectExpr(
        "host", "path", "count AS votes"
    )
    paths = lookup_join(
        paths,
        paths.groupBy("host").agg(F.sum("votes").alias("all_votes")),
        "host",
        "inner",
    )
    winners = stage(
        paths.where(col("votes") / col("all_votes") >= min_vote_share), "winning-paths"
    )
    # Require the articles to differ, since duplicate pages are not evidence of a template.
    repeated = (
        vote_counts.where(f"block IS NOT NULL AND varies AND count >= {MIN_REPEATS}")
        .join(winners, ["host", "path"])
        .where(f"count >= {MIN_REPEAT_SHARE} * votes")
    )
    ranked_sql = "sort_array(collect_list(struct(-votes, path)) FILTER (WHERE block IS NULL)).path"
    return (
        union_by_name([winners, repeated])
        .groupBy("host")
        .agg(*alias_columns(paths=ranked_sql, repeated="collect_set(block)"))
    )


def score_containers(page: Outline, paths: Paths) -> list[Container]:
    """Return the containers in document order, scored by non-boilerplate text length with a penalty for link text."""
    root = page.blocks[0]
    # Text is attributed to its owner: the nearest enclosing container, boilerplate element or link list.
    owners = {root: root}
    path_ids = {root: paths.below(None, root.step)}
    weights = defaultdict(float)
    boilerplate_depth = {root: 0}
    is_comment = {root: False}
    headings = defaultdict(set)
    for block in page.blocks:
        if block.parent in owners and not (
            block.is_furniture and block.look == ElementCategory.SEALED
        ):
            outer = owners[block] = owners[block.parent]
            if block.tag in CONTAINERS or block.is_furniture or block.is_link_list:
                owners[block], path_ids[block] = block, paths.below(
                    path_ids[outer], block.step
                )
                boilerplate_depth[block] = boilerplate_depth[outer] + block.is_furniture
                is_comment[block] = (
                    is_comment[outer]
                    or block.is_furniture
                    and block.look == ElementCategory.COMMENTS
                )
        if block in owners:
            weights[owners[block]] += block.chars - 2 * block.link_chars
            if block.tag in ("h1", "h2"):
                headings[owners[block]].add(block.tag)
    for block in reversed(path_ids):
        if block is not root and not block.is_furniture:
            weights[owners[block.parent]] += _INHERITED_SHARE * max(weights[block], 0)

    def score_block(block: Block) -> Container:
        score = (
            weights[block]
            * (_LANDMARK_FACTOR if block.is_landmark else 1)
            * _BOILERPLATE_FACTOR ** boilerplate_depth[block]
        )
        # An article needs a heading or enough text; a block marked as boilerplate needs both.
        n_signals = bool(headings[block]) + (weights[block] >= _MIN_ARTICLE_CHARS)
        is_article = (
            score > 0
            and not is_comment[block]
            and (block.is_landmark or n_signals > block.is_furniture)
        )
        is_titled = "h1" in headings[block] and block is not root
        return Container(
            block,
            path_ids[block],
            score,
            is_titled,
            boilerplate_depth[block],
            is_article,
        )

    return [
        score_block(block)
        for block in path_ids
        if block.tag in CONTAINERS or block is root
    ]


def _read(html: str) -> tuple[Outline, Paths, list[Container]]:
    """Parse and score a page. Boilerplate around an article that wins despite the penalty is treated as a wrapper."""
    page, paths = parse_outline(html), Paths()
    containers = score_containers(page, paths)
    best = max(
        (c for c in containers if c.is_story or not c.suspicion), key=lambda c: c.score
    )
    if best.suspicion and not any(
        c.block.tag == "article" and not c.suspicion for c in containers
    ):
        for wrapper in best.block.lineage():
            wrapper.is_furniture = False
        containers = score_containers(page, paths)
    return page, paths, containers


def _select_best_container(containers: Sequence[Container]) -> Container:
    """Select the best container, preferring a titled ``article`` or ``main``, and expand it to its enclosing article."""
    min_boilerplate_depth = min(c.suspicion for c in containers)
    containers = [c for c in containers if c.suspicion == min_boilerplate_depth]
    best = max(
        reversed(containers),
        key=lambda c: (c.is_titled and c.block.is_landmark, c.score),
    )
    articles = {
        c.block: c for c in containers if c.is_titled or c.block.tag == "article"
    }
    return next(
        (articles[block] for block in best.block.lineage() if block in articles), best
    )


def _host_and_html() -> tuple[Column, Column]:
    host = nullif(regexp_extract(lower(col("url").cast("string")), _HOST, 1), lit(""))
    return host.alias("host"), expr("coalesce(string(html), '') AS html")


def _block_signature(page: Outline, block: Block) -> bytes:
    """Hash a block's path step and text, ignoring whitespace and the digits that vary in counters and dates."""
    text = re.sub(r"[\d\s]+", "", "".join(page.parts[block.start : block.stop]))
    return blake2b(f"{block.step}>{text}".encode(), digest_size=8).digest()


def _compute_batch_votes(batch: pa.RecordBatch) -> Columns:
    paths, article_signatures, block_signatures = zip(
        *map(_compute_page_vote, batch["html"].to_pylist())
    )
    return {
        "host": batch["host"],
        "path": paths,
        "article": article_signatures,
        "blocks": block_signatures,
    }


def _compute_page_vote(html: str) -> tuple[str | None, bytes | None, list[bytes]]:
    """Return the path a page votes for, its article signature, and the signatures of the article's ambiguous blocks."""
    page, paths, containers = _read(html)
    best = _select_best_container(containers)
    signatures = list(
        {
            _block_signature(page, block)
            for block in page.within([best.block])
            if block.is_doubtful
        }
    )
    return (
        paths.spelt(best.path) if best.score > 0 else None,
        _block_signature(page, best.block) if signatures else None,
        signatures,
    )


def _extract_batch(batch: pa.RecordBatch) -> Columns:
    texts, paths = zip(
        *map(
            _extract_article,
            *(batch[name].to_pylist() for name in ("html", "paths", "repeated")),
        )
    )
    return {
        "page_id": batch["page_id"],
        "url": batch["url"],
        "text": texts,
        "path": paths,
    }


def _extract_article(
    html: str, winners: list[str] | None, repeated: list[bytes] | None
) -> tuple[str, str]:
    page, paths, containers = _read(html)
    fallback = _select_best_container(containers)
    candidates = (
        c
        for path_id in map(paths.number, winners or ())
        for c in containers
        if c.path == path_id
    )
    selected = max(candidates, key=lambda c: c.score, default=fallback)
    if (
        selected.score <= 0
        and fallback.is_story
        and (fallback.is_titled or fallback.block.is_landmark)
    ):
        selected = fallback

    matching = [c for c in containers if c.path == selected.path]
    # Containers with the same path form one article, except for unnamed elements, which only share a layout position.
    if selected.block.step in ("div", "td", "form"):
        matching = [_select_best_container(matching)]
    blocks = [c.block for c in matching]
    excluded = set(_find_unmarked_menus(page)) if blocks == page.blocks[:1] else set()
    if repeated:
        excluded.update(
            block
            for block in page.within(blocks)
            if block.is_doubtful and _block_signature(page, block) in repeated
        )
    return page.text(blocks, excluded), paths.spelt(selected.path)


def _find_unmarked_menus(page: Outline) -> Iterable[Block]:
    """Find link lists before the first paragraph or after the last, for pages with no article container."""
    boilerplate = [block for block in page.blocks if block.is_furniture]
    excluded = {*boilerplate, *page.within(boilerplate)}
    starts = [
        block.start
        for block in page.blocks
        if block.tag in {"p", *HEADINGS} and block not in excluded
    ] or [0]
    return (
        block
        for block in page.blocks
        if block.is_link_list and not starts[0] < block.start < starts[-1]
    )
