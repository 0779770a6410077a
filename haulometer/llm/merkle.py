"""Build a Merkle manifest for a corpus: one root that commits to every document, and an inclusion proof for each.

Each language has a tree over its documents, and a top-level tree combines their roots. At each level, ``lag`` and
``lead`` at fixed offsets fetch a node's siblings, and the parent hash is computed on the first child's row.
Each window partition holds about a thousand consecutive nodes and computes every level they span, so one shuffle
covers ten levels of a binary tree and a large language causes no skew. No Python runs on the executors.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    forall,
    isnotnull,
    lag,
    last,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    transform,
    when,
)

from haulometer.functions.expressions import first_match, alias_columns
from haulometer.llm.keys import stage_for_join
from haulometer.operators.joins import broadcast_if_small
from haulometer.operators.ranges import number_rows
from haulometer.sources.workspace import stage, stage_with_aggregate

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 2

# Maximum nodes per window partition, unless a single sibling group is larger.
BLOCK_NODES = 1024

_MANIFEST_COLUMNS = ("doc_id", "lang", "position", "leaf", "subroot", "root", "proof")
_DIGESTS = r"\A(?:[0-9a-f]{64})*+\z"
_EMPTY_PROOF = "CAST(array() AS array<struct<before: string, after: string>>)"


def leaf_hash(columns: Sequence[Column | str] = LEAF_COLUMNS) -> Column:
    """Return the SHA-256 of the columns, each encoded as ``<UTF-8 byte length>:<text>``, or ``-`` if null."""
    texts = (
        (col(column) if isinstance(column, str) else column).cast("string")
        for column in columns
    )
    fields = (
        coalesce(concat(octet_length(text), lit(":"), text), lit("-")) for text in texts
    )
    return sha2(concat(*fields), 256)


def build_manifest(
    documents: DataFrame, arity: int = ARITY, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``lang``, ``position``, ``leaf``, ``subroot``, ``root`` and ``proof``.

    Leaves are positioned by ascending doc_id within each language. Each group of ``arity`` nodes is replaced by the
    hash of their hex digests until only the subroot remains; the last group may be as small as one node. Subroots are
    sorted bytewise by language and combined into the root in the same way. A proof lists the siblings ``before`` and
    ``after`` the node at each level.

    Null languages and ids sort first, ties on id are broken by leaf hash, and each duplicate row gets its own leaf.
    Texts are hashed in full, and null is distinct from empty. Other columns are ignored unless listed in ``keep``.
    Empty input has no root and returns no rows.
    """
    if arity < 2:
        raise ValueError(f"a tree needs an arity of 2 or more, not {arity}")
    # The struct makes the language join null-safe. The serial lets range partitioning split many identical rows.
    leaves = documents.select(
        *alias_columns(
            row=struct("doc_id", *keep),
            doc_id="doc_id",
            shard="struct(string(lang) AS lang)",
        ),
        *alias_columns(leaf=leaf_hash(), serial=monotonically_increasing_id()),
    )
    leaves = stage(leaves, "leaves")
    shards = number_rows(
        stage(leaves.groupBy("shard").agg(*alias_columns(width="count(*)")), "widths"),
        [],
        ["shard"],
        "tree",
    )
    shards, (n_trees, max_width) = stage_with_aggregate(
        shards, "trees", "array(count(*), zeroifnull(max(width)))"
    )
    ranked = number_rows(
        leaves, ["shard"], ["doc_id", "leaf", "serial"], "position"
    ).drop("doc_id", "serial")
    ranked = stage(ranked.join(broadcast_if_small(shards), "shard"), "placed-leaves")

    lower_tiers, subroots = _build_tiers(
        ranked.withColumn("node", col("leaf")), max_width, arity
    )
    upper_leaves = subroots.selectExpr(
        "0L AS tree",
        "tree AS position",
        f"{n_trees}L AS width",
        "node",
        "node AS subroot",
    )
    upper_tiers, root = _build_tiers(upper_leaves, n_trees, arity)
    proofs = _propagate_proofs(
        upper_tiers,
        root.selectExpr("*", "node AS root", f"{_EMPTY_PROOF} AS proof"),
        ["root"],
    )
    if lower_tiers:
        proofs = proofs.selectExpr(
            "position AS tree", "0L AS position", "subroot", "root", "proof"
        )
        proofs = _propagate_proofs(lower_tiers, proofs, ["subroot", "root"])
    else:
        proofs = ranked.join(
            proofs.selectExpr("position AS tree", "subroot", "root", "proof"), "tree"
        )
    return proofs.select("row.*", "shard.lang", *_MANIFEST_COLUMNS[2:]).select(
        *_MANIFEST_COLUMNS, *keep
    )


def compute_root_from_proof(
    leaf: Column | str, proof: Column | str = "proof"
) -> Column:
    """Recompute the Merkle root from a leaf hash and its inclusion proof."""
    leaf_col = col(leaf) if isinstance(leaf, str) else leaf
    return aggregate(
        proof,
        leaf_col,
        lambda node, step: sha2(concat(step.before, node, step.after), 256),
    )


def proof_digest(proof: Column | str = "proof") -> Column:
    """Return the SHA-256 of a proof's sibling hashes, concatenated level by level from left to right."""
    return sha2(
        array_join(transform(proof, lambda step: concat(step.before, step.after)), ""),
        256,
    )


def verify_documents(documents: DataFrame, manifest: DataFrame, root: str) -> DataFrame:
    """Verify a corpus against its manifest and a trusted ``root``, returning ``doc_id`` and ``status``.

    A document is ``verified`` if its leaf hash and proof reproduce the root, and ``changed`` otherwise. It is
    ``missing`` if it appears only in the manifest, and ``unlisted`` if it appears only in the corpus. Rows with the
    same id, including null, are matched in leaf hash order. A document removed from both inputs produces no row;
    rebuild the manifest and compare roots to detect that case.
    """

    def with_join_key(df: DataFrame) -> DataFrame:
        return number_rows(df, ["doc_id"], ["leaf", "position"], "copy").withColumn(
            "key", struct("doc_id", "copy")
        )

    leaves = documents.select(
        "doc_id",
        *alias_columns(leaf=leaf_hash(), position=monotonically_increasing_id()),
    )
    actual = with_join_key(stage(leaves, "shown-leaves")).select("key", "leaf")
    expected = with_join_key(
        manifest.select("doc_id", "leaf", "position", "proof")
    ).select("key", "proof")
    # Siblings must be hex digests, or a real document containing a forged leaf hash could pass as that leaf's parent.
    is_well_formed = forall(
        "proof", lambda step: step.before.rlike(_DIGESTS) & step.after.rlike(_DIGESTS)
    )
    is_verified = is_well_formed & (compute_root_from_proof("leaf") == root)
    conditions = {
        "missing": "leaf IS NULL",
        "unlisted": "proof IS NULL",
        "verified": is_verified,
    }
    return actual.join(expected, "key", "full").select(
        "key.doc_id", first_match(conditions, "changed").alias("status")
    )


def _build_tiers(
    nodes: DataFrame, max_width: int, arity: int
) -> tuple[list[DataFrame], DataFrame]:
    """Hash rows of (``tree``, ``position``, tree ``width``, ``node``) bottom-up until each tree is reduced to its root.

    Returns the intermediate tiers and the roots. Each tier row has its ``block`` and its proof ``steps`` in that block.
    """
    tiers = []
    while max_width > 1:
        levels = 1
        while arity**levels < max_width and arity ** (levels + 1) <= BLOCK_NODES:
            levels += 1
        block_size = arity**levels
        tiers.append(
            _hash_levels(
                nodes.withColumn("block", expr(f"position div {block_size}")),
                levels,
                arity,
            )
        )
        roots = tiers[-1].where("node IS NOT NULL")
        nodes = stage(
            roots.selectExpr(
                "tree",
                "block AS position",
                f"{_level_width_sql(block_size)} AS width",
                "node",
            ),
            "tree-tier",
        )
        max_width = -(-max_width // block_size)
    return tiers, nodes


def _hash_levels(df: DataFrame, levels: int, arity: int) -> DataFrame:
    """Hash ``levels`` tree levels per block. Each node is stored on its first descendant's row; other rows get null."""
    window = Window.partitionBy("tree", "block").orderBy("position")
    df = df.repartition("tree", "block")
    for level in range(levels):
        span, step_col = arity**level, f"step_{level}"
        index = expr(f"position div {span}")
        width = expr(_level_width_sql(span))
        child_index = index % arity
        group_size = least(lit(arity), width - (index - child_index))
        before = (
            when(child_index >= n, lag("node", n * span).over(window))
            for n in reversed(range(1, arity))
        )
        after = (
            when(child_index + n < group_size, lead("node", n * span).over(window))
            for n in range(1, arity)
        )
        siblings = struct(
            concat_ws("", *before).alias("before"), concat_ws("", *after).alias("after")
        )
        parent = when(width == 1, col("node")).when(
            child_index == 0, sha2(concat("node", f"{step_col}.after"), 256)
        )
        df = df.withColumn(
            step_col, when(isnotnull("node") & (width > 1), siblings)
        ).withColumn("node", parent)

    step_cols = [f"step_{level}" for level in range(levels)]
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ancestor_steps = array(
        *(
            last(step_col, ignorenulls=True).over(running_window)
            for step_col in step_cols
        )
    )
    return (
        df.withColumn("steps", ancestor_steps)
        .withColumn("steps", array_compact("steps"))
        .drop(*step_cols)
    )


def _propagate_proofs(
    tiers: Sequence[DataFrame], proofs: DataFrame, shared: Sequence[str]
) -> DataFrame:
    """Build each lowest-tier row's ``proof`` top-down, propagating the ``shared`` columns from the root ``proofs``."""
    for tier in reversed(tiers):
        block_proofs = stage_for_join(
            proofs.selectExpr("tree", "position AS block", "proof", *shared),
            "block-proofs",
        )
        proofs = tier.join(block_proofs, ["tree", "block"]).withColumn(
            "proof", concat("steps", "proof")
        )
    return proofs


def _level_width_sql(span: int) -> str:
    """Return SQL for a tree's node count at the level where each node covers ``span`` rows."""
    return f"(width - 1) div {span} + 1"
