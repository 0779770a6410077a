"""Synthetic data generators and shared reference implementations for the corpus tests."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "id row node fingerprint bucket count length size weight start key rank token word host item".split()


def prose(seed: object, n_words: int, letters: str = "abcdefghijklmnoprstu") -> str:
    """Generate deterministic text from random words. Short words tend to repeat."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(n_words)
    )


def speech(
    seed: object, n_words: int, syllables: str = "ka lo mi nu pe ra si to va wen"
) -> str:
    """Generate text in a synthetic language whose words are built from a small set of syllables."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], tag: object = "x") -> str:
    """Replace the words at the given positions with placeholder tokens."""
    words = text.split()
    for position in positions:
        words[position] = f"zz{tag}q{position}"
    return " ".join(words)


def table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to expose column name collisions in operators."""
    df = spark.createDataFrame(rows, schema).repartition(3)
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def make_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    return table(
        spark, list(zip(ids or range(len(texts)), texts)), "doc_id bigint, text string"
    )


def make_string_array(*texts: str | None) -> pa.Array:
    return pa.array(texts, pa.string())


def sort_rows_null_safe(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return rows as tuples, sorted by ``repr`` so that rows containing nulls can be compared."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def connected_components(adjacency: Sequence[Sequence[int]]) -> list[tuple]:
    """Return (ID, degree, root ID, is root) for each node, where the root is the lowest ID in its component."""
    roots = {}
    for root in range(len(adjacency)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += adjacency[node]
    return [
        (node, len(neighbours), roots[node], roots[node] == node)
        for node, neighbours in enumerate(adjacency)
    ]


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(
        keyword in plan for keyword in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )
