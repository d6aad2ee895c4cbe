"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
import string
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    *(
        "doc",
        "key",
        "row",
        "node",
        "first",
        "lines",
        "line",
        "words",
        "word",
        "found",
        "scan",
        "score",
        "toxic",
    ),
    *(
        "ids",
        "rank",
        "queue",
        "start",
        "spans",
        "count",
        "bucket",
        "host",
        "path",
        "block",
        "all",
        "n_tokens",
        "a.b",
    ),
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n ",
    "x",
    "É🏡 \u00a0\u2003中文\x00 e\u0301",
    "\n\n---\n",
    "w" * 5000,
)


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate ``count`` random words of three to nine lowercase letters."""
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        for _ in range(count)
    ]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random deletions, insertions or substitutions."""
    words = list(words)
    for _ in range(num_edits):
        pos, (num_removed, num_added) = rng.randrange(len(words)), rng.choice(
            [(1, 0), (0, 1), (1, 1)]
        )
        words[pos : pos + num_removed] = random_words(rng, num_added)
    return words


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and the clashing columns, with at most three partitions."""
    return with_clashing_columns(table(spark, rows, "doc_id bigint, text string"))


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows`` with at most three partitions."""
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def edit_distance(left: Sequence, right: Sequence) -> int:
    """Compute the Levenshtein distance by dynamic programming, without pruning."""
    prev_row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        row = [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
        prev_row = row
    return prev_row[-1]


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}
