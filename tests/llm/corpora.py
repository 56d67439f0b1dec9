"""Small synthetic corpora for tests."""

import random
from collections.abc import Hashable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row count digest shard slot size weight copies score words data node _salt".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "É é ß 😀 漢字",
    "a\x00b\n\nc",
    None,
    "",
]


def random_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply random word substitutions, insertions and deletions to the text."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[random_text(rng, 1)], [random_text(rng, 1), words[index]], []]
        )
    return " ".join(words)


def assign_random_ids(
    texts: Sequence[str | None], seed: int = 0
) -> dict[int, str | None]:
    """Key the texts by random IDs that are sparse, unordered and sometimes negative."""
    return dict(
        zip(random.Random(seed).sample(range(-(2**40), 2**40), len(texts)), texts)
    )


def create_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    return create_df(spark, "doc_id long, text string", list(texts.items()))


def create_edge_case_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    """The same documents, with repeated rows and ids, a row without an id, and clashing columns."""
    rows = list(texts.items())
    rows += [*rows[:3], (rows[0][0], None), (None, rows[0][1])]
    docs = create_df(spark, "doc_id long, text string", rows)
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
