"""Builders for small test corpora, and reference implementations of the operators."""

import itertools
import random
import string
from collections.abc import Callable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from heliosweep.llm.buckets import TILE_MEMBERS
from heliosweep.llm.embedding_dedup import TILE_VECTORS
from heliosweep.llm.periodic_runs import TILE_WORDS
from heliosweep.llm.scratch import BROADCAST_KEYS
from heliosweep.llm.suffix_dedup import SHARD_BYTES
from heliosweep.runtime import SLICE_ROWS
from tests.support import InputTables

# These thresholds make small tables exercise the large-scale code paths.
LARGE_SCALE_CONF = {
    BROADCAST_KEYS.key: -1,
    TILE_MEMBERS.key: 4,
    TILE_VECTORS.key: 100,
    TILE_WORDS.key: 8,
    SHARD_BYTES.key: 1_500,
    SLICE_ROWS.key: 40,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "x",
    "1234 !?",
    "Ünïcode 日本語 😀 İ\x00\x1c ",
    "<|endoftext|> it's",
]
CONFLICTING_COLUMNS = (
    "node",
    "line",
    "data",
    "position",
    "positions",
    "spans",
    "count",
    "score",
    "ids",
    "others",
    "c0",
    "a.b",
)


def random_text(
    seed: int, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def mutate_text(text: str, seed: int, num_edits: int = 1) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_text(rng.random(), 1)
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns that collide with the operators' column names."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string")
    return df.selectExpr(
        "*", *(f"'further' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def read(tables: InputTables, name: str) -> list[dict]:
    return pq.read_table(f"{tables.folder}/{name}.parquet").to_pylist()


def sorted_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def label_connected_components(items: Sequence, has_edge: Callable) -> list[int]:
    """Label each item with the smallest index in its connected component, by testing all pairs."""
    labels = list(range(len(items)))
    for a, b in itertools.combinations(range(len(items)), 2):
        if labels[a] != labels[b] and has_edge(items[a], items[b]):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels
