"""Small test corpora and reference implementations of shared steps. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from holdfast.sources.scratch import create_small_dataframe

SYLLABLES = ("ka", "lo", "mi", "ren", "tus", "ve", "or")

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "a",
    "Two words",
    "  Spaces   around  and\tbetween \n",
    "No break em　wide   \u0085x  ",
    "ÉCOLE école İstanbul ß ẞ Σίσυφος",
    "漢字かな交じり文 한국어 🧭🧭 é ﬁ ①",
    "nul\x00byte \x1c \x7f",
    "it's we'll 'd 12345 67,8!!! ?",
    "<|endoftext|> a<|endoftext|>b <s> </s> <unk> <0x41>",
    " " * 70 + "indented",
]

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "bin copies count digest document draw file fingerprint guess ids kept key priority rank row"
    " rows score size stand_in start target weight words _metadata _cell"
).split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame with ``doc_id`` and ``text`` columns."""
    return table(spark, rows, "doc_id long, text string")


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return create_small_dataframe(spark, list(rows), schema).repartition(3)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"own {name}") for name in COLLIDING_COLUMN_NAMES})


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, num_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate random text with no long repeated word sequences."""
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def run_sql(query: str, directory: str, table_name: str) -> list[tuple]:
    """Run a DuckDB query against one Parquet table and return the sorted rows."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM read_parquet('{directory}/{table_name}.parquet')"
        )
        return sorted(connection.sql(query).fetchall())
