"""Utilities for reading, sampling and filtering corpus tables."""

import os
import pickle
from pathlib import Path

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from holdfast.sources.scratch import materialize
from holdfast.sources.tables import table_path

MAX_BROADCAST_ROWS = 500_000


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a directory."""
    return spark.read.parquet(table_path(directory, name))


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return str(Path(directory) / name)


def uniform(seed: int, *columns: Column | str) -> Column:
    """Return a pseudorandom number in the open interval (0, 1) by hashing the seed and columns.

    The value is deterministic across reruns, task retries and repartitioning.
    """
    return (shiftrightunsigned(xxhash64(lit(seed), *columns), 12) + 0.5) / float(2**52)


def stand_in(id_col: str, content_col: str) -> Column:
    """Return a content hash as a fallback sampling key for rows with a null ID.

    This prevents all such rows from getting the same random value. The result is null for rows
    with an ID, and ``uniform`` ignores null inputs.
    """
    return when(isnull(id_col), xxhash64(content_col))


def broadcast_if_few_rows(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table with at most ``MAX_BROADCAST_ROWS``."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def broadcast_object(spark: SparkSession, obj: object) -> Broadcast:
    """Broadcast an object of bounded size along with its code. Workers cache it across tasks."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(obj),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def filter_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter documents using ``decisions``, which has a ``doc_id`` and ``kept`` flag for each row.

    An ID is retained if any of its rows is kept, and its rows are then deduplicated by text. Rows
    with a null ID are always retained. Texts are not shuffled as long as the dropped IDs are few
    enough to broadcast.
    """
    dropped_or_repeated = materialize(
        decisions.where(isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
        .where(~col("kept") | (col("rows") > 1))
    )
    filtered = documents.join(
        broadcast_if_few_rows(dropped_or_repeated.select("doc_id")),
        "doc_id",
        "left_anti",
    )
    repeated_ids = dropped_or_repeated.where("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        repeated_docs = documents.join(
            broadcast_if_few_rows(repeated_ids), "doc_id", "left_semi"
        )
        filtered = filtered.union(repeated_docs.dropDuplicates(["doc_id", "text"]))
    return filtered.to(documents.schema)
