"""Exact deduplication as a stateful stream over Parquet files.

Texts are duplicates if they are identical after ASCII lowercasing. The stream keeps state for each
SHA-256 digest in RocksDB, without a watermark, so duplicates are detected however late they arrive.
The state holds no text: only the ID and *locator* (file path and row index) of the first
occurrence, the maximum ID and the running row count. Because this is a streaming aggregation,
duplicates are partially aggregated to one row per task before the shuffle.

Whenever a digest repeats, the texts are fetched by locator and compared in full. If they differ,
the digest is recorded as a hash collision and its rows are grouped by text instead.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    substring,
    translate,
    unhex,
)

from holdfast.llm.corpus import broadcast_if_few_rows, filter_documents
from holdfast.operators.joins import join_skewed_to_summary
from holdfast.operators.skew import salted_join
from holdfast.sources.scratch import new_scratch_path, materialize
from holdfast.sources.store import Store
from holdfast.streaming.batches import MicroBatch, run_stream
from holdfast.streaming.feeds import CATCH_UP_TRIGGER, Pace, read_parquet_stream

_DOCUMENT_SCHEMA = "doc_id long, text string"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Otherwise each partition preallocates megabytes of disk, regardless of its state size.
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class DuplicateIndex:
    """Incremental index of duplicate documents in the Parquet file or directory ``source``.

    Files may be added to the source at any time, but must be immutable because locators point into
    them. State and results are stored under ``location``, which must be accessible to all
    executors. Lowering ``digest_bytes`` shrinks the state and makes collisions more likely, but
    never changes the duplicate groups.
    """

    spark: SparkSession
    source: str
    location: str
    digest_bytes: int = 32

    def ingest(self, trigger: Pace = CATCH_UP_TRIGGER) -> None:
        """Ingest the files added since the last call, each exactly once."""
        digest = _digest(col("text"), self.digest_bytes).alias("digest")
        arrivals = (
            read_parquet_stream(
                self.spark, self.source, _DOCUMENT_SCHEMA, trigger
            ).select(digest, "doc_id", *_row_locator_columns())
            # Both branches below reuse this shuffle, so the texts are read and hashed only once.
            .repartition("file", "row")
        )
        timestamped = arrivals.withColumn("batch_time", current_timestamp())
        state = timestamped.groupBy("digest").agg(
            F.min(struct("batch_time", "doc_id", "file", "row")).alias("first"),
            F.max("doc_id").alias("keep_id"),
            count("*").alias("group_size"),
        )
        changes = state.unionByName(arrivals, allowMissingColumns=True)
        run_stream(
            changes, self._store, self._record, trigger, "update", _ROCKSDB_STATE_CONFIG
        )

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` per ingested row.

        The document with the highest ID in each duplicate group is kept. Null text is treated as
        empty. Repeated rows are each counted and returned. A row with a null ID is kept only if
        all IDs in its group are null. Other source columns are ignored.
        """
        arrivals = self._store.read_appended("arrivals")
        latest_state_aggs = [
            F.max(name).alias(name) for name in ("keep_id", "group_size")
        ]
        states = self._store.read_appended("states")
        if len(self._store.versions()) > 1:
            states = materialize(states.groupBy("digest").agg(*latest_state_aggs))
        grouped = salted_join(arrivals, states, "digest")

        collisions = self._store.read_appended("collisions")
        if not collisions.isEmpty():
            texts = materialize(
                self._fetch(arrivals.join(collisions, "digest", "left_semi"))
            )
            text_groups = texts.groupBy("text").agg(
                F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
            )
            regrouped = join_skewed_to_summary(texts, text_groups, ["text"]).drop(
                "text"
            )
            grouped = grouped.join(collisions, "digest", "left_anti").unionByName(
                regrouped
            )
        is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
        return grouped.select("doc_id", "keep_id", "group_size", is_kept, "digest")

    @property
    def _store(self) -> Store:
        return Store(self.spark, self.location)

    def _record(self, batch: MicroBatch) -> None:
        changes = materialize(batch.rows)
        states = changes.where(isnotnull("group_size"))
        arrivals = changes.where(isnull("group_size")).select(
            "digest", "doc_id", "file", "row"
        )
        repeated_digests = states.where(col("group_size") > 1)
        candidate_locators = (
            salted_join(arrivals, repeated_digests.select("digest"), "digest")
            .select("digest", "file", "row")
            .union(repeated_digests.select("digest", "first.file", "first.row"))
            .distinct()
        )
        distinct_texts = (
            self._fetch(candidate_locators).select("digest", "text").distinct()
        )
        batch.version.write_all(
            arrivals=arrivals,
            states=states.select("digest", "keep_id", "group_size"),
            collisions=distinct_texts.groupBy("digest")
            .count()
            .where("count > 1")
            .select("digest"),
        )

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Look up the ID and normalized text for each ``digest``, ``file`` and ``row``.

        Only the referenced files are opened. The collected paths are a subset of the source's own
        file listing.
        """
        locators = materialize(locators.select("digest", "file", "row"))
        files = [row.file for row in locators.select("file").distinct().collect()]
        return (
            locators.sparkSession.read.schema(_DOCUMENT_SCHEMA)
            .parquet(self.source)
            .select("doc_id", "text", *_row_locator_columns())
            .where(col("file").isin(files))
            .join(broadcast_if_few_rows(locators), ["file", "row"])
            .withColumn("text", _normalize_text(col("text")))
        )


def exact_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Ingest a Parquet file or directory once and return its ``DuplicateIndex.groups``."""
    index = DuplicateIndex(spark, source, new_scratch_path(spark))
    index.ingest()
    return index.groups()


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep the highest-ID document of each group, with all columns; see ``filter_documents``.

    Locators require immutable files, so the IDs and texts are first written to the shared scratch
    directory. To avoid that copy for a stored table, call ``exact_duplicate_groups`` on its path.
    """
    spark = documents.sparkSession
    source = new_scratch_path(spark)
    texts = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
    texts.write.parquet(source)
    return filter_documents(documents, exact_duplicate_groups(spark, source))


def _row_locator_columns() -> list[Column]:
    return [
        col("_metadata.file_path").alias("file"),
        col("_metadata.row_index").alias("row"),
    ]


def _normalize_text(text: Column) -> Column:
    return translate(
        coalesce(text, lit("")), string.ascii_uppercase, string.ascii_lowercase
    )


def _digest(text: Column, num_bytes: int) -> Column:
    return substring(unhex(sha2(_normalize_text(text), 256)), 1, num_bytes)
