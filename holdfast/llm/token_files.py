"""Store a corpus on disk as a single stream of token ids with random access by position.

The stream is split at document boundaries into *segments* of about a million ids, each stored as a
directly addressable code. Parquet is only the container, so any Spark-writable location works::

    <path>/segments.parquet   part, offset, length, doc_ids, doc_lengths, code
    <path>/parts.parquet      part, start

Each task writes one part, a range partition of ``doc_id``, with offsets relative to that part.
Part start positions are the cumulative sum of the part lengths, so token ids are computed once and
never shuffled. ``parts.parquet`` is written last and serves as the completion marker.
"""

import json
import os
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, floor, sequence
from tokenizers import Tokenizer

from holdfast.llm.addressable import RandomAccessIds, encode_ids
from holdfast.llm.arrays import (
    texts_to_bytes,
    flatten_lists,
    sizes_to_offsets,
    split_batches_by_text_size,
    slice_by_size,
    slice_texts,
    build_list_array,
    bytes_to_texts,
)
from holdfast.llm.corpus import broadcast_object
from holdfast.llm.words import SPACE, WordTokenCache
from holdfast.operators.joins import broadcast_if_small
from holdfast.sources.tables import table_path

IDS_PER_SEGMENT = 2**20

_SEGMENT_SCHEMA = "part int, offset long, length long, doc_ids array<long>, doc_lengths array<long>, code binary"
# Encoded segments do not compress, and rows are so large that the row group size must be checked
# after every row.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}
_TOKENIZER_CALL_BYTES = 2**15
_PARTS_PER_RUN = 256
# UTF-8 lead bytes of non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_CLAUSE_TERMINATORS = b".,!?\n"


class TokenFiles:
    """Reads and writes the token files under a path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def write(
        self,
        documents: DataFrame,
        tokenizer_path: str,
        end_id: int,
        segment_ids: int = IDS_PER_SEGMENT,
    ) -> None:
        """Write the token ids of each full ``text``, followed by ``end_id``, ordered by ``doc_id``.

        ``tokenizer_path`` is a ``tokenizers`` JSON file. The output path must not already exist.
        Null or empty text produces only ``end_id``. Every row is written: null ids sort first, and
        ties on ``doc_id`` are ordered by text. An empty table produces an empty stream. Other
        columns are ignored.
        """
        tokenizer = broadcast_object(
            self.spark, BatchTokenizer(Path(tokenizer_path).read_text("utf-8"))
        )
        (
            documents.select(col("doc_id").cast("long"), col("text").cast("string"))
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id", "text")
            .mapInArrow(
                partial(_encode_partition, tokenizer, end_id, segment_ids),
                _SEGMENT_SCHEMA,
            )
            .write.options(**_PARQUET_OPTIONS)
            .parquet(table_path(self.path, "segments"))
        )
        part_lengths = (
            self._stored_segments().groupBy("part").agg(F.sum("length").alias("length"))
        )
        start = F.sum("length").over(Window.orderBy("part")) - col("length")
        part_lengths.select("part", start.alias("start")).write.parquet(
            table_path(self.path, "parts")
        )

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its ``start`` in the stream and its ``ids``, including the end id."""
        return self._read(_read_documents, "ids array<int>")

    def checksums(self) -> DataFrame:
        """Like ``documents``, but return the token count and CRC-32 instead of the ids.

        The checksum is computed over the ids as little-endian unsigned 32-bit integers.
        """
        return self._read(_read_checksums, "n_tokens long, ids_crc32 long")

    def look_up(self, positions: DataFrame) -> DataFrame:
        """Return the ``id`` at each distinct ``position``, dropping null and out-of-range positions."""
        segments = self._segments()
        position = col("position")
        last_position = col("start") + col("length") - 1
        pages = sequence(
            floor(col("start") / IDS_PER_SEGMENT),
            floor(last_position / IDS_PER_SEGMENT),
        )
        positions_by_segment = (
            positions.select(position.cast("long"))
            .distinct()
            .withColumn("page", floor(position / IDS_PER_SEGMENT))
            .join(
                segments.select("start", "length", explode(pages).alias("page")), "page"
            )
            .where(position.between(col("start"), last_position))
            .groupBy("start")
            .agg(collect_list(position).alias("positions"))
        )
        requests = segments.select("start", "code").join(positions_by_segment, "start")
        return requests.mapInArrow(_read_positions, "position long, id int")

    def _read(self, reader: Callable, extra_schema: str) -> DataFrame:
        segments = self._segments().select("start", "doc_ids", "doc_lengths", "code")
        return segments.mapInArrow(reader, f"doc_id long, start long, {extra_schema}")

    def _stored_segments(self) -> DataFrame:
        return self.spark.read.schema(_SEGMENT_SCHEMA).parquet(
            table_path(self.path, "segments")
        )

    def _segments(self) -> DataFrame:
        parts = broadcast_if_small(
            self.spark.read.parquet(table_path(self.path, "parts"))
        )
        segments = self._stored_segments().join(parts, "part")
        return segments.withColumn("start", col("start") + col("offset"))


class BatchTokenizer:
    """Produces the same ids as the ``tokenizers`` library with ``add_special_tokens=False``.

    A plain byte-level tokenizer always starts a new token at a space followed by non-whitespace,
    regardless of the preceding text, and at punctuation after a letter. For such tokenizers, text
    is split at those boundaries and only the distinct chunks are passed to the library.
    """

    def __init__(self, config_json: str):
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_at_spaces = _is_plain_byte_level(json.loads(config_json))
        self._memory = WordTokenCache()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. Nulls are treated as empty strings."""
        if not self._cuts_at_spaces:
            return self._call_library(texts.fill_null(""))
        data, offsets = texts_to_bytes(texts)
        split_mask = _word_start_mask(data, offsets) | _clause_end_mask(data)
        return self._memory.encode(data, offsets, split_mask, self._encode_parts)

    def _encode_parts(self, chunks: pa.Array) -> pa.Array:
        """Tokenize chunks in concatenated runs for speed, then split the ids by chunk byte offsets."""
        data, offsets = texts_to_bytes(chunks)
        is_run_start = np.append(~_word_start_mask(data, offsets)[offsets[:-1]], True)
        is_run_start[::_PARTS_PER_RUN] = True
        ids = self._call_library(
            bytes_to_texts(data, offsets[is_run_start])
        ).values.to_numpy()
        return build_list_array(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _call_library(self, texts: pa.Array) -> pa.Array:
        encoded = []
        for rows in slice_texts(texts, _TOKENIZER_CALL_BYTES):
            strings = texts[rows].to_pylist()
            results = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            ids = np.fromiter(
                chain.from_iterable(result.ids for result in results), np.int32
            )
            encoded.append(
                build_list_array(ids, sizes_to_offsets(list(map(len, results))))
            )
        return pa.concat_arrays(encoded)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and not model.get("unk_token")
        and all(
            token["content"].isascii()
            and set(token["content"].encode()).isdisjoint([SPACE, *_CLAUSE_TERMINATORS])
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )


def _word_start_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces guaranteed to be followed by non-whitespace in the same text."""
    is_word_byte = np.append(
        (data > SPACE) & ~_is_in(data, _WHITESPACE_LEAD_BYTES), False
    )
    is_word_byte[offsets] = False
    return (data == SPACE) & is_word_byte[1:]


def _clause_end_mask(data: np.ndarray) -> np.ndarray:
    prev_lower = data[:-1] | 0x20
    is_clause_end = _is_in(data, _CLAUSE_TERMINATORS)
    is_clause_end[1:] &= (prev_lower >= ord("a")) & (prev_lower <= ord("z"))
    return is_clause_end


def _is_in(data: np.ndarray, values: Iterable[int]) -> np.ndarray:
    return reduce(np.logical_or, (data == value for value in values))


def _encode_partition(
    tokenizer: Broadcast,
    end_id: int,
    segment_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Each task has one core, but by default the library starts a thread per core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokens_written = 0
    for batch in split_batches_by_text_size(batches):
        ids, offsets = flatten_lists(tokenizer.value.encode(batch["text"]))
        ids = np.insert(ids.to_numpy(), offsets[1:], end_id)
        lengths = np.diff(offsets) + 1
        offsets = sizes_to_offsets(lengths)
        for rows in slice_by_size(lengths, segment_ids):
            segment = ids[offsets[rows.start] : offsets[rows.stop]]
            single_row_offsets = np.array([0, rows.stop - rows.start])
            yield pa.record_batch(
                {
                    "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "offset": [tokens_written],
                    "length": [len(segment)],
                    "doc_ids": build_list_array(
                        batch["doc_id"][rows], single_row_offsets
                    ),
                    "doc_lengths": build_list_array(lengths[rows], single_row_offsets),
                    "code": [encode_ids(segment)],
                }
            )
            tokens_written += len(segment)


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, code in zip(*batch.columns):
            offsets = sizes_to_offsets(lengths.values.to_numpy())
            ids = RandomAccessIds(code.as_buffer()).all().astype(np.int32)
            columns = [
                doc_ids.values,
                start.as_py() + offsets[:-1],
                build_list_array(ids, offsets),
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "ids"])


def _read_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for documents in _read_documents(batches):
        ids, offsets = flatten_lists(documents["ids"])
        ids = ids.to_numpy().astype("<u4")
        checksums = [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)]
        columns = [documents["doc_id"], documents["start"], np.diff(offsets), checksums]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])


def _read_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, code, requested_positions in zip(*batch.columns):
            positions = requested_positions.values.to_numpy()
            ids = RandomAccessIds(code.as_buffer()).at(positions - start.as_py())
            yield pa.record_batch({"position": positions, "id": ids.astype(np.int32)})
