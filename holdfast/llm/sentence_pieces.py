"""Shuffle-free SentencePiece encoding and decoding of DataFrames.

The ``sentencepiece`` library is only used to load the model. Token ids are computed by
``piece_lattice`` and match the library's output. Only BPE models with byte fallback and no text
normalisation are supported, which covers most recent language models; others are rejected.
"""

import re
from collections.abc import Iterator
from copy import deepcopy
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, size
from sentencepiece import SentencePieceProcessor

from holdfast.llm.arrays import (
    texts_to_bytes,
    flatten_lists,
    concat_text_parts,
    sizes_to_offsets,
    concat_ranges,
    slice_by_size,
    wrap_texts,
    apply_text_udf,
    build_list_array,
)
from holdfast.llm.corpus import broadcast_object
from holdfast.llm.piece_lattice import PieceLattice
from holdfast.llm.words import WordTokenCache

# The symbol SentencePiece uses to represent a space.
SPACE_MARKER = "▁"

_LATTICE_BYTES = 2**18
# Words longer than this many bytes are tokenized separately, in windows of this many characters.
_WINDOW_SIZE = 2**12
_DECODE_BATCH_IDS = 2**18
# Size limit of each worker's cache of encoded words, which persists across tasks.
_CACHE_BYTES = 6 * 2**20
# Test input that detects normalisation, an unsupported model type or missing byte fallback.
_PROBE_TEXT = (
    "  Unquestionably  interchangeable ﬁords,\n\t① 1234 Straßenbäume \U0001f9ed "
)


def encode_pieces(documents: DataFrame, model_path: str) -> DataFrame:
    """Tokenize each row's full ``text`` and return ``doc_id``, ``ids``, ``n_tokens`` and ``lossless``.

    ``lossless`` indicates whether the ids decode to the original text. It is false only if the text
    contains the space marker U+2581, which decodes to a space. Null or empty text produces no ids.
    Rows with a null ``doc_id`` and duplicate rows are preserved; other columns are ignored.
    """
    codec = broadcast_object(documents.sparkSession, load_codec(model_path))

    def encode(texts: pa.Array) -> pa.Array:
        ids = codec.value.encode(texts)
        lossless = pc.equal(codec.value.decode(ids), texts.fill_null(""))
        return pa.StructArray.from_arrays([ids, lossless], ["ids", "lossless"])

    return_type = "struct<ids:array<int>,lossless:boolean>"
    encoded = apply_text_udf(encode, col("text"), return_type)
    return documents.select("doc_id", encoded.alias("encoded")).select(
        "doc_id",
        "encoded.ids",
        size("encoded.ids").cast("long").alias("n_tokens"),
        "encoded.lossless",
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and ``text``.

    A null list decodes to an empty string, and control pieces are skipped. Null and
    out-of-vocabulary ids are treated as the unknown piece. Each invalid UTF-8 byte becomes U+FFFD.
    """
    codec = broadcast_object(encoded.sparkSession, load_codec(model_path))

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(codec.value.decode, batches)

    return encoded.select("doc_id", arrow_udf(decode, "string")("ids").alias("text"))


class PieceCodec:
    """SentencePiece encoder and decoder for Arrow arrays. Its size depends only on the vocabulary."""

    def __init__(self, model: SentencePieceProcessor, window: int = _WINDOW_SIZE):
        self._unknown = model.unk_id()
        self._window = window
        self._byte_ids = np.full(256, self._unknown, np.int32)
        piece_ids = {}
        scores = {}
        surfaces = []
        first_surfaces = []
        for piece_id in range(model.get_piece_size()):
            piece = model.id_to_piece(piece_id).replace(SPACE_MARKER, " ")
            if model.is_byte(piece_id):
                first_surface = surface = bytes([int(piece.strip("<>"), 16)])
                self._byte_ids[surface[0]] = piece_id
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                first_surface = surface = model.decode([piece_id]).encode()
            else:
                first_surface, surface = (
                    piece.removeprefix(" ").encode(),
                    piece.encode(),
                )
                piece_ids[piece], scores[piece] = piece_id, model.get_score(piece_id)
            surfaces.append(surface)
            first_surfaces.append(first_surface)
        if not set("".join(piece_ids)) <= piece_ids.keys():
            raise ValueError("Each character of a piece must be a piece itself.")
        self._lattice = PieceLattice(piece_ids, scores)
        self._memory = WordTokenCache(_CACHE_BYTES)
        # Text can be split into words at any character boundary where the two adjacent bytes never
        # occur as a pair within a piece.
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        for pair in {pair for piece in piece_ids for pair in pairwise(piece.encode())}:
            self._may_cut[pair] = False
        self._visible = np.array([bool(surface) for surface in surfaces])
        # The second half is for a text's first piece and omits the prefix space added by the encoder.
        self._surfaces = pa.array(surfaces + first_surfaces, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        texts = pc.replace_substring(texts.fill_null(""), SPACE_MARKER, " ")
        data, offsets = texts_to_bytes(
            pc.if_else(pc.equal(texts, ""), texts, wrap_texts(texts, " "))
        )
        split_mask = self._may_cut[np.roll(data, 1), data]
        return self._memory.encode(data, offsets, split_mask, self._encode_words)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        sizes = np.diff(flatten_lists(id_lists)[1])
        texts = [
            self._decode(id_lists[rows])
            for rows in slice_by_size(sizes, _DECODE_BATCH_IDS)
        ]
        return pa.chunked_array(texts, pa.string()).combine_chunks()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        sizes = pc.binary_length(words).to_numpy()
        is_long = sizes > self._window
        splits = (
            (
                self._lattice.split_long(words[rows.start].as_py(), self._window)
                if is_long[rows.start]
                else self._lattice.split(words[rows])
            )
            for rows in slice_by_size(
                np.where(is_long, _LATTICE_BYTES + 1, sizes), _LATTICE_BYTES
            )
        )
        return pa.concat_arrays([self._fall_back_on_bytes(*split) for split in splits])

    def _fall_back_on_bytes(
        self, pieces: np.ndarray, code_points: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        unknown = np.flatnonzero(pieces == self._lattice.no_piece)
        utf8_bytes = code_points[unknown].tobytes().decode("utf-32-le").encode()
        counts = np.ones(len(pieces), np.int64)
        counts[unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[unknown], "right"
        )
        ids = np.repeat(pieces, counts)
        id_offsets = sizes_to_offsets(counts)
        ids[concat_ranges(id_offsets[unknown], counts[unknown])] = self._byte_ids[
            np.frombuffer(utf8_bytes, "B")
        ]
        return build_list_array(ids, id_offsets[offsets])

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(id_lists)
        ids = ids.fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._visible)), ids, self._unknown)
        visible_indices = np.append(np.flatnonzero(self._visible[ids]), len(ids))
        first_visible = visible_indices[np.searchsorted(visible_indices, offsets[:-1])]
        ids[first_visible[first_visible < offsets[1:]]] += len(self._visible)
        texts = concat_text_parts(self._surfaces, ids, offsets).view(pa.large_binary())
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array([re.sub("[\udc80-\udcff]", "�", text) for text in escaped])


@lru_cache(maxsize=4)
def load_codec(model_path: str) -> PieceCodec:
    """Load a codec from a model file. Raises ``ValueError`` if the model type is unsupported."""
    model = SentencePieceProcessor(model_file=model_path)
    codec = PieceCodec(model)
    # Validate on a copy so that caches filled by the check are not broadcast to the executors.
    if deepcopy(codec).encode(pa.array([_PROBE_TEXT])).to_pylist() != [
        model.encode(_PROBE_TEXT)
    ]:
        raise ValueError(
            f"{model_path} is not an unnormalised merge model with byte fallback."
        )
    return codec
