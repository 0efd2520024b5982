"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

Each language is modeled as a suffix automaton over labeled reference text. A document is parsed
into the longest phrases that occur in that reference. Each phrase costs roughly the bits needed to
encode a reference offset and a length, which normalizes for references of different sizes. The
language with the lowest total cost is predicted. Texts are lowercased and non-letters are replaced
with spaces before comparison.
"""

import math
import unicodedata
import zlib
from collections.abc import Collection, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, isnotnull, row_number

from holdfast.llm.arrays import (
    texts_to_code_points,
    wrap_texts,
    apply_text_udf,
    slice_texts,
)
from holdfast.llm.corpus import stand_in, uniform
from holdfast.llm.suffix_automaton import Lanes, SuffixAutomaton
from holdfast.llm.words import SPACE
from holdfast.sources.scratch import create_small_dataframe

LanguageModel = Mapping[str, SuffixAutomaton]

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 400
REFERENCE_BYTES = 2**16
# Bounds the size of the broadcast model, which takes about 20 bytes per byte of reference text.
MAX_LANGUAGES = 500

_PASSAGE_BYTES = 128
# Softmax temperature: treating phrases as independent overstates the evidence by about this factor.
_BITS_PER_DOUBLING = 8


def train_language_model(
    labeled_docs: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    reference_bytes: int = REFERENCE_BYTES,
    seed: int = 0,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``sample_documents`` rows per language.

    Rows are sampled by a hash of ``doc_id``, or of the text if the ID is null. Each language's
    reference is up to ``reference_bytes`` of passages drawn from across its sample. Rows with a
    null language or no letters are ignored.
    """
    labeled_docs = labeled_docs.where(isnotnull("lang")).select(
        "doc_id", "lang", "text"
    )
    counts = labeled_docs.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} language labels.")
    if not counts:
        return {}
    counts_df = broadcast(
        create_small_dataframe(
            labeled_docs.sparkSession, counts, "lang string, rows long"
        )
    )
    sample_window = Window.partitionBy("lang").orderBy("draw", "text")
    references = (
        labeled_docs.withColumn(
            "draw", uniform(seed, "doc_id", stand_in("doc_id", "text"))
        )
        .join(counts_df, "lang")
        .where(col("draw") * col("rows") < 2 * sample_documents)
        .where(col("text").rlike(r"\p{L}"))
        .withColumn("place", row_number().over(sample_window))
        .where(col("place") <= sample_documents)
        .groupBy("lang")
        .applyInArrow(
            lambda table: _build_reference_text(table, reference_bytes),
            "lang string, text binary",
        )
    )
    return {lang: SuffixAutomaton(text) for lang, text in sorted(references.collect())}


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each full ``text``; return ``doc_id``, ``lang_pred`` and ``score``.

    The score, from 0 to 1, estimates the probability of that language among those in the model.
    Texts that are null or have no letters get "und" with score 0, as does every text if the model
    is empty. Ties go to the first language in code point order. Null IDs and duplicate rows are
    preserved, and other columns are ignored. Requires no shuffle.
    """
    predictions = documents.select("doc_id", _prediction_column(model).alias("guess"))
    return predictions.select("doc_id", "guess.lang_pred", "guess.score")


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` and scores at least ``min_score``.

    ``languages`` defaults to all languages in the model. Texts with no letters are always dropped.
    If the model is empty, all other rows are kept.
    """
    if not model:
        return documents.where(col("text").rlike(r"\p{L}"))
    prediction = _prediction_column(model)
    allowed_languages = list(model if languages is None else languages)
    return documents.where(
        prediction.lang_pred.isin(allowed_languages) & (prediction.score >= min_score)
    )


def normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalize to lowercase words surrounded by single spaces; return UTF-8 bytes and offsets."""
    code_points, offsets = texts_to_code_points(wrap_texts(texts, " ", " "))
    translation_table = np.zeros(code_points.max() + 1, "<u4")
    translation_table[code_points] = 1
    for code_point in np.flatnonzero(translation_table).tolist():
        character = chr(code_point)
        is_letter = unicodedata.category(character)[0] in "LM"
        translation_table[code_point] = (
            ord(character.lower()[0]) if is_letter else SPACE
        )
    code_points = translation_table[code_points]
    keep_mask = code_points != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    # Replace each text's leading space with a NUL sentinel to find its byte offset after encoding.
    code_points[offsets[:-1]], keep_mask[offsets[:-1]] = 0, True
    data = np.frombuffer(
        bytearray(str(code_points[keep_mask], "utf-32-le"), "utf-8"), np.uint8
    )
    starts = np.flatnonzero(data == 0)
    data[starts] = SPACE
    return data, np.append(starts, len(data))


def _build_reference_text(table: pa.Table, max_bytes: int) -> pa.Table:
    texts = table["text"].combine_chunks()
    passages = []
    for text_slice in slice_texts(texts):
        data = normalize_texts(texts[text_slice])[0].tobytes()
        passages += (
            data[start : start + _PASSAGE_BYTES]
            for start in range(0, len(data), _PASSAGE_BYTES)
        )
        passages = sorted(dict.fromkeys(passages), key=zlib.crc32)[
            : -(-max_bytes // _PASSAGE_BYTES)
        ]
    return pa.table(
        {"lang": table["lang"][:1], "text": [b"".join(passages)[:max_bytes]]}
    )


def _prediction_column(model: LanguageModel) -> Column:
    predict = partial(_predict_languages, dict(sorted(model.items())))
    return apply_text_udf(predict, col("text"), "struct<lang_pred:string,score:double>")


def _predict_languages(model: LanguageModel, texts: pa.Array) -> pa.Array:
    best_indices = np.full(len(texts), len(model))
    scores = np.zeros(len(texts))
    if model:
        lanes = Lanes.of(*normalize_texts(texts))
        bit_costs = np.array(
            [
                automaton.count_phrases(lanes)
                * (math.log2(automaton.reference_bytes) + 8)
                for automaton in model.values()
            ]
        )
        odds = np.exp2((bit_costs.min(axis=0) - bit_costs) / _BITS_PER_DOUBLING)
        has_letter = np.asarray(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        best_indices = np.where(has_letter, bit_costs.argmin(axis=0), best_indices)
        scores = np.where(has_letter, 1 / odds.sum(axis=0), scores)
    labels = pa.array([*model, UNDETERMINED]).take(best_indices)
    return pa.StructArray.from_arrays(
        [labels, pa.array(scores)], ["lang_pred", "score"]
    )
