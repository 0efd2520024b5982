"""Tests for the corpus pipeline on synthetic documents with injected duplicates and invalid text."""

from collections import Counter

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from holdfast.llm.corpus import resolve_tokenizer_path
from holdfast.llm.queries import PIECE_MODEL
from holdfast.sources.scratch import materialize
from tests.llm.support import random_text, table, with_colliding_columns
from tests.support.compare import rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


def test_each_stage_processes_previous_stage_output(spark):
    clean_texts = {n: random_text(n, 2_000) for n in range(24)}
    valid_rows = [
        (n, text, "xx" if n else None, "big" if n < 20 else None)
        for n, text in clean_texts.items()
    ]
    invalid_rows = [
        (50, None, "xx", "big"),
        (51, "", None, None),
        (52, "12 34 !!", "xx", "big"),
    ]
    exact_dupes = [(-1, clean_texts[1].upper(), "xx", "big"), valid_rows[2]]
    near_dupes = [(60, clean_texts[3] + " extra", "xx", "big")]
    docs_df = with_colliding_columns(
        table(
            spark, valid_rows + invalid_rows + exact_dupes + near_dupes, DOCUMENT_SCHEMA
        )
    )
    columns, ids_by_stage = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, ""))
        ids_by_stage[name] = Counter(doc_id for (doc_id,) in rows(docs_df, "doc_id"))

    assert ids_by_stage["language_id"] == Counter([*clean_texts, -1, 2, 60])
    assert ids_by_stage["exact_dedup"] == Counter([*clean_texts, 60])
    assert ids_by_stage["simhash_near_dedup"] == Counter(list(clean_texts))
    assert sorted(ids_by_stage["mix_sources"].values()) == [1] * 12 + [3] * 4
    assert ids_by_stage["sentencepiece"] == ids_by_stage["mix_sources"]
    tokenizer = SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))
    assert all(
        token_ids == tokenizer.encode(clean_texts[n])
        for n, token_ids in rows(docs_df, "doc_id", "ids")
    )


def test_empty_corpus_returns_no_rows_with_expected_columns(spark, tmp_path):
    table(spark, [], DOCUMENT_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (result_df.columns, result_df.collect()) == (
        ["doc_id", "ids", "n_tokens", "lossless"],
        [],
    )
