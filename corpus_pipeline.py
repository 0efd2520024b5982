"""From raw documents to the token ids of a training mix.

    spark-submit corpus_pipeline.py FOLDER OUTPUT

Each stage is materialized as Parquet on shared storage and read back by the next, so losing an
executor only reruns that executor's tasks. Every stage except the last preserves its input
columns, regardless of their names, and all stages accept an empty table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm.corpus import read_table, resolve_tokenizer_path
from holdfast.llm.exact_dedup import drop_exact_duplicates
from holdfast.llm.languages import filter_by_language, train_language_model
from holdfast.llm.mixing import mix_sources
from holdfast.llm.queries import PIECE_MODEL, SOURCE_WEIGHTS, is_held_out
from holdfast.llm.sentence_pieces import encode_pieces
from holdfast.llm.simhash import drop_near_duplicates
from holdfast.session import build_session
from holdfast.sources.scratch import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose top predicted language is more likely than all others combined.

    The model is trained on the documents' own labels. Null texts and texts with no letters are
    dropped. A null label does not exclude a row, and duplicate rows get the same result.
    """
    return filter_by_language(docs, train_language_model(docs.where(~is_held_out())))


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the highest id.

    Null text is treated as empty. Identical rows are kept once; all rows with a null id are kept.
    """
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each cluster of texts linked by a SimHash Hamming distance <= 3.

    Texts with no words form one cluster. Identical rows are kept once; all rows with a null id
    are kept.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times so every source gets its target share of words.

    Copies keep their id. A null source is treated as its own source, texts with no words are
    dropped, and duplicate rows are counted separately.
    """
    return mix_sources(docs, SOURCE_WEIGHTS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including copies, as SentencePiece ids. Null or empty text has no ids."""
    return encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", deduplicate_exactly),
    ("simhash_near_dedup", deduplicate_nearly),
    ("mix_sources", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("folder", help="a folder that holds documents.parquet")
    parser.add_argument("output", help="a new path for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.folder).write.parquet(arguments.output)
