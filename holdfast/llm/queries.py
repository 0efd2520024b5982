"""Corpus queries that run each operator with production settings on a full input table.

When an operator's output is as large as the corpus, the query returns digests instead, which can
be used to compare two runs or two copies of a corpus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, sha2

from holdfast.llm.corpus import read_table, resolve_tokenizer_path
from holdfast.llm.exact_dedup import exact_duplicate_groups
from holdfast.llm.languages import identify_languages, train_language_model
from holdfast.llm.main_text import extract_main_text, label_by_markup, fit_weights
from holdfast.llm.mixing import allocate_copies
from holdfast.llm.neighbours import find_nearest_neighbours
from holdfast.llm.passages import remove_repeated_passages
from holdfast.llm.sentence_pieces import encode_pieces
from holdfast.llm.simhash import find_near_duplicate_groups
from holdfast.llm.token_files import TokenFiles
from holdfast.sources.scratch import new_scratch_path
from holdfast.sources.tables import table_path

SOURCE_WEIGHTS = (1, 2, 3)
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
EOS_TOKEN_ID = 0
QUERY_ID_MODULUS = 100


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled (``taken``) per document for a corpus-sized mix."""
    allocations = allocate_copies(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    )
    taken = (col("size") * col("copies")).alias("taken")
    return allocations.select(
        "doc_id", "size", "source_size", "target", taken, "copies", "inclusion"
    )


def token_stream(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the documents as token files and return each document's start position and checksum."""
    token_files = TokenFiles(spark, output_path or new_scratch_path(spark))
    documents = read_table(spark, data_dir, "documents")
    token_files.write(
        documents, resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER), EOS_TOKEN_ID
    )
    return token_files.checksums()


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    return encode_pieces(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(PIECE_MODEL)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages with article markup."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(pages, fit_weights(label_by_markup(pages)))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from training."""
    documents = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        documents, train_language_model(documents.where(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by ``QUERY_ID_MODULUS``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.where(col("vec_id") % QUERY_ID_MODULUS == 0)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return each document's word counts and cleaned-text digest."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication retains it."""
    groups = exact_duplicate_groups(spark, table_path(data_dir, "documents"))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout set for language identification."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
