"""Entity resolution jobs for customers with unreliable ids and surnames."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    min_by,
    struct,
    trim,
    xxhash64,
)

from holdfast.bank import Bank
from holdfast.functions.text import ascii_lower, has_corruption_marker
from holdfast.operators.components import connected_components
from holdfast.operators.joins import join_skewed_to_summary
from holdfast.operators.pairing import deduplicate_by_mode
from holdfast.operators.skew import salted_join
from holdfast.operators.wildcards import add_masked_variants
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import Source, scan_table

# Records with the same name and age match if they also agree on at least two of these columns.
SECONDARY_MATCH_COLUMNS = ("geography_id", "estimated_salary", "bank_doj")

_MATCH_KEY = ("name", "age", *SECONDARY_MATCH_COLUMNS)


def link_reregistered_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster customer ids that probably belong to the same person.

    Records match on name, age and two secondary columns, and matches are transitive. Each id in a
    cluster of two or more is returned with the cluster's size and its smallest id as ``person_id``.
    """
    records = materialize(
        Bank(spark, source)
        .customers.dropna(subset=["customer_id", "age"])
        .where(trim("surname") != "")
        .withColumn("name", ascii_lower(trim("surname")))
        .select("customer_id", *_MATCH_KEY)
    )
    match_keys = _build_match_keys(records).withColumn(
        "key_hash", xxhash64(*_MATCH_KEY)
    )
    shared_keys = materialize(
        match_keys.groupBy("key_hash", *_MATCH_KEY)
        .agg(
            F.min("customer_id").alias("first_id"),
            F.max("customer_id").alias("last_id"),
        )
        .where(col("first_id") < col("last_id"))
        .drop("last_id")
    )
    # Linking each id to the smallest id with the same key connects them without generating all pairs.
    edges = salted_join(match_keys, shared_keys, "key_hash", and_on=_MATCH_KEY)
    clusters = connected_components(edges, "customer_id", "first_id").toDF(
        "customer_id", "person_id"
    )
    cluster_sizes = clusters.groupBy("person_id").agg(count("*").alias("group_size"))
    return join_skewed_to_summary(clusters, cluster_sizes, ["person_id"])


def _build_match_keys(records: DataFrame) -> DataFrame:
    """Build up to three keys per record, such that records match if and only if they share a key.

    Each key has two non-null secondary columns, with the third set to null.
    """

    def build_key_struct(compared_columns: tuple[str, str]) -> Column:
        fields = (
            (col(column) if column in compared_columns else lit(None)).alias(column)
            for column in SECONDARY_MATCH_COLUMNS
        )
        return struct(*fields)

    key_structs = array(
        *map(build_key_struct, combinations(SECONDARY_MATCH_COLUMNS, 2))
    )
    match_keys = records.select("customer_id", "name", "age", inline(key_structs))
    return match_keys.dropna(thresh=2, subset=SECONDARY_MATCH_COLUMNS)


def consolidate_customer_records(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate cleaned customers to one row per id, preventing join fan-out.

    Each column takes the id's most frequent non-null value, with ties broken by the smallest value.
    ``row_count`` is the number of source rows for the record. Rows with a null id are dropped.
    """
    return deduplicate_by_mode(Bank(spark, source).customers)


def restore_marked_surnames(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest the original spelling of each surname in which corruption markers replaced letters.

    Candidates are the uncorrupted surnames that match at every other position. The best match is
    the most frequent candidate, with ties broken by code point order.
    """
    surname_counts = materialize(
        scan_table(spark, source, "customerinfo")
        .groupBy("surname")
        .agg(count("*").alias("row_count"))
    )
    corrupted = surname_counts.where(has_corruption_marker("surname"))
    candidates = (
        add_masked_variants(
            surname_counts.where(~has_corruption_marker("surname")),
            corrupted,
            "surname",
        )
        .groupBy("masked")
        .agg(
            count("*").alias("candidate_count"),
            min_by("surname", struct(-col("row_count"), "surname")).alias("best_match"),
        )
        .withColumnRenamed("masked", "surname")
    )
    return corrupted.join(candidates, "surname", "left").fillna({"candidate_count": 0})
