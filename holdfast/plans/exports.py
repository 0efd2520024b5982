"""CSV exports for spreadsheet users."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    isnull,
    length,
    lit,
    md5,
    regexp_replace,
    substring,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from holdfast.bank import Bank
from holdfast.operators.cleaning import require_no_violations
from holdfast.plans.dashboards import customer_profiles
from holdfast.sources.scratch import materialize
from holdfast.sources.store import Store
from holdfast.sources.tables import Source

# A worksheet is limited to 1,048,576 rows, including the header.
MAX_SHEET_ROWS = 1_048_575

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_for_spreadsheets(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rows_per_file: int = MAX_SHEET_ROWS,
) -> DataFrame:
    """Publish customer profiles as CSV files partitioned by region, with control totals.

    Files are written under ``profiles``, in one directory per region name. Nulls are written as
    empty fields and empty strings as ``""``. Nothing is published unless the files read back as the
    same rows. Returns ``control_totals``, computed from the exported files.
    """
    profiles = materialize(customer_profiles(Bank(spark, source)))
    with Store(spark, output).publish() as version:
        export_path = f"{version.path}/profiles"
        # Unlike repartition, the rebalance hint splits a large region across several tasks.
        by_region = profiles.withColumn("region", _region_folder_name()).hint(
            "rebalance", "region"
        )
        writer = by_region.write.partitionBy("region").option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.options(**_CSV_OPTIONS).csv(export_path)
        actual_totals = materialize(
            _compute_control_totals(read_export(spark, export_path, profiles.schema))
        )
        comparison = (
            actual_totals.union(_compute_control_totals(profiles))
            .groupBy(actual_totals.columns)
            .count()
        )
        require_no_violations(
            comparison.where("count != 2"),
            "of control totals differ after reading back",
        )
        return version.write("control_totals", actual_totals.drop("checksum"))


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read exported CSV files with the given schema."""
    # Spark reads both empty fields and nullValue as null. Setting nullValue to a sentinel that
    # never occurs in the data preserves quoted empty strings.
    options = {
        "nullValue": uuid.uuid4().hex,
        "multiLine": True,
        "recursiveFileLookup": True,
    }
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **options).csv(path)


def _region_folder_name() -> Column:
    """Build a filesystem-safe directory name that is unique per region name."""
    region_name = col("geography_location")
    slug = substring(regexp_replace(region_name, "[^A-Za-z0-9]+", "_"), 1, 40)
    hash_suffix = substring(md5(region_name), 1, 12)
    return coalesce(concat(slug, lit("-"), hash_suffix), lit("none"))


def _compute_control_totals(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy("geography_location").agg(
        count("*").alias("row_count"),
        count_distinct("customer_id").alias("customers"),
        count("bank_doj").alias("dated_rows"),
        count_if(isnull("surname")).alias("null_surnames"),
        zeroifnull(F.sum(length("surname"))).alias("surname_length"),
        F.sum("balance").cast("decimal(38,2)").alias("total_balance"),
        F.sum(xxhash64(*profiles.columns).cast("decimal(20,0)")).alias("checksum"),
    )
