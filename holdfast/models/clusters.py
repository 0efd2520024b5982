"""Customer segmentation using k-means clustering instead of fixed bands."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if

from holdfast.bank import Bank
from holdfast.functions.ratios import percent
from holdfast.models.features import (
    MEASURES,
    measure_scales,
    model_customers,
    standardized,
)
from holdfast.operators.kmeans import fit_kmeans
from holdfast.sources.scratch import materialize
from holdfast.sources.store import Store
from holdfast.sources.tables import Source


def cluster_customers(
    spark: SparkSession, source: Source, output: str | None = None, segments: int = 5
) -> DataFrame:
    """Cluster customers into segments with k-means, excluding those with missing features.

    Publishes and returns ``customer_segments``, which holds each customer's segment and squared
    distance to its centroid in standardized units. Also publishes ``segment_profiles``, which holds
    each segment's centroid in the original units, size and churn rate.
    """
    customers = materialize(
        model_customers(Bank(spark, source))
        .select(
            "customer_id", "exited", *(col(name).cast("double") for name in MEASURES)
        )
        .dropna(subset=MEASURES)
    )
    _, scales = measure_scales(customers, MEASURES)
    scaled_features = standardized(customers, scales)
    model = fit_kmeans(scaled_features, "customer_id", MEASURES, segments)
    assignments = model.assign(scaled_features).withColumnRenamed("cluster", "segment")
    profiles = assignments.groupBy("segment").agg(
        *(scale.restore(avg(name)).alias(name) for name, scale in scales.items()),
        count("*").alias("customers"),
        percent(count_if(col("exited") == 1), count("*"), 2).alias("churn_rate"),
    )
    with Store(spark, output).publish() as version:
        published_tables = version.write_all(
            segment_profiles=profiles,
            customer_segments=assignments.select(
                "customer_id", "segment", "squared_distance"
            ),
        )
    return published_tables["customer_segments"]
