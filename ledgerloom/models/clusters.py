"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    datediff,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from ledgerloom.functions.amounts import total
from ledgerloom.operators.execution import materialize

RFM_FEATURES = ("recency_days", "buying_days", "spend")


def build_rfm_profiles(billing: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's days since last purchase, number of distinct purchase days and total spend."""
    return (
        billing.filter("customer != '' AND cancelled IS NULL AND amount_payable > 0")
        .filter(col("billing_date") <= as_of)
        .groupBy("customer")
        .agg(
            datediff(lit(as_of), F.max("billing_date")).alias("recency_days"),
            count_distinct("billing_date").alias("buying_days"),
            total("amount_payable").alias("spend"),
        )
    )


def assign_clusters(
    profiles: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Add a `cluster_id` using k-means.

    Features are log-transformed, so that a few large buyers do not each get their own cluster, and
    then standardised, so that they carry equal weight.
    """
    profiles = materialize(profiles)
    log_features = [log1p(feature) for feature in RFM_FEATURES]
    moments = profiles.select(
        *(struct(avg(feature), stddev_pop(feature)) for feature in log_features)
    ).first()
    # Drop constant features. Rounding error can leave their standard deviation just above 0.
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(log_features, moments)
        if (stddev or 0) > 1e-12
    ]
    if not scaled_features:
        return profiles.withColumn("cluster_id", lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster_id"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
