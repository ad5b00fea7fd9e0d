"""Segment buyers by purchase and service behaviour."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, datediff, lit, log1p

from forecourt.functions.money import exact_sum
from forecourt.sources.scratch import materialize

_FEATURES = ("recency_days", "sale_count", "total_spent", "ticket_count")


def segment_buyers(
    sales: DataFrame,
    tickets: DataFrame,
    as_of: date,
    num_segments: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Return the four features and the k-means `segment` of each customer with a priced sale before `as_of`.

    Features are log-transformed so that fleet customers do not dominate the centroids, then scaled to unit variance.
    """
    purchase_stats = (
        sales.filter(
            col("customer_id").isNotNull()
            & (col("invoice_date") < as_of)
            & (col("price_amount") > 0)
        )
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max("invoice_date")).alias("recency_days"),
            count("*").alias("sale_count"),
            exact_sum("price_amount").alias("total_spent"),
        )
    )
    ticket_counts = tickets.groupBy("customer_id").agg(count("*").alias("ticket_count"))
    buyers = materialize(
        purchase_stats.join(ticket_counts, "customer_id", "left").fillna(
            {"ticket_count": 0}
        )
    )
    if buyers.isEmpty():
        return buyers.withColumn("segment", lit(0))

    features = buyers.withColumn(
        "logged", array_to_vector(array(*map(log1p, _FEATURES)))
    )
    scaler = StandardScaler(inputCol="logged", outputCol="features", withMean=True)
    # The default solver fails when there are fewer distinct points than segments.
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=100,
        tol=0.01,
        solver="row",
        predictionCol="segment",
    )
    return (
        Pipeline(stages=[scaler, kmeans])
        .fit(features)
        .transform(features)
        .select(*buyers.columns, "segment")
    )
