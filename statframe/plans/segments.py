"""Customer segments brought back to the customers: labels, centres and complaints.

Segments are the three k-means clusters and the density clusters of the
marketing study; customers with a null among the clustering columns have none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.operators import cluster
from statframe.operators.common import attach_columns
from statframe.plans.marketing import CLUSTER_COLUMNS, KEY, LABEL, customers, marketing_dbscan, marketing_kmeans_segments


def marketing_customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """All customers with their k-means ``segment`` and ``density_cluster``; both null where a clustering column is."""
    segments = marketing_kmeans_segments(spark, folder).withColumnRenamed("cluster", "segment")
    density = marketing_dbscan(spark, folder).withColumnRenamed("cluster", "density_cluster")
    return attach_columns(customers(spark, folder), segments.join(density, KEY), [KEY])


def marketing_segment_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """Complaint rate per segment, apart for customers whom the density clusters leave out as noise."""
    known = marketing_customer_segments(spark, folder).where("segment is not null")
    groups = known.groupBy("segment", (F.col("density_cluster") == -1).alias("outlier")).agg(
        F.count("*").alias("customers"), F.count_if(F.col(LABEL) == 1).alias("complaints"))
    return groups.withColumn("complaint_rate", F.col("complaints") / F.col("customers"))


def marketing_kmeans_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Size and unscaled mean of the clustering columns per k-means segment."""
    df = customers(spark, folder)
    segments, _ = cluster.kmeans_segments(df, CLUSTER_COLUMNS, KEY, 3, 10, 42)
    return df.join(segments, KEY).groupBy("cluster").agg(F.count("*").alias("size"), *[F.avg(c).alias(c) for c in CLUSTER_COLUMNS])
