"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.codes import lookup_value
from starloom.reports.customers import compute_rfm_measures
from starloom.scratch import pin

_MEASURES = ("recency_days", "order_count", "revenue")


def customer_segments(
    sales: DataFrame, today: date, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster buyers with k-means on their log-transformed, standardized RFM measures.

    Segments are numbered from 1 in descending order of centroid revenue.
    """
    buyers = pin(compute_rfm_measures(sales, today), "buyers")
    if buyers.isEmpty():
        return buyers.withColumn("segment_no", F.lit(1))

    points = buyers.withColumn(
        "point", F.array(*[F.log1p(F.greatest(name, F.lit(0))) for name in _MEASURES])
    )
    points = points.withColumn("raw", array_to_vector("point"))
    points = (
        StandardScaler(inputCol="raw", outputCol="features", withMean=True)
        .fit(points)
        .transform(points)
    )
    # The default solver crashes when there are fewer distinct points than segments.
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01, solver="row").fit(
        points
    )

    centroids = model.clusterCenters()
    clusters_by_revenue = sorted(
        range(len(centroids)), key=lambda cluster: -centroids[cluster][-1]
    )
    segment_by_cluster = {
        cluster: segment_no
        for segment_no, cluster in enumerate(clusters_by_revenue, start=1)
    }
    assigned = model.transform(points).withColumn(
        "segment_no", lookup_value(F.col("prediction"), segment_by_cluster)
    )
    return _fill_empty_segments(assigned, num_segments).select(
        *buyers.columns, "segment_no"
    )


def _fill_empty_segments(assigned: DataFrame, num_segments: int) -> DataFrame:
    """Reassign a point to each empty segment where possible, without emptying another segment.

    K-means can leave a segment empty when there are very few distinct points.
    """
    retained_points = dict(assigned.groupBy("segment_no").agg(F.min("point")).collect())
    empty_segments = [
        segment_no
        for segment_no in range(1, num_segments + 1)
        if segment_no not in retained_points
    ]
    if not empty_segments:
        return assigned
    point = F.col("point")
    candidates = (
        assigned.filter(point != lookup_value(F.col("segment_no"), retained_points))
        .select(point)
        .distinct()
    )
    selected = candidates.orderBy(point.desc()).take(len(empty_segments))
    reassignments = [
        F.when(point == F.lit(row.point), segment_no)
        for row, segment_no in zip(selected, empty_segments)
    ]
    return assigned.withColumn("segment_no", F.coalesce(*reassignments, "segment_no"))
