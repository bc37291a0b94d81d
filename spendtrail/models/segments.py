"""Segment customers by recency, order count and spend (RFM) with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendtrail.functions.money import as_double
from spendtrail.models.regression import feature_vector
from spendtrail.workspace import checkpoint_dataframe

MEASURES = ("recency_days", "order_count", "spend")
COORDINATES = tuple(f"{measure}_z" for measure in MEASURES)

# Convergence tolerance in standard deviations: k-means stops once no centroid moves further than this.
_CENTROID_TOLERANCE = 0.005
_MAX_PASSES = 500


def segment_customers(
    customers: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add the `COORDINATES` columns and a `segment` to the output of `recency_frequency_spend`.

    Segments are numbered by ascending spend. Features are log-transformed and standardised so that no single measure
    or large account dominates the distances.
    """
    customers = checkpoint_dataframe(customers.withColumn("spend", as_double("spend")))
    log_cols = [F.expr(f"log1p(greatest({measure}, 0))") for measure in MEASURES]
    num_customers, *moments = customers.agg(
        F.count("*"), *(F.struct(F.avg(col), F.stddev_pop(col)) for col in log_cols)
    ).first()
    z_scores = [
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(log_cols, moments)
    ]
    scaled = customers.withColumns(dict(zip(COORDINATES, z_scores)))
    if num_customers == 0:
        return scaled.withColumn("segment", F.lit(0))

    vectors = scaled.select("*", feature_vector(COORDINATES))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=_MAX_PASSES, tol=_CENTROID_TOLERANCE
    ).fit(vectors)
    if model.summary.numIter >= _MAX_PASSES:
        raise RuntimeError(
            f"The segments have not converged after {_MAX_PASSES} passes"
        )
    centroids = [tuple(reversed(centroid)) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(vectors).select(
        *scaled.columns, F.get(segment_ids, "prediction").alias("segment")
    )


def compute_segment_centroids(segmented: DataFrame) -> DataFrame:
    """Return each segment's size and centroid, in both standardised and original units."""
    means = (F.avg(name).alias(name) for name in (*COORDINATES, *MEASURES))
    return segmented.groupBy("segment").agg(F.count("*").alias("customers"), *means)
