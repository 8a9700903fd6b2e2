"""Grouping patients with open gaps into outreach segments."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscope.functions.frames import coalesce_zero
from gapscope.sources.scratch import checkpoint_rows

_ROWS_PER_PARTITION = 1_000_000
_MIN_PARTITIONS = 8


def cluster_gap_patients(
    gaps: DataFrame,
    patients: DataFrame,
    visits: DataFrame,
    segments: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster the patients of ``open_gaps`` who have a known age, by k-means.

    The features are age, gap count and the logarithms of recent visits and of all-time cost, each
    standardised.
    """
    profiles = checkpoint_rows(
        gaps.join(patients.dropna(subset="age"), "patient_id")
        .join(visits, "patient_id", "left")
        .select(
            "patient_id",
            "age",
            "gap_count",
            coalesce_zero("encounters_last_12m").alias("encounters_last_12m"),
            coalesce_zero("total_cost").cast("decimal(28,2)").alias("total_cost"),
        )
    )
    features = [
        F.col("age"),
        F.col("gap_count"),
        F.log1p("encounters_last_12m"),
        F.log1p(F.greatest("total_cost", F.lit(0))),
    ]
    # Rounded, the moments do not depend on the order in which partitions were summed.
    moments = [
        F.array(F.round(F.avg(x), 9), F.round(F.stddev_pop(x), 9)) for x in features
    ]
    count, *scales = profiles.agg(F.count("*"), *moments).first()
    if count == 0:
        return profiles.withColumn("segment", F.lit(0))
    standardised = [
        (x - mean) / spread if spread else F.lit(0.0)
        for x, (mean, spread) in zip(features, scales, strict=True)
    ]
    points = profiles.withColumn("features", array_to_vector(F.array(*standardised)))

    # k-means draws its first centres partition by partition. A layout that depends on the rows
    # alone makes the seed give the same segments on any cluster.
    partitions = max(_MIN_PARTITIONS, math.ceil(count / _ROWS_PER_PARTITION))
    laid_out = points.repartition(partitions, "patient_id").sortWithinPartitions(
        "patient_id"
    )
    # The block solver fails when there are fewer distinct points than segments.
    k_means = KMeans(k=segments, seed=seed, maxIter=50, tol=0.01, solver="row")
    return (
        k_means.setPredictionCol("segment")
        .fit(laid_out)
        .transform(points)
        .drop("features")
    )
