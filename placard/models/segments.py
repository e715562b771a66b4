"""K-means segmentation of locations by violation profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    map_keys,
    sqrt,
    try_element_at,
    zip_with,
)

from placard.functions.grading import code_family
from placard.operators.counts import as_map, count_by
from placard.runtime.scratch import materialize


def cluster_violation_profiles(
    citations: DataFrame, num_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Return each cited location's k-means ``segment`` and its profile's Euclidean ``distance`` to the centroid.

    A profile is the share of the location's citations in each code family. K-means is initialized from a sample,
    so results can vary when the same data is partitioned differently.
    """
    by_location = count_by(
        citations, "camis", code_family(col("violation_code")).alias("family")
    ).groupBy("camis")
    location_counts = materialize(
        by_location.agg(
            F.sum("count").alias("citations"), as_map("family").alias("counts")
        )
    )
    # Each family is one feature. Their number is bounded by the set of violation codes, not the data volume.
    families = sorted(
        family
        for (family,) in location_counts.select(explode(map_keys("counts")))
        .distinct()
        .collect()
    )
    if not families:
        return location_counts.select(
            "camis", "citations", lit(0).alias("segment"), lit(0.0).alias("distance")
        )

    family_counts = [
        coalesce(try_element_at("counts", lit(family)), lit(0)) for family in families
    ]
    profiles = location_counts.withColumn(
        "profile", array(*[count / col("citations") for count in family_counts])
    )
    profiles = profiles.withColumn("features", array_to_vector(col("profile")))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=1e-3, predictionCol="segment"
    ).fit(profiles)
    assignments = model.transform(profiles)

    centroid = array(*[avg(col("profile")[index]) for index in range(len(families))])
    centroids = assignments.groupBy("segment").agg(centroid.alias("mean"))
    squared_diffs = zip_with("profile", "mean", lambda value, mean: (value - mean) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assignments.join(broadcast(centroids), "segment").select(
        "camis", "citations", "segment", distance.alias("distance")
    )
