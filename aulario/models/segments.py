"""Cluster schools into segments with a similar publisher mix."""

from itertools import zip_longest

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    lit,
    sqrt,
)

from aulario.functions.text import all_non_empty
from aulario.sources.scratch import materialize

SEED = 7


def cluster_schools_by_publisher(
    adoptions: DataFrame,
    num_segments: int = 6,
    num_publishers: int = 20,
    min_rows: int = 10,
) -> DataFrame:
    """Assign each school in one edition a k-means ``segment`` and its ``distance`` to the centroid.

    A school's profile is each top publisher's share of its adoption rows. Schools with fewer than
    ``min_rows`` rows are excluded because their profiles are not meaningful.
    """
    share_cols = [f"share_{rank}" for rank in range(num_publishers)]
    profiles = materialize(
        _build_publisher_profiles(adoptions, share_cols).filter(
            col("adoption_rows") >= min_rows
        )
    )
    # MLlib's k-means fails with fewer than two distinct points.
    if len(profiles.select(*share_cols).distinct().take(2)) < 2:
        clustered = profiles.withColumn("segment", lit(0))
    else:
        features_df = profiles.withColumn(
            "features", array_to_vector(array(*share_cols))
        )
        estimator = KMeans(
            k=num_segments, seed=SEED, maxIter=50, tol=1e-3, predictionCol="segment"
        )
        clustered = estimator.fit(features_df).transform(features_df)

    # K-means may stop just short of convergence, so recompute centroids from the final assignments.
    centroids = clustered.groupBy("segment").agg(
        *(avg(name).alias(f"mean_{name}") for name in share_cols)
    )
    squared_diffs = ((col(name) - col(f"mean_{name}")) ** 2 for name in share_cols)
    return clustered.join(broadcast(centroids), "segment").select(
        "school_code",
        "adoption_rows",
        "segment",
        sqrt(sum(squared_diffs)).alias("distance"),
    )


def _build_publisher_profiles(adoptions: DataFrame, share_cols: list[str]) -> DataFrame:
    valid_df = adoptions.filter(all_non_empty("school_code", "publisher"))
    publisher_counts = (
        valid_df.groupBy("publisher").count().orderBy(desc("count"), "publisher")
    )
    top_publishers = [row.publisher for row in publisher_counts.take(len(share_cols))]
    return valid_df.groupBy("school_code").agg(
        count("*").alias("adoption_rows"),
        *(
            (count_if(col("publisher") == publisher) / count("*")).alias(share_col)
            for share_col, publisher in zip_longest(share_cols, top_publishers)
        ),
    )
