"""Investment styles: k-means clusters of funds by the mix of industries that they trade."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    first,
    from_json,
    greatest,
    inline,
    lit,
    min_by,
    sort_array,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from fundflow.analytics.sectors import compute_fund_specialization
from fundflow.analytics.trades import valid_trades
from fundflow.operators.joins import lookup
from fundflow.operators.ranking import number_rows
from fundflow.scratch import materialize

MAX_ITERATIONS = 50
SEED = 13
# Floating-point error alone can put identical profiles this far from their centroid.
_ROUNDING_TOLERANCE = 1e-12


def cluster_styles(
    activity: DataFrame, companies: DataFrame, k: int = 8
) -> tuple[DataFrame, DataFrame]:
    """Cluster funds by industry profile and return the assignments and the centroids.

    A fund's profile is its fraction of traded shares in each industry. Profiles are sparse, so any number of
    industries is supported. The assignments have ``fund_code``, ``top_industry``, ``cluster`` and the Euclidean
    ``distance`` to the centroid. The centroids have one row per ``cluster`` and traded ``industry``, with
    ``n_funds`` and ``mean_fraction``. There are ``k`` clusters unless there are fewer distinct profiles.
    """
    profiles = _build_profiles(activity, companies)
    assignments = (
        profiles.withColumn("cluster", lit(0))
        if profiles.isEmpty()
        else _k_means(profiles, k)
    )
    while True:
        centroids = materialize(_compute_centroids(assignments))
        distances = materialize(_with_centroid_distance(assignments, centroids))
        farthest_by_cluster = dict(
            distances.groupBy("cluster")
            .agg(F.max(struct("distance", "fund_code")))
            .collect()
        )
        max_distance, farthest_fund = max(
            farthest_by_cluster.values(), default=(0, None)
        )
        if len(farthest_by_cluster) == k or max_distance <= _ROUNDING_TOLERANCE:
            return distances, centroids
        # k-means can leave a cluster empty. Reseed it with the profile farthest from its centroid.
        farthest_hash = (
            assignments.filter(col("fund_code") == farthest_fund)
            .select(xxhash64("profile"))
            .first()[0]
        )
        new_cluster = when(
            xxhash64("profile") == farthest_hash,
            min(set(range(k)) - set(farthest_by_cluster)),
        )
        assignments = assignments.withColumn(
            "cluster", new_cluster.otherwise(col("cluster"))
        )


def _build_profiles(activity: DataFrame, companies: DataFrame) -> DataFrame:
    """Build each fund's ``top_industry`` and ``profile``, an array of ``(dimension, industry, fraction)`` structs."""
    industry_mix = materialize(
        compute_fund_specialization(valid_trades(activity), companies)
    )
    industry_index = number_rows(
        industry_mix.select("industry").distinct(), ["industry"], "dimension", start=0
    )
    entry = struct("dimension", "industry", col("fund_fraction").alias("fraction"))
    by_fund = lookup(industry_mix, industry_index, ["industry"], "inner").groupBy(
        "fund_code"
    )
    top_industry = min_by("industry", "industry_rank").alias("top_industry")
    return materialize(
        by_fund.agg(top_industry, sort_array(collect_list(entry)).alias("profile"))
    )


def _k_means(profiles: DataFrame, k: int) -> DataFrame:
    n_dimensions = 1 + profiles.agg(F.max(array_max("profile.dimension"))).first()[0]
    features = _sparse_vector(
        n_dimensions, col("profile.dimension"), col("profile.fraction")
    )
    features_df = materialize(profiles.withColumn("features", features))
    model = KMeans(k=k, seed=SEED, maxIter=MAX_ITERATIONS, predictionCol="cluster").fit(
        features_df
    )
    return materialize(model.transform(features_df).drop("features"))


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column through a JSON round trip, as Spark has no built-in function to create one."""
    fields = (
        lit(0).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    vector_json = to_json(struct(struct(*fields).alias("vector")))
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def _compute_centroids(assignments: DataFrame) -> DataFrame:
    cluster_sizes = assignments.groupBy("cluster").agg(count("*").alias("n_funds"))
    entries = assignments.select("cluster", inline("profile"))
    sums = entries.groupBy("cluster", "industry").agg(F.sum("fraction").alias("sum"))
    mean = (col("sum") / col("n_funds")).alias("mean_fraction")
    return lookup(sums, cluster_sizes, ["cluster"], "inner").select(
        "cluster", "n_funds", "industry", mean
    )


def _with_centroid_distance(assignments: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute each fund's Euclidean ``distance`` to its cluster centroid.

    Industries missing from the fund's sparse profile contribute the centroid's squared norm minus its squared
    components for the industries that are present.
    """
    mean = col("mean_fraction")
    norms = centroids.groupBy("cluster").agg(
        F.sum(mean**2).alias("squared_length"), count("*").alias("n_industries")
    )
    entries = assignments.select(
        "fund_code", "top_industry", "cluster", inline("profile")
    )
    joined = lookup(
        entries,
        lookup(centroids, norms, ["cluster"], "inner"),
        ["cluster", "industry"],
        "inner",
    )
    missing_sq = greatest(first("squared_length") - F.sum(mean**2), lit(0.0))
    distance_sq = F.sum((col("fraction") - mean) ** 2) + when(
        count("*") < first("n_industries"), missing_sq
    ).otherwise(0)
    return joined.groupBy("fund_code", "top_industry", "cluster").agg(
        sqrt(distance_sq).alias("distance")
    )
