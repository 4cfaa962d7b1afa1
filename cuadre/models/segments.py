"""Cluster books by spending profile, so that each can be compared with its peers."""

from functools import partial
from itertools import accumulate

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadre.functions.columns import all_not_null
from cuadre.functions.ledger import is_expense, upper_category
from cuadre.operators.joins import lookup_join
from cuadre.runtime import cached, materialize, run_concurrently
from cuadre.schemas import LONG, schema

_INDEX_BUCKETS = 1024
_KMEANS_RUNS = 4


def segment_books(
    ledger: DataFrame, num_segments: int = 5, min_rows: int = 20
) -> DataFrame:
    """Assign each book with at least ``min_rows`` categorised expenses a ``segment`` and centroid ``distance``.

    A book's profile is the share of its expenses in each category, and segments are k-means clusters of
    the profiles. Profiles are sparse vectors over all categories, regardless of cardinality.
    """
    counts = (
        ledger.filter(is_expense() & all_not_null("categoria"))
        .groupBy("libro_id", upper_category())
        .count()
    )
    books = (
        counts.groupBy("libro_id")
        .agg(F.sum("count").alias("n_rows"))
        .filter(F.col("n_rows") >= min_rows)
    )
    shares = lookup_join(counts, books, ["libro_id"]).withColumn(
        "share", F.col("count") / F.col("n_rows")
    )
    shares = materialize(shares, "profiles")
    with cached(_build_feature_vectors(shares)) as profiles:
        assignments = materialize(
            _assign_segments(profiles, num_segments).select("libro_id", "segment"),
            "segments",
        )
    return _with_distances(lookup_join(shares, assignments, ["libro_id"]), assignments)


def _build_feature_vectors(shares: DataFrame) -> DataFrame:
    """Encode each book's category shares as a sparse ``features`` vector.

    Categories are indexed within hash buckets, so only the bucket sizes are collected to the driver.
    """
    bucket = F.pmod(F.xxhash64("categoria"), F.lit(_INDEX_BUCKETS))
    categories = materialize(
        shares.select("categoria").distinct().withColumn("bucket", bucket), "categories"
    )
    bucket_sizes = dict(categories.groupBy("bucket").count().collect())
    *offsets, num_features = accumulate(
        (bucket_sizes.get(i, 0) for i in range(_INDEX_BUCKETS)), initial=0
    )
    index_in_bucket = (
        F.row_number().over(Window.partitionBy("bucket").orderBy("categoria")) - 1
    )
    bucket_offset = F.expr(f"array({', '.join(map(str, offsets))})[bucket]")
    category_indices = categories.select(
        "categoria", (bucket_offset + index_in_bucket).alias("at")
    )

    books = lookup_join(shares, category_indices, ["categoria"]).groupBy("libro_id")
    books = books.agg(
        F.sort_array(F.collect_list(F.struct("at", "share"))).alias("entries")
    )
    # Match the storage layout of VectorUDT so that the struct is read back as a sparse vector.
    vector_expr = f"named_struct('type', 0Y, 'size', {num_features}, 'indices', entries.at, 'values', entries.share) AS features"
    return materialize(
        books.selectExpr("libro_id", vector_expr),
        "vectors",
        schema(libro_id=LONG, features=VectorUDT()),
    )


def _assign_segments(profiles: DataFrame, k: int) -> DataFrame:
    """Run k-means to convergence from several seeds, preferring the most non-empty clusters, then the lowest cost."""
    k = profiles.select(F.unwrap_udt("features")).distinct().limit(k).count()
    if k < 2:
        return profiles.withColumn("segment", F.lit(0))

    def fit(seed: int) -> KMeansModel:
        # The block solver fails if initialization finds fewer than k centroids.
        return KMeans(
            k=k, seed=seed, initSteps=k, maxIter=200, tol=1e-6, solver="row"
        ).fit(profiles)

    models = run_concurrently(
        profiles.sparkSession,
        {seed: partial(fit, seed) for seed in range(_KMEANS_RUNS)},
    ).values()
    best = min(
        models,
        key=lambda model: (
            -sum(map(bool, model.summary.clusterSizes)),
            model.summary.trainingCost,
        ),
    )
    return best.transform(profiles).withColumnRenamed("prediction", "segment")


def _with_distances(shares: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute each book's Euclidean distance to its segment's centroid.

    The squared distance is the sum of squared differences over the book's categories, plus the sum of
    squared centroid values over all other categories.
    """
    sizes = assignments.groupBy("segment").agg(F.count("*").alias("size"))
    sums = shares.groupBy("segment", "categoria").agg(F.sum("share").alias("sum"))
    # Use decimals so the sums of squares cancel exactly for a book that has all of its segment's categories.
    square = F.pow("mean", 2).cast("decimal(28, 24)")
    centroids = sums.join(sizes, "segment").select(
        "segment", "categoria", (F.col("sum") / F.col("size")).alias("mean")
    )
    centroids = materialize(centroids.withColumn("square", square), "segment-means")
    squared_norms = centroids.groupBy("segment").agg(
        F.sum("square").alias("all_squares")
    )
    books = (
        lookup_join(shares, centroids, ["segment", "categoria"])
        .groupBy("libro_id", "n_rows", "segment")
        .agg(
            F.sum(F.pow(F.col("share") - F.col("mean"), 2)).alias("own"),
            F.sum("square").alias("own_squares"),
        )
    )
    distance = F.sqrt(F.col("own") + (F.col("all_squares") - F.col("own_squares")))
    return lookup_join(books, squared_norms, ["segment"]).select(
        "libro_id", "n_rows", "segment", distance.alias("distance")
    )
