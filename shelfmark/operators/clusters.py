"""Assign books to given centroids and summarise the resulting clusters.

Centroids are rows of ``cluster``, a term and ``weight``; a missing term has weight 0. They are kept in a DataFrame
throughout, so they can span the whole vocabulary. Labels are rows of ``row_id`` and ``cluster``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.books import is_hidden_gem
from shelfmark.functions.scores import SCORE_SCALE, ranking_order
from shelfmark.operators.joins import lookup_join, lookup_join_preserving_partitions
from shelfmark.operators.ordering import union_by_name, top_per_group
from shelfmark.sources.staging import checkpoint, stage


def with_sq_distances(
    catalog: DataFrame, weights: DataFrame, centroids: DataFrame, term_col: str = "term"
) -> DataFrame:
    """Add ``distances``, an array of each ``cluster`` with its squared Euclidean ``sq_distance``.

    The distance is |book|^2 + |centroid|^2 - 2 book.centroid, so only shared terms need to be joined.
    """
    sq_norms = dict(
        sorted(
            centroids.groupBy("cluster").agg(F.expr("sum(weight * weight)")).collect()
        )
    )
    if not sq_norms:
        return catalog.selectExpr(
            "*",
            "CAST(array() AS array<struct<cluster: int, sq_distance: double>>) AS distances",
        )

    columns = {cluster: f"_centre_{index}" for index, cluster in enumerate(sq_norms)}
    centroids_by_term = centroids.groupBy(term_col).agg(
        *(
            F.expr(f"sum(IF(cluster = {cluster}, weight, 0)) AS {column}")
            for cluster, column in columns.items()
        )
    )
    partial_distances = (
        lookup_join_preserving_partitions(
            weights, centroids_by_term, [term_col], "left"
        )
        .groupBy("row_id")
        .agg(
            *(
                F.expr(f"sum(weight * (weight - 2 * coalesce({name}, 0))) AS {name}")
                for name in columns.values()
            )
        )
    )
    distances_sql = ", ".join(
        f"struct({cluster} AS cluster, greatest({sq_norms[cluster]!r}D + coalesce({column}, 0), 0) AS sq_distance)"
        for cluster, column in columns.items()
    )
    joined = catalog.join(partial_distances, "row_id", "left")
    return joined.selectExpr("*", f"array({distances_sql}) AS distances").drop(
        *columns.values()
    )


def nearest_cluster(df: DataFrame) -> DataFrame:
    """Replace ``distances`` with the nearest ``cluster`` and its ``sq_distance``, breaking ties by lowest id."""
    candidates_sql = f"transform(distances, d -> struct(rint(d.sq_distance * {SCORE_SCALE}D) AS rounded, d AS centre))"
    return (
        df.selectExpr("*", f"array_min({candidates_sql}).centre AS _nearest")
        .withColumns(
            {name: F.col(f"_nearest.{name}") for name in ("cluster", "sq_distance")}
        )
        .drop("distances", "_nearest")
    )


def assign_clusters(
    catalog: DataFrame, weights: DataFrame, centroids: DataFrame, term_col: str = "term"
) -> DataFrame:
    """Add ``cluster`` and ``sq_distance``. A book with no terms (a zero vector) gets the smallest-norm centroid."""
    return nearest_cluster(with_sq_distances(catalog, weights, centroids, term_col))


def cluster_sizes(labels: DataFrame) -> DataFrame:
    return labels.groupBy("cluster").agg(F.count("*").alias("cluster_size"))


def cluster_means(
    weights: DataFrame, labels: DataFrame, term_col: str = "term"
) -> DataFrame:
    """Return each cluster's mean vector, with its ``cluster_size`` and the ``n_books`` containing each term.

    Each cluster also gets a placeholder row with a null term and zero weight, so an all-zero centroid is not lost.
    """
    term_sums = (
        weights.join(labels.select("row_id", "cluster"), "row_id")
        .groupBy("cluster", term_col)
        .agg(F.sum("weight").alias("total"), F.count("*").alias("n_books"))
    )
    sizes = stage(cluster_sizes(labels))
    placeholders = sizes.frame.selectExpr("cluster", "0D AS total", "0L AS n_books")
    with_sizes = lookup_join(
        union_by_name([term_sums, placeholders]),
        sizes,
        ["cluster"],
        spread_by=[term_col],
    )
    return with_sizes.selectExpr(
        "cluster", term_col, "total / cluster_size AS weight", "n_books", "cluster_size"
    )


def absorb(centroids: DataFrame, weights: DataFrame, labels: DataFrame) -> DataFrame:
    """Update each centroid to the combined mean of its ``cluster_size`` existing books and its newly labelled ones.

    A centroid that has never been assigned a book is unchanged.
    """
    columns = ["cluster", "term", "weight", "cluster_size"]
    previous_sizes = centroids.groupBy("cluster").agg(
        F.max("cluster_size").alias("cluster_size")
    )
    sizes = (
        previous_sizes.unionByName(cluster_sizes(labels))
        .groupBy("cluster")
        .agg(F.sum("cluster_size").alias("size"))
    )
    partial_means = centroids.select(*columns).union(
        cluster_means(weights, labels).select(*columns)
    )
    return (
        lookup_join(partial_means, sizes, ["cluster"], spread_by=["term"])
        .filter("cluster_size > 0 OR size = 0")
        .groupBy("cluster", "term", "size")
        .agg(
            F.expr(
                "sum(weight * coalesce(try_divide(cluster_size, size), 1)) AS weight"
            )
        )
        .selectExpr("cluster", "term", "weight", "size AS cluster_size")
    )


def top_terms(weights: DataFrame, labels: DataFrame, n: int = 10) -> DataFrame:
    means = cluster_means(weights, labels).filter("term IS NOT NULL")
    ranked = top_per_group(means, ["cluster"], ranking_order("term", score="weight"), n)
    return ranked.selectExpr(
        "cluster", "rank", "term", "weight AS mean_weight", "n_books"
    )


def cluster_profiles(labelled_books: DataFrame) -> DataFrame:
    """Return each cluster's book, author and hidden gem counts, mean rating and price, and most common genre."""
    books = checkpoint(
        labelled_books.select(
            "cluster", "author", "genre", "rating", "price_x", "number_of_reviews_x"
        )
    )
    cluster_stats = books.groupBy("cluster").agg(
        F.count("*").alias("n_books"),
        F.count_distinct("author").alias("n_authors"),
        F.avg("rating").alias("mean_rating"),
        F.avg("price_x").alias("mean_price"),
        F.count_if(is_hidden_gem()).alias("n_gems"),
    )
    genre_counts = books.groupBy("cluster", F.col("genre").alias("top_genre")).agg(
        F.count("*").alias("n_top_genre")
    )
    top_genres = top_per_group(
        genre_counts, ["cluster"], [F.desc("n_top_genre"), "top_genre"], 1
    ).drop("rank")
    return cluster_stats.join(top_genres, "cluster")


def silhouette(weights: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the exact mean silhouette using squared Euclidean distance, per cluster and ``overall``.

    A book's mean distance to the books in a cluster equals its distance to their centroid plus the within-cluster
    variance, so no pairwise join is needed.
    """
    means = checkpoint(cluster_means(weights, labels))
    books = checkpoint(
        with_sq_distances(labels.select("row_id", "cluster"), weights, means)
    )
    own_distance = "filter(distances, d -> d.cluster = cluster)[0].sq_distance"
    cluster_stats = books.groupBy("cluster").agg(
        F.count("*").alias("size"), F.expr(f"avg({own_distance}) AS spread")
    )
    stats_map = cluster_stats.selectExpr(
        "map_from_entries(collect_list(struct(cluster, struct(size, spread))))"
    )

    other_distances = "filter(distances, d -> d.cluster <> cluster)"
    scores = (
        books.withColumn("stats", stats_map.scalar())
        .selectExpr(
            "cluster",
            f"try_divide(({own_distance} + stats[cluster].spread) * stats[cluster].size, stats[cluster].size - 1) AS a",
            f"array_min(transform({other_distances}, d -> d.sq_distance + stats[d.cluster].spread)) AS b",
        )
        .selectExpr(
            "cluster",
            """CASE WHEN b IS NULL THEN NULL
                    WHEN a IS NULL OR greatest(a, b) < 1e-12 THEN 0D
                    ELSE (b - a) / greatest(a, b) END AS score""",
        )
    )
    per_cluster = scores.groupBy("cluster").agg(
        F.count("*").alias("n_books"), F.avg("score").alias("silhouette")
    )
    return per_cluster.selectExpr(
        "collect_list(struct(*)) AS clusters",
        "sum(n_books * silhouette) / sum(n_books) AS overall",
    ).selectExpr("inline(clusters)", "overall")
