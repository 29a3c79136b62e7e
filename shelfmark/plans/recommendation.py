"""Title search and recommendation jobs. Queries come from ``title_queries``, or from ``title`` if provided."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import (
    cleaning,
    collaborative,
    factorization,
    features,
    search,
    tfidf,
)
from shelfmark.operators.joins import join_catalog_rows
from shelfmark.operators.ordering import union_by_name
from shelfmark.operators.rating_neighbours import cosine_knn
from shelfmark.operators.recommend import Recommender, same_cluster_rows
from shelfmark.plans.inputs import DataDir, Inputs
from shelfmark.sources.schemas import BOOK_CARD, BOOK_KEY
from shelfmark.sources.staging import checkpoint
from shelfmark.sources.store import Store

_RECOMMENDATION_COLUMNS = ["query_id", "rank", "row_id", *BOOK_CARD]


def search_titles(
    spark: SparkSession,
    data_dir: DataDir,
    title: str | None = None,
    literal: bool = False,
) -> DataFrame:
    """Find all books whose title matches a case-insensitive regular expression or a literal string."""
    inputs = Inputs(spark, data_dir)
    return search.search_titles(
        inputs.books.select("row_id", *BOOK_KEY), inputs.queries(title, literal)
    )


def resolve_seed(
    spark: SparkSession,
    data_dir: DataDir,
    title: str | None = None,
    literal: bool = False,
) -> DataFrame:
    """Return the seed book for each query, or the reason it could not be resolved."""
    inputs = Inputs(spark, data_dir)
    books = inputs.books.select("row_id", *BOOK_KEY)
    query_results = search.resolve_queries(books, inputs.queries(title, literal))
    return union_by_name(
        [
            query_results.filter("row_id IS NULL"),
            join_catalog_rows(books, query_results),
        ]
    )


def seed_similarity(
    spark: SparkSession,
    data_dir: DataDir,
    title: str | None = None,
    literal: bool = False,
) -> DataFrame:
    """Score every book in the catalog by its similarity to each query's seed book."""
    scores = Inputs(spark, data_dir).content_recommender(title, literal).similarities()
    return scores.select("query_id", "row_id", "seed_row_id", "score")


def recommend_content(
    spark: SparkSession,
    data_dir: DataDir,
    title: str | None = None,
    literal: bool = False,
    n: int = 10,
    full_rows: bool = False,
) -> DataFrame:
    """Recommend the books with the highest text similarity to the seed book."""
    recommendations = (
        Inputs(spark, data_dir).content_recommender(title, literal).content(n)
    )
    return (
        recommendations
        if full_rows
        else recommendations.select(*_RECOMMENDATION_COLUMNS, "score")
    )


def explain_recommendations(
    spark: SparkSession,
    data_dir: DataDir,
    title: str | None = None,
    literal: bool = False,
    n: int = 10,
) -> DataFrame:
    """Return the three shared terms that contribute most to each content-based recommendation's score."""
    return Inputs(spark, data_dir).content_recommender(title, literal).reasons(n)


def recommend_cluster(
    spark: SparkSession,
    data_dir: DataDir,
    title: str | None = None,
    literal: bool = False,
    n: int = 10,
    full_rows: bool = False,
) -> DataFrame:
    """Recommend the first ``n`` books in the seed book's cluster."""
    inputs = Inputs(spark, data_dir)
    recommendations = Recommender(
        inputs.books,
        inputs.queries(title, literal),
        labels=inputs.labels(inputs.weights),
    ).cluster(n)
    return (
        recommendations
        if full_rows
        else recommendations.select(*_RECOMMENDATION_COLUMNS, "cluster", "cluster_size")
    )


def cluster_mates(
    spark: SparkSession, data_dir: DataDir, title: str = "ring", literal: bool = False
) -> DataFrame:
    """Return all books in the same cluster as the first title match, including the match itself."""
    inputs = Inputs(spark, data_dir)
    labels = inputs.labels(inputs.weights)
    seed = search.resolve_seeds(
        inputs.books, inputs.queries(title, literal)
    ).frame.selectExpr("seed_row_id AS row_id")
    cluster_members = same_cluster_rows(labels, join_catalog_rows(labels, seed))
    return (
        inputs.books.drop("cluster")
        .join(cluster_members, "row_id")
        .select("row_id", *BOOK_CARD, "cluster")
    )


def recommend_hybrid(
    spark: SparkSession,
    data_dir: DataDir,
    title: str | None = None,
    literal: bool = False,
    n: int = 5,
) -> DataFrame:
    """Return the dashboard's hybrid recommendations: content-based results first, then cluster-based results."""
    return (
        Inputs(spark, data_dir)
        .hybrid_recommender(title, literal, n)
        .hybrid(n)
        .select(*_RECOMMENDATION_COLUMNS, "leg")
    )


def recommend_hybrid_cards(
    spark: SparkSession,
    data_dir: DataDir,
    title: str | None = None,
    literal: bool = False,
    n: int = 5,
) -> DataFrame:
    """Return hybrid recommendations with content-based results deduplicated on title, author and rating."""
    return (
        Inputs(spark, data_dir)
        .hybrid_recommender(title, literal, n)
        .hybrid_cards(n)
        .select(*_RECOMMENDATION_COLUMNS, "leg")
    )


def recommend_hidden_gems(
    spark: SparkSession,
    data_dir: DataDir,
    title: str | None = None,
    literal: bool = False,
    n: int = 5,
) -> DataFrame:
    """Recommend the hidden gems with the highest text similarity to the seed book."""
    return (
        Inputs(spark, data_dir)
        .content_recommender(title, literal)
        .hidden_gems(n)
        .select(*_RECOMMENDATION_COLUMNS, "score")
    )


def recommend_from_feeds(
    spark: SparkSession,
    data_dir: DataDir,
    title: str = "ring",
    literal: bool = False,
    n: int = 5,
) -> DataFrame:
    """Run end to end: clean the raw feeds, compute TF-IDF weights and recommend the books most similar to a title."""
    inputs = Inputs(spark, data_dir)
    catalog = cleaning.with_row_ids(cleaning.clean_catalog(*inputs.feeds))
    weights = tfidf.fit_weights(features.with_text(catalog), inputs.stop_words)
    recommendations = Recommender(catalog, title, weights, regex=not literal).content(n)
    return recommendations.select("rank", *cleaning.PAIR_IDS, *BOOK_CARD, "score")


def rating_matrix(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build the author-by-title matrix of mean ratings in long format."""
    return collaborative.rating_matrix(Inputs(spark, data_dir).books)


def rating_matrix_wide(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Pivot the queried titles' ratings into one array per author, and write the title order to ``titles``."""
    inputs = Inputs(spark, data_dir)
    matrix = collaborative.rating_matrix(inputs.books)
    columns = collaborative.matrix_columns(
        matrix, inputs.queries().selectExpr("title_pattern AS book_name")
    )
    Store(spark, out_dir).overwrite(titles=columns.frame)
    return collaborative.pivot_ratings(matrix, columns)


def recommend_collaborative(
    spark: SparkSession, data_dir: DataDir, title: str | None = None, n: int = 5
) -> DataFrame:
    """Recommend each queried title's nearest neighbours in the rating matrix. Titles must match exactly."""
    inputs = Inputs(spark, data_dir)
    return collaborative.recommend_titles(
        collaborative.rating_matrix(inputs.books), inputs.queries(title), n
    )


def title_neighbours(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None, n: int = 5
) -> DataFrame:
    """Write every title's collaborative recommendations to ``title_neighbours``, sorted for lookup."""
    neighbours = cosine_knn(rating_matrix(spark, data_dir), "book_name", "author", n)
    sorted_neighbours = neighbours.repartitionByRange("book_name").sortWithinPartitions(
        "book_name", "rank"
    )
    return (
        Store(spark, out_dir)
        .overwrite(title_neighbours=sorted_neighbours)
        .read("title_neighbours")
    )


def author_neighbours(spark: SparkSession, data_dir: DataDir, n: int = 5) -> DataFrame:
    """Find each author's nearest neighbours by cosine similarity of their title ratings."""
    return cosine_knn(rating_matrix(spark, data_dir), "author", "book_name", n)


def factorize_rating_matrix(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None, n: int = 5
) -> DataFrame:
    """Fit and store biases and latent factors, and return each author's top unrated titles by predicted rating."""
    matrix = checkpoint(
        rating_matrix(spark, data_dir).withColumnsRenamed(
            collaborative.RATER_COLUMN_MAPPING
        )
    )
    model = factorization.factorize(matrix)
    with Store(spark, out_dir).commit(mean_rating=model.mean) as txn:
        txn.overwrite_all(
            author_factors=model.raters.frame, title_factors=model.titles.frame
        )
    return factorization.recommend_unrated(model, matrix, n).toDF(
        "author", "rank", "book_name", "predicted_rating"
    )
