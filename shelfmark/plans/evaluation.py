"""Jobs that evaluate rating predictions on held-out books and measure recommendation quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators import collaborative, evaluation, factorization, kmeans, tfidf
from shelfmark.operators.joins import join_catalog_rows
from shelfmark.operators.ordering import union_by_name
from shelfmark.operators.recommend import Recommender
from shelfmark.operators.search import resolve_seeds
from shelfmark.operators.text_regression import fit_rating_model
from shelfmark.plans.inputs import DataDir, Inputs
from shelfmark.sources.schemas import BOOK_CARD
from shelfmark.sources.staging import checkpoint, run_concurrently
from shelfmark.sources.store import Store


def split_train_test(
    spark: SparkSession, data_dir: DataDir, test_size: float = 0.2, seed: int = 42
) -> DataFrame:
    """Split the catalog deterministically into training and test sets, with an exact test fraction."""
    split = evaluation.split_train_test(Inputs(spark, data_dir).books, test_size, seed)
    return split.select("row_id", "side", "rating")


def mean_baseline(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Predict the mean training rating for every test book, and add actual and predicted relevance labels."""
    return evaluation.with_relevance(
        evaluation.mean_baseline(split_train_test(spark, data_dir))
    ).drop("side")


def evaluate_rating_baseline(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report error, precision and recall for the baseline that predicts the mean training rating."""
    return evaluation.evaluate_baseline(split_train_test(spark, data_dir))


def compare_rating_predictors(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Check whether genre, author or cluster means predict test ratings better than the overall mean."""
    inputs = Inputs(spark, data_dir)
    group_columns = ["genre", "author", "cluster"]
    split = evaluation.split_train_test(inputs.books_with_genre.drop("cluster"))
    labelled = split.join(inputs.labels(inputs.weights), "row_id").select(
        "row_id", "side", "rating", *group_columns
    )
    return evaluation.compare_mean_predictors(checkpoint(labelled), group_columns)


def predict_rating_from_text(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Predict test ratings from text, then write ``predictions`` and the model and baseline ``metrics``."""
    inputs = Inputs(spark, data_dir)
    split = evaluation.split_train_test(inputs.books.select("row_id", "rating"))
    model = fit_rating_model(split.filter("side = 'train'"), inputs.vectors)
    test = split.filter("side = 'test'").drop("side")
    weights = tfidf.tfidf_weights(
        inputs.engineered.join(test, "row_id", "left_semi"), inputs.vectors.vocabulary
    )
    with Store(spark, out_dir).commit() as txn:
        predictions = txn.overwrite(
            "predictions", model.predict(test, checkpoint(weights))
        )
        predictions_by_model = {
            "text": predictions,
            "overall": evaluation.mean_baseline(split),
        }
        txn.overwrite("metrics", evaluation.prediction_metrics(predictions_by_model))
    return predictions


def evaluate_factorization(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare biased matrix factorization against the mean training rating on the test set."""
    split = evaluation.split_train_test(
        Inputs(spark, data_dir).books.select("row_id", *BOOK_CARD)
    )
    datasets = collaborative.rating_matrix(
        split.filter("side = 'train'")
    ), split.filter("side = 'test'")
    train_matrix, test = (
        df.withColumnsRenamed(collaborative.RATER_COLUMN_MAPPING) for df in datasets
    )
    predictions = factorization.predict_ratings(
        factorization.factorize(checkpoint(train_matrix)), test
    )
    return evaluation.prediction_metrics(
        {"factors": predictions, "overall": evaluation.mean_baseline(split)}
    )


def recommender_precision(
    spark: SparkSession, data_dir: DataDir, n: int = 5
) -> DataFrame:
    """Compute precision (the fraction of well-rated results) for the content, cluster and hybrid recommenders."""
    recommender = Inputs(spark, data_dir).hybrid_recommender(n=n)
    recommendations = {
        "hybrid": recommender.hybrid(n),
        "content": recommender.content(n),
        "cluster": recommender.cluster(n),
    }
    return evaluation.list_precision(recommendations)


def compare_recommenders(
    spark: SparkSession, data_dir: DataDir, n: int = 5
) -> DataFrame:
    """Return content, cluster and hybrid recommendations for comparison, fitting TF-IDF and clusters once."""
    inputs = Inputs(spark, data_dir)
    books, queries = inputs.books, inputs.queries()
    resolved_seeds, vectors = run_concurrently(
        spark, lambda: resolve_seeds(books, queries), lambda: inputs.vectors
    )
    weights = tfidf.postings(vectors.frame.repartition("row_id")).withColumnRenamed(
        "term_id", "term"
    )
    recommender = Recommender(
        books, resolved_seeds, weights, lambda: kmeans.fit_labels(vectors)
    )
    methods = {
        "hybrid": recommender.hybrid_cards,
        "content": recommender.content,
        "cluster": recommender.cluster,
    }
    output_columns = ["query_id", "method", "rank", "row_id", *BOOK_CARD]
    recommendations = union_by_name(
        [
            method(n).withColumn("method", F.lit(name)).select(*output_columns)
            for name, method in methods.items()
        ]
    )
    seed_clusters = recommender.seed_clusters().withColumnRenamed(
        "cluster", "seed_cluster"
    )
    return (
        join_catalog_rows(recommender.labels, recommendations)
        .join(seed_clusters, "query_id")
        .select(*output_columns, "cluster", "seed_cluster")
    )
