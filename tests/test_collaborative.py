import math
import random

import numpy as np
import pytest

from shelfmark.functions.scores import rmse
from shelfmark.operators import collaborative, factorization
from shelfmark.operators.rating_neighbours import cosine_knn
from shelfmark.operators.search import create_title_query
from shelfmark.plans import evaluation, recommendation
from shelfmark.sources.store import Store
from shelfmark.sources.tables import create_literal_table
from tests.comparison import assert_same_rows, defined_result, collect_rows

MATRIX_SCHEMA = "author string, book_name string, rating double"
RATINGS_SCHEMA = "rater string, title string, rating double"


def test_recommend_titles_matches_worked_example(spark):
    ratings = [
        ("A", "X", 4.0),
        ("B", "X", 3.0),
        ("A", "Y", 5.0),
        ("C", "Z", 2.0),
        ("B", "W", 1.0),
    ]
    matrix = create_literal_table(spark, ratings, MATRIX_SCHEMA)
    recommendations = collaborative.recommend_titles(
        matrix, create_title_query(spark, "X")
    ).drop("query_id")
    assert_same_rows(
        recommendations, [(1, "X", 1.0), (2, "Y", 0.8), (3, "W", 0.6), (4, "Z", 0.0)]
    )
    assert collaborative.recommend_titles(
        matrix, create_title_query(spark, "x")
    ).isEmpty()


def make_mixed_sign_ratings() -> list[tuple]:
    rng = random.Random(5)
    return [
        (
            f"A{min(rng.randrange(12), rng.randrange(12))}",
            f"T{rng.randrange(90)}",
            rating,
        )
        for rating in rng.choices([-4.0, -1.0, 0.0, 1.0, 4.0, 4.5], k=200)
    ]


EDGE_CASE_MATRICES = {
    "mixed signs": make_mixed_sign_ratings(),
    "three prolific authors and no two titles alike": [
        (author, f"T{i:03}", 3 * math.sin(i * step) + 1)
        for i in range(300)
        for author, step in (("A", 1), ("B", 2.3), ("C", 0.7), (f"D{i // 3}", 5))[
            i % 3 :
        ]
    ],
    "zeros lie far down the alphabet": [
        ("A", "U", -1.0),
        ("B", "V", 4.0),
        ("B", "W", 0.0),
    ]
    + [(author, f"T{i:03}", 4.0) for i in range(150) for author in ("A", f"C{i}")],
    "lighter titles win rounded ties by name": [("A", "Z", 4.0)]
    + [
        entry
        for i in range(30)
        for entry in (("A", f"T{i:02}", 4.0), (f"B{i}", f"T{i:02}", 3.0 - i * 1e-11))
    ],
}


def test_cosine_knn_avoids_all_pairs_for_one_prolific_author(spark):
    matrix = spark.range(60_000).selectExpr(
        "'A' AS author", "lpad(id, 5, '0') AS book_name", "1D + id % 4 AS rating"
    )
    neighbour_counts = (
        cosine_knn(matrix, "book_name", "author", n=2)
        .groupBy("rank", "neighbour")
        .count()
    )
    assert_same_rows(neighbour_counts, [(1, "00000", 60_000), (2, "00001", 60_000)])


def test_cosine_knn_avoids_all_pairs_for_titles_shared_by_two_prolific_authors(spark):
    titles = spark.range(60_000).selectExpr(
        "explode(array('A', 'B')) AS author", "lpad(id, 5, '0') AS book_name", "id"
    )
    matrix = titles.selectExpr("*", "IF(author = 'A', 5D, 1D + id % 3) AS rating")
    neighbour_counts = (
        cosine_knn(matrix, "book_name", "author", n=1).groupBy("neighbour").count()
    )
    assert_same_rows(neighbour_counts, [(f"0000{i}", 20_000) for i in range(3)])


def test_cosine_knn_avoids_all_pairs_for_shared_titles_with_distinct_vectors(spark):
    titles = spark.range(60_000).selectExpr(
        "explode(array('A', 'B')) AS author", "lpad(id, 5, '0') AS book_name", "id"
    )
    matrix = titles.selectExpr(
        "*", "IF(author = 'A', cos(id / 1e4), sin(id / 1e4)) AS rating"
    )
    neighbour_offsets = cosine_knn(matrix, "book_name", "author", n=2).selectExpr(
        "rank", "int(neighbour) - int(book_name) AS step"
    )
    assert_same_rows(
        neighbour_offsets.groupBy("rank", "step").count(),
        [(1, 0, 60_000), (2, -1, 59_999), (2, 1, 1)],
    )


@pytest.fixture(scope="module")
def planted(spark):
    """Generate ratings from 1 to 5 using rank-2 factors; return the training set, held-out rows and fitted model."""
    rng = np.random.default_rng(2)
    ratings = 3 + rng.choice([-1, 1], (40, 2)) @ rng.uniform(-1, 1, (2, 50))
    rows = [
        (f"A{a}", f"T{t}", ratings[a, t])
        for a, t in rng.permutation(np.argwhere(ratings)).tolist()
    ]
    train_df = create_literal_table(spark, rows[:1200], RATINGS_SCHEMA)
    return train_df, rows[1200:], factorization.factorize(train_df)


def test_factorization_predicts_held_out_ratings(spark, planted):
    _, held_out, model = planted
    predictions = factorization.predict_ratings(
        model,
        create_literal_table(spark, [*held_out, ("new", "new", None)], RATINGS_SCHEMA),
    )
    assert predictions.agg(rmse()).first()[0] < 0.3 * np.std(
        [rating for _, _, rating in held_out]
    )
    assert predictions.where("rater = 'new'").first().prediction == model.mean


@pytest.mark.parametrize("shelf_rows", [2, 1000])
def test_recommend_unrated_matches_brute_force_top_k(planted, monkeypatch, shelf_rows):
    monkeypatch.setattr(factorization, "FIRST_SHELF_ROWS", shelf_rows)
    monkeypatch.setattr(factorization, "TILE_ROWS", 16)
    train_df, held_out, model = planted
    title_params = {
        title: (bias, factors)
        for title, bias, factors in collect_rows(model.titles.frame)
    }
    expected = []
    for author, bias, author_factors in collect_rows(model.raters.frame):
        unrated = (title for rater, title, _ in held_out if rater == author)
        scores = [
            (
                model.mean
                + bias
                + title_params[title][0]
                + np.dot(author_factors, title_params[title][1]),
                title,
            )
            for title in unrated
        ]
        top_k = sorted(scores, reverse=True)[:3]
        expected += [
            (author, rank, title, np.clip(score, 1, 5))
            for rank, (score, title) in enumerate(top_k, 1)
        ]
    assert_same_rows(factorization.recommend_unrated(model, train_df, 3), expected)


def test_factorization_on_edge_cases_stores_factors_and_excludes_rated_titles(
    either_spark, awkward_dir, tmp_path
):
    recommendations = collect_rows(
        recommendation.factorize_rating_matrix(either_spark, awkward_dir, tmp_path)
    )
    rated_pairs = set(
        collect_rows(
            defined_result(awkward_dir, "rating_matrix").select(["author", "book_name"])
        )
    )
    assert not rated_pairs & {
        (author, title) for author, _, title, _ in recommendations
    }
    assert {author for author, *_ in recommendations} == {
        author for author, _ in rated_pairs
    }
    assert np.isfinite([rating for *_, rating in recommendations]).all()
    assert Store(either_spark, tmp_path).read("title_factors").count() == len(
        {title for _, title in rated_pairs}
    )


def test_factorization_recommends_above_average_books_and_is_no_worse_than_mean_baseline(
    spark, medium_dir
):
    recommendations = recommendation.factorize_rating_matrix(
        spark, medium_dir
    ).toPandas()
    mean_ratings = (
        defined_result(medium_dir, "rating_matrix")
        .to_pandas()
        .groupby("book_name")
        .rating.mean()
    )
    assert (
        recommendations.predicted_rating.between(1, 5).all()
        and mean_ratings[recommendations.book_name].min() > mean_ratings.mean()
    )
    rmse_by_predictor = dict(
        collect_rows(
            evaluation.evaluate_factorization(spark, medium_dir).select(
                "predictor", "rmse"
            )
        )
    )
    assert rmse_by_predictor["factors"] <= rmse_by_predictor["overall"]
