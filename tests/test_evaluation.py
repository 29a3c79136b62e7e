import random

import pytest

from shelfmark.operators import text_regression
from shelfmark.plans.evaluation import predict_rating_from_text, split_train_test
from shelfmark.settings import BROADCAST_MODEL_BYTES
from shelfmark.sources.store import Store
from tests import shop
from tests.comparison import assert_same_rows, defined_result, collect_rows
from tests.traffic import measure_shuffle_bytes


def test_text_model_beats_mean_baseline_on_held_out_ratings(
    spark, medium_dir, tmp_path
):
    predictions = predict_rating_from_text(spark, medium_dir, tmp_path)
    held_out = defined_result(medium_dir, "mean_baseline").select(["row_id", "rating"])
    assert_same_rows(predictions.select("row_id", "rating"), held_out)
    rmse_by_predictor = dict(
        collect_rows(Store(spark, tmp_path).read("metrics").select("predictor", "rmse"))
    )
    assert rmse_by_predictor["text"] < 0.95 * rmse_by_predictor["overall"]


def test_predictions_depend_only_on_text_without_test_label_leakage(
    spark, awkward_dir, tmp_path
):
    predictions = dict(
        collect_rows(predict_rating_from_text(spark, awkward_dir).drop("rating"))
    )
    texts = dict(
        collect_rows(
            defined_result(awkward_dir, "engineer_features").select(
                ["row_id", "combined_features"]
            )
        )
    )
    text_prediction_pairs = {
        (texts[row_id], prediction) for row_id, prediction in predictions.items()
    }
    assert (
        len(text_prediction_pairs)
        == len(dict(text_prediction_pairs))
        < len(predictions)
    )

    books = [
        row | {"rating": 1.0} if row["row_id"] in predictions else row
        for row in shop.make_edge_case_tables()["books"]
    ]
    new_predictions = predict_rating_from_text(spark, shop.write(tmp_path, books=books))
    assert_same_rows(new_predictions.drop("rating"), predictions.items())


@pytest.mark.parametrize(
    "ratings", [[None] * 6, [4.0] * 6, [1.0, 2.0, 3.0, 4.0, 5.0, 5.0]]
)
def test_predicts_valid_ratings_with_uninformative_training_data(
    spark, tmp_path, ratings
):
    books = [
        shop.make_book(row_id, "same text", rating=rating)
        for row_id, rating in enumerate(ratings)
    ]
    predictions = predict_rating_from_text(spark, shop.write(tmp_path, books=books))
    assert predictions.filter("prediction BETWEEN 0 AND 5").count() == 2


def test_additional_training_iterations_do_not_reshuffle_books(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(200)]
    books = [
        shop.make_book(
            row_id, " ".join(rng.sample(vocabulary, 40)), rating=rng.uniform(1, 5)
        )
        for row_id in range(3000)
    ]
    data_dir = shop.write(tmp_path, books=books)
    full_fit_bytes = measure_shuffle_bytes(
        spark, lambda: predict_rating_from_text(spark, data_dir)
    )
    monkeypatch.setattr(text_regression, "MAX_STEPS", 1)
    assert full_fit_bytes < 1.1 * measure_shuffle_bytes(
        spark, lambda: predict_rating_from_text(spark, data_dir)
    )


def test_predictions_match_with_model_broadcast_disabled(spark, awkward_dir):
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set(BROADCAST_MODEL_BYTES.key, "-1")
    assert_same_rows(
        *(
            predict_rating_from_text(session, awkward_dir)
            for session in (spark, no_broadcast_session)
        )
    )
