import pytest

from shelfmark.operators import tfidf
from shelfmark.operators.features import with_text
from shelfmark.operators.similarity import compute_cosine_scores
from tests import shop
from tests.comparison import assert_same_rows, collect_rows


@pytest.fixture
def stop_words(spark):
    return shop.frame(spark, "stop_words", shop.FIXED_TABLES["stop_words"])


def test_tfidf_weights_and_cosine_scores_match_known_values(spark, stop_words):
    books_df = with_text(
        shop.frame(
            spark,
            "books",
            shop.make_books("red fox", "red fox", "red hen hen", "blue owl"),
        )
    )
    idf = dict(
        collect_rows(tfidf.fit_vocabulary(books_df, stop_words).select("term", "idf"))
    )
    assert [idf["red"], idf["fox"], idf["hen"]] == pytest.approx(
        [1.223144, 1.510826, 1.916291], abs=1e-6
    )

    weights_df = tfidf.fit_weights(books_df, stop_words)
    seed_weights_df = weights_df.filter("row_id = 0")
    assert dict(collect_rows(seed_weights_df.drop("row_id"))) == pytest.approx(
        {"red": 0.629228, "fox": 0.777221}, abs=1e-6
    )
    scores = dict(
        collect_rows(
            compute_cosine_scores(seed_weights_df, weights_df).select("row_id", "score")
        )
    )
    assert scores == pytest.approx({0: 1, 1: 1, 2: 0.191307}, abs=1e-6)


def test_term_counts_does_not_truncate_long_text_and_skips_nulls(spark, stop_words):
    books_df = shop.frame(
        spark, "books", shop.make_books("ha ho the " * 100_000 + "end", None)
    )
    counts_df = tfidf.term_counts(books_df, stop_words, "description")
    assert_same_rows(counts_df, [(0, "ha", 100_000), (0, "ho", 100_000), (0, "end", 1)])
