from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest

from shelfmark.operators import reports, selection, statistics
from shelfmark.operators.distribution import RatingDistribution, count_ratings
from shelfmark.operators.features import with_genre
from shelfmark.plans import exploration
from shelfmark.plans.inputs import Inputs
from shelfmark.sources.tables import create_literal_table
from tests import shop
from tests.comparison import assert_same_rows, defined_result, collect_rows


def make_rating_distribution(spark, ratings, bins=None) -> RatingDistribution:
    return RatingDistribution(
        count_ratings(create_literal_table(spark, zip(ratings), "rating double")), bins
    )


def test_last_bin_includes_upper_edge(spark):
    histogram_df = make_rating_distribution(
        spark, [1.0, 2.0, 3.0, 4.0, 5.0, None], bins=2
    ).histogram()
    assert_same_rows(histogram_df, [(0, 1.0, 3.0, 2), (1, 3.0, 5.0, 3)])


def test_automatic_bins_match_numpy(either_spark):
    ratings = np.random.default_rng(1).normal(4, 0.4, 1502)
    counts, edges = np.histogram(ratings, "auto")
    expected_rows = zip(
        range(len(counts)), edges.tolist(), edges[1:].tolist(), counts.tolist()
    )
    assert_same_rows(
        make_rating_distribution(either_spark, ratings).histogram(), expected_rows
    )


def test_constant_ratings_produce_one_bin_and_empty_density(spark):
    distribution = make_rating_distribution(spark, [4.1, 4.1, 4.1])
    assert_same_rows(distribution.histogram(), [(0, 4.1, 4.1, 3)])
    assert distribution.density().isEmpty()


def test_correlation_drops_nulls_pairwise_and_is_null_for_constant_columns(spark):
    rows = [(1.0, 1, 0.1), (2.0, 2, 0.1), (3.0, 3, 0.1), (9.0, None, 0.1)]
    df = create_literal_table(spark, rows, "a double, b bigint, c double")
    correlations_df = statistics.correlation_matrix(df, ["a", "b", "c"]).filter(
        "col_a = 'a'"
    )
    assert_same_rows(
        correlations_df, [("a", "a", 4, 1.0), ("a", "b", 3, 1.0), ("a", "c", 4, None)]
    )


def test_dashboard_filters_apply_to_top_books_but_not_hidden_gems_or_genre_options(
    spark,
):
    books = [
        shop.make_book(0, ranks_and_genre="Crime,#1", rating=4.0),
        shop.make_book(
            1, ranks_and_genre="Poems,#1", rating=5.0, number_of_reviews_x=3
        ),
        shop.make_book(2, ranks_and_genre="Crime,#2"),
    ]
    catalog_df = shop.frame(spark, "books", books)
    filters_df = shop.frame(
        spark,
        "dashboard_filters",
        [{"filter_id": 1, "genre": "Crime", "min_rating": 0.0}],
    )
    tables = reports.dashboard_tables(catalog_df, filters_df)
    panel_books_df = (
        tables["panels"].filter("author IS NOT NULL").select("panel", "label")
    )
    assert_same_rows(panel_books_df, [("top_books", "Title 0"), ("gems", "Title 1")])
    assert_same_rows(
        tables["genre_options"].select("position", "genre"),
        enumerate(["All", "Crime", "Poems"]),
    )
    assert_same_rows(tables["title_options"].select("book_name"), [("Title 0",)])

    filtered_df = selection.filter_min_rating(
        selection.filter_genre(with_genre(catalog_df), "Crime"), 0
    )
    assert_same_rows(filtered_df.select("row_id"), [(0,)])
    assert_same_rows(statistics.count_genres(with_genre(catalog_df)), [(2,)])


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def grouped(request):
    """Return a data directory and its books grouped by genre, plus a group containing all books."""
    data_dir = request.getfixturevalue(request.param)
    groups = defaultdict(list)
    for row in defined_result(data_dir, "engineer_features").to_pylist():
        groups[False, row["genre"]].append(row)
        groups[True, "All"].append(row)
    return data_dir, groups


def test_approx_distinct_counts_are_within_five_percent(spark, grouped):
    data_dir, groups = grouped
    estimates = exploration.approx_catalog_counts(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(groups)
    for row in estimates:
        books = groups[row[:2]]
        assert row.n_books == len(books)
        assert row.n_titles == pytest.approx(
            len({book["book_name"] for book in books}), rel=0.05
        )
        assert row.n_authors == pytest.approx(
            len({book["author"] for book in books}), rel=0.05
        )


def test_approx_quartiles_are_within_one_percent_rank_error(spark, grouped):
    data_dir, groups = grouped
    values = {
        (*group, measure): sorted(
            book[measure] for book in books if book[measure] is not None
        )
        for group, books in groups.items()
        for measure in statistics.MEASURES
    }
    estimates = exploration.approx_genre_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in estimates) == sorted(
        key for key in values if values[key]
    )
    for row in estimates:
        sorted_values = values[row[:3]]
        tolerance = 0.01 * row.n + 1
        assert row.n == len(sorted_values)
        for quantile, estimate in zip((0.25, 0.5, 0.75), row[4:]):
            min_rank = bisect_left(sorted_values, estimate) + 1
            max_rank = bisect_right(sorted_values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * row.n <= max_rank + tolerance
            )


def test_scatter_sample_has_exact_size_and_is_uniform_and_deterministic(
    spark, medium_dir
):
    sample = collect_rows(exploration.scatter_sample(spark, medium_dir))
    points_df = selection.rating_vs_reviews(Inputs(spark, medium_dir).books)
    population = collect_rows(points_df)
    assert len(set(sample)) == 1000 and set(sample) <= set(population)
    assert_same_rows(selection.uniform_sample(points_df.repartition(5)), sample)
    for column_index in (0, 2, 3):
        sample_values, population_values = (
            np.sort([row[column_index] for row in rows])
            for rows in (sample, population)
        )
        ecdfs = [
            np.searchsorted(values, population_values, side="right") / len(values)
            for values in (sample_values, population_values)
        ]
        assert np.abs(ecdfs[0] - ecdfs[1]).max() < 0.08


@pytest.mark.parametrize("rows", [3, 200_000])
def test_uniform_sample_returns_requested_size_capped_at_row_count(spark, rows):
    assert selection.uniform_sample(
        spark.range(rows).toDF("row_id"), 10
    ).count() == min(rows, 10)
