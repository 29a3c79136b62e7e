import pytest

from shelfmark.operators import search, tfidf
from shelfmark.operators.features import with_text
from shelfmark.operators.recommend import Recommender, same_cluster_rows
from shelfmark.plans import evaluation, preparation, recommendation
from shelfmark.sources.staging import checkpoint
from shelfmark.sources.tables import create_literal_table
from tests import shop
from tests.comparison import assert_same_rows, defined_result, collect_rows


@pytest.fixture(scope="module")
def ask(spark):
    catalog_df = shop.frame(
        spark, "books", shop.make_books("red fox", "red fox", "red hen hen", "blue owl")
    )
    weights_df = checkpoint(
        tfidf.fit_weights(with_text(catalog_df), shop.frame(spark, "stop_words", []))
    )
    labels_df = create_literal_table(
        spark, enumerate([0, 0, 0, 1]), "row_id bigint, cluster int"
    )
    return lambda title: Recommender(catalog_df, title, weights_df, labels_df)


def collect_ranked_ids(ranked_df) -> list[int]:
    return [
        row_id for _, row_id in sorted(collect_rows(ranked_df.select("rank", "row_id")))
    ]


@pytest.mark.parametrize(
    ("title", "expected"),
    [("Title 0", [1, 2]), ("Title 1", [1, 2]), ("Title 3", [0, 1])],
)
def test_content_skips_top_match_and_pads_with_unrelated_books(ask, title, expected):
    assert collect_ranked_ids(ask(title).content(2)) == expected


def test_only_hybrid_cards_keeps_duplicates_across_recommenders(ask):
    recommender = ask("Title 0")
    assert collect_ranked_ids(recommender.cluster()) == [0, 1, 2]
    assert collect_ranked_ids(recommender.hybrid()) == [1, 2, 3, 0]
    assert collect_ranked_ids(recommender.hybrid_cards()) == [1, 2, 3, 0, 1]


@pytest.mark.parametrize("title", ["no such title", "[unclosed"])
def test_query_without_seed_returns_no_rows(ask, title):
    assert collect_ranked_ids(ask(title).hybrid()) == []


@pytest.mark.parametrize(
    ("pattern", "regex", "expected"),
    [
        ("dune", True, ("found", 0)),
        ("Dune (Book 1)", True, ("no_match", None)),
        ("Dune (Book 1)", False, ("found", 2)),
    ],
)
def test_seed_resolves_to_first_match_not_best_match(spark, pattern, regex, expected):
    titles_df = create_literal_table(
        spark,
        enumerate(["Far Dunes", "Dune", "Dune (Book 1)"]),
        "row_id bigint, book_name string",
    )
    result_df = search.resolve_queries(
        titles_df, search.create_title_query(spark, pattern, regex)
    )
    assert_same_rows(result_df.select("status", "row_id"), [expected])


@pytest.mark.parametrize(
    "job", [recommendation.search_titles, recommendation.resolve_seed]
)
def test_batched_queries_match_reference_result(spark, awkward_dir, monkeypatch, job):
    monkeypatch.setattr(search, "QUERIES_PER_PASS", 7)
    assert_same_rows(job(spark, awkward_dir), defined_result(awkward_dir, job.__name__))


def test_full_rows_option_includes_catalog_columns(spark, awkward_dir):
    recommendations_df = recommendation.recommend_content(
        spark, awkward_dir, "ring", n=3, full_rows=True
    )
    assert recommendations_df.count() == 3 and {
        "description",
        "price_y",
        "score",
    } <= set(recommendations_df.columns)


def test_same_cluster_rows_includes_seed(spark):
    labelled_df = create_literal_table(
        spark, enumerate([0, 1, 0]), "row_id bigint, cluster int"
    )
    assert_same_rows(
        same_cluster_rows(labelled_df, labelled_df.filter("row_id = 2")).select(
            "row_id"
        ),
        [(0,), (2,)],
    )


def test_comparison_matches_individual_recommenders_on_clustered_catalog(
    spark, awkward_dir, tmp_path
):
    comparison_rows = evaluation.compare_recommenders(spark, awkward_dir).collect()
    labels = dict(
        collect_rows(
            preparation.cluster_catalog(spark, awkward_dir, tmp_path).select(
                "row_id", "cluster"
            )
        )
    )
    jobs_by_method = {
        "content": recommendation.recommend_content,
        "cluster": recommendation.recommend_cluster,
        "hybrid": recommendation.recommend_hybrid_cards,
    }
    for method, job in jobs_by_method.items():
        expected_df = job(spark, [tmp_path, awkward_dir], n=5).select(
            "query_id", "rank", "row_id", "rating"
        )
        actual_rows = [
            (row.query_id, row.rank, row.row_id, row.rating)
            for row in comparison_rows
            if row.method == method
        ]
        assert_same_rows(actual_rows, expected_df)

    seeds = dict(
        collect_rows(
            defined_result(awkward_dir, "resolve_seed").select(["query_id", "row_id"])
        )
    )
    assert all(
        (row.cluster, row.seed_cluster)
        == (labels[row.row_id], labels[seeds[row.query_id]])
        for row in comparison_rows
    )
