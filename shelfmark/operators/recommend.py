"""Content, cluster and hybrid recommendations for title queries."""

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.scores import ranking_order
from shelfmark.operators.clusters import assign_clusters, cluster_sizes
from shelfmark.operators.joins import join_catalog_rows, lookup_join
from shelfmark.operators.neighbours import nearest_books
from shelfmark.operators.ordering import merge_ranked_lists, top_per_group
from shelfmark.operators.search import resolve_seeds, create_title_query
from shelfmark.operators.selection import select_book_cards, filter_hidden_gems
from shelfmark.operators.similarity import (
    top_matches,
    compute_cosine_scores,
    top_similar,
    get_seed_weights,
)
from shelfmark.operators.tfidf import Vectors
from shelfmark.sources.schemas import BOOK_KEY
from shelfmark.sources.staging import Staged, checkpoint, run_concurrently, stage

CLUSTER_LIST_LENGTH = 10

# Number of leading catalog rows to assign to clusters first; usually enough to fill every cluster's list.
CATALOG_PREFIX_ROWS = 1000


class Recommender:
    """Recommends books from a catalog for one title pattern or a table of title queries.

    A query's *seed* is the first book whose title matches; a query without a seed returns no rows.
    Content recommendations need the catalog's long-form ``weights``, and cluster recommendations its ``labels``.
    Results contain ``query_id``, ``rank`` and each book's catalog row, and rankings are cached across methods.

    Queries may also be pre-resolved with ``resolve_seeds``. For large query sets, pass the catalog's ``vectors``
    to use a tiled nearest-neighbour search instead of a join on terms. If ``labels`` is a callable, the hybrid
    methods evaluate it concurrently with the content recommendations.
    """

    def __init__(
        self,
        catalog: DataFrame,
        queries: DataFrame | Staged | str,
        weights: DataFrame | None = None,
        labels: DataFrame | Callable[[], DataFrame] | None = None,
        regex: bool = True,
        vectors: Vectors | None = None,
    ):
        if isinstance(queries, str):
            queries = create_title_query(catalog.sparkSession, queries, regex)
        self.seeds = (
            queries if isinstance(queries, Staged) else resolve_seeds(catalog, queries)
        )
        self._vectors = vectors
        self._catalog = catalog.drop("cluster")
        self._weights = weights
        self._labels = labels
        self._lists: dict[str, tuple[int, Staged]] = {}

    def content(self, n: int = 10) -> DataFrame:
        """Return the books whose text is most similar to the seed's, with their ``score``."""
        return join_catalog_rows(self._catalog, self._staged(self._content_lists, n))

    def cluster(self, n: int = CLUSTER_LIST_LENGTH) -> DataFrame:
        """Return the first books of the seed's ``cluster`` in table order, which may include the seed."""
        return join_catalog_rows(self._catalog, self._staged(self._cluster_lists, n))

    def hybrid(self, n: int = 5) -> DataFrame:
        """Return deduplicated content results, padded with cluster results. Scores are not blended."""
        sources = self._legs(n, CLUSTER_LIST_LENGTH)
        return merge_ranked_lists(
            sources, ["query_id"], self._catalog.drop("row_id").columns, n
        )

    def hybrid_cards(self, n: int = 5) -> DataFrame:
        """Like ``hybrid``, but deduplicate content results on the card columns and allow a book in both sources."""
        sources = self._legs(n, n)
        sources["content"] = select_book_cards(
            sources["content"], "query_id", "rank", "row_id"
        )
        return merge_ranked_lists(
            sources, ["query_id"], ["leg", *self._catalog.drop("row_id").columns], n
        )

    def hidden_gems(self, n: int = 5) -> DataFrame:
        """Return the hidden gems whose text is most similar to the seed's, excluding the seed's own editions."""
        keys = self._catalog.select("row_id", *BOOK_KEY)
        gems = filter_hidden_gems(self._catalog).select(*keys.columns)
        seed_keys = join_catalog_rows(keys, self._seed_rows()).selectExpr(
            "row_id AS seed_row_id", "book_name AS seed_name", "author AS seed_author"
        )
        scores = self._scores(self._weights.join(gems, "row_id", "left_semi")).join(
            gems, "row_id"
        )
        candidates = lookup_join(scores, seed_keys.distinct(), ["seed_row_id"]).filter(
            "book_name <> seed_name OR author <> seed_author"
        )
        ranked = top_matches(candidates.select("seed_row_id", "row_id", "score"), n)
        return join_catalog_rows(self._catalog, self._per_query(ranked))

    def reasons(self, n: int = 10, n_terms: int = 3) -> DataFrame:
        """Return the shared terms with the largest ``contribution`` to each content recommendation's score."""
        ranked = (
            self._staged(self._content_lists, n)
            .frame.join(self.seeds.frame, "query_id")
            .drop("score")
        )
        seed_weights = get_seed_weights(self._weights, self.seeds).toDF(
            "seed_row_id", "term", "seed_weight"
        )
        terms = lookup_join(
            join_catalog_rows(self._weights, ranked),
            seed_weights,
            ["seed_row_id", "term"],
        ).selectExpr(
            "query_id", "rank", "row_id", "term", "seed_weight * weight AS contribution"
        )
        return top_per_group(
            terms,
            ["query_id", "rank"],
            ranking_order("term", "contribution"),
            n_terms,
            "position",
        )

    def similarities(self) -> DataFrame:
        """Return ``query_id``, ``seed_row_id``, ``row_id`` and ``score`` for books sharing a term with the seed."""
        return lookup_join(self._scores(self._weights), self.seeds, ["seed_row_id"])

    def seed_clusters(self) -> DataFrame:
        return join_catalog_rows(self.labels, self._seed_rows()).select(
            "query_id", "cluster"
        )

    @cached_property
    def labels(self) -> DataFrame:
        return (self._labels() if callable(self._labels) else self._labels).select(
            "row_id", "cluster"
        )

    def _legs(self, n_content: int, n_cluster: int) -> dict[str, DataFrame]:
        steps = partial(self.content, n_content), partial(self.cluster, n_cluster)
        return dict(
            zip(
                ("content", "cluster"),
                run_concurrently(self._catalog.sparkSession, *steps),
            )
        )

    def _seed_rows(self) -> Staged:
        return self.seeds.narrowed(
            lambda seeds: seeds.withColumnRenamed("seed_row_id", "row_id")
        )

    def _scores(self, candidates: DataFrame) -> DataFrame:
        return compute_cosine_scores(
            get_seed_weights(self._weights, self.seeds), candidates
        )

    def _per_query(self, ranked: DataFrame) -> DataFrame:
        return self.seeds.frame.join(ranked, "seed_row_id").drop("seed_row_id")

    def _content_lists(self, n: int) -> DataFrame:
        if self._vectors:
            scores = nearest_books(
                stage(get_seed_weights(self._vectors.frame, self.seeds)),
                self._vectors,
                n + 1,
            )
        else:
            scores = self._scores(self._weights)
        return self._per_query(top_similar(scores, self._catalog, self.seeds.frame, n))

    def _cluster_lists(self, n: int) -> DataFrame:
        first_books = top_per_group(self.labels, ["cluster"], ["row_id"], n).join(
            cluster_sizes(self.labels), "cluster"
        )
        return self.seed_clusters().join(first_books, "cluster")

    def _staged(self, build_fn: Callable[[int], DataFrame], n: int) -> Staged:
        """Return the top ``n`` results per query, reusing a cached ranking if it is long enough."""
        cached_n, ranked = self._lists.get(build_fn.__name__, (-1, None))
        if cached_n < n:
            ranked = stage(build_fn(n))
            self._lists[build_fn.__name__] = n, ranked
        return ranked.narrowed(lambda df: df.filter(f"rank <= {n}"))


def assign_required_clusters(
    catalog: DataFrame, seeds: Staged, weights: DataFrame, centroids: DataFrame, n: int
) -> DataFrame:
    """Assign the cluster labels a hybrid needs: those of the seeds and the first ``n`` books of their clusters.

    The leading catalog rows nearly always contain those books. If not, fall back to labelling the whole catalog.
    """
    ids = catalog.select("row_id")
    prefix = (
        ids.orderBy("row_id")
        .limit(CATALOG_PREFIX_ROWS)
        .selectExpr("row_id", "true AS is_leading", "false AS is_seed")
    )
    grouped = prefix.union(
        seeds.frame.selectExpr("seed_row_id", "false", "true")
    ).groupBy("row_id")
    subset = stage(
        grouped.agg(*(F.max(flag).alias(flag) for flag in ("is_leading", "is_seed")))
    )
    labels = checkpoint(
        assign_clusters(subset.frame, join_catalog_rows(weights, subset), centroids)
    )
    has_too_few_books = F.expr(
        f"max(is_seed) AND count_if(is_leading) < {n} AS is_short"
    )
    if labels.groupBy("cluster").agg(has_too_few_books).filter("is_short").isEmpty():
        return labels
    return checkpoint(assign_clusters(ids, weights, centroids))


def same_cluster_rows(labelled: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return all rows that share a cluster with one of the labelled ``seeds``, including the seeds."""
    return lookup_join(
        labelled, seeds.select("cluster").distinct(), ["cluster"], "left_semi"
    )
