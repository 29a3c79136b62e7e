"""Predict a book's rating from its text using ridge regression on TF-IDF weights.

The model has one coefficient per term. The normal equations are solved by preconditioned conjugate gradients.
Book vectors stay on the executors, and an iteration shuffles only each task's partial sums per term. Models too large
to broadcast are kept in a DataFrame and joined, so neither the books nor the vocabulary have to fit in one process.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.operators.joins import lookup_join_preserving_partitions
from shelfmark.operators.kernels.rows import SparseRows
from shelfmark.operators.ordering import union_by_name
from shelfmark.operators.tfidf import Vectors, postings
from shelfmark.settings import BROADCAST_MODEL_BYTES
from shelfmark.sources.staging import Staged, checkpoint, stage

L2_PENALTY = 4.0
TOLERANCE = 0.02
MAX_STEPS = 50


@dataclass(frozen=True)
class RatingModel:
    """Linear rating model. ``coefficients`` holds one ``coefficient`` per ``term`` in the training set."""

    intercept: float
    coefficients: Staged

    def predict(self, catalog: DataFrame, weights: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, falling back to the intercept for books with none of the model's terms."""
        dot_products = (
            lookup_join_preserving_partitions(
                weights, self.coefficients, ["term"], load="n_books"
            )
            .groupBy("row_id")
            .agg(F.expr("round(sum(weight * coefficient), 12) AS prediction"))
        )
        return catalog.join(dot_products, "row_id", "left").withColumn(
            "prediction", F.coalesce("prediction", F.lit(0.0)) + self.intercept
        )


def fit_rating_model(
    training: DataFrame,
    vectors: Vectors,
    penalty: float = L2_PENALTY,
    tolerance: float = TOLERANCE,
) -> RatingModel:
    """Fit on the rated rows of ``training``, stopping once the relative gradient norm reaches ``tolerance``.

    Most terms are uninformative, so regularization is set per term. ``penalty`` is the L2 penalty for a term
    whose univariate effect is at chance level; more predictive terms are penalized less.
    """
    rated = training.filter("rating IS NOT NULL").select("row_id", "rating")
    mean, variance = rated.selectExpr(
        "coalesce(avg(rating), 0D)", "var_pop(rating)"
    ).first()
    books = checkpoint(vectors.frame.join(rated, "row_id"))

    term_stats = (
        postings(books, "rating")
        .groupBy("term_id")
        .agg(
            F.expr("count(*) AS n_books"),
            F.expr("sum(weight * weight) AS squares"),
            F.expr(f"sum(weight * (rating - {mean!r}D)) AS residual"),
        )
    )
    term_penalty_sql = f"{2 * penalty}D / (1 + residual * residual / (squares + {penalty}D) / {variance or 1!r}D)"
    state = stage(
        term_stats.withColumn("penalty", F.expr(term_penalty_sql))
        .withColumn("diagonal", F.expr("squares + penalty"))
        .withColumns(
            {"coefficient": F.lit(0.0), "direction": F.expr("residual / diagonal")}
        )
    )

    n_terms = vectors.vocabulary.rows
    # Each task holds two doubles (16 bytes) per term: the search direction and a partial sum.
    if 16 * n_terms <= BROADCAST_MODEL_BYTES.of(books.sparkSession):
        solution = _solve_with_broadcast(books, state.frame, n_terms, tolerance)
    else:
        solution = _solve_with_joins(books, state, tolerance)
    term_coefficients = solution.join(
        vectors.vocabulary.frame.select("term_id", "term"), "term_id"
    )
    return RatingModel(
        mean, stage(term_coefficients.select("term", "n_books", "coefficient"))
    )


def _solve_with_broadcast(
    books: DataFrame, terms: DataFrame, n_terms: int, tolerance: float
) -> DataFrame:
    residual, penalty, diagonal = _collect_term_arrays(
        terms, n_terms, residual=0, penalty=0, diagonal=1
    )
    coefficients = np.zeros(n_terms)
    direction = residual / diagonal
    initial_norm_sq = norm_sq = residual @ direction
    for _ in range(MAX_STEPS):
        if norm_sq <= tolerance**2 * initial_norm_sq:
            break
        matvec = _compute_gram_vector_product(books, direction) + penalty * direction
        step_size = norm_sq / (direction @ matvec)
        coefficients += step_size * direction
        residual -= step_size * matvec
        prev_norm_sq = norm_sq
        norm_sq = residual @ (residual / diagonal)
        direction = residual / diagonal + norm_sq / prev_norm_sq * direction
    broadcast_coefficients = books.sparkSession.sparkContext.broadcast(coefficients)

    def lookup_coefficients(term_ids: pa.Array) -> pa.Array:
        return pa.array(broadcast_coefficients.value[term_ids.to_numpy()])

    return terms.withColumn(
        "coefficient", F.arrow_udf(lookup_coefficients, "double")("term_id")
    )


def _compute_gram_vector_product(books: DataFrame, direction: np.ndarray) -> np.ndarray:
    """Compute ``X.T @ (X @ direction)``, where ``X`` is the book-by-term TF-IDF matrix."""
    sc = books.sparkSession.sparkContext
    broadcast_direction = sc.broadcast(direction)

    def compute_partial_sums(batches):
        sums = np.zeros(len(broadcast_direction.value))
        for rows in map(SparseRows, batches):
            dot_products = rows.totals(
                rows.weights * broadcast_direction.value[rows.terms]
            )
            np.add.at(sums, rows.terms, rows.weights * dot_products[rows.owners])
        nonzero_ids = np.flatnonzero(sums)
        yield pa.record_batch({"term_id": nonzero_ids, "image": sums[nonzero_ids]})

    partial_sums = books.coalesce(sc.defaultParallelism).mapInArrow(
        compute_partial_sums, "term_id bigint, image double"
    )
    (matvec,) = _collect_term_arrays(
        partial_sums.groupBy("term_id").agg(F.sum("image").alias("image")),
        len(direction),
        image=0,
    )
    broadcast_direction.destroy()
    return matvec


def _collect_term_arrays(
    terms: DataFrame, n_terms: int, **defaults: float
) -> list[np.ndarray]:
    """Collect the named columns into dense arrays indexed by ``term_id``, using ``defaults`` for missing terms."""
    table = terms.select("term_id", *defaults).toArrow()
    arrays = [np.full(n_terms, float(default)) for default in defaults.values()]
    for array, name in zip(arrays, defaults):
        array[table["term_id"].to_numpy()] = table[name].to_numpy()
    return arrays


def _solve_with_joins(books: DataFrame, state: Staged, tolerance: float) -> DataFrame:
    initial_norm_sq = norm_sq = state.frame.selectExpr(
        "coalesce(sum(residual * residual / diagonal), 0)"
    ).first()[0]
    for _ in range(MAX_STEPS):
        if norm_sq <= tolerance**2 * initial_norm_sq:
            break
        state, norm_sq = _run_solver_iteration(postings(books), state, norm_sq)
    return state.frame


def _run_solver_iteration(
    term_weights: DataFrame, state: Staged, size: float
) -> tuple[Staged, float]:
    """Run one conjugate gradient step in a single pass. ``size`` is the squared preconditioned residual norm."""
    directions = state.narrowed(
        lambda terms: terms.select("term_id", "n_books", "direction")
    )
    dot_product = F.sum(F.expr("weight * direction")).over(Window.partitionBy("row_id"))
    gram_contributions = lookup_join_preserving_partitions(
        term_weights, directions, ["term_id"], load="n_books"
    ).select("term_id", (F.col("weight") * dot_product).alias("image"))
    contributions = union_by_name(
        [
            gram_contributions,
            state.frame.selectExpr("term_id", "penalty * direction AS image"),
        ]
    )
    state_with_matvec = stage(
        state.frame.join(
            contributions.groupBy("term_id").agg(F.sum("image").alias("image")),
            "term_id",
        )
    )

    curvature, cross_term, matvec_norm_sq = state_with_matvec.frame.selectExpr(
        "sum(direction * image)",
        "sum(residual * image / diagonal)",
        "sum(image * image / diagonal)",
    ).first()
    step_size = size / curvature
    new_norm_sq = size - 2 * step_size * cross_term + step_size**2 * matvec_norm_sq
    residual = F.col("residual") - step_size * F.col("image")
    updates = {
        "coefficient": F.col("coefficient") + step_size * F.col("direction"),
        "residual": residual,
        "direction": residual / F.col("diagonal")
        + new_norm_sq / size * F.col("direction"),
    }
    return (
        state_with_matvec.narrowed(
            lambda terms: terms.withColumns(updates).drop("image")
        ),
        new_norm_sq,
    )
