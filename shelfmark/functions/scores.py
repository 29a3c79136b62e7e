"""Score comparison helpers and evaluation metrics for predicted ratings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmark.functions.books import GOOD_RATING
from shelfmark.functions.columns import as_column

# Compare scores and distances at nine decimal places so floating-point summation order cannot break ties.
SCORE_SCALE = 1e9

# Tolerance applied to score bounds so that floating-point error or a tie after rounding cannot drop a match.
SCORE_TOLERANCE = 4 / SCORE_SCALE


def round_score(score: Column | str) -> Column:
    return F.rint(as_column(score) * SCORE_SCALE) / SCORE_SCALE


def ranking_order(tie_break_col: str = "row_id", score: str = "score") -> list[Column]:
    """Return the sort order shared by all rankings: score descending, then ``tie_break_col`` ascending."""
    return [round_score(score).desc(), F.col(tie_break_col)]


def relevance_label(rating: Column | str, threshold: float = GOOD_RATING) -> Column:
    """Return 1 if the rating is at least ``threshold``, or 0 if it is lower or null."""
    return F.when(as_column(rating) >= threshold, 1).otherwise(0)


def rmse(
    label: Column | str = "rating", prediction: Column | str = "prediction"
) -> Column:
    """Aggregate function: root mean squared error over rows where both values are non-null."""
    return F.sqrt(F.avg((as_column(label) - as_column(prediction)) ** 2))


def relevance_precision(
    label_col: str = "relevant", prediction_col: str = "predicted_relevant"
) -> Column:
    """Aggregate function: precision over 0/1 labels, or 0 if there are no predicted positives."""
    return _positive_rate(prediction_col, having=label_col)


def relevance_recall(
    label_col: str = "relevant", prediction_col: str = "predicted_relevant"
) -> Column:
    """Aggregate function: recall over 0/1 labels, or 0 if there are no relevant rows."""
    return _positive_rate(label_col, having=prediction_col)


def _positive_rate(filter_col: str, having: str) -> Column:
    return F.coalesce(F.avg(F.when(F.col(filter_col) == 1, F.col(having))), F.lit(0.0))
