"""Column expressions for books: average rating, genre, combined text, popularity and the hidden-gem flag."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmark.functions.columns import as_column

NO_DESCRIPTION = "No description"
ALL_GENRES = "All"
UNKNOWN_GENRE = "Unknown"

# Bounds of the star rating scale.
LOWEST_RATING, HIGHEST_RATING = 1.0, 5.0

# Minimum rating that counts as good. Also the default for the dashboard's rating filter.
GOOD_RATING = 4.0

# A hidden gem is above the rating threshold and below the review count threshold.
GEM_RATING_THRESHOLD = 4.5
GEM_REVIEWS_THRESHOLD = 500


def average_ratings(
    left_rating: Column | str = "rating_x", right_rating: Column | str = "rating_y"
) -> Column:
    """Return the mean of the two feeds' ratings, or null if either is null."""
    return (as_column(left_rating) + as_column(right_rating)) / 2


def extract_genre(
    ranks_and_genre: Column | str = "ranks_and_genre", default: str = ""
) -> Column:
    """Return the untrimmed text before the first comma, or ``default`` if the input is null."""
    return F.coalesce(F.substring_index(ranks_and_genre, ",", 1), F.lit(default))


def combine_features(
    genre: Column | str = "genre",
    author: Column | str = "author",
    description: Column | str = "description",
) -> Column:
    """Concatenate the text features used for similarity and clustering. Returns null if any input is null."""
    space = F.lit(" ")
    return F.concat(genre, space, author, space, description)


def popularity(
    rating: Column | str = "rating", reviews: Column | str = "number_of_reviews_x"
) -> Column:
    """Multiply the rating by the review count, treating a null count as 0."""
    return as_column(rating) * F.coalesce(reviews, F.lit(0))


def is_hidden_gem(
    rating: Column | str = "rating",
    reviews: Column | str = "number_of_reviews_x",
    rating_above: float = GEM_RATING_THRESHOLD,
    reviews_below: int = GEM_REVIEWS_THRESHOLD,
) -> Column:
    """Flag highly rated books with few reviews. Both bounds are exclusive, and null inputs never evaluate to true."""
    return (as_column(rating) > rating_above) & (as_column(reviews) < reviews_below)
