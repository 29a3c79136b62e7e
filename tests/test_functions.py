import re

import pytest
from pyspark.sql import functions as F

from shelfmark.functions import books, csv_text, scores, text
from shelfmark.sources.tables import create_literal_table


def assert_expression_results(spark, expression, schema: str, cases: dict) -> None:
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    results = [
        value
        for (value,) in create_literal_table(spark, rows, schema)
        .select(expression)
        .collect()
    ]
    assert dict(zip(cases, results)) == cases


def test_extract_genre_returns_text_before_first_comma(spark):
    cases = {
        "Crime,#2": "Crime",
        ",Crime": "",
        " Crime ": " Crime ",
        "#1,234 in X": "#1",
        None: "Unknown",
    }
    assert_expression_results(
        spark, books.extract_genre(default="Unknown"), "ranks_and_genre string", cases
    )


def test_average_ratings_requires_both_ratings(spark):
    cases = {(4.0, 5.0): 4.5, (4.0, None): None, (-1.0, 5.5): 2.25}
    assert_expression_results(
        spark, books.average_ratings(), "rating_x double, rating_y double", cases
    )


def test_popularity_treats_null_review_count_as_zero(spark):
    cases = {(4.0, 10): 40.0, (4.0, None): 0.0, (None, 10): None}
    assert_expression_results(
        spark, books.popularity(), "rating double, number_of_reviews_x bigint", cases
    )


def test_combine_features_keeps_empty_strings_and_propagates_nulls(spark):
    cases = {("", "A", "text"): " A text", ("Crime", None, "text"): None}
    assert_expression_results(
        spark,
        books.combine_features(),
        "genre string, author string, description string",
        cases,
    )


def test_hidden_gem_thresholds_are_exclusive(spark):
    cases = {
        (4.5, 10): False,
        (4.6, 500): False,
        (4.6, None): None,
        (4.6, 499): True,
        (4.6, -1): True,
    }
    assert_expression_results(
        spark, books.is_hidden_gem(), "rating double, number_of_reviews_x bigint", cases
    )


def test_relevance_threshold_is_inclusive(spark):
    assert_expression_results(
        spark,
        scores.relevance_label("rating"),
        "rating double",
        {4.0: 1, 3.9999999999: 0, None: 0},
    )


def test_terms_are_runs_of_unicode_letters_numbers_and_underscores(spark):
    cases = {
        "It's a WELL-known <b>x_1</b>, Été": ["it", "well", "known", "x_1", "été"],
        "cafe\u0301s 霧 灯霧 𠀀 𠀀𠀁 ΟΔΟΣ": ["cafe", "灯霧", "𠀀𠀁", "οδος"],
        "STRAẞE ǄEP ЁЛКА ΣΟΦΟΣ, 𐐀𐐁": ["straße", "ǆep", "ёлка", "σοφος", "𐐨𐐩"],
        " \t": [],
    }
    assert_expression_results(spark, text.terms("value"), "value string", cases)


@pytest.mark.parametrize(
    "pattern",
    [
        "a {x}",
        "a{2}",
        "^a{,1}$",
        "[[a]",
        "[]x]",
        "[a&&b]",
        r"[^\]a-z ]",
        "(?P<n>É)",
        r"^\w+$",
        "b$",
        "a.b",
        r"\{",
    ],
)
def test_title_regex_matches_python_regex_semantics(spark, pattern):
    titles = ["A {x}", "aa", "a", "[", "]", "&", "été", "a\rb", "b\r", "b\n"]
    cases = {
        title: re.search(
            pattern.replace("[[", r"[\[").replace("&&", r"\&"), title, re.I
        )
        for title in titles
    }
    matches = F.col("title").rlike(text.title_regex(pattern))
    assert_expression_results(
        spark,
        matches,
        "title string",
        {title: match is not None for title, match in cases.items()},
    )


@pytest.mark.parametrize(
    ("pattern", "found", "missed"),
    [
        ("[[:digit:]]+", "Book 12", "digit:]"),
        ("^[x[:^alpha:]]$", "7", "É"),
        (r"\Qa {x}[\E$", "A {x}[", "a x"),
    ],
)
def test_title_regex_supports_posix_classes_and_quoted_literals(
    spark, pattern, found, missed
):
    assert_expression_results(
        spark,
        F.col("title").rlike(text.title_regex(pattern)),
        "title string",
        {found: True, missed: False},
    )


def test_literal_title_regex_escapes_special_characters(spark):
    title = "\\E\\Q (É) [x] {1} ^$.*+?|#&~-\t\n"
    matches = F.col("title").rlike(text.title_regex(title.lower(), is_literal=True))
    assert_expression_results(
        spark, matches, "title string", {title: True, "other": False}
    )


def test_to_number_accepts_only_feed_number_formats(spark):
    valid_cases = {" 4.5 ": 4.5, "+.5": 0.5, "5.": 5.0, "-1E+2": -100.0, "1e-999": 0.0}
    invalid_inputs = [
        "1,204",
        "Free",
        "inf",
        "NaN",
        "1e999",
        "4.5f",
        "0x10",
        "\t4",
        "4\n",
        " ",
        ".",
        "1 2",
        "٤",
    ]
    assert_expression_results(
        spark,
        csv_text.to_number(F.col("field")),
        "field string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_to_whole_number_is_exact_across_int64_range(spark):
    valid_cases = {
        "12": 12,
        " 12.0 ": 12,
        "1.2e1": 12,
        "1200E-2": 12,
        "0012." + "0" * 60: 12,
        ".05e2": 5,
        "-0.0": 0,
        "0e999999999999": 0,
        "9007199254740993.0": 2**53 + 1,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    }
    invalid_inputs = [
        "12.5",
        "9223372036854775808",
        "1e19",
        "1e30",
        "12." + "0" * 60 + "1",
        "1e-999999999",
        "1,204",
    ]
    assert_expression_results(
        spark,
        csv_text.to_whole_number(F.col("field")),
        "field string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )
