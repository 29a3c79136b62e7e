"""Small test tables. All titles, names and texts are synthetic, and some are deliberately malformed."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfmark.sources.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

TOPIC_TERMS = [
    [f"{stem}{i}" for i in range(25)]
    for stem in ("clue", "orbit", "habit", "vow", "reign")
]

TITLE_PATTERNS = [
    ("ring", False),
    ("RING", None),
    ("Ring (Book 1)", False),
    ("Ring (Book 1)", True),
    ("ÉTÉ", False),
    ("тихий", True),
    (r"^title \d$", False),
    ("Title 7", False),
    ("Wordless", False),
    ("Hot Ring", False),
    ("", False),
    ("$5 [x]?", True),
    ("(unclosed", False),
    ("nothing like it", False),
    (None, True),
]

FILTER_SETTINGS = [
    ("All", 4.0),
    ("All", 0.0),
    ("All", 5.0),
    ("Crime", 4.5),
    ("Crime", 4.5),
    ("", 0.0),
    ("Gone", 1.0),
]

FIXED_TABLES = {
    "stop_words": [{"word": word} for word in ("the", "of", "and", "no")],
    "title_queries": [
        {"query_id": 2**33 + i, "title_pattern": pattern, "is_literal": is_literal}
        for i, (pattern, is_literal) in enumerate(TITLE_PATTERNS)
    ],
    "dashboard_filters": [
        {"filter_id": i, "genre": genre, "min_rating": rating}
        for i, (genre, rating) in enumerate(FILTER_SETTINGS)
    ],
    "start_centroids": [
        {
            "cluster_no": cluster,
            "term": term,
            "weight": 0.05 + 0.01 * position + 0.001 * cluster,
        }
        for cluster, terms in enumerate(TOPIC_TERMS)
        for position, term in enumerate([*terms[:6], "story", "unheard"])
    ],
}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {
                column: _ARROW_TYPES[dtype]
                for column, dtype in TABLE_SCHEMAS[table_name].items()
            }
        ),
    )


def frame(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write(data_dir: Path, **tables: list[dict]) -> str:
    """Write the tables as Parquet and return the directory. Omitted tables use ``FIXED_TABLES`` or are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, (FIXED_TABLES | tables).get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def make_book(row_id: int, description: str = "No description", **values) -> dict:
    """Build a book row. The default author is too short to be a token, so all terms come from the description."""
    return {
        "row_id": row_id,
        "book_name": f"Title {row_id}",
        "author": "A",
        "description": description,
    } | values


def make_books(*descriptions: str) -> list[dict]:
    return [
        make_book(row_id, description)
        for row_id, description in enumerate(descriptions)
    ]


def make_listing(row_id: int, rating: float | None = 4.0, **values) -> dict:
    return {
        "row_id": row_id,
        "book_name": "Title",
        "author": "A",
        "rating": rating,
    } | values


def hours_after_epoch(hours: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def update(update_id: int, hours: float, **values) -> dict:
    defaults = {
        "book_name": "Title 0",
        "author": "A",
        "withdrawn": False,
        "sent_at": hours_after_epoch(99),
    }
    return (
        defaults
        | {"update_id": update_id, "observed_at": hours_after_epoch(hours)}
        | values
    )


def make_edge_case_tables(seed: int = 7, size: int = 120) -> dict[str, list[dict]]:
    """Generate tables with skewed keys, duplicates, nulls, boundary and out-of-range values, and negative, large and unordered IDs."""
    rng = random.Random(seed)

    def random_rating():
        return rng.choice(
            [
                None,
                -1.0,
                0.0,
                3.9,
                4.0,
                4.3,
                4.5,
                4.699999999999999,
                4.7,
                4.85,
                5.0,
                5.5,
            ]
        )

    def random_review_count():
        return rng.choice([None, -1, 0, 12, 499, 500, 2**40])

    def random_price():
        return rng.choice([None, -1.0, 0.0, 0.1 + 0.2, 250.5, 1e-7])

    def random_join_key(nullable: bool) -> dict:
        if rng.random() < 0.33:
            return {"book_name": "Hot Ring", "author": "Busy Writer"}
        edge_cases = [
            "Ring (Book 1)",
            "Été",
            "E\u0301te\u0301",
            "ТИХИЙ 😀",
            "\uff5e",
            "$5 [x]?",
            "NA",
            "",
            " Title 1",
        ]
        nulls = [None] if nullable else []
        return {
            "book_name": rng.choice(
                [*edge_cases, *(f"Title {i}" for i in range(12)), *nulls]
            ),
            "author": rng.choice(
                [
                    "Busy Writer",
                    "Busy Writer",
                    "busy writer",
                    "Zoë",
                    "Kim Lo",
                    "",
                    *nulls,
                ]
            ),
        }

    def random_details(nullable: bool) -> dict:
        text = " ".join(
            rng.choices(
                [*rng.choice(TOPIC_TERMS), "story", "the", "of"], k=rng.randint(1, 14)
            )
        )
        edge_cases = [
            "No description",
            "the of and",
            " ",
            'He said "hi",\r\n\ttwice \\ ',
            "ΟΔΟΣ İKİ a_b x²",
            "null",
        ]
        return {
            "description": rng.choice(
                [*edge_cases, *[text] * 16, text.upper(), *([None] if nullable else [])]
            ),
            "listening_time": rng.choice([None, "1 h", " 2 h "]),
            "ranks_and_genre": rng.choice(
                [
                    None,
                    "Crime,#1",
                    "Crime,#2",
                    "Crime",
                    "crime",
                    ",Crime",
                    "#1,234 in X",
                    "All,#1",
                    "Unknown",
                ]
            ),
        }

    def add_duplicates_and_ids(rows: list[dict], id_column: str) -> list[dict]:
        rows = [*rows, *rng.choices(rows[:6], k=len(rows) // 4)]
        ids = rng.sample(range(-50, 20 * len(rows)), len(rows))
        return [row | {id_column: base_id * 2**31} for row, base_id in zip(rows, ids)]

    def simulate_redelivery(rows: list[dict]) -> list[dict]:
        return rng.sample(rows + rows[::5], len(rows) + len(rows[::5]))

    def random_numeric_fields() -> dict:
        return {
            "rating": random_rating(),
            "number_of_reviews": random_review_count(),
            "price": random_price(),
        }

    def random_timestamp():
        return rng.choice(
            [None, *(hours_after_epoch(quarter / 4) for quarter in range(-6, 10))]
        )

    def random_book() -> dict:
        return (
            random_join_key(False)
            | random_details(False)
            | {
                "rating": random_rating(),
                "number_of_reviews_x": random_review_count(),
                "price_x": random_price(),
                "number_of_reviews_y": random_review_count(),
                "price_y": random_price(),
            }
        )

    long_text = " ".join(
        [*(f"long{i}" for i in range(450)), *TOPIC_TERMS[0], *TOPIC_TERMS[1]]
    )
    edge_case_books = [
        random_book() | {"description": long_text},
        random_book() | {"description": long_text + " ending"},
        random_book()
        | {
            "book_name": "Wordless",
            "author": "X",
            "description": "the",
            "ranks_and_genre": None,
        },
    ]
    updates = [
        random_join_key(True)
        | random_numeric_fields()
        | {
            "withdrawn": rng.random() < 0.15,
            "observed_at": random_timestamp(),
            "sent_at": hours_after_epoch(9),
        }
        for _ in range(size)
    ]
    query_ids = [
        None,
        5,
        *(query["query_id"] for query in FIXED_TABLES["title_queries"]),
        *[2**33] * 8,
    ]
    requests = [
        {"query_id": rng.choice(query_ids), "requested_at": random_timestamp()}
        for _ in range(size)
    ]

    def random_reader_rating() -> dict:
        rating = rng.choice([None, 0.0, 1.0, 3.5, 10.0, *[4.0, 5.0] * 6])
        reader_id = rng.choice([None, *[2**40] * 8, *range(15)])
        return random_join_key(True) | {
            "reader_id": reader_id,
            "rating": rating,
            "rated_at": random_timestamp(),
        }

    return {
        "books": add_duplicates_and_ids(
            [random_book() for _ in range(size)] + edge_case_books, "row_id"
        ),
        "catalog_base": add_duplicates_and_ids(
            [random_join_key(True) | random_numeric_fields() for _ in range(size)],
            "row_id",
        ),
        "catalog_detail": add_duplicates_and_ids(
            [
                random_join_key(True) | random_numeric_fields() | random_details(True)
                for _ in range(size)
            ],
            "row_id",
        ),
        "listing_updates": simulate_redelivery(
            add_duplicates_and_ids(updates, "update_id")
        ),
        "app_requests": simulate_redelivery(
            add_duplicates_and_ids(requests, "request_id")
        ),
        "reader_ratings": simulate_redelivery(
            add_duplicates_and_ids(
                [random_reader_rating() for _ in range(8 * size)], "rating_id"
            )
        ),
    }
