"""Test CSV ingestion against a character-by-character reference parser. All files are synthetic, many malformed."""

import math
import random
import re
from collections import defaultdict
from fractions import Fraction

import pytest

from shelfmark.functions.csv_text import MISSING_MARKERS
from shelfmark.plans import exchange, streams
from shelfmark.sources.schemas import FEED_HEADERS
from shelfmark.sources.store import Store
from tests import shop
from tests.comparison import assert_same_rows, defined_result, collect_rows, run_sql

NUMBER_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
NUMERIC_COLUMNS = ["rating", "number_of_reviews", "price"]


def split(text: str) -> list[list[str]] | None:
    """Parse CSV text into a list of fields per record, or return None if the quoting is invalid."""
    text = text.removeprefix("\ufeff")
    pos = 0
    records = []
    fields = []
    line_start = 0
    while True:
        field = ""
        if text.startswith('"', pos):
            pos += 1
            while not text.startswith('"', pos) or text.startswith('""', pos):
                if pos == len(text):
                    return None
                field += text[pos]
                pos += 2 if text[pos] == '"' else 1
            pos += 1
        else:
            while pos < len(text) and not text.startswith(
                (",", '"', "\n", "\r\n"), pos
            ):
                field, pos = field + text[pos], pos + 1
        fields.append(field)
        if text.startswith(",", pos):
            pos += 1
            continue
        if pos < len(text) and not text.startswith(("\n", "\r\n"), pos):
            return None
        if pos > line_start:
            records.append(fields)
        if pos == len(text):
            return records
        pos = line_start = text.index("\n", pos) + 1
        fields = []


def number(field: str, whole: bool = False):
    if not NUMBER_PATTERN.fullmatch(field) or not math.isfinite(float(field)):
        return None
    exact = Fraction(field.strip())
    if whole:
        return (
            int(exact) if exact.denominator == 1 and -(2**63) <= exact < 2**63 else None
        )
    return float(field)


class ExpectedResults:
    def __init__(self, files: list[dict]):
        self.loaded, self.faults, self.log = [], [], []
        self.values = defaultdict(list)
        self.files_with = defaultdict(int)
        for file in sorted(files, key=lambda file: file["file_name"]):
            counts_before = len(self.loaded), len(self.faults)
            rejection_reason = self._read(
                file["file_name"], file["feed"], split(file["csv_text"])
            )
            counts = (
                len(self.loaded) - counts_before[0],
                len(self.faults) - counts_before[1],
            )
            self.log.append(
                (file["file_name"], file["feed"], *counts, rejection_reason)
            )
            if rejection_reason:
                self.faults.append((file["file_name"], 0, rejection_reason))

    def _read(self, file_name: str, feed: str, records) -> str | None:
        if not records:
            return "bad_quotes" if records is None else "empty_file"
        headers = [header.strip() for header in records[0]]
        if len(set(headers)) < len(headers) or not {"Book Name", "Author"} <= set(
            headers
        ):
            return "bad_header"
        for header in headers:
            self.files_with[feed, header] += 1
        for record_no, fields in enumerate(records[1:], 1):
            if len(fields) > len(headers):
                self.faults.append((file_name, record_no, "too_many_fields"))
                continue
            non_null_fields = {
                header: field
                for header, field in zip(headers, fields)
                if field not in MISSING_MARKERS
            }
            for header in headers:
                self.values[feed, header].append(non_null_fields.get(header))
            row = {
                column: non_null_fields.get(header)
                for column, header in FEED_HEADERS.items()
            }
            parsed = {
                column: number(row[column], "reviews" in column)
                for column in NUMERIC_COLUMNS
                if row[column]
            }
            if invalid_columns := [
                column for column, value in parsed.items() if value is None
            ]:
                self.faults.append((file_name, record_no, f"bad_{invalid_columns[0]}"))
            else:
                self.loaded.append(
                    (file_name, record_no, feed, *(row | parsed).values())
                )
        return None

    def schema(self) -> list[tuple]:
        rows = []
        for column, n_files in self.files_with.items():
            values = [value for value in self.values[column] if value is not None]
            n_non_numeric = sum(number(value) is None for value in values)
            all_integers = values and all(
                number(value, whole=True) is not None for value in values
            )
            dtype = (
                "string" if n_non_numeric else "bigint" if all_integers else "double"
            )
            rows.append(
                (
                    *column,
                    dtype,
                    n_files,
                    len(values),
                    len(self.values[column]) - len(values),
                    n_non_numeric,
                )
            )
        return rows


def make_malformed_files() -> list[dict]:
    rng = random.Random(3)
    texts = [
        "",
        "\ufeff\r\n\n",
        "Book Name,Author",
        '\ufeff"Author", Book Name ,Narrator,narrator\r\n\r\nA,"x\r\n\r\ny",n,m\r\n""\n \n,\n',
        "Book Name,Author,Author \nx,y,z",
        "book name,Author\nx,y",
        'Book Name,Author\nx,"open',
        'Book Name,Author\nx,y"z\na"b,c',
        'Book Name,Author\n"x" ,y',
        'Book Name,Author,Release Year,\nback\\slash,"\\",2001,\nlone\rreturn,""""\n',
    ]
    text_values = [
        "One",
        "Two",
        '"One"',
        '"a,""b""\nc"',
        " pad ",
        "NA",
        '"null"',
        "",
        "é😀",
    ]
    numeric_values = [
        "4",
        "4.0",
        " 5 ",
        "4.5",
        "-1",
        "1e2",
        "",
        "NaN",
        '"1,204"',
        "Free",
    ]
    for _ in range(30):
        headers = [
            "Book Name",
            "Author",
            *rng.sample(list(FEED_HEADERS.values())[2:], rng.randint(2, 6)),
        ]
        rng.shuffle(headers)
        lines = [",".join(headers)]
        for _ in range(rng.randint(0, 15)):
            numeric_mask = [
                header in ("Rating", "Number of Reviews", "Price")
                for header in [*headers, "more"]
            ]
            fields = [
                rng.choice(
                    numeric_values[:7] * 3 + numeric_values
                    if is_numeric
                    else text_values
                )
                for is_numeric in numeric_mask
            ]
            lines.append(",".join(fields[: rng.choice([-1] * 8 + [-3, None])]))
        text = rng.choice(["\n", "\r\n"]).join(lines)
        texts.append(
            rng.choice(
                [
                    text,
                    text + "\n",
                    text + "\n",
                    text[: rng.randint(0, len(text))].rstrip("\r"),
                ]
            )
        )
    feeds = ["base", "detail"]
    return [
        {
            "file_name": f"{feeds[i % 2]} {i}+[é]%20.csv",
            "feed": feeds[i % 2],
            "csv_text": text,
        }
        for i, text in enumerate(texts)
    ]


def write_delivery_files(csv_dir, files: list[dict]) -> str:
    csv_dir.mkdir(exist_ok=True)
    for file in files:
        (csv_dir / file["file_name"]).write_bytes(file["csv_text"].encode())
    return str(csv_dir)


JOBS = [
    exchange.read_catalog_csv,
    exchange.quarantine_feed_records,
    exchange.infer_feed_schema,
    exchange.clean_feed_files,
    streams.stream_feed_files,
]


@pytest.fixture(
    scope="module",
    params=["sample table", "damaged table", "folder", "folder of large files"],
)
def delivery(request, spark, spark_at_scale, medium_dir, tmp_path_factory, pool):
    """Submit each ingestion job on the same files; return a per-job result getter and the expected results."""
    files, data_dir, options, tmp_dir = (
        make_malformed_files(),
        [],
        {},
        tmp_path_factory.mktemp("deliveries"),
    )
    if request.param == "sample table":
        files, data_dir = (
            run_sql(medium_dir, "SELECT * FROM feed_files").to_pylist(),
            medium_dir,
        )
    elif request.param == "damaged table":
        data_dir = shop.write(tmp_dir, feed_files=files)
    else:
        options = {"csv_dir": write_delivery_files(tmp_dir, files)}
    session = spark_at_scale if "large" in request.param else spark
    futures = {
        job: pool.submit(lambda job=job: job(session, data_dir, **options).toArrow())
        for job in JOBS
    }
    return lambda job: futures[job].result(), ExpectedResults(files)


def test_valid_records_are_loaded(delivery):
    get_result, expected = delivery
    assert_same_rows(get_result(exchange.read_catalog_csv), expected.loaded)


def test_invalid_records_and_files_are_quarantined(delivery):
    get_result, expected = delivery
    assert_same_rows(get_result(exchange.quarantine_feed_records), expected.faults)


def test_schemas_are_inferred_over_all_files(delivery):
    get_result, expected = delivery
    assert_same_rows(get_result(exchange.infer_feed_schema), expected.schema())


def test_streaming_ingestion_logs_every_file(delivery):
    get_result, expected = delivery
    assert_same_rows(get_result(streams.stream_feed_files), expected.log)


def test_clean_feed_files_matches_clean_catalog_on_parsed_rows(delivery, tmp_path):
    get_result, expected = delivery
    feeds = defaultdict(list)
    for row_id, (_, _, feed, *values) in enumerate(expected.loaded):
        feeds[f"catalog_{feed}"].append(
            {"row_id": row_id, **dict(zip(FEED_HEADERS, values))}
        )
    cleaned = collect_rows(
        defined_result(shop.write(tmp_path / "feeds", **feeds), "clean_catalog")
    )
    sorted_rows = sorted(cleaned, key=lambda row: row[:2])
    assert sorted_rows
    assert_same_rows(
        get_result(exchange.clean_feed_files),
        [(i, *row[2:]) for i, row in enumerate(sorted_rows)],
    )


def test_extra_columns_and_quarantined_text_are_stored(spark, tmp_path):
    texts = ["Author,Book Name, Release Year ,Rating\nA,T,2001,4\nA,U,,Free\n", 'x,"']
    files = [
        {"file_name": f"base{i}", "feed": "base", "csv_text": text}
        for i, text in enumerate(texts)
    ]
    data_dir = shop.write(tmp_path / "in", feed_files=files)
    store = Store(spark, tmp_path / "out")
    exchange.read_catalog_csv(spark, data_dir, store.root)
    exchange.quarantine_feed_records(spark, data_dir, store.root)
    assert [row.other_columns for row in store.read("feed_rows").collect()] == [
        {"release_year": "2001"}
    ]
    quarantined = store.read("quarantine").select("reason", "text")
    assert_same_rows(quarantined, [("bad_rating", "A,U,,Free"), ("bad_quotes", 'x,"')])


def test_large_file_is_parsed_when_partitions_split_quoted_fields(
    spark_at_scale, tmp_path
):
    body = "".join(f'Title {i},A,"line\r\n\n""{i}"",\nend"\r\n\r\n' for i in range(400))
    files = [
        {
            "file_name": "detail.csv",
            "feed": "detail",
            "csv_text": "\ufeffBook Name,Author,Description\n" + body,
        }
    ]
    spark_at_scale.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    try:
        actual = exchange.read_catalog_csv(
            spark_at_scale, [], csv_dir=write_delivery_files(tmp_path / "landed", files)
        )
    finally:
        spark_at_scale.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_same_rows(actual, ExpectedResults(files).loaded)


def test_incremental_runs_load_each_file_exactly_once(spark, tmp_path):
    files = make_malformed_files()
    store = Store(spark, tmp_path / "out")
    for new_files in (files[:1], files[1:20], files[20:], []):
        log = streams.stream_feed_files(
            spark, [], store.root, write_delivery_files(tmp_path / "landed", new_files)
        )
    expected = ExpectedResults(files)
    assert_same_rows(log, expected.log)
    assert_same_rows(
        store.read("base").union(store.read("detail")).drop("other_columns"),
        expected.loaded,
    )
    assert_same_rows(
        store.read("quarantine").select("file_name", "record_no", "reason"),
        expected.faults,
    )


def test_every_file_is_loaded_or_quarantined_with_raw_text_regardless_of_size(
    either_spark, tmp_path
):
    valid = "Book Name,Author\nT,A"
    bad_quotes = 'Book Name,Author\r\n\nx,"open\nend'
    bad_header = "Title\nT\nU"
    texts = {
        "Base_3.csv": valid,
        "shop_detail.csv": valid,
        "notes.csv": valid,
        "base1": bad_quotes,
        "base2": bad_header,
    }
    csv_dir = write_delivery_files(
        tmp_path / "landed",
        [{"file_name": name, "csv_text": text} for name, text in texts.items()],
    )
    loaded = exchange.read_catalog_csv(either_spark, [], csv_dir=csv_dir).select(
        "file_name", "feed"
    )
    assert_same_rows(loaded, [("Base_3.csv", "base"), ("shop_detail.csv", "detail")])

    quarantined = exchange.quarantine_feed_records(
        either_spark, [], tmp_path / "out", csv_dir
    )
    assert_same_rows(
        quarantined,
        [
            ("notes.csv", 0, "unknown_feed"),
            ("base1", 0, "bad_quotes"),
            ("base2", 0, "bad_header"),
        ],
    )
    stored = (
        Store(either_spark, tmp_path / "out")
        .read("quarantine")
        .orderBy("line_no")
        .collect()
    )
    for name in ("notes.csv", "base1", "base2"):
        assert (
            "\n".join(row.text for row in stored if row.file_name == name)
            == texts[name]
        )
