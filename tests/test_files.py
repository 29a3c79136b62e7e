"""Tests for the pipeline stages that read and write CSV files."""

import csv
from pathlib import Path

import pytest

from shelfmark.functions.csv_text import MISSING_MARKERS
from shelfmark.plans import files
from shelfmark.settings import WHOLE_FILE_BYTES
from shelfmark.sources.catalog_csv import write_catalog_csv
from shelfmark.sources.plain_csv import (
    sort_for_export,
    read_exported_catalog,
    read_plain_catalog,
)
from shelfmark.sources.schemas import FEED_COLUMNS, FEED_HEADERS
from shelfmark.sources.store import Store
from tests import shop
from tests.comparison import assert_same_rows, defined_result, collect_rows
from tests.test_cli import run_cli
from tests.traffic import measure_shuffle_bytes


def missing_marker_to_none(value):
    return None if value in MISSING_MARKERS else value


@pytest.fixture(scope="module")
def prepared(spark, tmp_path_factory):
    """Write both feeds as tables and as CSV files with an extra column, then run all three stages on the files."""
    tmp_dir = tmp_path_factory.mktemp("files")
    tables = shop.make_edge_case_tables()
    feeds = {}
    paths = [str(tmp_dir / "shop [1].txt"), str(tmp_dir / "base.csv")]
    for (feed, columns), path in zip(FEED_COLUMNS.items(), paths):
        rows = sorted(tables[f"catalog_{feed}"], key=lambda row: row["row_id"])
        feeds[f"catalog_{feed}"] = [
            {name: missing_marker_to_none(value) for name, value in row.items()}
            for row in rows
        ]
        with open(path, "w", encoding="utf-8", newline="") as file:
            csv.writer(file).writerow([*map(FEED_HEADERS.get, columns), "Shelf"])
            csv.writer(file).writerows([*map(row.get, columns), "007"] for row in rows)
    data_dir = shop.write(tmp_dir / "tables", **feeds)
    store = Store(spark, tmp_dir / "out")
    result = files.prepare_catalog_files(
        spark, data_dir, *paths, store.root, genre="Crime", min_rating=3
    )
    return data_dir, paths, store, result.toArrow().sort_by("row_id")


def test_prepared_catalog_is_exported_in_order_without_row_ids(prepared):
    data_dir, _, store, result = prepared
    cleaned = defined_result(data_dir, "clean_catalog")
    expected = [
        row[2:] for row in sorted(collect_rows(cleaned), key=lambda row: row[:2])
    ]
    assert collect_rows(result.select(cleaned.column_names[2:])) == expected
    assert result["row_id"].to_pylist() == list(range(len(expected)))
    assert list(dict.fromkeys(result["cluster"].to_pylist())) == list(range(5))
    assert (
        set(result["shelf_x"].to_pylist()) == {"007"}
        and "" not in result["genre"].to_pylist()
    )
    for table in ("cleaned", "engineered", "clustered"):
        (table_dir,) = store.current().folders(table)
        assert all(
            path.read_bytes().startswith(b"book_name,author,")
            for path in Path(table_dir).glob("*.csv")
        )


def test_dashboard_applies_genre_and_rating_filters(prepared):
    *_, store, result = prepared
    expected = [
        row
        for row in result.to_pylist()
        if row["genre"] == "Crime" and (row["rating"] or 0) >= 3
    ]
    assert_same_rows(
        store.read("shown_books").select("row_id"),
        [(row["row_id"],) for row in expected],
    )
    assert store.read("title_options").count() == len(
        {row["book_name"] for row in expected}
    )
    assert collect_rows(
        store.read("panels").filter("panel = 'top_genres'").select("label", "n")
    ) == [("Crime", len(expected))]


def test_running_stages_separately_matches_full_pipeline(spark, prepared, tmp_path):
    data_dir, (base_csv, detail_csv), _, expected = prepared
    store = Store(spark, tmp_path)
    run_cli(
        spark,
        "clean_catalog_files",
        "--base-csv",
        base_csv,
        "--detail-csv",
        detail_csv,
        "--out-dir",
        tmp_path,
    )
    run_cli(
        spark,
        "engineer_catalog_files",
        "--catalog-csv",
        *store.current().folders("cleaned"),
        "--out-dir",
        tmp_path,
    )
    assert_same_rows(
        files.cluster_catalog_files(
            spark, data_dir, *store.current().folders("engineered")
        ),
        expected,
    )


def test_malformed_number_in_catalog_raises(spark, tmp_path):
    (tmp_path / "catalog.csv").write_text("Book Name,Rating\nT,good\n")
    with pytest.raises(Exception, match="Rating is not a number: good"):
        read_plain_catalog(spark, tmp_path / "catalog.csv").collect()


@pytest.fixture(scope="module")
def splitting(spark):
    session = spark.newSession()
    session.conf.set(WHOLE_FILE_BYTES.key, "0")
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["lf", "crlf"])
def test_partitioned_catalog_read_matches_whole_file_read(
    spark, splitting, tmp_path, line_end
):
    texts = [
        'a "b", c',
        "x\n\ny",
        "x\r\ny",
        "x\ry",
        " é\\ ",
        "",
        "NA",
        '"',
        "line\n" * 300,
    ] * 2
    path = tmp_path / "catalog.csv"
    id_column = "row_id" if line_end == "\n" else "Shelf"
    with open(path, "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [[id_column, "Description"], [], *enumerate(texts)]
        )
    catalog = read_plain_catalog(splitting, path)
    assert catalog.selectExpr("spark_partition_id()").distinct().count() > 1
    assert_same_rows(catalog, read_plain_catalog(spark, path))


@pytest.mark.parametrize(
    "text",
    ['Book Name\n12" one\n7" two\n', 'Book Name\r12" one\r7" two\r'],
    ids=["quotes", "cr"],
)
def test_large_catalog_in_nonstandard_csv_preserves_rows(splitting, tmp_path, text):
    (tmp_path / "catalog.csv").write_bytes(text.encode())
    assert_same_rows(
        read_plain_catalog(splitting, tmp_path / "catalog.csv"),
        [(0, '12" one'), (1, '7" two')],
    )


def test_large_catalog_with_missing_fields_raises(splitting, tmp_path):
    (tmp_path / "catalog.csv").write_text("Book Name,Rating\nT,4\nU\n")
    with pytest.raises(ValueError, match="record 2 of .* does not have 2 fields"):
        read_plain_catalog(splitting, tmp_path / "catalog.csv")


def test_reading_large_export_assigns_row_ids_without_shuffling_text(
    spark, splitting, tmp_path
):
    description_expr = (
        r"concat(sha2(string(id), 512), '\n\"', sha2(string(-id), 512)) AS description"
    )
    catalog = spark.range(2000).selectExpr("id AS row_id", description_expr)
    export_dir = str(tmp_path / "export")
    actual = []
    write_catalog_csv(sort_for_export(catalog), export_dir)
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: actual.extend(
            collect_rows(read_exported_catalog(splitting, export_dir))
        ),
    )
    assert_same_rows(catalog, actual)
    assert shuffle_bytes < 10_000
