from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest

from shelfmark.plans import exchange, preparation
from shelfmark.plans.inputs import Inputs
from shelfmark.sources.schemas import SchemaError
from shelfmark.sources.staging import get_shared_folder, stage
from shelfmark.sources.store import Store
from shelfmark.sources.tables import (
    validate_input_table,
    fingerprint,
    create_literal_table,
)
from tests import shop


def test_failed_commit_leaves_previous_version_readable(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.overwrite(numbers=spark.range(3), others=spark.range(1))
    with pytest.raises(KeyboardInterrupt), store.commit(note="lost") as draft:
        draft.overwrite("numbers", spark.range(9))
        raise KeyboardInterrupt
    assert (store.read("numbers").count(), store.current().notes) == (3, {})

    store.overwrite(numbers=spark.range(5))
    assert (store.read("numbers").count(), store.read("others").count()) == (5, 1)
    superseded = store.superseded_folders()
    assert len(superseded) == 2 and all(Path(folder).is_dir() for folder in superseded)
    assert not set(superseded) & set(store.current().folders("numbers"))


def test_failed_write_aborts_entire_commit(spark, tmp_path):
    store = Store(spark, tmp_path)
    with pytest.raises(Exception, match="broken"):
        store.overwrite(
            sound=spark.range(3),
            unsound=spark.range(1).selectExpr("id + raise_error('broken') AS id"),
        )
    assert store.current().number == 0


def test_latest_version_includes_all_appends(spark, tmp_path):
    store = Store(spark, tmp_path)
    for i in range(9):
        with store.commit() as draft:
            draft.append("numbers", spark.range(i, i + 1))
        assert (
            store.current().number == len(store.current().folders("numbers")) == i + 1
        )
    assert sorted(row.id for row in store.read("numbers").collect()) == list(range(9))


@pytest.mark.parametrize(
    "job", [exchange.write_catalog_csv, preparation.publish_clustered_catalog]
)
def test_catalog_writes_are_idempotent(spark, tmp_path, job):
    for i, (texts, expected_copies) in enumerate(
        [(["red"], 1), (["red"], 1), (["red", "blue"], 2)]
    ):
        job(
            spark,
            shop.write(tmp_path / f"in{i}", books=shop.make_books(*texts)),
            tmp_path / "out",
        )
        assert len(list((tmp_path / "out" / "books").iterdir())) == expected_copies
        assert Store(spark, tmp_path / "out").read("books").count() == len(texts)


def test_stored_weights_are_invalidated_when_books_change(spark, tmp_path):
    store = Store(spark, tmp_path)
    weights_df = spark.sql("SELECT 0L AS row_id, 'stored' AS term, 1D AS weight")
    store.overwrite(
        books=shop.frame(spark, "books", shop.make_books("old")),
        term_weights=weights_df,
    )
    assert Inputs(spark, tmp_path).weights.first().term == "stored"
    store.overwrite(books=shop.frame(spark, "books", shop.make_books("fresh")))
    assert Inputs(spark, tmp_path).weights.first().term == "fresh"


def test_stage_recomputes_stats_when_observed_metrics_are_missing(spark, monkeypatch):
    monkeypatch.setattr("shelfmark.sources.staging._reported", lambda observation: {})
    assert stage(spark.range(7)).rows == 7


def test_concurrent_write_conflict_rejects_later_commit(spark, tmp_path):
    store = Store(spark, tmp_path)
    with pytest.raises(RuntimeError, match="another writer"), store.commit():
        store.overwrite(numbers=spark.range(2))
    assert store.read("numbers").count() == 2


def test_store_defaults_to_session_checkpoint_dir(spark):
    assert Store(spark).root.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_size_estimate_accounts_for_strings_and_arrays(spark):
    for value_expr in (
        "repeat('x', 8000)",
        "sequence(1L, 1000L)",
        "array(repeat('x', 8000))",
    ):
        assert (
            80_000
            < stage(spark.range(10).selectExpr(f"{value_expr} AS `odd.name`")).bytes
            < 90_000
        )


def test_fingerprint_depends_on_content_not_layout(spark):
    def fingerprint_rows(*rows):
        return fingerprint(
            create_literal_table(spark, rows, "a int, b int").repartition(len(rows))
        )

    assert fingerprint_rows((1, None), (2, 3)) == fingerprint_rows((2, 3), (1, None))
    assert (
        len(
            {
                fingerprint_rows((1, None)),
                fingerprint_rows((None, 1)),
                fingerprint_rows((1, None), (1, None)),
            }
        )
        == 3
    )


def test_schema_validation_checks_column_names_and_types(spark, tmp_path):
    assert validate_input_table(
        spark.sql("SELECT 'a' AS ` word `, 1 AS more"), "stop_words"
    ).columns == ["word", "more"]
    widened_df = validate_input_table(
        spark.sql("SELECT 1 AS filter_id, '' AS genre, 4 AS min_rating"),
        "dashboard_filters",
    )
    assert [dtype for _, dtype in widened_df.dtypes] == ["bigint", "string", "double"]
    with pytest.raises(SchemaError, match="lacks.*word"):
        validate_input_table(spark.range(1), "stop_words")
    with pytest.raises(SchemaError, match="word must be string"):
        validate_input_table(spark.range(1).toDF("word"), "stop_words")
    with pytest.raises(FileNotFoundError, match="books"):
        Inputs(spark, tmp_path).table("books")


def test_csv_export_round_trips_in_spark_and_pandas(spark, tmp_path):
    texts = [
        ' "a", b ',
        "cr\rlf\ncrlf\r\nend\r",
        "lone\rreturn",
        "\\",
        '\\"',
        '"',
        '""',
        "\ttab",
        "#note",
        " ",
    ]
    texts += ["e\u0301😀", "\ufeffmark", "x" * 70_000]
    prices = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -0.0]
    books = [
        shop.make_book(i, text, book_name=text, price_x=prices[i % 4])
        for i, text in enumerate(texts)
    ]
    data_dir = shop.write(tmp_path / "in", books=books)
    out_dir = tmp_path / "out"

    exchange.write_catalog_csv(spark, data_dir, out_dir)
    rerun_df = exchange.write_catalog_csv(spark, data_dir, out_dir)
    assert (
        rerun_df.toArrow().sort_by("row_id").to_pylist()
        == shop.make_arrow_table("books", books).to_pylist()
    )

    (folder,) = Store(spark, out_dir).current().folders("books")
    exported_pdf = pd.concat(
        pd.read_csv(path) for path in Path(folder).glob("*.csv")
    ).sort_values("row_id")
    assert list(exported_pdf.columns) == rerun_df.columns
    assert list(exported_pdf.description) == texts
