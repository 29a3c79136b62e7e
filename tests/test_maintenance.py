from shelfmark.plans import maintenance
from shelfmark.sources.store import Store
from tests import shop
from tests.comparison import assert_same_rows, defined_result
from tests.shop import make_book, make_listing, update


def test_upserts_are_incremental_and_idempotent(spark, tmp_path):
    def upsert_batch(batch_name: str, title: str, rating: float):
        rows = [make_listing(0, rating, book_name=title)]
        data_dir = shop.write(
            tmp_path / batch_name,
            books=[make_book(0), make_book(5)],
            catalog_base=rows,
            catalog_detail=rows,
        )
        return maintenance.upsert_catalog(spark, data_dir, tmp_path / "out").select(
            "row_id", "rating", "status"
        )

    assert_same_rows(
        upsert_batch("first", "Title 5", 3.0), [(0, None, "kept"), (6, 3.0, "replaced")]
    )
    expected_rows = [(0, None, "kept"), (6, 3.0, "kept"), (7, 2.0, "inserted")]
    assert_same_rows(upsert_batch("second", "New", 2.0), expected_rows)
    assert_same_rows(upsert_batch("first again", "Title 5", 3.0), expected_rows)


def test_updates_are_idempotent_and_independent_of_batching(
    spark, awkward_dir, tmp_path
):
    tables = shop.make_edge_case_tables()
    store = Store(spark, tmp_path / "out")
    updates = tables["listing_updates"]
    for batch_id, batch in enumerate([updates[100:], updates[:50], updates[40:110]]):
        data_dir = shop.write(
            tmp_path / str(batch_id), books=tables["books"], listing_updates=batch
        )
        result_df = maintenance.apply_listing_updates(spark, data_dir, store.root)
    assert_same_rows(result_df, defined_result(awkward_dir, "apply_listing_updates"))

    previous_version = store.current()
    maintenance.apply_listing_updates(spark, awkward_dir, store.root)
    for table_name in previous_version.tables:
        assert_same_rows(store.read(table_name), previous_version.read(table_name))


def test_restored_listing_retains_column_values_and_new_listing_gets_id(
    spark, tmp_path
):
    store = Store(spark, tmp_path / "out")
    batches = [
        [update(1, 1, withdrawn=True), update(2, 1, author=None)],
        [update(3, 2, rating=2.0), update(4, 0, book_name="New", rating=1.0)],
    ]
    for batch_id, batch in enumerate(batches):
        books = [make_book(7, "kept text", book_name="Title 0")]
        data_dir = shop.write(
            tmp_path / str(batch_id), books=books, listing_updates=batch
        )
        assert (
            maintenance.apply_listing_updates(spark, data_dir, store.root).count()
            == 2 * batch_id
        )
    stored_df = store.read("books").select("row_id", "description", "rating")
    assert_same_rows(stored_df, [(7, "kept text", 2.0), (8, "No description", 1.0)])
    assert_same_rows(store.read("ignored_updates").select("update_id"), [(2,)])


def test_upserts_and_updates_share_catalog_without_reusing_ids(spark, tmp_path):
    store = Store(spark, tmp_path / "out")
    books = [make_book(0), make_book(1)]
    withdraw_update = update(1, 1, book_name="Title 1", withdrawn=True)
    restore_update = update(2, 2, book_name="Title 1")
    feed_tables = {
        "catalog_base": [make_listing(0)],
        "catalog_detail": [make_listing(0)],
    }

    first_dir = shop.write(
        tmp_path / "first",
        books=books,
        listing_updates=[withdraw_update],
        **feed_tables
    )
    maintenance.apply_listing_updates(spark, first_dir, store.root)
    maintenance.upsert_catalog(spark, first_dir, store.root)
    maintenance.apply_listing_updates(
        spark,
        shop.write(tmp_path / "second", listing_updates=[restore_update]),
        store.root,
    )
    stored_df = store.read("books").select("row_id", "book_name")
    assert_same_rows(stored_df, [(0, "Title 0"), (1, "Title 1"), (2, "Title")])


def test_updates_do_not_inherit_statuses_from_previous_upsert(spark, tmp_path):
    rows = [
        make_listing(row_id, book_name=title)
        for row_id, title in enumerate(["Title 0", "Title 1", "Delivered"])
    ]
    updates = [update(8, 1), update(9, 1, book_name="New")]
    tables = {
        "books": [make_book(0), make_book(1)],
        "catalog_base": rows,
        "catalog_detail": rows,
        "listing_updates": updates,
    }
    data_dir = shop.write(tmp_path / "in", **tables)
    maintenance.upsert_catalog(spark, data_dir, tmp_path / "out")
    result_df = maintenance.apply_listing_updates(
        spark, data_dir, tmp_path / "out"
    ).select("book_name", "status")
    assert_same_rows(
        result_df,
        [
            ("Title 0", "updated"),
            ("Title 1", "kept"),
            ("Delivered", "kept"),
            ("New", "inserted"),
        ],
    )
