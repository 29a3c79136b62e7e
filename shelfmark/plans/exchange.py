"""CSV import and export jobs. Feeds are read from ``csv_dir`` if given, otherwise from the ``feed_files`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators import cleaning
from shelfmark.plans.inputs import DataDir, Inputs
from shelfmark.sources import deliveries
from shelfmark.sources.delivery_folder import read_delivery_folder
from shelfmark.sources.schemas import FEED_COLUMNS
from shelfmark.sources.staging import checkpoint
from shelfmark.sources.store import Store
from shelfmark.sources.tables import fingerprint


def _load_feed_records(
    spark: SparkSession, data_dir: DataDir, csv_dir: str | None
) -> DataFrame:
    if csv_dir:
        return read_delivery_folder(spark, csv_dir)
    return deliveries.split_into_records(Inputs(spark, data_dir).table("feed_files"))


def read_catalog_csv(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load valid records from all feed files into ``feed_rows`` as typed rows, partitioned by feed."""
    valid_rows = deliveries.get_valid_rows(
        deliveries.parse_records(_load_feed_records(spark, data_dir, csv_dir))
    )
    with Store(spark, out_dir).commit() as txn:
        stored = txn.overwrite("feed_rows", valid_rows, partition_by=["feed"])
    return stored.select("file_name", "record_no", "feed", *FEED_COLUMNS["detail"])


def quarantine_feed_records(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Write invalid files and records to ``quarantine``, with their raw text and a rejection reason."""
    invalid_rows = deliveries.get_quarantined_rows(
        deliveries.parse_records(_load_feed_records(spark, data_dir, csv_dir))
    )
    stored = Store(spark, out_dir).overwrite(quarantine=invalid_rows).read("quarantine")
    return stored.filter("coalesce(line_no, 1) = 1").select(
        "file_name", "record_no", "reason"
    )


def infer_feed_schema(
    spark: SparkSession, data_dir: DataDir, csv_dir: str | None = None
) -> DataFrame:
    """Infer each feed's schema from all its files to detect schema drift."""
    return deliveries.infer_schema(_load_feed_records(spark, data_dir, csv_dir))


def clean_feed_files(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Stage 1: clean all CSV feed files into the ``books`` CSV, writing invalid input to ``quarantine``."""
    parsed = checkpoint(
        deliveries.parse_records(_load_feed_records(spark, data_dir, csv_dir))
    )
    # Cleaning only needs comparable row ids, so a (file_name, record_no) struct is sufficient.
    valid_rows = deliveries.get_valid_rows(parsed).withColumn(
        "row_id", F.struct("file_name", "record_no")
    )
    feeds = (
        valid_rows.filter(F.col("feed") == feed).select("row_id", *columns)
        for feed, columns in FEED_COLUMNS.items()
    )
    cleaned = cleaning.with_row_ids(cleaning.clean_catalog(*feeds)).drop(
        *cleaning.PAIR_IDS
    )
    with Store(spark, out_dir).commit() as txn:
        txn.overwrite("quarantine", deliveries.get_quarantined_rows(parsed))
        return txn.overwrite_csv("books", cleaned)


def write_catalog_csv(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Export the catalog as CSV, overwriting any previous export, and read the result back.

    The write is skipped if the catalog's fingerprint matches that of the last export.
    """
    books = Inputs(spark, data_dir).books
    store = Store(spark, out_dir)
    idempotency_key = f"export of {fingerprint(books)}"
    if not store.current().was_made_from(idempotency_key):
        with store.commit(made_from=idempotency_key) as txn:
            txn.overwrite_csv("books", books)
    return store.read("books")
