"""Data quality checks for the feeds and audit reports for the cleaning stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators import quality
from shelfmark.operators.ordering import union_by_name
from shelfmark.plans.inputs import DataDir, Inputs
from shelfmark.sources.store import Store


def profile_catalog(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report the shape, column names and null counts of both feeds and the stored catalog."""
    inputs = Inputs(spark, data_dir)
    profiles = {
        name: quality.profile_table(inputs.table(name))
        for name in ("catalog_base", "catalog_detail", "books")
    }
    return union_by_name(
        [
            profile.select(F.lit(name).alias("table_name"), "*")
            for name, profile in profiles.items()
        ]
    )


def validate_listings(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Check for missing keys, missing ratings and invalid values, writing ``findings`` and ``finding_counts``."""
    with Store(spark, out_dir).commit() as txn:
        findings = txn.overwrite(
            "findings", quality.validate_listings(*Inputs(spark, data_dir).feeds)
        )
        txn.overwrite(
            "finding_counts",
            findings.groupBy("feed", "rule").agg(F.count("*").alias("n")),
        )
    return findings


def unmatched_listings(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the feed rows that cleaning drops because their join key is missing or unmatched."""
    return quality.unmatched_listings(*Inputs(spark, data_dir).feeds)


def near_miss_listings(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the unmatched feed rows that would match if case, whitespace and punctuation were ignored."""
    return quality.near_miss_listings(*Inputs(spark, data_dir).feeds)


def merge_conflicts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the keys where the join fans out or the feeds disagree on rating or price."""
    return quality.merge_conflicts(*Inputs(spark, data_dir).feeds)


def cleaning_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the rows added and dropped at each step from the raw feeds to the cleaned catalog."""
    return quality.cleaning_audit(*Inputs(spark, data_dir).feeds)
