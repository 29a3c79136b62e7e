"""Answer and count the dashboard's recommendation requests, deduplicated by ``request_id``.

Processed requests are kept in a stored table rather than as state in executor memory. Duplicates of a request
share its timestamp, so the table is keyed by hour and each batch reads only the affected hours.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.joins import lookup_join
from shelfmark.sources.schemas import BOOK_CARD
from shelfmark.sources.staging import Staged, checkpoint, stage
from shelfmark.sources.store import Draft, Store
from shelfmark.streaming.job import StreamJob, AffectedKeys

# Truncating epoch time gives UTC hours regardless of the session time zone. Null timestamps map to the epoch.
_REQUEST_MICROS_EXPR = "coalesce(unix_micros(requested_at), 0)"
_HOUR_START_EXPR = f"timestamp_micros({_REQUEST_MICROS_EXPR} - pmod({_REQUEST_MICROS_EXPR}, 3600000000)) AS hour_start"


def build_requests_job(
    requests: DataFrame, recommendations: DataFrame | Staged, store: Store
) -> StreamJob:
    """Build a job that appends each request's recommendations to ``answers``, or one rank-0 row if there are none."""
    recommendations = stage(recommendations)

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        affected_keys = AffectedKeys(draft, batch, ["hour_start"])
        seen_requests = affected_keys.stored("requests", batch)
        new_requests = checkpoint(
            batch.distinct().join(seen_requests, "request_id", "left_anti")
        )
        affected_keys.replace("requests", new_requests.unionByName(seen_requests))
        answers = lookup_join(
            new_requests,
            recommendations,
            ["query_id"],
            "left",
            spread_by=["request_id"],
        ).fillna({"rank": 0})
        draft.append(
            "answers",
            answers.select("request_id", "rank", "query_id", "row_id", *BOOK_CARD),
        )

    return StreamJob(
        requests.selectExpr("request_id", "query_id", _HOUR_START_EXPR),
        store,
        process_batch,
    )


def build_request_counts_job(
    requests: DataFrame, seeds: Staged, store: Store
) -> StreamJob:
    """Build a job that maintains the number of requests per query and UTC hour in ``request_counts``."""

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        affected_keys = AffectedKeys(draft, batch, ["hour_start"])
        unique_requests = affected_keys.merge(
            "requests", batch, lambda df: df.distinct()
        )
        counts = unique_requests.groupBy("hour_start", "query_id").agg(
            F.count("*").alias("n_requests")
        )
        counts_with_seeds = lookup_join(
            counts, seeds, ["query_id"], "left", spread_by=["hour_start"]
        )
        affected_keys.replace(
            "request_counts",
            counts_with_seeds.selectExpr(
                *counts.columns, "seed_row_id IS NOT NULL AS answered"
            ),
        )

    valid_requests = requests.filter(
        "query_id IS NOT NULL AND requested_at IS NOT NULL"
    )
    return StreamJob(
        valid_requests.selectExpr("request_id", "query_id", _HOUR_START_EXPR),
        store,
        process_batch,
    )
