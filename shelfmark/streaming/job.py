"""Write a stream to a store with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmark.operators.joins import lookup_join
from shelfmark.settings import TABLE_BUCKETS
from shelfmark.sources.staging import stage
from shelfmark.sources.store import Draft, Store, Version
from shelfmark.sources.tables import create_literal_table


@dataclass(frozen=True)
class StreamJob:
    """Applies ``update`` to a draft of the store for every micro-batch of ``stream``.

    The batch id is committed atomically with the tables. If Spark replays the last batch after a restart,
    the replay is detected and skipped.
    """

    stream: DataFrame
    store: Store
    update: Callable[[DataFrame, Draft], None]
    output_mode: str = "append"

    def start(self, trigger_interval: str = "1 minute") -> StreamingQuery:
        """Start a long-running query that triggers a micro-batch at the given interval."""
        return self._start(processingTime=trigger_interval)

    def drain(self) -> Version:
        """Process all data that has arrived since the last run, then stop and return the current store version."""
        self._start(availableNow=True).awaitTermination()
        if "batch" not in self.store.current().notes:
            self._commit(
                create_literal_table(self.store.spark, [], self.stream.schema.toDDL()),
                -1,
            )
        return self.store.current()

    def _start(self, **trigger) -> StreamingQuery:
        writer = self.stream.writeStream.outputMode(self.output_mode).trigger(**trigger)
        return (
            writer.option("checkpointLocation", f"{self.store.root}/_stream")
            .foreachBatch(self._take)
            .start()
        )

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        last_batch_id = self.store.current().notes.get("batch", -1)
        if batch_id > last_batch_id:
            self._commit(batch, batch_id)
        elif batch_id == last_batch_id:
            # Spark only saves streaming state if the batch is computed, so write it to the noop sink.
            batch.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"{self.store.root} is at batch {last_batch_id}, but its stream restarts at {batch_id}"
            )

    def _commit(self, batch: DataFrame, batch_id: int) -> None:
        with self.store.commit(batch=batch_id) as draft:
            self.update(batch, draft)


class AffectedKeys:
    """Reads and rewrites the stored rows for the keys that appear in a batch.

    The tables are plain Parquet, partitioned by a hash bucket of the key. A batch reads and rewrites only the
    affected buckets, which then contain exactly the current rows. Keys must not be null.
    """

    def __init__(self, draft: Draft, new_rows: DataFrame, key: Sequence[str]):
        num_buckets = draft.notes.setdefault("buckets", TABLE_BUCKETS.of(draft.spark))
        self._draft, self._key = draft, key
        self._bucket = F.pmod(F.xxhash64(*key), F.lit(num_buckets))
        self._keys = stage(new_rows.select(*key).distinct())
        self._buckets = {
            bucket
            for (bucket,) in self._keys.frame.select(self._bucket).distinct().collect()
        }

    def stored(self, name: str, template_df: DataFrame) -> DataFrame:
        """Return a table's rows for the affected keys, or an empty ``template_df`` if the table does not exist yet."""
        return (
            self._stored(name, "left_semi")
            if name in self._draft
            else template_df.limit(0)
        )

    def replace(self, name: str, rows: DataFrame) -> None:
        """Replace all of a table's rows for the affected keys with ``rows``."""
        if name in self._draft:
            if not self._buckets:
                return
            rows = rows.unionByName(self._stored(name, "left_anti"))
        self._draft.overwrite_buckets(name, rows, self._bucket, self._buckets)

    def merge(
        self, name: str, new_rows: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``merge_fn`` to the existing and new rows for the affected keys, then store and return the result."""
        self.replace(name, merge_fn(new_rows.unionByName(self.stored(name, new_rows))))
        return self.stored(name, new_rows)

    def _stored(self, name: str, how: str) -> DataFrame:
        rows = self._draft.read(name, self._buckets)
        return lookup_join(
            rows, self._keys, self._key, how, spread_by=rows.columns
        ).select(*rows.columns)
