"""Versioned result store: a folder of tables with atomic multi-table commits.

Spark's overwrite mode deletes the old table before it writes the new one, so a failed run leaves nothing
to read. Here every write goes to a new subfolder, and a small numbered manifest, written last, lists the
subfolders that make up the current tables. Nothing is ever deleted. A store supports one writer at a time.
"""

import copy
import json
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfmark.sources.catalog_csv import read_catalog_csv, write_catalog_csv
from shelfmark.sources.staging import new_staging_path, run_concurrently
from shelfmark.sources.tables import escape_glob, create_literal_table


@dataclass
class Version:
    """A snapshot of a store's tables, with the writer's metadata in ``notes``."""

    spark: SparkSession
    root: str
    number: int = 0
    tables: dict[str, dict] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    made_from: str | None = None

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def folders(self, name: str) -> list[str]:
        """Return a table's data folders, for readers that do not use this library."""
        if name not in self:
            raise LookupError(
                f"{self.root} has no table {name!r}; it has {sorted(self.tables)}"
            )
        return [f"{self.root}/{folder}" for folder in self.tables[name]["folders"]]

    def written_together(self, *names: str) -> bool:
        """Return whether all the named tables exist and were written by the same commit."""
        return (
            all(name in self for name in names)
            and len({self.tables[name]["version"] for name in names}) == 1
        )

    def was_made_from(self, source: str) -> bool:
        """Return whether this commit was built from ``source``, in which case a rerun would only write a duplicate."""
        return self.made_from == source

    def read(self, name: str, buckets: Collection[int] | None = None) -> DataFrame:
        """Read a table, or only the given buckets of a table written by ``overwrite_buckets``."""
        folders = [
            folder
            for folder in self.folders(name)
            if buckets is None or _parse_bucket_id(folder) in buckets
        ]
        schema = StructType.fromJson(self.tables[name]["schema"])
        if not folders:
            return create_literal_table(self.spark, [], schema.toDDL())
        if self.tables[name]["format"] == "csv":
            return read_catalog_csv(self.spark, folders, schema)
        return self.spark.read.schema(schema).parquet(*folders)


class Draft(Version):
    """The next version of a store, invisible to other readers until it is committed."""

    def overwrite(
        self, name: str, frame: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and return it, read back from storage."""
        folder = self._start_table(name, frame, "parquet")
        frame.write.partitionBy(*partition_by).parquet(folder)
        return self.read(name)

    def overwrite_csv(self, name: str, frame: DataFrame) -> DataFrame:
        write_catalog_csv(frame, self._start_table(name, frame, "csv"))
        return self.read(name)

    def append(self, name: str, frame: DataFrame) -> DataFrame:
        """Append rows to a table and return only those rows, read back from storage."""
        existing_folders = self.tables[name]["folders"] if name in self else []
        appended_rows = self.overwrite(name, frame)
        self.tables[name]["folders"][:0] = existing_folders
        return appended_rows

    def overwrite_buckets(
        self, name: str, frame: DataFrame, bucket_expr: Column, buckets: Collection[int]
    ) -> DataFrame:
        """Overwrite the given buckets of a bucket-partitioned table with ``frame``, and read those buckets back."""
        existing_folders = self.tables[name]["folders"] if name in self else []
        bucketed_rows = frame.withColumn("_bucket", bucket_expr).hint(
            "rebalance", "_bucket"
        )
        target = self._start_table(name, frame, "parquet")
        bucketed_rows.write.partitionBy("_bucket").parquet(target)
        new_folders = Store(self.spark, self.root).find(
            f"{self.tables[name]['folders'][0]}/_bucket=*"
        )
        self.tables[name]["folders"] = [
            folder
            for folder in existing_folders
            if _parse_bucket_id(folder) not in buckets
        ] + new_folders
        return self.read(name, buckets)

    def overwrite_all(self, **frames: DataFrame) -> None:
        run_concurrently(
            self.spark, *(partial(self.overwrite, *table) for table in frames.items())
        )

    def append_all(self, **frames: DataFrame) -> None:
        run_concurrently(
            self.spark, *(partial(self.append, *table) for table in frames.items())
        )

    def _start_table(self, name: str, frame: DataFrame, file_format: str) -> str:
        folder = f"{name}/{self.number:08d}-{uuid.uuid4().hex[:12]}"
        schema = frame.schema.jsonValue()
        self.tables[name] = {
            "version": self.number,
            "format": file_format,
            "schema": schema,
            "folders": [folder],
        }
        return f"{self.root}/{folder}"


class Store:
    """A table store at ``root`` on any Hadoop file system. Defaults to a new path in the shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_staging_path(spark)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def holds_file(self, name: str) -> bool:
        return self._files.exists(self._path(f"{self.root}/{name}"))

    def current(self) -> Version:
        """Return the latest committed version, or an empty version 0 before the first commit."""

        def is_missing(version_number: int) -> bool:
            return not self._files.exists(self._manifest(version_number))

        # Version numbers are contiguous, so binary search finds the latest without listing every manifest.
        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if upper_bound == 1:
            return Version(self.spark, self.root)
        latest_number = (
            bisect_left(range(upper_bound), True, lo=upper_bound // 2, key=is_missing)
            - 1
        )
        stream = self._files.open(self._manifest(latest_number))
        try:
            return Version(self.spark, self.root, **json.loads(stream.readAllBytes()))
        finally:
            stream.close()

    def read(self, name: str) -> DataFrame:
        return self.current().read(name)

    @contextmanager
    def commit(self, made_from: str | None = None, **notes) -> Iterator[Draft]:
        """Yield a draft based on the current version, and commit it if the block exits without an exception.

        Later versions inherit the ``notes``, but not ``made_from``.
        """
        latest = self.current()
        draft = Draft(
            self.spark,
            self.root,
            latest.number + 1,
            copy.deepcopy(latest.tables),
            latest.notes | notes,
            made_from,
        )
        yield draft
        self._publish(draft)

    def overwrite(self, **frames: DataFrame) -> Version:
        """Overwrite the named tables in one commit."""
        with self.commit() as draft:
            draft.overwrite_all(**frames)
        return draft

    def superseded_folders(self) -> list[str]:
        """List unreferenced folders from earlier versions and failed runs, for a retention job to expire."""
        version = self.current()
        in_use = {
            folder for table in version.tables.values() for folder in table["folders"]
        }
        folder_glob = f"*/{'[0-9]' * 8}-{'[0-9a-f]' * 12}"
        bucket_folders = self.find(f"{folder_glob}/_bucket=*")
        data_folders = {*self.find(folder_glob), *bucket_folders} - {
            path.rpartition("/")[0] for path in bucket_folders
        }
        superseded = (
            folder
            for folder in data_folders - in_use
            if int(folder.split("/")[1][:8]) <= version.number
        )
        return sorted(f"{self.root}/{folder}" for folder in superseded)

    def find(self, pattern: str) -> list[str]:
        """Return the paths that match a glob. Both the pattern and the results are relative to the root."""
        paths = (
            status.getPath().toString()
            for status in self._files.globStatus(self._in_root(pattern)) or []
        )
        return ["/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths]

    def _in_root(self, pattern: str):
        return self._path(f"{escape_glob(self.root)}/{pattern}")

    def _manifest(self, version_number: int):
        return self._path(f"{self.root}/_versions/{version_number:08d}.json")

    def _publish(self, draft: Draft) -> None:
        manifest = {
            "number": draft.number,
            "tables": draft.tables,
            "notes": draft.notes,
            "made_from": draft.made_from,
        }
        pending_path = self._path(f"{self.root}/_versions/{uuid.uuid4().hex}.pending")
        stream = self._files.create(pending_path, False)
        try:
            stream.write(json.dumps(manifest).encode())
        finally:
            stream.close()
        final_path = self._manifest(draft.number)
        if self._files.exists(final_path) or not self._files.rename(
            pending_path, final_path
        ):
            raise RuntimeError(
                f"another writer has committed version {draft.number} of {self.root}"
            )


def _parse_bucket_id(folder: str) -> int:
    return int(folder.rpartition("=")[2])
